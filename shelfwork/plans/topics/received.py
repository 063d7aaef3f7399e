"""Jobs on topic mixtures submitted by libraries for records whose text is stored elsewhere.

Mixtures are not validated at ingestion, so every job here ignores the invalid ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.mixtures import (
    best_topic,
    lookup_by_topic,
    is_valid_mixture,
    pad_mixture,
    topic_label,
)
from shelfwork.operators.inference import label_topics, tag_columns
from shelfwork.operators.neighbours import nearest_neighbours
from shelfwork.operators.ranking import latest_per_key, top_per_group
from shelfwork.operators.rows import repartition_if_small
from shelfwork.operators.topic_model import TopicModel
from shelfwork.plans.topics.shared_model import read_shared_model
from shelfwork.scratch import checkpoint
from shelfwork.sources.tables import read_table

NUM_SHARED_TOPICS = 100


def tag_mixtures(mixtures: DataFrame, model: TopicModel) -> DataFrame:
    """Add four labelled topic tags to each row. Tags are null if the mixture is invalid."""
    valid_mixture = F.when(is_valid_mixture("mixture", model.topics), F.col("mixture"))
    return label_topics(mixtures, model.labels(), mixture=valid_mixture)


def compute_prevalence(
    mixtures: DataFrame, num_topics: int = NUM_SHARED_TOPICS
) -> DataFrame:
    """Compute each topic's mean weight and how often it is dominant, by library and by decade."""
    decade = (F.floor(F.col("pub_year") / 10) * 10).cast("string")
    dimensions = F.create_map(F.lit("library"), "library_code", F.lit("decade"), decade)
    return (
        mixtures.filter(is_valid_mixture("mixture", num_topics))
        .select(
            pad_mixture("mixture", num_topics).alias("weights"),
            best_topic("mixture").alias("best"),
            F.explode(dimensions).alias("dimension", "member"),
        )
        .select(
            "dimension",
            "member",
            "best",
            F.posexplode("weights").alias("topic", "weight"),
        )
        .groupBy("dimension", "member", "topic")
        .agg(
            F.count("*").alias("records"),
            F.avg("weight").alias("mean_weight"),
            F.count_if(F.col("topic") == F.col("best")).alias("led"),
        )
    )


def find_exemplars(
    mixtures: DataFrame, model: TopicModel, top_n: int = 10
) -> DataFrame:
    """Return the highest-weighted records for each topic, deduplicating resubmitted records."""
    key_cols = ["library_code", "id"]
    id_cols = ["mixture_id", "library_code", "id"]
    valid_df = mixtures.filter(
        F.col("id").isNotNull() & is_valid_mixture("mixture", model.topics)
    )
    latest = checkpoint(
        latest_per_key(valid_df.select(*id_cols, "mixture"), key_cols, ["mixture_id"])
    )

    # Ranking records by their dominant topic alone gives a lower bound on each topic's exemplar
    # weights. Filtering on that threshold avoids sorting every (record, topic) pair.
    dominant = latest.select(
        best_topic("mixture").alias("topic"), F.array_max("mixture").alias("top")
    )
    top_dominant = top_per_group(dominant, ["topic"], [F.desc("top")], top_n)
    thresholds = dict(
        top_dominant.filter(F.col("rank") == top_n).drop("rank").head(model.topics)
    )
    min_weight = lookup_by_topic(
        "topic", [thresholds.get(topic, 0.0) for topic in range(model.topics)], "double"
    )

    weights = latest.select(*id_cols, F.posexplode("mixture").alias("topic", "weight"))
    candidates = weights.filter((F.col("weight") > 0) & (F.col("weight") >= min_weight))
    ranked = top_per_group(
        candidates, ["topic"], [F.desc("weight"), "mixture_id"], top_n
    )
    label = topic_label("topic", model.labels()).alias("label")
    return ranked.select("topic", "rank", *id_cols, "weight", label)


def find_similar_records(
    mixtures: DataFrame, num_topics: int = NUM_SHARED_TOPICS, top_n: int = 5
) -> DataFrame:
    """Find each record's most similar records by topic mixture, using `nearest_neighbours`."""
    vectors = mixtures.filter(is_valid_mixture("mixture", num_topics)).select(
        F.col("mixture_id").alias("id"),
        pad_mixture("mixture", num_topics).alias("vector"),
    )
    neighbours = nearest_neighbours(checkpoint(repartition_if_small(vectors)), top_n)
    renamed = neighbours.withColumnsRenamed(
        {"id": "mixture_id", "neighbour": "related_id"}
    )
    return renamed.select("mixture_id", "rank", "related_id", "similarity")


def topic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the received mixtures into four labelled tags per record."""
    mixtures = read_table(spark, data_dir, "received_mixtures")
    tagged = tag_mixtures(mixtures, read_shared_model(spark, data_dir))
    return tagged.select("mixture_id", "id", *tag_columns())


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic prevalence by library and by publication decade."""
    return compute_prevalence(read_table(spark, data_dir, "received_mixtures"))


def topic_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's label and ten most representative records, for manual topic naming."""
    mixtures = read_table(spark, data_dir, "received_mixtures")
    return find_exemplars(mixtures, read_shared_model(spark, data_dir))


def related_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's five nearest neighbours by topic mixture, for more-like-this links."""
    return find_similar_records(read_table(spark, data_dir, "received_mixtures"))
