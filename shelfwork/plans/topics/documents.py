"""Topic modeling and vocabulary building for arbitrary plain-text corpora."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.mixtures import top_topics, topic_label
from shelfwork.functions.text import remove_stop_words, strip_punct, tokenize
from shelfwork.operators.inference import TAGS_PER_RECORD, infer_topics
from shelfwork.operators.rows import repartition_if_small
from shelfwork.operators.topic_model import TopicSettings, train_topic_model
from shelfwork.operators.vocabulary import VOCABULARY_SIZE, build_vocabularies
from shelfwork.scratch import checkpoint
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table

TEXT_TOPICS = TopicSettings(topics=10)


def extract_top_topics(
    documents: DataFrame,
    stop_words: Collection[str],
    settings: TopicSettings = TEXT_TOPICS,
    top_n: int = TAGS_PER_RECORD,
) -> DataFrame:
    """Train a topic model on (doc_id, text) and return each document's top topics with labels.

    The output columns are (doc_id, rank, cluster_id, score, value). Documents with no vocabulary
    terms produce no rows.
    """
    tokens = remove_stop_words(tokenize(strip_punct("text")), stop_words)
    tokenized = checkpoint(
        repartition_if_small(documents).select("doc_id", tokens.alias("tokens"))
    )
    model, vectorized = train_topic_model(tokenized, settings)
    inferred = infer_topics(vectorized, model)
    ranked_topics = F.posexplode(top_topics("mixture", top_n)).alias("place", "leading")
    return inferred.select("doc_id", ranked_topics).select(
        "doc_id",
        (F.col("place") + 1).alias("rank"),
        F.col("leading.topic").alias("cluster_id"),
        "leading.score",
        topic_label("leading.topic", model.labels()).alias("value"),
    )


def build_language_vocabularies(
    documents: DataFrame,
    stop_words: Collection[str],
    vocabulary_size: int = VOCABULARY_SIZE,
    min_documents: int = 2,
) -> DataFrame:
    """Build one vocabulary per `lang`, using Unicode tokenization to keep accented words intact."""
    tokens = remove_stop_words(tokenize("text", "unicode"), stop_words)
    tokenized = repartition_if_small(documents).select("lang", tokens.alias("tokens"))
    return build_vocabularies(tokenized, ["lang"], vocabulary_size, min_documents)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four labelled topics for each document."""
    documents = read_table(spark, data_dir, "documents")
    return extract_top_topics(documents, read_stop_words(spark, data_dir, "catalog"))


def multilingual_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of up to 1,000 whole words for each language in the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return build_language_vocabularies(
        documents, read_stop_words(spark, data_dir, "english")
    )
