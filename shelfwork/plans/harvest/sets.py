"""Compute browse facets and topic mixtures for each set from its current records."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.oai import all_values
from shelfwork.functions.text import (
    join_text,
    remove_stop_words,
    split_values,
    tokenize,
    trim_white_space,
)
from shelfwork.operators.inference import compute_mean_mixtures
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.topic_model import TopicSettings, train_topic_model
from shelfwork.plans.harvest.versions import current_records
from shelfwork.scratch import checkpoint
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table

FACET_ELEMENTS = ("subject", "creator", "type", "format", "language", "coverage")
TEXT_ELEMENTS = ("title", "subject", "description")
SET_TOPICS = TopicSettings(topics=10)


def build_browse_facets(
    envelopes: DataFrame, elements: Sequence[str] = FACET_ELEMENTS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` values by record count, per set and element.

    Providers send semicolon-delimited lists, so values are split, trimmed and lowercased.
    """

    def normalize_values(_, values: Column) -> Column:
        cleaned = F.transform(
            split_values(values, ";"), lambda v: F.lower(trim_white_space(v))
        )
        return F.array_distinct(F.array_remove(cleaned, ""))

    facet_map = F.map_filter("elements", lambda name, _: name.isin(list(elements)))
    counts = (
        current_records(
            envelopes, facets=F.transform_values(facet_map, normalize_values)
        )
        .select("set_id", F.explode("facets").alias("element", "values"))
        .select("set_id", "element", F.explode("values").alias("value"))
        .groupBy("set_id", "element", "value")
        .agg(F.count("*").alias("records"))
    )
    ranked = top_per_group(
        counts, ["set_id", "element"], [F.desc("records"), "value"], top_n
    )
    return ranked.select("set_id", "element", "rank", "value", "records")


def fit_harvest_set_topics(
    envelopes: DataFrame,
    stop_words: Collection[str],
    settings: TopicSettings = SET_TOPICS,
) -> DataFrame:
    """Fit a topic model on titles, subjects and descriptions, and average the mixtures per set."""
    text = join_text(*(all_values("elements", name) for name in TEXT_ELEMENTS))
    tokens = remove_stop_words(tokenize(text), stop_words)
    records = checkpoint(
        current_records(envelopes, tokens=tokens).select("set_id", "tokens")
    )
    model, vectorized = train_topic_model(records, settings)
    return compute_mean_mixtures(vectorized, model, "set_id").withColumnRenamed(
        "documents", "records"
    )


def dc_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build browse facets: each set's ten most frequent subjects, creators, types and so on."""
    return build_browse_facets(read_table(spark, data_dir, "oai_envelopes"))


def dc_set_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model on the harvested records and return each set's mean topic mixture."""
    envelopes = read_table(spark, data_dir, "oai_envelopes")
    return fit_harvest_set_topics(
        envelopes, read_stop_words(spark, data_dir, "catalog")
    )
