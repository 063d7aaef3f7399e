"""Counts, co-occurrence and suggestions for catalog subject headings."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc import subject_headings
from shelfwork.functions.text import (
    join_text,
    remove_stop_words,
    subject_keys,
    tokenize,
)
from shelfwork.operators.cooccurrence import count_pairs
from shelfwork.operators.lookup import lookup
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.rows import repartition_if_small
from shelfwork.plans.catalog.versions import get_current_bibs
from shelfwork.scratch import checkpoint, materialize_with_metrics
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table

# Smooths rule confidence as if this many extra records had the feature but a different subject.
_SMOOTHING_PSEUDOCOUNT = 3
# To override the default subject, a vote total must exceed this multiple of the default's prior odds.
_ODDS_THRESHOLD = 2


def count_subject_headings(feed: DataFrame) -> DataFrame:
    """Count the current records and distinct libraries for each full subject heading."""
    return (
        get_current_bibs(feed, subject_headings(F.col("record")).alias("headings"))
        .select("library_code", F.explode("headings").alias("heading"))
        .groupBy("heading")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("library_code").alias("libraries"),
        )
    )


def find_related_subjects(bibs: DataFrame, min_support: int = 2) -> DataFrame:
    """Find the subject pairs that co-occur in at least `min_support` records.

    `lift` is the ratio of the observed count to the count expected if subjects were independent.
    """
    itemsets = checkpoint(
        repartition_if_small(bibs)
        .groupBy(F.sort_array(subject_keys("subjects")).alias("items"))
        .agg(F.count("*").alias("copies"))
    ).filter(F.array_size("items") > 0)
    frequent_items = materialize_with_metrics(
        itemsets.select(F.explode("items").alias("item"), "copies")
        .groupBy("item")
        .agg(F.sum("copies").alias("records"))
        .filter(F.col("records") >= min_support)
    )
    pairs = checkpoint(count_pairs(itemsets, frequent_items, min_support))
    for side in ("a", "b"):
        pairs = lookup(
            pairs, frequent_items.renamed(item=side, records=f"records_{side}"), [side]
        )
    num_labelled_records = itemsets.agg(F.sum("copies")).scalar()
    expected_count = (
        F.col("records_a").cast("double") * F.col("records_b") / num_labelled_records
    )
    return pairs.select(
        F.col("a").alias("subject_a"),
        F.col("b").alias("subject_b"),
        "together",
        "records_a",
        "records_b",
        (F.col("together") / expected_count).alias("lift"),
    )


def _leave_one_out_top_subject(candidates: Column) -> Column:
    """Return the most frequent subject after excluding the current row from the counts.

    `candidates` is an array of (records, subject). The result is a (lead, subject) struct, where
    `lead` is the negated record count, or null if no records remain.
    """

    def exclude_current_row(candidate: Column) -> Column:
        self_count = candidate["subject"].eqNullSafe(F.col("main_subject")).cast("int")
        return F.struct(
            (self_count - candidate["records"]).alias("lead"),
            candidate["subject"].alias("subject"),
        )

    return F.array_min(
        F.filter(
            F.transform(candidates, exclude_current_row),
            lambda entry: entry["lead"] < 0,
        )
    )


def suggest_subjects(bibs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Suggest a main subject for every record from the terms in its titles and notes.

    The default is the most frequent main subject; the higher its prior, the more evidence is needed
    to override it. A record's features are its individual terms plus its full term set, which
    matches other records of the same work. Each feature votes for its most frequent non-default
    subject, with weight (smoothed confidence * number of terms) ** 2.

    Predictions are leave-one-out, so `suggestion` can be compared with `main_subject` to measure
    accuracy. No refit is needed: excluding a record decrements a single count per feature, so a
    feature's top three subjects are enough to determine its vote.
    """
    tokens = remove_stop_words(tokenize(join_text("titles", "notes")), stop_words)
    records = materialize_with_metrics(
        repartition_if_small(bibs).select(
            "bib_id",
            F.get(subject_keys("subjects"), 0).alias("main_subject"),
            F.sort_array(F.array_distinct(tokens)).alias("terms"),
        ),
        labelled=F.count("main_subject"),
    )
    subject = F.col("main_subject").alias("subject")
    is_labelled = F.isnotnull("main_subject").cast("int")
    frequency_order = [F.desc("records"), "subject"]
    candidates = F.collect_list(F.struct("records", "subject"))

    subject_counts = (
        records.table.dropna().groupBy(subject).agg(F.count("*").alias("records"))
    )
    top_subjects = checkpoint(
        subject_counts.orderBy(frequency_order).limit(2).agg(candidates)
    ).scalar()
    baseline_df = records.table.withColumn("default", top_subjects).withColumn(
        "default", _leave_one_out_top_subject(F.col("default"))
    )
    unigrams = F.transform("terms", lambda term: F.array(term))
    features = F.array_union(unigrams, F.array("terms"))
    features_df = baseline_df.select(
        "bib_id", "main_subject", "default", F.explode(features).alias("clue")
    )

    rule_counts = (
        features_df.filter(is_labelled == 1)
        .groupBy("clue", subject)
        .agg(F.count("*").alias("records"))
    )
    rules = (
        top_per_group(rule_counts, ["clue"], frequency_order, 3)
        .groupBy("clue")
        .agg(candidates.alias("leaders"))
        .join(rule_counts.groupBy("clue").agg(F.sum("records").alias("seen")), "clue")
    )
    alternatives = F.filter(
        "leaders", lambda candidate: candidate["subject"] != F.col("default.subject")
    )
    negated_confidence = F.col("vote.lead") / (
        F.col("seen") - is_labelled + _SMOOTHING_PSEUDOCOUNT
    )
    weight = F.pow(negated_confidence * F.size("clue"), 2).cast("decimal(28,12)")
    votes = (
        lookup(features_df, rules, ["clue"])
        .withColumn("vote", _leave_one_out_top_subject(alternatives))
        .select("bib_id", "vote.subject", weight.alias("weight"))
        .groupBy("bib_id", "subject")
        .agg(F.sum("weight").alias("weight"))
        .dropna(subset=["weight"])
        .groupBy("bib_id")
        .agg(
            F.min_by("subject", F.struct(-F.col("weight"), "subject")).alias("rival"),
            F.max("weight").alias("weight"),
        )
    )

    default_prior = F.try_divide(
        -F.col("default.lead"), records.metrics["labelled"] - is_labelled
    )
    exceeds_threshold = (
        F.col("weight") * (1 - default_prior) > _ODDS_THRESHOLD * default_prior
    )
    suggestion = F.when(exceeds_threshold, F.col("rival")).otherwise(
        F.col("default.subject")
    )
    return baseline_df.join(votes, "bib_id", "left").select(
        "bib_id",
        "main_subject",
        F.when(F.size("terms") > 0, suggestion).alias("suggestion"),
    )


def subject_heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject browse list of the current union catalog."""
    return count_subject_headings(read_table(spark, data_dir, "marc_records"))


def subject_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring subjects for see-also links in search."""
    return find_related_subjects(read_table(spark, data_dir, "stored_bibs"))


def subject_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a main subject for every stored record, including unlabelled ones."""
    bibs = read_table(spark, data_dir, "stored_bibs")
    return suggest_subjects(bibs, read_stop_words(spark, data_dir, "catalog"))
