"""Extract Dublin Core fields from harvested records and profile their usage by set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.oai import dc_map
from shelfwork.operators.lookup import lookup
from shelfwork.plans.harvest.envelopes import (
    deduplicate_envelopes,
    extract_dc,
    extract_oai_records,
)
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.stages import QUARANTINE, stage
from shelfwork.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def stage_dc_maps(envelopes: DataFrame, path: str) -> DataFrame:
    """Write `dc` maps (last value per element) to `path`, quarantining invalid records."""
    records = extract_dc(extract_oai_records(envelopes))
    return stage(
        records.select("envelope_id", dc_map("elements").alias("dc"), QUARANTINE), path
    )


def extract_record_elements(envelopes: DataFrame) -> DataFrame:
    """Return (envelope_id, set_id, elements) per delivered record, as input for profiling."""
    return extract_dc(extract_oai_records(envelopes)).select(
        "envelope_id", "set_id", "elements"
    )


def _explode_elements(records: DataFrame) -> DataFrame:
    """Explode to one row of `values` per record and element; `place` is 0 once per record."""
    elements = F.posexplode("elements").alias("place", "element", "values")
    return records.select("envelope_id", "set_id", elements)


def explode_element_values(records: DataFrame) -> DataFrame:
    """Explode to one row per value, with its 1-based `position` among the element's values."""
    values = _explode_elements(records).select(
        "envelope_id",
        "set_id",
        "element",
        F.posexplode("values").alias("position", "value"),
    )
    return values.withColumn("position", F.col("position") + 1)


def profile_elements(records: DataFrame) -> DataFrame:
    """Profile completeness and the values lost by keeping only the last, per set and element.

    `completeness` is the fraction of the set's records with metadata whose last value is non-null.
    """
    max_length = F.array_max(F.transform("values", lambda value: F.length(value)))
    element_stats = checkpoint(
        _explode_elements(records)
        .groupBy(F.struct("set_id").alias("set"), "element")
        .agg(
            F.count("*").alias("records"),
            F.count(F.element_at("values", -1)).alias("filled"),
            F.sum(F.array_size("values") - 1).alias("overwritten"),
            F.coalesce(F.max(max_length), F.lit(0)).alias("longest"),
            F.count_if(F.col("place") == 0).alias("opens"),
        )
    )
    # Wrapping `set_id` in a struct makes the join key null-safe.
    set_sizes = element_stats.groupBy("set").agg(F.sum("opens").alias("set_records"))
    return lookup(element_stats, set_sizes, ["set"]).select(
        "set.set_id",
        "element",
        "records",
        "filled",
        "overwritten",
        "longest",
        (F.col("filled") / F.col("set_records")).alias("completeness"),
    )


def estimate_distinct_values(records: DataFrame) -> DataFrame:
    """Estimate each element's distinct value count per set (scope `set`) and overall (`all`).

    Only HyperLogLog sketches are shuffled, not values. Duplicate records do not affect the result.
    """
    set_sketches = checkpoint(
        explode_element_values(records)
        .dropna(subset=["value"])
        .groupBy("set_id", "element")
        .agg(F.hll_sketch_agg("value", _SKETCH_PRECISION).alias("sketch"))
    )
    global_sketches = set_sketches.groupBy("element").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_values")
    return (
        set_sketches.withColumn("scope", F.lit("set"))
        .unionByName(
            global_sketches.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
        .select("scope", "set_id", "element", estimate)
    )


def dc_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the Dublin Core fields of every harvested record, one value per element."""
    envelopes = read_table(spark, data_dir, "oai_envelopes")
    dc_maps = stage_dc_maps(envelopes, new_scratch_path(spark, "dc-maps"))
    return dc_maps.select("envelope_id", F.explode("dc").alias("element", "value"))


def dc_all_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract Dublin Core fields, keeping all values of repeated elements such as subject."""
    records = deduplicate_envelopes(
        extract_record_elements(read_table(spark, data_dir, "oai_envelopes"))
    )
    return explode_element_values(records).drop("set_id")


def dc_element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile element usage and completeness for each set."""
    records = deduplicate_envelopes(
        extract_record_elements(read_table(spark, data_dir, "oai_envelopes"))
    )
    return profile_elements(records)


def approx_distinct_dc_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each element to help choose facet fields."""
    return estimate_distinct_values(
        extract_record_elements(read_table(spark, data_dir, "oai_envelopes"))
    )
