"""Validating and profiling catalog records before they are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc import first_field, first_subfield, marc_control
from shelfwork.functions.text import is_non_empty, null_to_empty
from shelfwork.operators.lookup import lookup
from shelfwork.plans.catalog.fields import parse_valid_records
from shelfwork.plans.catalog.load import parse_records
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.stages import build_quarantine_column, write_and_read_stage
from shelfwork.sources.tables import read_table


def _build_validation_checks(record: Column) -> dict[str, Column]:
    control_tags = record["control_fields"]["tag"]
    data_tags = record["data_fields"]["tag"]
    subfield_arrays = record["data_fields"]["subfields"]
    subfields = F.flatten(subfield_arrays)

    def has_duplicate_tag(tags: Column, tag: str) -> Column:
        return F.array_size(tags) - F.array_size(F.array_remove(tags, tag)) > 1

    def has_pattern_mismatch(values: Column, pattern: str) -> Column:
        return F.exists(
            values, lambda value: ~null_to_empty(value).rlike(rf"\A{pattern}\z")
        )

    return {
        "bad_leader": F.length(null_to_empty(record["leader"])) != 24,
        "no_id": ~is_non_empty(marc_control(record)),
        "repeated_id": has_duplicate_tag(control_tags, "001"),
        "no_title": ~is_non_empty(first_subfield(first_field(record, "245"), "a")),
        "repeated_title": has_duplicate_tag(data_tags, "245"),
        "bad_tag": has_pattern_mismatch(F.concat(control_tags, data_tags), "[0-9]{3}"),
        "bad_code": has_pattern_mismatch(subfields["code"], "[a-z0-9]"),
        "empty_field": F.exists(subfield_arrays, lambda array: F.array_size(array) == 0)
        | F.array_contains(subfields["value"], ""),
    }


def validate_feed(feed: DataFrame, path: str) -> DataFrame:
    """Write one row per record and validation error to `path`, quarantining unparseable rows."""
    record = F.col("record")
    failed_checks = F.array(
        *(
            F.when(check, name)
            for name, check in _build_validation_checks(record).items()
        )
    )
    errors = F.when(record.isNull(), F.lit(["unreadable"])).otherwise(
        F.array_compact(failed_checks)
    )
    errors_df = parse_records(feed).select(
        "entry_id",
        F.explode(errors).alias("problem"),
        "library_code",
        build_quarantine_column(F.when(record.isNull(), "unreadable"), "marcxml"),
    )
    return write_and_read_stage(errors_df, path)


def profile_tag_usage(records: DataFrame) -> DataFrame:
    """Count records, occurrences and characters per library, data field tag and subfield code."""
    subfields = F.transform(
        "record.data_fields",
        lambda field: F.transform(
            field["subfields"],
            lambda subfield: F.struct(
                F.struct(
                    field["tag"].alias("tag"), subfield["code"].alias("code")
                ).alias("kind"),
                F.length(subfield["value"]).alias("length"),
            ),
        ),
    )
    # Sorting makes duplicate (tag, code) pairs adjacent, so a record is counted once per pair
    # without shuffling its id. A record with no subfields still yields a row with a null position.
    subfields_df = records.select(
        "library_code", F.sort_array(F.flatten(subfields)).alias("all")
    )
    exploded_df = subfields_df.select(
        "*", F.posexplode_outer("all").alias("place", "subfield")
    )
    subfield_key = F.col("subfield.kind")
    length = F.col("subfield.length")
    position = F.col("place")
    usage = checkpoint(
        exploded_df.groupBy(
            F.struct("library_code").alias("library"), subfield_key.alias("kind")
        ).agg(
            F.count_if(
                ~subfield_key.eqNullSafe(F.get("all", position - 1)["kind"])
            ).alias("records"),
            F.count("*").alias("occurrences"),
            F.count_if(length == 0).alias("empty_values"),
            F.sum(length).alias("characters"),
            F.count_if(position.isNull() | (position == 0)).alias("opens"),
        )
    )
    library_counts = usage.groupBy("library").agg(
        F.sum("opens").alias("library_records")
    )
    return lookup(
        usage.filter(F.col("kind").isNotNull()), library_counts, ["library"]
    ).select(
        "library.library_code",
        "kind.*",
        "records",
        "occurrences",
        "empty_values",
        "characters",
        (F.col("records") / F.col("library_records")).alias("share"),
    )


def marc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of every catalog record and quarantine unparseable records."""
    feed = read_table(spark, data_dir, "marc_records")
    return validate_feed(feed, new_scratch_path(spark, "record-faults"))


def marc_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which fields and subfields each library uses, to decide which to extract."""
    return profile_tag_usage(
        parse_valid_records(read_table(spark, data_dir, "marc_records"))
    )
