"""Extracting the fields of catalog records, from MARCXML and from stored MARC-in-JSON."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc import (
    EXTENDED_NOTE_CODES,
    NOTE_CODES,
    SUBJECT_TAGS,
    marc_control,
    marc_notes,
    marc_subjects,
    marc_title,
    note_fields,
)
from shelfwork.functions.marc_json import (
    parse_field_entries,
    from_marc_json,
    extract_record_object,
    parse_record_outline,
    to_marc_json,
)
from shelfwork.operators.rows import (
    filter_not_null,
    repartition_if_small,
    with_computed,
)
from shelfwork.plans.catalog.load import parse_records
from shelfwork.sources.tables import read_table


def parse_valid_records(df: DataFrame) -> DataFrame:
    """Parse `marcxml` into a `record` column and drop malformed rows."""
    return filter_not_null(parse_records(df), "record")


def extract_text_fields(
    records: DataFrame,
    subject_tags: Collection[str] = SUBJECT_TAGS,
    note_codes: Mapping[str, str] = NOTE_CODES,
) -> DataFrame:
    """Extract each record's raw `id`, `title`, `subjects` and `notes`."""
    record = F.col("record")
    return records.select(
        "entry_id",
        marc_control(record).alias("id"),
        marc_title(record).alias("title"),
        marc_subjects(record, subject_tags).alias("subjects"),
        marc_notes(record, note_codes).alias("notes"),
    )


def flatten_subfields(records: DataFrame) -> DataFrame:
    """Return one row per subfield, with its position. Control and empty fields get position 0."""
    null_string = F.lit(None).cast("string")
    control_fields = F.transform(
        "record.control_fields",
        lambda field: F.struct(
            field["field_no"].alias("field_no"),
            field["tag"].alias("tag"),
            null_string.alias("ind1"),
            null_string.alias("ind2"),
            F.lit(None).alias("subfields"),
            field["value"].alias("text"),
        ),
    )
    data_fields = F.transform(
        "record.data_fields", lambda field: field.withField("text", null_string)
    )
    fields_df = records.select(
        "entry_id", F.inline(F.concat(control_fields, data_fields))
    )
    return fields_df.select(
        "*", F.posexplode_outer("subfields").alias("place", "subfield")
    ).select(
        "entry_id",
        "field_no",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("subfield_no"),
        "tag",
        "ind1",
        "ind2",
        "subfield.code",
        F.coalesce("subfield.value", "text").alias("value"),
    )


def extract_notes(
    records: DataFrame, note_codes: Mapping[str, str] = EXTENDED_NOTE_CODES
) -> DataFrame:
    """Return one row per non-empty note field, numbered in record order."""
    notes = F.posexplode(note_fields(F.col("record"), note_codes)).alias(
        "place", "note"
    )
    return records.select("entry_id", notes).select(
        "entry_id", (F.col("place") + 1).alias("note_no"), "note.*"
    )


def parse_stored_json(df: DataFrame) -> DataFrame:
    """Parse the `marc` column, adding `readable`, `record`, `tags` and `record_json`.

    A value is readable if it is a complete JSON array whose first element is an object with a
    `fields` array. Otherwise, `record` and `tags` are null.
    """
    outline = F.col("_outline")
    entries = F.col("_entries")
    return (
        with_computed(df, "record_json", extract_record_object("marc"))
        .transform(with_computed, "_outline", parse_record_outline("record_json"))
        .withColumn("_entries", parse_field_entries(outline))
        .withColumn("readable", outline["fields"].isNotNull())
        .withColumn(
            "record",
            F.when(F.col("readable"), from_marc_json(outline["leader"], entries)),
        )
        .withColumn("tags", entries["key"])
        .drop("_outline", "_entries")
    )


def marc_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw id, title, subjects and notes of every MARCXML record."""
    return extract_text_fields(
        parse_valid_records(read_table(spark, data_dir, "marc_records"))
    )


def marc_subfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the MARCXML records into one row per subfield, for analysis of any field."""
    return flatten_subfields(
        parse_valid_records(read_table(spark, data_dir, "marc_records"))
    )


def marc_notes_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all notes in `EXTENDED_NOTE_CODES`, including repeats that the load ignores."""
    return extract_notes(
        parse_valid_records(read_table(spark, data_dir, "marc_records"))
    )


def marc_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every MARCXML record to MARC-in-JSON and include the round-tripped values."""
    records = parse_valid_records(read_table(spark, data_dir, "marc_records"))
    json_df = records.select("entry_id", to_marc_json(F.col("record")).alias("marc"))
    subfield_values = F.flatten("record.data_fields.subfields")["value"].alias(
        "subfield_values"
    )
    return parse_stored_json(json_df).select(
        "entry_id", "marc", "record.leader", "tags", subfield_values
    )


def marc_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract titles and subjects from the stored JSON, without reading the source files."""
    record = F.col("record")
    return parse_stored_json(
        repartition_if_small(read_table(spark, data_dir, "marc_json"))
    ).select(
        "json_id",
        "id",
        "readable",
        marc_title(record).alias("title"),
        marc_subjects(record).alias("subjects"),
    )
