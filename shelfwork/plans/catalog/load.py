"""Loading a delivery folder of MARCXML exports into a bibliographic table."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc import (
    NOTE_CODES,
    SUBJECT_TAGS,
    cleaned_text_lists,
    is_well_formed,
    marc_control,
    parse_marcxml,
)
from shelfwork.functions.marc_json import to_marc_json
from shelfwork.functions.text import merge_fields
from shelfwork.operators.rows import repartition_if_small
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.stages import build_quarantine_column, stage, write_stage
from shelfwork.sources.folders import list_folder
from shelfwork.sources.marcxml import (
    is_export,
    read_exports,
    read_marcxml,
    split_records,
)
from shelfwork.sources.tables import read_table


def parse_records(df: DataFrame) -> DataFrame:
    """Parse `marcxml` into a `record` column, which is null for malformed XML."""
    return repartition_if_small(df).withColumn("record", parse_marcxml("marcxml"))


def build_bib_table(
    records: DataFrame,
    subject_tags: Collection[str] = SUBJECT_TAGS,
    note_codes: Mapping[str, str] = NOTE_CODES,
) -> DataFrame:
    """Replace `marcxml` with the record's `id`, its full JSON in `marc`, and text columns.

    The text columns are the cleaned arrays `titles`, `subjects` and `notes`, plus `all_text`, which
    combines them. Records are not deduplicated, and malformed ones are flagged for quarantine.
    """
    record = F.col("record")
    bibs = records.withColumn("record", parse_marcxml("marcxml")).select(
        *(name for name in records.columns if name != "marcxml"),
        marc_control(record).alias("id"),
        to_marc_json(record).alias("marc"),
        *cleaned_text_lists(record, subject_tags, note_codes),
        build_quarantine_column(F.when(record.isNull(), "malformed"), "marcxml"),
    )
    return bibs.withColumn("all_text", merge_fields("titles", "subjects", "notes"))


def load_catalog(
    spark: SparkSession, input_dir: str, output_path: str, append: bool = False
) -> int:
    """Load a folder's exports into the stage at `output_path` and return the loaded row count."""
    return write_stage(
        build_bib_table(read_marcxml(spark, input_dir)), output_path, append=append
    )


def audit_files(files_df: DataFrame, records: DataFrame) -> DataFrame:
    """Report whether the load reads each file, and its valid, malformed and repaired record counts.

    A repaired record is a valid one containing U+FFFD, the replacement for an invalid byte.
    """
    is_valid = F.col("good")
    record_counts = (
        records.withColumn("good", is_well_formed("marcxml"))
        .groupBy("file_path")
        .agg(
            F.count_if(is_valid).alias("good_records"),
            F.count_if(~is_valid).alias("bad_records"),
            F.count_if(is_valid & F.col("marcxml").contains("\ufffd")).alias(
                "repaired_records"
            ),
        )
    )
    listing = files_df.select("file_path", is_export("file_path").alias("is_read"))
    return listing.join(record_counts, "file_path", "left").fillna(0)


def audit_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run `audit_files` on the files in `input_dir`."""
    listing = checkpoint(list_folder(spark, input_dir))
    return audit_files(listing, read_exports(listing))


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to `num_rows` arbitrary rows, with a `row_no` and the table's `total_rows`."""
    sample_df = df.limit(num_rows).agg(F.collect_list(F.struct("*")).alias("some"))
    return sample_df.select(F.posexplode("some").alias("place", "row")).select(
        (F.col("place") + 1).alias("row_no"),
        "row.*",
        df.agg(F.count("*")).scalar().alias("total_rows"),
    )


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered exports into a Parquet table of cleaned titles, subjects and notes."""
    files_df = read_table(spark, data_dir, "marc_files").select("file_path", "content")
    return stage(
        build_bib_table(split_records(files_df)), new_scratch_path(spark, "bibs")
    ).drop("marc")


def marc_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records can be loaded from each delivered file."""
    files_df = read_table(spark, data_dir, "marc_files")
    return audit_files(files_df, split_records(files_df))


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten stored records and the table's row count, as a sanity check before a long run."""
    return preview(
        read_table(spark, data_dir, "stored_bibs").select("bib_id", "id", "titles")
    )
