"""Search and recommendations across the catalog, the digital collections and the guides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc import marc_subjects, marc_title
from shelfwork.functions.oai import all_values, last_value
from shelfwork.functions.text import is_non_empty, split_values, subject_keys
from shelfwork.operators.overlap import find_top_overlaps
from shelfwork.operators.ranking import latest_per_key
from shelfwork.plans.catalog.versions import get_current_bibs
from shelfwork.plans.guides.text import extract_page_subjects
from shelfwork.plans.harvest.versions import current_records
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.bulk import BulkFolder, json_to_actions
from shelfwork.sources.tables import read_table

UNIFIED_TARGET = "discovery"
SOURCES = ("catalog", "harvest", "guide")

_DOCUMENT_SCHEMA = (
    "source string, source_row bigint, title string, subjects array<string>"
)


def _to_documents(
    df: DataFrame, source: str, row_id_col: str, *key_cols: Column | str
) -> DataFrame:
    # URL-encode each key component so that values containing the delimiter cannot collide.
    doc_id = F.concat_ws(
        ":", F.lit(source), *(F.url_encode(key_col) for key_col in key_cols)
    )
    return df.select(
        doc_id.alias("doc_id"),
        F.lit(source).alias("source"),
        F.col(row_id_col).alias("source_row"),
        "title",
        F.sort_array("subjects").alias("subjects"),
    )


def build_unified_documents(
    feed: DataFrame, envelopes: DataFrame, pages: DataFrame
) -> DataFrame:
    """Union the current records and pages from all three sources into a common schema.

    The columns are (doc_id, source, source_row, title, subjects). `doc_id` is stable across
    versions; `source_row` identifies the input row of the current version.
    """
    record = F.col("record")
    catalog = get_current_bibs(
        feed,
        marc_title(record).alias("title"),
        subject_keys(marc_subjects(record)).alias("subjects"),
    )
    harvest = current_records(
        envelopes,
        title=last_value("elements", "title"),
        subjects=subject_keys(split_values(all_values("elements", "subject"), ";")),
    )
    fetches = extract_page_subjects(pages.dropna(subset=["page_id", "content"])).select(
        "page_id",
        "fetch_id",
        "fetched_at",
        F.col("page_name").alias("title"),
        "subjects",
    )
    guides = latest_per_key(fetches, ["page_id"], ["fetched_at", "fetch_id"])
    return (
        _to_documents(catalog, "catalog", "entry_id", "library_code", "id")
        .unionByName(_to_documents(harvest, "harvest", "envelope_id", "id"))
        .unionByName(
            _to_documents(guides, "guide", "fetch_id", F.col("page_id").cast("string"))
        )
    )


def index_unified(documents: DataFrame, bulk: BulkFolder) -> int:
    """Upsert the output of `build_unified_documents` by id and return the batch number.

    Documents from earlier batches that are no longer current are deleted.
    """
    body = F.to_json(F.struct("source", "source_row", "title", "subjects"))
    actions = json_to_actions(documents, body, "doc_id")
    if bulk.sendings():
        indexed_ids = (
            bulk.last_actions().filter(F.col("action") == "index").select("doc_id")
        )
        actions = actions.join(indexed_ids, "doc_id", "full")
    return bulk.send(actions)


def compute_subject_coverage(documents: DataFrame, min_holdings: int = 5) -> DataFrame:
    """Count each subject's documents by source.

    `needs_guide` flags subjects with at least `min_holdings` holdings but no guide.
    """
    counts = (
        F.count_if(F.col("source") == source).alias(f"{source}_docs")
        for source in SOURCES
    )
    holdings = F.col("catalog_docs") + F.col("harvest_docs")
    return (
        documents.select("source", F.explode("subjects").alias("subject"))
        .groupBy("subject")
        .agg(*counts)
        .withColumn(
            "needs_guide", (F.col("guide_docs") == 0) & (holdings >= min_holdings)
        )
    )


def build_reading_lists(
    pages: DataFrame, bibs: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` records per guide by subject overlap, breaking ties by latest load."""
    guide_subjects = (
        extract_page_subjects(pages.dropna(subset=["guide_id"]))
        .select(F.col("guide_id").alias("seeker"), F.explode("subjects").alias("item"))
        .distinct()
    )
    valid_bibs = bibs.filter(is_non_empty("id")).select(
        "id", "loaded_at", "bib_id", "subjects"
    )
    bib_subjects = latest_per_key(valid_bibs, ["id"], ["loaded_at", "bib_id"]).select(
        F.struct("loaded_at", "bib_id", "id").alias("offer"),
        F.explode(subject_keys("subjects")).alias("item"),
    )
    return find_top_overlaps(
        checkpoint(guide_subjects), checkpoint(bib_subjects), count
    ).best.select(
        F.col("seeker").alias("guide_id"), "rank", "offer.bib_id", "offer.id", "shared"
    )


def _read_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("marc_records", "oai_envelopes", "guide_pages")
    return build_unified_documents(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def unified_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current catalog records, harvested records and guide pages into one search index."""
    bulk = BulkFolder(spark, new_scratch_path(spark, "unified-index"), UNIFIED_TARGET)
    index_unified(_read_unified(spark, data_dir), bulk)
    return bulk.documents(_DOCUMENT_SCHEMA)


def subject_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subjects across the three sources to find holdings that no guide covers."""
    return compute_subject_coverage(_read_unified(spark, data_dir))


def guide_reading_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten catalog records with the highest subject overlap for each guide."""
    pages = read_table(spark, data_dir, "guide_pages")
    return build_reading_lists(pages, read_table(spark, data_dir, "stored_bibs"))
