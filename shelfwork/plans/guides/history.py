"""Version history (SCD Type 2) of each guide page's text across repeated crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.lookup import salted_join
from shelfwork.operators.rows import cached, split_into_batches, filter_not_null
from shelfwork.operators.sequences import build_sequences
from shelfwork.plans.guides.text import extract_page_words
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.merged import MergeOnReadTable
from shelfwork.sources.tables import read_table


def build_text_versions(fetches: DataFrame) -> DataFrame:
    """Collapse each page's consecutive fetches with the same digest into versions numbered from 1.

    Takes (page_id, fetch_id, fetched_at, digest) and returns
    (page_id, version, digest, first_fetch_id, valid_from, valid_to, fetches).
    """
    is_new_version = ~F.col("digest").eqNullSafe(F.col("previous_digest"))
    versioned_fetches = (
        build_sequences(fetches, ["page_id"], ["fetched_at", "fetch_id"])
        .with_previous("previous_digest", F.col("digest"))
        .with_running_total("own_version", is_new_version.cast("int"))
        .rows()
    )
    # Each fetch belongs to one version. A fetch that opens a new version also closes the previous one.
    version = F.col("own_version")
    affected_versions = F.when(
        is_new_version & (version > 1), F.array(version - 1, version)
    ).otherwise(F.array(version))
    is_own_version = F.col("version") == version
    return (
        versioned_fetches.withColumn("version", F.explode(affected_versions))
        .groupBy("page_id", "version")
        .agg(
            F.max(F.when(is_own_version & is_new_version, F.col("digest"))).alias(
                "digest"
            ),
            F.max(F.when(is_own_version & is_new_version, F.col("fetch_id"))).alias(
                "first_fetch_id"
            ),
            F.max(F.when(is_own_version & is_new_version, F.col("fetched_at"))).alias(
                "valid_from"
            ),
            F.max(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("fetches"),
        )
        .withColumn("version", F.col("version").cast("int"))
    )


class PageHistory:
    """A persistent history of each page's text at every successful fetch.

    A late-arriving fetch can split a version in two, so every fetch is stored as a small row with
    a digest of its text. The texts are stored in a separate table keyed by digest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.texts = MergeOnReadTable(
            spark,
            f"{path}/texts",
            "digest string, words string",
            lambda df: df.dropDuplicates(["digest"]),
        )
        self.sightings = MergeOnReadTable(
            spark,
            f"{path}/sightings",
            "page_id bigint, fetch_id bigint, fetched_at timestamp, digest string",
            lambda df: df.distinct(),
        )

    def merge(self, pages: DataFrame, batch_id: int | str) -> bool:
        """Merge a crawl's fetches into the history. Merges are idempotent and order-independent."""
        texts = filter_not_null(
            extract_page_words(filter_not_null(pages, "page_id")), "words"
        )
        hashed_texts = texts.select(
            "page_id",
            "fetch_id",
            "fetched_at",
            F.sha2("words", 256).alias("digest"),
            "words",
        )
        # Write texts first: readers only look them up once a `sightings` row references them.
        with cached(hashed_texts):
            self.texts.merge(
                self.texts.fold(hashed_texts.select("digest", "words")), batch_id
            )
            return self.sightings.merge(hashed_texts.drop("words"), batch_id)

    def read(self) -> DataFrame:
        """Return one row per page version with its `words`, validity period and fetch count."""
        versions = checkpoint(build_text_versions(self.sightings.read()))
        return salted_join(versions, self.texts.read(), ["digest"]).select(
            "page_id",
            "version",
            "words",
            "first_fetch_id",
            "valid_from",
            "valid_to",
            "fetches",
        )


def guide_recrawl_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge batches of repeated crawls into a version history of each page's text."""
    history = PageHistory(spark, new_scratch_path(spark, "page-history"))
    pages = read_table(spark, data_dir, "guide_pages")
    for batch_id, batch in enumerate(split_into_batches(pages, "fetch_id")):
        history.merge(batch, batch_id)
    return history.read()
