"""Streaming text extraction for crawled guide pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.rows import filter_not_null
from shelfwork.plans.guides.text import GUIDE_LAYOUT, PageLayout, extract_page_words
from shelfwork.scratch import new_scratch_path
from shelfwork.sinks.merged import MergeOnReadTable
from shelfwork.streaming.running import for_each_batch, replay

_SCHEMA = (
    "page_id bigint, fetches bigint, failures bigint, "
    "latest struct<fetched_at:timestamp,fetch_id:bigint,words:string>"
)


def _merge_page_totals(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("page_id").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failures").alias("failures"),
        F.max("latest").alias("latest"),
    )


class CurrentTexts:
    """Maintains the latest text of each page. Failed or stale fetches never overwrite it."""

    def __init__(
        self, spark: SparkSession, output: str, layout: PageLayout = GUIDE_LAYOUT
    ):
        self.output = output
        self.layout = layout
        self.texts = MergeOnReadTable(
            spark, f"{output}/texts", _SCHEMA, _merge_page_totals
        )

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream with the `guide_pages` schema."""
        is_failed = F.isnull("words")
        fetches = extract_page_words(
            filter_not_null(pages, "page_id"), self.layout
        ).select(
            "page_id",
            F.lit(1).cast("bigint").alias("fetches"),
            is_failed.cast("bigint").alias("failures"),
            F.when(~is_failed, F.struct("fetched_at", "fetch_id", "words")).alias(
                "latest"
            ),
        )
        return for_each_batch(fetches, self._add_fetches, self.output, interval)

    def _add_fetches(self, fetches: DataFrame, batch_id: int) -> None:
        self.texts.merge(_merge_page_totals(fetches), batch_id)

    def read(self) -> DataFrame:
        """Return each page's fetch and failure counts, along with its latest successful fetch."""
        return self.texts.read().select(
            "page_id",
            "fetches",
            "failures",
            "latest.fetch_id",
            "latest.fetched_at",
            "latest.words",
        )


def stream_guide_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest text of each guide page from a stream of crawl results."""
    text_store = CurrentTexts(spark, new_scratch_path(spark, "current-texts"))
    text_store.start(replay(spark, data_dir, "guide_pages")).awaitTermination()
    return text_store.read()
