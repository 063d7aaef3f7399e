"""Fetch the pages listed in a manifest and report on the HTTP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.chains import find_chain_ends
from shelfwork.operators.lookup import lookup
from shelfwork.plans.guides.text import GUIDE_LAYOUT, PageLayout, extract_page_words
from shelfwork.scratch import new_scratch_path, materialize_with_metrics
from shelfwork.sinks.stages import JobFolder, write_and_read_stage
from shelfwork.sources.http import TRANSIENT_STATUSES, REDIRECT_STATUSES
from shelfwork.sources.manifest import (
    MANIFEST_FIELDS,
    extra_column,
    find_extra_keys,
    parse_manifest,
)
from shelfwork.sources.tables import read_table
from shelfwork.sources.web import (
    FETCH_COLUMNS,
    LiveWeb,
    crawl,
    fetch_urls,
    resolve_url_responses,
    url_host,
)


def stage_pages(
    manifest: DataFrame, source: LiveWeb | DataFrame, job: JobFolder
) -> DataFrame:
    """Stage the parsed `manifest` and its fetched `pages`, quarantining rejected manifest lines.

    `source` is either settings for a live crawl or a response log with the `web_responses` schema.
    Rows for failed fetches are retained, and a resumed job does not refetch stored pages.
    """
    lines = job.stage("manifest", lambda: manifest)
    accepted = lines.filter(F.col("state") == "accepted").drop("state")

    def fetch_pages() -> DataFrame:
        is_live = isinstance(source, LiveWeb)
        return fetch_urls(
            accepted, crawl(accepted, source, job / "responses") if is_live else source
        )

    return job.stage("pages", fetch_pages)


def stage_page_text(
    manifest: DataFrame,
    source: LiveWeb | DataFrame,
    job: JobFolder,
    layout: PageLayout = GUIDE_LAYOUT,
) -> DataFrame:
    """Run `stage_pages`, then write the manifest columns and each page's `words` to the `text` stage."""
    pages = stage_pages(manifest, source, job)
    return job.stage(
        "text", lambda: extract_page_words(pages, layout).drop(*FETCH_COLUMNS)
    )


def build_host_report(responses: DataFrame) -> DataFrame:
    """Aggregate request counts by outcome, distinct URL count and mean response time per host."""
    status = F.col("status")
    is_ok = status == 200
    is_redirect = status.between(300, 399)
    return (
        responses.select("request_id", "url", "status", "elapsed_ms")
        .distinct()
        .groupBy(url_host("url").alias("host"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("url").alias("urls"),
            F.count_if(is_ok).alias("served"),
            F.count_if(is_redirect).alias("redirected"),
            F.count_if(status.isNull()).alias("unconnected"),
            F.count_if(~is_ok & ~is_redirect).alias("refused"),
            F.avg("elapsed_ms").alias("mean_ms"),
        )
    )


def resolve_redirects(responses: DataFrame) -> DataFrame:
    """Resolve each redirecting URL to its final URL, following any number of hops.

    `outcome` is `found`, `broken`, `unknown` (no response for the final URL) or `loop`.
    """
    url_responses = materialize_with_metrics(
        resolve_url_responses(responses.drop("body", "failure"))
    )
    is_redirect = (
        F.col("status").isin(*REDIRECT_STATUSES) & F.col("redirect_to").isNotNull()
    )
    edges = (
        url_responses.table.filter(is_redirect)
        .select("url", "redirect_to")
        .toDF("node", "next")
    )
    final_statuses = url_responses.renamed(url="end", status="final_status")
    outcome = (
        F.when(F.col("end").isNull(), "loop")
        .when(F.col("final_status").isNull(), "unknown")
        .when(F.col("final_status") == 200, "found")
        .otherwise("broken")
    )
    return lookup(find_chain_ends(edges), final_statuses, ["end"], "left").select(
        F.col("node").alias("url"),
        outcome.alias("outcome"),
        F.col("end").alias("final_url"),
        F.col("hops").cast("int"),
        "final_status",
    )


def repair_manifest(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the accepted lines of a parsed manifest with a `verdict` and the next URL to fetch.

    The verdict is `ok` for HTTP 200, `moved` if redirects end at a working page (used as
    `next_url`), `retry` for no response or a transient failure, and `dead` otherwise.
    """
    accepted = manifest.filter(F.col("state") == "accepted").select(
        "line_id", *MANIFEST_FIELDS
    )
    statuses = resolve_url_responses(
        responses.drop("redirect_to", "body", "failure")
    ).drop("attempts")
    resolved_redirects = resolve_redirects(responses).filter(
        F.col("outcome") == "found"
    )
    url_results = statuses.join(
        resolved_redirects.select("url", "final_url"), "url", "left"
    )
    status = F.col("status")
    verdict = (
        F.when(F.col("url").isNull(), "dead")
        .when(status == 200, "ok")
        .when(F.col("final_url").isNotNull(), "moved")
        .when(status.isNull() | status.isin(*TRANSIENT_STATUSES), "retry")
        .otherwise("dead")
    )
    return lookup(accepted, url_results, ["url"], "left").select(
        *accepted.columns,
        "status",
        verdict.alias("verdict"),
        F.when(verdict != "dead", F.coalesce("final_url", "url")).alias("next_url"),
    )


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the page manifest against its schema and quarantine invalid lines."""
    manifest = parse_manifest(read_table(spark, data_dir, "manifest_lines"))
    return write_and_read_stage(manifest, new_scratch_path(spark, "manifest"))


def guide_fetch_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every manifest URL and write the pages to Parquet, including failed fetches."""
    manifest = parse_manifest(read_table(spark, data_dir, "manifest_lines"))
    responses = read_table(spark, data_dir, "web_responses")
    return stage_pages(
        manifest, responses, JobFolder(spark, new_scratch_path(spark, "fetch"))
    )


def manifest_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass all extra manifest keys through to the text stage and flag pages with no null columns."""
    lines = read_table(spark, data_dir, "manifest_lines")
    extra_keys = find_extra_keys(lines)
    texts = stage_page_text(
        parse_manifest(lines, extra_keys),
        read_table(spark, data_dir, "web_responses"),
        JobFolder(spark, new_scratch_path(spark, "page-text")),
    )
    return texts.select(
        "line_id",
        "url",
        "words",
        F.lit(extra_keys).cast("array<string>").alias("extra_names"),
        F.array(*map(extra_column, extra_keys))
        .cast("array<string>")
        .alias("extra_values"),
        F.array_min(F.array(*map(F.isnotnull, texts.columns))).alias("kept"),
    )


def fetch_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crawl responses per host to find slow, broken and moved sites."""
    return build_host_report(read_table(spark, data_dir, "web_responses"))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the final URLs of redirected pages; the fetch itself does not follow redirects."""
    return resolve_redirects(read_table(spark, data_dir, "web_responses"))


def manifest_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the next crawl should keep, update, retry or drop each manifest line."""
    manifest = parse_manifest(read_table(spark, data_dir, "manifest_lines"))
    return repair_manifest(manifest, read_table(spark, data_dir, "web_responses"))
