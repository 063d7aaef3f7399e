"""Extract text from fetched pages for topic modelling."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.html import CODE_ELEMENTS, Region, extract_html
from shelfwork.functions.text import (
    boost,
    letters_only,
    null_to_empty,
    split_values,
    squeeze,
    subject_keys,
)
from shelfwork.operators.rows import repartition_if_small
from shelfwork.scratch import new_scratch_path
from shelfwork.sinks.stages import stage
from shelfwork.sources.tables import read_table

ARTICLE_REGIONS = {"title": Region("title"), "article": Region("article")}


@dataclass(frozen=True)
class PageLayout:
    """The HTML regions and meta tags to extract from a site's pages, and their weights.

    The cataloguer's subject and description are the most informative fields, so they are boosted
    by repetition.
    """

    subject_meta: str = "DC.Subject"
    description_meta: str = "DC.Description"
    header: Region = Region("div", "s-lg-guide-header-info")
    main: Region = Region("div", "s-lg-guide-main")
    subject_copies: int = 19
    description_copies: int = 9
    region_separator: str = ""
    letters: str = "a-zA-Z"


GUIDE_LAYOUT = PageLayout()


def _with_html_parts(pages: DataFrame, layout: PageLayout, html_col: str) -> DataFrame:
    parts = extract_html(
        html_col,
        regions={"header": layout.header, "main": layout.main},
        meta={"subject": layout.subject_meta, "description": layout.description_meta},
    )
    return repartition_if_small(pages).withColumn("_parts", parts)


def extract_page_fields(
    pages: DataFrame, layout: PageLayout = GUIDE_LAYOUT, html_col: str = "content"
) -> DataFrame:
    """Add plain-text `subject`, `description`, `header_text` and `main_text` columns."""
    fields = {
        "subject": F.col("_parts.subject"),
        "description": F.col("_parts.description"),
        "header_text": squeeze("_parts.header"),
        "main_text": squeeze("_parts.main"),
    }
    return _with_html_parts(pages, layout, html_col).withColumns(fields).drop("_parts")


def extract_page_subjects(
    pages: DataFrame, layout: PageLayout = GUIDE_LAYOUT, html_col: str = "content"
) -> DataFrame:
    """Add `subjects`: each page's subject headings, split on commas and normalized by `subject_keys`."""
    meta = extract_html(html_col, regions={}, meta={"subject": layout.subject_meta})
    subjects = subject_keys(split_values(F.array("_meta.subject"), ","))
    return (
        repartition_if_small(pages)
        .withColumn("_meta", meta)
        .withColumn("subjects", subjects)
        .drop("_meta")
    )


def extract_page_words(
    pages: DataFrame, layout: PageLayout = GUIDE_LAYOUT, html_col: str = "content"
) -> DataFrame:
    """Add `words`: each page's boosted subject and description, followed by its header and main text.

    `words` is null if the fetch failed or if either region is missing (the page is not a guide).
    """
    text = F.concat(
        boost(null_to_empty("_parts.subject"), layout.subject_copies),
        boost(null_to_empty("_parts.description"), layout.description_copies),
        "_parts.header",
        F.lit(layout.region_separator),
        "_parts.main",
    )
    words = letters_only(text, layout.letters)
    return (
        _with_html_parts(pages, layout, html_col)
        .withColumn("words", words)
        .drop("_parts")
    )


def extract_region_words(
    pages: DataFrame,
    regions: Mapping[str, Region] = ARTICLE_REGIONS,
    excluded_tags: Collection[str] = CODE_ELEMENTS,
    html_col: str = "html",
) -> DataFrame:
    """Add a `<name>_words` column for each named region of generic web pages."""
    word_cols = {
        f"{name}_words": letters_only(F.col("_parts")[name]) for name in regions
    }
    parts = extract_html(html_col, regions, drop=excluded_tags)
    return (
        repartition_if_small(pages)
        .withColumn("_parts", parts)
        .withColumns(word_cols)
        .drop("_parts")
    )


def stage_text(
    pages: DataFrame, path: str, layout: PageLayout = GUIDE_LAYOUT
) -> DataFrame:
    """Write the pages and their `words` to a new stage and log the row count."""
    return stage(extract_page_words(pages, layout), path)


def count_dropped_pages(
    pages: DataFrame, layout: PageLayout = GUIDE_LAYOUT
) -> DataFrame:
    """Count the pages dropped at each preprocessing step and the pages retained, per site."""
    has_null = F.array_contains(
        F.array(*(F.isnull(name) for name in pages.columns)), True
    )
    outcome = (
        F.when(F.isnull("content"), "no_content")
        .when(F.isnull("words"), "no_region")
        .when(has_null, "incomplete")
        .otherwise("kept")
    )
    outcome_names = ("no_content", "no_region", "incomplete", "kept")
    return (
        extract_page_words(pages, layout)
        .withColumn("fate", outcome)
        .groupBy("site")
        .agg(
            F.count("*").alias("fetched"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcome_names),
            F.count_if((F.col("fate") == "kept") & (F.col("words") == "")).alias(
                "kept_empty"
            ),
        )
    )


def guide_html_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each guide page's subject, description, header and main content as plain text."""
    fields = extract_page_fields(read_table(spark, data_dir, "guide_pages"))
    return fields.select(
        "fetch_id", "subject", "description", "header_text", "main_text"
    )


def guide_text_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weighted text from every fetched guide page and stage it with the page's columns."""
    pages = read_table(spark, data_dir, "guide_pages")
    staged = stage_text(pages, new_scratch_path(spark, "guide-text"))
    return staged.select("fetch_id", "guide_id", "page_id", "words")


def guide_page_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages dropped per site due to failed fetches, missing regions and incomplete rows."""
    return count_dropped_pages(read_table(spark, data_dir, "guide_pages"))


def web_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and article words from generic web pages."""
    pages = extract_region_words(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "title_words", "article_words")
