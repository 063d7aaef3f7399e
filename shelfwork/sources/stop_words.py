"""Stop word lists, either built in or loaded from a (list_name, term) table."""

import string

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.sources.tables import read_table

# Stop words are embedded in the query plan, so their number is limited.
MAX_STOP_WORDS = 100_000

# Domain-specific stop words for catalog records and web page boilerplate.
BUILT_IN_LISTS = {
    "catalog": ("united", "states", *string.ascii_lowercase),
    "guides": tuple(
        "administration books c call check com database date doc edu f find guide guides http "
        "https isbn less library login meta number r research results search updated use want "
        "www".split()
    ),
}


def get_built_in_stop_words(list_name: str) -> frozenset[str]:
    """Return the union of Spark's English stop words and one of the `BUILT_IN_LISTS`."""
    english_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return frozenset([*english_stop_words, *BUILT_IN_LISTS[list_name]])


def collect_stop_words(stop_terms: DataFrame, list_name: str) -> frozenset[str]:
    """Collect the terms of the `english` list and the named list to the driver."""
    selected_terms = stop_terms.filter(F.col("list_name").isin("english", list_name))
    rows = selected_terms.select("term").dropna().head(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"the stop word lists hold more than {MAX_STOP_WORDS} terms")
    return frozenset(term for (term,) in rows)


def read_stop_words(
    spark: SparkSession, data_dir: str, list_name: str
) -> frozenset[str]:
    """Read the `stop_terms` table from `data_dir` and apply `collect_stop_words`."""
    return collect_stop_words(read_table(spark, data_dir, "stop_terms"), list_name)
