"""Read the page manifest, a JSON Lines list of the guide pages to fetch."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.parsing import STRICT_JSON, is_complete_json
from shelfwork.functions.text import null_to_empty, trim_white_space
from shelfwork.sinks.stages import build_quarantine_column

MANIFEST_FIELDS = {
    "guide_id": "bigint",
    "guide_name": "string",
    "page_id": "bigint",
    "page_name": "string",
    "url": "string",
}
MAX_EXTRA_KEYS = 2000

# Keys whose columns are populated by the fetch and text extraction steps.
_DERIVED_KEYS = ("content", "words")
# Other columns of the guide stages, which extra keys must not collide with.
_RESERVED_COLUMNS = (
    "attempts error fetch_id line_id quarantine rows state status tokens".split()
)
_ESCAPE_PREFIX = "extra_"
# Captures the text before the next number outside a string literal, then the number itself.
_JSON_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][\d.eE+-]*+)'


def read_manifest_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as (line_id, json_text). Ids are unique but not consecutive."""
    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_id"),
        F.make_valid_utf8("value").alias("json_text"),
    )


def extra_column(key: str) -> str:
    """Return the column name for an extra key. Unreserved lowercase identifiers are used as is.

    Any other key is prefixed with `extra_`, and characters outside `[a-z0-9]` are escaped as
    `_<hex>_`. This prevents collisions even though column names are case-insensitive.
    """
    if (
        re.fullmatch(rf"(?!{_ESCAPE_PREFIX})[a-z][a-z0-9_]*", key)
        and key not in _RESERVED_COLUMNS
    ):
        return key
    return _ESCAPE_PREFIX + re.sub(
        "[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", key
    )


def _parse_string_entries(json_text: Column) -> Column:
    """Parse a JSON object into (key, value) strings in reverse order, keeping numbers verbatim."""

    def parse_entries(text: Column) -> Column:
        return F.map_entries(F.from_json(text, "map<string,string>", STRICT_JSON))

    def select_entry(original: Column, quoted: Column) -> Column:
        return F.when(original["value"].rlike(r"\A[\[{]"), original).otherwise(quoted)

    quoted_json = F.regexp_replace(json_text, _JSON_NUMBER_PATTERN, '$1"$2"')
    return F.reverse(
        F.zip_with(parse_entries(json_text), parse_entries(quoted_json), select_entry)
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add `state` to each line, plus the typed `entry` and string `texts` for accepted lines."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in MANIFEST_FIELDS.items())
    entry = F.from_json("json_text", f"{schema}, _corrupt_record string", STRICT_JSON)
    is_valid = F.col("entry._corrupt_record").isNull() & is_complete_json("json_text")
    state = (
        F.when(trim_white_space(null_to_empty("json_text")) == "", "blank")
        .when(is_valid, "accepted")
        .otherwise("rejected")
    )
    columns = {
        "entry": F.col("entry"),
        "texts": _parse_string_entries(F.col("json_text")),
    }
    classified = lines.withColumn("entry", entry).withColumn("state", state)
    is_accepted = F.col("state") == "accepted"
    return classified.withColumns(
        {name: F.when(is_accepted, col) for name, col in columns.items()}
    )


def find_extra_keys(lines: DataFrame) -> list[str]:
    """Return the distinct extra keys of all accepted lines, sorted by code point.

    Raises ValueError if there are more than `MAX_EXTRA_KEYS`.
    """
    keys = _classify_lines(lines).select(F.explode("texts.key").alias("key"))
    extra_keys_df = keys.filter(
        ~F.col("key").isin(*MANIFEST_FIELDS, *_DERIVED_KEYS)
    ).distinct()
    extra_keys = [
        key for (key,) in extra_keys_df.orderBy("key").take(MAX_EXTRA_KEYS + 1)
    ]
    if len(extra_keys) > MAX_EXTRA_KEYS:
        raise ValueError(f"the manifest has more than {MAX_EXTRA_KEYS} different keys")
    return extra_keys


def parse_manifest(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Parse lines against the manifest schema into (line_id, state, manifest fields, quarantine).

    `state` is `blank`, `accepted` or `rejected`. A line is accepted if it is one complete JSON
    object whose values match the schema; all other lines have null fields. Rejected lines are
    flagged for quarantine with their raw text. Each of the `extra_keys` becomes a string column
    named by `extra_column`, with arrays and objects as JSON. Duplicate keys use the last value.
    """

    def get_string_value(key: str) -> Column:
        return F.get(
            "texts.value", (F.array_position("texts.key", key) - 1).cast("int")
        )

    return _classify_lines(lines).select(
        "line_id",
        "state",
        *(
            (
                get_string_value(name) if dtype == "string" else F.col("entry")[name]
            ).alias(name)
            for name, dtype in MANIFEST_FIELDS.items()
        ),
        *(get_string_value(key).alias(extra_column(key)) for key in extra_keys),
        build_quarantine_column(
            F.when(F.col("state") == "rejected", "rejected"), "json_text"
        ),
    )


def read_manifest(
    spark: SparkSession, path: str, extra_columns: bool = False
) -> DataFrame:
    """Read and parse JSON Lines manifest files, optionally adding a column for each extra key."""
    lines = read_manifest_lines(spark, path)
    return parse_manifest(lines, find_extra_keys(lines) if extra_columns else ())
