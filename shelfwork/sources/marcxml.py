"""Split a delivery of MARCXML exports into records.

Records are extracted as text and parsed individually, so a malformed record never affects the
others. Spark's XML source would fail on invalid UTF-8 and read each file in a single task.

A record runs from a `record` start tag, with any namespace prefix, to its end tag or, if that is
missing, to the next such start tag or EOF. Tags inside closed comments and CDATA sections are
ignored. A section is closed if it ends before another section of the same kind opens.

Large files are split across tasks, but only at start tags known to be outside any comment or CDATA
section, so the extracted records do not depend on the split size.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.operators.rows import repartition_evenly, flat_map
from shelfwork.scratch import checkpoint, materialize_with_metrics
from shelfwork.sources.folders import list_folder, read_range, repartition_by_bytes

SPLIT_BYTES = 16 << 20

_RECORD_NAME_PATTERN = rb"(?:[^\s<>/:!?]++:)?record(?=[\s/>])"
_COMMENT_PATTERN = rb"<!--(?:[^<-]++|<(?!!--)|-(?!->))*+-->"
_CDATA_PATTERN = rb"<!\[CDATA\[(?:[^<\]]++|<(?!!\[CDATA\[)|\](?!\]>))*+\]\]>"
_SECTION_PATTERN = rb"%s|%s" % (_COMMENT_PATTERN, _CDATA_PATTERN)
_CONTENT_PATTERN = rb"(?:[^<]++|%s|<(?!/?%s))*+" % (
    _SECTION_PATTERN,
    _RECORD_NAME_PATTERN,
)
_START_TAG_RE = re.compile(rb"%s|(<%s)" % (_SECTION_PATTERN, _RECORD_NAME_PATTERN))
_RECORD_RE = re.compile(
    rb"%s|(<%s(?:[^<>]*+(?<=/)>|%s(?:</%s\s*+>)?))"
    % (_SECTION_PATTERN, _RECORD_NAME_PATTERN, _CONTENT_PATTERN, _RECORD_NAME_PATTERN)
)

# Opening and closing delimiters by section kind. The dashes in `<!--` cannot be part of a `-->`.
_SECTION_DELIMITERS = {
    "comment": (re.compile(rb"<!--"), re.compile(rb"-->(?<!<!-->)(?<!<!--->)")),
    "cdata": (re.compile(rb"<!\[CDATA\["), re.compile(rb"\]\]>")),
}
# Extra bytes read on each side of a block to detect markers that span its boundaries.
_OVERLAP_BYTES = 16


def is_export(file_path: Column | str) -> Column:
    """Return whether a path relative to the delivery directory is a top-level `.xml` file."""
    return F.endswith(file_path, F.lit(".xml")) & ~F.contains(file_path, F.lit("/"))


def _iter_records(row: dict, content: bytes) -> Iterator[dict]:
    for match in _RECORD_RE.finditer(content):
        if match[1]:
            yield row | {"marcxml": match[1].decode(errors="replace")}


def _record_schema(df: DataFrame) -> StructType:
    return StructType(list(df.schema)).add("marcxml", "string")


def split_records(files_df: DataFrame) -> DataFrame:
    """Split exports given as (file_path, content, ...) into one row per record, valid or not.

    `content` is replaced by `marcxml`, the record text with U+FFFD for invalid UTF-8. Each input
    row is read by one task, so records are repartitioned evenly for the much costlier parsing.
    """
    schema = _record_schema(files_df.drop("content"))
    exports = files_df.filter(is_export("file_path"))
    records = flat_map(
        exports, lambda row: _iter_records(row, row.pop("content") or b""), schema
    )
    return repartition_evenly(records)


def _scan_split_markers(block: dict) -> Iterator[dict]:
    """Yield a block's candidate start tag and the section delimiters needed to validate it.

    These are the first and last delimiter of each section kind on either side of the tag.
    """
    overlap = min(block["start"], _OVERLAP_BYTES)
    read_start = block["start"] - overlap
    stop = overlap + block["length"]
    content = read_range(
        block["path"],
        read_start,
        min(stop + _OVERLAP_BYTES, block["file_length"] - read_start),
    )

    def build_marker(kind: str, offset: int, opens: bool | None = None) -> dict:
        return {
            "path": block["path"],
            "start": read_start + offset,
            "kind": kind,
            "opens": opens,
        }

    delimiters = {
        kind: sorted(
            (match.start(), opens)
            for pattern, opens in zip(patterns, (True, False), strict=True)
            for match in pattern.finditer(content, overlap)
            if match.start() < stop
        )
        for kind, patterns in _SECTION_DELIMITERS.items()
    }
    # A leading closing delimiter may end a section that was opened in an earlier block.
    scan_start = max(
        [
            overlap,
            *(
                markers[0][0]
                for markers in delimiters.values()
                if markers and not markers[0][1]
            ),
        ]
    )
    tag_offsets = (
        match.start()
        for match in _START_TAG_RE.finditer(content, scan_start)
        if match[1]
    )
    if (tag_offset := next(tag_offsets, stop)) < stop:
        yield build_marker("tag", tag_offset)
    for kind, markers in delimiters.items():
        for side in (
            [m for m in markers if m[0] < tag_offset],
            [m for m in markers if m[0] >= tag_offset],
        ):
            yield from (
                build_marker(kind, *marker) for marker in {*side[:1], *side[-1:]}
            )


def _find_split_offsets(exports: DataFrame, split_bytes: int) -> DataFrame:
    """Return (path, start) of about one start tag per `split_bytes`, outside comments and CDATA."""
    file_length = F.col("file_length")
    blocks = (
        exports.select("path", F.col("length").alias("file_length"))
        .filter(file_length > split_bytes)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), file_length - 1, F.lit(split_bytes))),
        )
        .withColumn("length", F.least(F.lit(split_bytes), file_length - F.col("start")))
    )
    schema = "path string, start bigint, kind string, opens boolean"

    def may_be_inside(kind: str) -> Column:
        nearest_opens = F.last(
            F.when(F.col("kind") == kind, F.col("opens")), ignorenulls=True
        )
        previous_opens, next_opens = (
            nearest_opens.over(Window.partitionBy("path").orderBy(direction("start")))
            for direction in (F.asc, F.desc)
        )
        return (previous_opens & ~next_opens).eqNullSafe(True)

    return (
        flat_map(repartition_by_bytes(blocks), _scan_split_markers, schema)
        .withColumn("enclosed", may_be_inside("comment") | may_be_inside("cdata"))
        .filter(
            (F.col("kind") == "tag")
            & (F.col("start") >= split_bytes)
            & ~F.col("enclosed")
        )
        .select("path", "start")
    )


def read_exports(listing: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read exports from a materialized `list_folder` result as (file_path, delivered_at, marcxml).

    Files larger than `split_bytes` are first scanned in parallel for split offsets. Each task then
    reads the records in its own splits, so no file content is shuffled.
    """
    exports = listing.filter(is_export("file_path") & (F.col("length") > 0))
    starts = exports.select("path", F.lit(0).alias("start")).union(
        _find_split_offsets(exports, split_bytes)
    )
    end = F.coalesce(
        F.lead("start").over(Window.partitionBy("path").orderBy("start")), "length"
    )
    splits = materialize_with_metrics(
        starts.join(exports, "path").withColumn("length", end - F.col("start"))
    ).table

    def read_split(split: dict) -> Iterator[dict]:
        return _iter_records(
            split, read_range(split["path"], split["start"], split["length"])
        )

    schema = _record_schema(splits.drop("path", "start", "length"))
    return flat_map(repartition_by_bytes(splits), read_split, schema)


def read_marcxml(
    spark: SparkSession, directory: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all export records in a directory as (file_path, marcxml). Files can be any size."""
    return read_exports(
        checkpoint(list_folder(spark, directory)).drop("delivered_at"), split_bytes
    )
