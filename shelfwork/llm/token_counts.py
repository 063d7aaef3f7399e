"""Count the tokens per document in flat, unindexed token files.

Each file is an array of token ids in which a separator id terminates each document. Files are split
into blocks that are scanned in parallel. A document can span many blocks, so a prefix scan gives
each block the number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.rows import flat_map
from shelfwork.operators.sequences import build_sequences
from shelfwork.scratch import stored
from shelfwork.sources.folders import read_range, repartition_by_bytes

_BLOCK_ENDS_SCHEMA = (
    "path string, offset bigint, file_tokens bigint, ends array<bigint>"
)


def _split_into_blocks(
    token_files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block, with its `offset` in tokens and `length` in bytes."""
    file_tokens = F.col("file_tokens")
    offsets = F.sequence(F.lit(0), file_tokens - 1, F.lit(block_tokens))
    return (
        token_files.select(
            "path", F.expr(f"length div {token_bytes}").alias("file_tokens")
        )
        .filter(F.col("path").isNotNull() & (file_tokens > 0))
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "length",
            token_bytes * F.least(F.lit(block_tokens), file_tokens - F.col("offset")),
        )
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype
) -> DataFrame:
    """Return the document end offsets of each block that has any. EOF also ends a document."""

    def scan_block(block: dict) -> Iterator[dict]:
        content = read_range(
            block["path"], block["offset"] * dtype.itemsize, block["length"]
        )
        tokens = np.frombuffer(content, dtype)
        ends = np.flatnonzero(tokens == separator) + block["offset"]
        if (
            block["offset"] + len(tokens) == block["file_tokens"]
            and tokens[-1] != separator
        ):
            ends = np.append(ends, block["file_tokens"])
        if len(ends):
            yield block | {"ends": ends}

    return flat_map(repartition_by_bytes(blocks), scan_block, _BLOCK_ENDS_SCHEMA)


def count_tokens(
    token_files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files listed in `token_files` (`path`, `length`).

    `dtype` is the NumPy dtype of the token ids, little-endian uint16 by default. The output is a
    document index with the columns `path`, `position` (zero-based within the file), `start` (in
    tokens), `n_tokens` (excluding the separator) and `terminated`.

    Consecutive separators produce an empty document. Tokens after a file's last separator form an
    unterminated document, and a trailing partial token is ignored. Empty files and rows with a null
    `path` or `length` are skipped, and duplicate file entries count once. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    token_type = np.dtype(dtype)
    if not np.iinfo(token_type).min <= separator <= np.iinfo(token_type).max:
        raise ValueError(f"the separator {separator} does not fit the type {dtype}")
    blocks = _split_into_blocks(token_files, token_type.itemsize, block_tokens)
    block_ends = (
        build_sequences(
            stored(_find_document_ends(blocks, separator, token_type)),
            ["path"],
            ["offset"],
        )
        .with_running_total("ended", F.size("ends"))
        .with_previous("earlier_end", F.array_max("ends"))
        .rows()
    )
    previous_ends = F.array_prepend("ends", F.coalesce("earlier_end", F.lit(-1)))
    bounds = F.arrays_zip(
        F.slice(previous_ends, 1, F.size("ends")).alias("before"), "ends"
    )
    return block_ends.select(
        "path",
        "file_tokens",
        (F.col("ended") - F.size("ends")).alias("first"),
        F.posexplode(bounds),
    ).select(
        "path",
        (F.col("first") + F.col("pos")).alias("position"),
        (F.col("col.before") + 1).alias("start"),
        (F.col("col.ends") - F.col("col.before") - 1).alias("n_tokens"),
        (F.col("col.ends") < F.col("file_tokens")).alias("terminated"),
    )
