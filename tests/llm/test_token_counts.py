"""Tests for counting tokens in flat binary files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm.binary_files import list_files
from shelfwork.llm.token_counts import count_tokens
from tests.support import assert_same_rows, table

# The separator's bytes also appear, unaligned, across the boundary of tokens 0x0100 and 0x0001.
SEPARATOR = 0x0101


def reference_chunks(name, tokens):
    start, chunk_index = 0, 0
    for offset, token in enumerate(tokens):
        if token == SEPARATOR:
            yield name, chunk_index, start, offset - start, True
            start, chunk_index = offset + 1, chunk_index + 1
    if start < len(tokens):
        yield name, chunk_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 10**6)]
)
def test_matches_sequential_scan_across_block_sizes(
    spark, tmp_path, as_if_large, dtype, block_tokens
):
    random_tokens = (
        np.random.default_rng(1).choice([SEPARATOR, 0x0100, 0x0001, 9], 400).tolist()
    )
    contents = {
        "a b%20+é.bin": random_tokens,
        "long.bin": [SEPARATOR, *[5] * 500, SEPARATOR, SEPARATOR, 5, SEPARATOR],
        "only separators.bin": [SEPARATOR] * 14,
        "no separator.bin": [5] * 14,
        "empty.bin": [],
    }
    for name, tokens in contents.items():
        trailing_byte = b"\x01" * (name == "long.bin")
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + trailing_byte)
    files = list_files(spark, str(tmp_path))
    null_rows = table(
        spark, "path string, length bigint", [(None, 8), ("file:/absent", None)]
    )
    token_files = (
        files.union(files).union(null_rows).withColumn("offset", F.lit("clash"))
    )

    counts = count_tokens(token_files, SEPARATOR, dtype, block_tokens)
    assert_same_rows(
        counts.withColumn("path", F.substring_index("path", "/", -1)),
        [
            row
            for name, tokens in contents.items()
            for row in reference_chunks(name, tokens)
        ],
    )


def test_empty_directory_produces_no_documents(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), 0).isEmpty()


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="does not fit"):
        count_tokens(list_files(spark, str(tmp_path)), 70_000)
