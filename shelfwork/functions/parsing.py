"""Shared helpers for parsing XML, HTML and JSON documents."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Disable non-standard JSON extensions that Spark's reader accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Convert documents in small slices to limit Python memory use and garbage collection overhead.
_DOCUMENTS_PER_SLICE = 128


def parse_documents(
    documents: Column | str, parse: Callable[[str], Any], schema: str
) -> Column:
    """Apply `parse` to each non-null document using an Arrow UDF with return type `schema`."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def parse_batch(batch: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(batch), _DOCUMENTS_PER_SLICE):
            texts = batch.slice(start, _DOCUMENTS_PER_SLICE).to_pylist()
            values = [None if text is None else parse(text) for text in texts]
            chunks.append(pa.array(values, arrow_type))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and parse twice.
    return F.arrow_udf(parse_batch, spark_type).asNondeterministic()(documents)


def is_complete_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value. The result is never null.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array ending in a sentinel, which is only reached if nothing else follows.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    items = F.from_json(wrapped, "array<string>", STRICT_JSON)
    return F.slice(items, 2, 2).eqNullSafe(F.array(sentinel))
