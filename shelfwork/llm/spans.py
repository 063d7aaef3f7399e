"""Summarize scanner spans as flat columns.

A span is a struct of `kind`, `start` and `end`. Offsets are in code points and `end` is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_spans(spans: Column) -> Column:
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return an `n_<kind>` count per base kind, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]
