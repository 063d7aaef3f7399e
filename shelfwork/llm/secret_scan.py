"""Detect credentials in text using only native Spark expressions.

Three regex patterns match known secret formats. In addition, every long token that mixes letters
and digits, or lower and upper case, goes through the randomness tests for its encoding.
Identifiers, paths and placeholders fail these tests; the remaining tokens look machine-generated
and are reported as `random`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.llm.columns import (
    document_key,
    let,
    pack_row,
    read_documents,
    unpack_row,
)
from shelfwork.llm.randomness import (
    infer_encoding,
    randomness_p_value,
    compute_rejection_thresholds,
)
from shelfwork.llm.spans import span_summary
from shelfwork.scratch import stored


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost matches are kept if `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

_RANDOM_KIND = "random"
_STRATA_COLUMNS = ["encoding", "length_class"]


def _extract_matches(rule: SecretPattern, rule_index: int) -> Column:
    """Extract the matches in `text`, each with its end offset relative to the previous one's."""
    pattern = F.lit(rule.pattern)

    def to_struct(match: Column, match_index: Column, gaps: Column) -> Column:
        captured = F.regexp_extract(match, rule.pattern, rule.group)
        return F.struct(
            F.lit(rule_index).alias("shape"),
            F.lit(rule.kind).alias("kind"),
            match_index.alias("place"),
            (F.length(gaps[match_index]) + F.length(match)).alias("advance"),
            F.when(F.length(captured) >= rule.min_length, match).alias("token"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split("text", pattern))
        return let(
            gaps, lambda gaps: F.transform(matches, lambda m, i: to_struct(m, i, gaps))
        )

    return let(F.regexp_extract_all("text", pattern, 0), annotate_matches)


def _locate_matches(docs: DataFrame, rules: list[SecretPattern]) -> DataFrame:
    """Return one row per match with its offsets. Only matches are shuffled for the running sum."""
    matches = F.concat(
        *(_extract_matches(rule, index) for index, rule in enumerate(rules))
    )
    running_window = Window.partitionBy("key", "shape").orderBy("place")
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.inline(matches))
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .filter(F.col("token").isNotNull())
        .withColumn("start", F.col("end") - F.length("token"))
    )


def _run_randomness_tests(matches: DataFrame) -> DataFrame:
    """Compute p-values for the `random` candidates and replace every token with its hash."""
    token = F.col("token")
    encoding = F.col("encoding")
    # Skip plain words and numbers: they are not encoded data, but are too short to fail the tests.
    is_mixed = (token.rlike("[0-9]") & token.rlike("[A-Za-z]")) | token.rlike(
        "[a-z][A-Z]"
    )
    is_candidate = F.col("kind") == _RANDOM_KIND
    return (
        matches.withColumn(
            "encoding", F.when(is_candidate & is_mixed, infer_encoding(token))
        )
        .filter(~is_candidate | encoding.isNotNull())
        .select(
            "key",
            "shape",
            "kind",
            "start",
            "end",
            "encoding",
            F.floor(2 * F.log2(F.length(token))).alias("length_class"),
            F.when(encoding.isNotNull(), randomness_p_value(token, encoding)).alias(
                "p_value"
            ),
            F.xxhash64(token).alias("token_hash"),
        )
    )


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add a `spans` column with each secret's `kind`, `start`, `end`, `encoding` and `p_value`.

    Tokens of at least `min_length` characters are tested, and discarded if the randomness
    hypothesis is rejected. Rejections are controlled across the whole corpus, so the expected
    fraction of real keys among the discarded tokens is at most `false_discovery_rate`. The control
    is stratified by encoding and length bucket (two per doubling), because long tokens fail far
    more decisively than short ones. Duplicate tokens count once.

    Spans are sorted by start offset, then in `KNOWN_SECRET_PATTERNS` order with `random` last.
    Spans of different kinds may overlap, and only `random` spans have an encoding and a p-value.
    Null or empty text has no spans. All rows are preserved, including duplicates. An existing
    `spans` column is overwritten, and empty input returns an empty DataFrame.
    """
    if min_length < 8:
        raise ValueError(
            "tokens of fewer than 8 characters cannot be tested for randomness"
        )
    rules = [
        *KNOWN_SECRET_PATTERNS,
        SecretPattern(_RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_length},}}"),
    ]
    tested = stored(_run_randomness_tests(_locate_matches(docs, rules)))

    tokens = (
        tested.select(*_STRATA_COLUMNS, "p_value", "token_hash").dropna().distinct()
    )
    # Small enough to broadcast: at most 64 length buckets for each of a few encodings.
    thresholds = F.broadcast(
        compute_rejection_thresholds(tokens, _STRATA_COLUMNS, false_discovery_rate)
    )
    span = F.struct("kind", "start", "end", "encoding", "p_value").alias("span")
    spans_by_doc = (
        tested.join(thresholds, _STRATA_COLUMNS, "left")
        .filter(F.col("limit").isNull() | (F.col("p_value") > F.col("limit")))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "shape", span)))[
                "span"
            ].alias("spans")
        )
    )
    scanned = pack_row(docs, key=document_key()).join(
        stored(spans_by_doc), "key", "left"
    )
    return unpack_row(
        scanned.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document."""
    base_kinds = [rule.kind for rule in KNOWN_SECRET_PATTERNS]
    scanned = find_secrets(read_documents(spark, data_dir))
    return scanned.select("doc_id", *span_summary(F.col("spans"), base_kinds))
