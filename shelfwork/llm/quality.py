"""Document-level and host-level quality filters.

If most of a host's documents fail the rules, its other documents are rejected too. Raw failure
rates would reject small hosts on little evidence, so each rate is shrunk towards the corpus mean
using a beta prior fitted to all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.columns import pack_row, read_documents, unpack_row
from shelfwork.llm.words import TokenizedTexts, map_texts, split_words
from shelfwork.operators.lookup import lookup
from shelfwork.scratch import stored

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_URL_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]/]*\]|[^\s:/?#]*)"
)
_WINDOW_WORDS = 3
# Bounds on the prior strength, measured in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts.

    A host is rejected if its smoothed failure rate exceeds `max_host_failure_rate` and is more than
    `host_margin` standard deviations above the corpus mean. If all hosts have equally high rates,
    the host carries no information about a document, and none is rejected.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def broken(self, signals: Column) -> dict[str, Column]:
        """Map each rule name to a condition that is true when the `signals` struct violates it."""
        n_words = signals["n_words"]
        n_lines = signals["n_lines"]
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * signals["n_repeat_words"]
            > self.max_repeat_word_percent * n_words,
            "duplicate_lines": 100 * signals["n_dup_lines"]
            > self.max_dup_line_percent * n_lines,
            "symbols": signals["n_symbols"] > self.max_symbols_per_word * n_words,
        }


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer ids, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    window_ids = words.owners[starts]
    for offset in range(_WINDOW_WORDS):
        window_ids = _dictionary_encode(
            window_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    _, first_indices = np.unique(
        text_indices * len(lines) + _dictionary_encode(lines)[has_word],
        return_index=True,
    )
    counts = np.bincount(text_indices, minlength=len(texts))
    return counts, counts - np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    columns = (
        words.counts,
        words.total(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
                words.ids
            ]
        ),
        *_count_lines(texts),
        words.total(_in_repeated_window(words)),
    )
    return pa.StructArray.from_arrays(columns, SIGNALS)


def check_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the `SIGNALS` for each full text and the names of violated rules as `broken_rules`.

    `word_chars` counts the code points in words, and `n_symbols` counts those in `#*$%&|<>`.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words in three-word windows that occur more than once. A null or
    empty text has all-zero signals and so fails the `short` rule. A text exactly at a threshold
    passes. Existing columns with the same names are overwritten.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    with_signals = pack_row(
        docs, signals=map_texts(F.col("text"), _compute_signals, schema)
    )
    violations = (
        F.when(is_violated, name)
        for name, is_violated in rules.broken(F.col("signals")).items()
    )
    broken_rules = F.array_compact(F.array(*violations)).alias("broken_rules")
    return unpack_row(
        with_signals.select("row", "signals.*", broken_rules), *SIGNALS, "broken_rules"
    )


def url_domain(url: Column) -> Column:
    """Extract a URL's normalized host for host-level filtering.

    The host is lowercased and excludes `www.`, user info, the port and any trailing dot. Returns
    null if the URL is null or has no host.
    """
    host = F.rtrim(F.regexp_extract(F.lower(url), _URL_HOST_PATTERN, 1), F.lit("."))
    return F.nullif(host, F.lit(""))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and strength in documents.

    `host_stats` has the columns `documents` and `failures`. The strength is derived from the
    overdispersion of the rates, using the ANOVA estimate of the within-host correlation.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0, 1):
        return mean, _STRONGEST_PRIOR
    mean_sq_between = (weighted_sum_sq_rates - n_failures * mean) / (n_hosts - 1)
    mean_sq_within = (n_failures - weighted_sum_sq_rates) / (n_docs - n_hosts)
    if mean_sq_between <= mean_sq_within:
        return mean, _STRONGEST_PRIOR
    effective_host_size = (n_docs - sum_sq_sizes / n_docs) / (n_hosts - 1)
    strength = effective_host_size * mean_sq_within / (mean_sq_between - mean_sq_within)
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Aggregate the output of `check_rules` by host and decide which hosts to keep.

    Returns one row per `host` with `documents`, `failures`, `host_rate` and `host_kept`. The `host`
    argument names the domain column. Rows with a null host are ignored, duplicate rows are each
    counted, and empty input produces empty output.
    """
    failures = F.count_if(F.size("broken_rules") > 0)
    host_stats = stored(
        checked_docs.groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("documents"), failures.alias("failures"))
        .filter(F.col("host").isNotNull())
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > rules.max_host_failure_rate) & (
        rate - rules.host_margin * stddev > prior_mean
    )
    return host_stats.withColumns(
        {"host_rate": F.round(rate, 9), "host_kept": ~is_rejected}
    )


def add_keep_flags(
    checked_docs: DataFrame, host_stats: DataFrame, host: str = "source"
) -> DataFrame:
    """Add `host_rate`, `host_kept` and `kept` to the output of `check_rules`.

    `host_stats` is the output of `evaluate_hosts`. A document is kept if it passes every rule and
    its host is kept. Null and unknown hosts have no rate and are kept, as are hosts exactly at the
    threshold. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten.
    """
    host_flags = host_stats.select("host", "host_rate", "host_kept")
    flagged_docs = (
        lookup(pack_row(checked_docs, host=F.col(host)), host_flags, ["host"], "left")
        .fillna({"host_kept": True})
        .withColumn("kept", F.col("host_kept") & (F.size("row.broken_rules") == 0))
    )
    return unpack_row(flagged_docs, "host_rate", "host_kept", "kept")


def keep_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that `add_keep_flags` marks as kept, unchanged.

    Texts are read twice rather than materialized.
    """
    checked_docs = check_rules(
        pack_row(docs, text=F.col("text"), host=F.col(host)), rules
    ).drop("text")
    flagged_docs = add_keep_flags(
        checked_docs, evaluate_hosts(checked_docs, rules, "host"), "host"
    )
    return unpack_row(flagged_docs.filter("kept"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and the keep flags for it and its source."""
    checked_docs = check_rules(read_documents(spark, data_dir))
    signals = stored(checked_docs.select("doc_id", "source", *SIGNALS, "broken_rules"))
    return add_keep_flags(signals, evaluate_hosts(signals)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", F.lit(["short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "host_rate",
        "host_kept",
    )
