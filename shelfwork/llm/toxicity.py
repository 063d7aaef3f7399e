"""Detect toxic passages and use them to score documents.

Toxicity log-odds for words and stems are estimated from labelled documents with Dirichlet priors. A
linear scan finds every maximal scoring passage in a text. In clean text the top passage score
follows an extreme value distribution (Karlin and Altschul, 1990), which gives each passage a
length-adjusted p-value. A single toxic paragraph is therefore detectable in a long text, and length
alone does not raise the score.
"""

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.columns import WORD_PATTERN, pack_row, read_documents, unpack_row
from shelfwork.llm.passages import (
    STEM_LENGTHS,
    STEM_MARK,
    blank_punctuation,
    scan_passages,
)
from shelfwork.llm.shingles import shingle_set
from shelfwork.operators.ranking import latest_per_key
from shelfwork.scratch import workspace
from shelfwork.sources.tables import table_path

_NEWTON_STEPS = 50
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity model.

    Training uses at most `max_examples` labelled documents, sampled by id hash, and keeps at most
    `max_terms` terms. `prior` is the Dirichlet pseudo-count per term, split between the classes in
    proportion to their word counts. A term needs at least `min_uses` occurrences in toxic texts,
    log-odds of `min_log_odds` and a likelihood ratio statistic of `min_support`. Each word outside
    the lexicon lowers a passage's score by `gap_penalty`.
    """

    max_examples: int = 50_000
    max_terms: int = 100_000
    prior: float = 2.0
    min_uses: int = 3
    min_log_odds: float = 3.0
    min_support: float = 12.0
    gap_penalty: float = 0.05
    folds: int = 5


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of passage scores.

    Per word, clean text has `rate * exp(-decay * (s - floor))` passages scoring at least s.
    """

    rate: float
    decay: float
    floor: float

    def surprise(self, log_odds: Column, num_words: Column) -> Column:
        """Return the negative log p-value of a passage score in clean text of `num_words` words."""
        log_expected = F.log(num_words * self.rate) - self.decay * (
            log_odds - self.floor
        )
        exact = -F.log(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the summed negative log p-values of a text's passages."""

        def add_surprise(acc: Column, passage: Column) -> Column:
            return acc + self.surprise(passage["log_odds"], scan["n_words"])

        return F.log1p(F.aggregate(scan["passages"], F.lit(0.0), add_surprise))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the calibration that maps passage evidence to a toxicity probability.

    `unseen` is the baseline probability of toxicity that no passage detects. The log-odds of
    toxicity from the detected passages are `intercept + slope * evidence`.
    """

    lexicon: dict[str, float]
    gap_penalty: float
    law: ExtremeValueDistribution
    unseen: float
    intercept: float
    slope: float


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample training texts with their `toxic` label and cross-validation `fold`.

    Texts with the same minimum shingle hash are likely near-duplicates. They are deduplicated, as
    otherwise every word of a heavily duplicated text would appear to predict its label.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter with a wide margin so the single task that takes the top N sees few extra rows.
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * settings.max_examples + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(settings.max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    labelled = labelled.withColumn("family", F.array_min(shingle_set(F.col("text"), 5)))
    fold = F.pmod(F.xxhash64("family"), F.lit(settings.folds))
    deduplicated = latest_per_key(labelled, ["family", "toxic"], ["doc_id"])
    return deduplicated.select("text", "toxic", fold.alias("fold"))


def _count_document_frequencies(examples: DataFrame, num_folds: int) -> DataFrame:
    """Count the examples containing each `term`. `toxic_<f>` and `clean_<f>` exclude fold f."""
    words = F.regexp_extract_all(
        F.lower(blank_punctuation(F.col("text"))), F.lit(WORD_PATTERN), 0
    )
    counts = (
        F.count_if((F.col("toxic") == is_toxic) & (F.col("fold") != fold)).alias(
            f"{name}_{fold}"
        )
        for fold in range(num_folds + 1)
        for name, is_toxic in (("toxic", True), ("clean", False))
    )
    doc_terms = examples.select(
        "toxic", "fold", F.explode(F.array_distinct(words)).alias("term")
    )
    return doc_terms.groupBy("term").agg(*counts)


def _build_lexicons(
    word_counts: DataFrame, settings: ToxicitySettings
) -> list[dict[str, float]]:
    """Build one lexicon with each fold held out, followed by one from all examples."""
    sums = [F.sum(name).alias(name) for name in word_counts.columns[1:]]
    totals = word_counts.agg(*sums).fillna(0).first()

    def score_terms(fold: int) -> tuple[Column, Column]:
        toxic = F.col(f"toxic_{fold}")
        clean = F.col(f"clean_{fold}")
        total_toxic = totals[f"toxic_{fold}"] + 1
        total_clean = totals[f"clean_{fold}"] + 1
        base_rate = total_toxic / (total_toxic + total_clean)
        log_odds = F.log(
            (toxic / base_rate + settings.prior)
            / (clean / (1 - base_rate) + settings.prior)
        )
        support = 2 * sum(
            F.when(
                count > 0, count * F.log(count / ((toxic + clean) * expected))
            ).otherwise(0)
            for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        is_predictive = (log_odds >= settings.min_log_odds) & (
            support >= settings.min_support
        )
        return F.when(is_predictive & (toxic >= settings.min_uses), log_odds), support

    word = F.col("term")
    stems = (
        F.when(
            F.length(word) >= length,
            F.concat(F.left(word, F.lit(length)), F.lit(STEM_MARK)),
        )
        for length in STEM_LENGTHS
    )
    log_odds, supports = zip(*map(score_terms, range(settings.folds + 1)), strict=True)
    top_terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("term")
        .agg(*sums)
        .select(
            "term", F.array(*log_odds).alias("log_odds"), supports[-1].alias("support")
        )
        .filter(F.array_max("log_odds").isNotNull())
        .orderBy(F.desc("support"), "term")
        .take(settings.max_terms)
    )
    return [
        {
            term: scores[fold]
            for term, scores, _ in top_terms
            if scores[fold] is not None
        }
        for fold in range(settings.folds + 1)
    ]


def _fit_extreme_value_distribution(
    clean_scans: DataFrame, floor: float
) -> ExtremeValueDistribution:
    """Fit by maximum likelihood, with one pseudo-observation at decay 1, as for true log-odds."""
    excess = F.aggregate(
        "scan.passages", F.lit(0.0), lambda acc, p: acc + p["log_odds"] - floor
    )
    num_words, num_passages, total_excess = (
        clean_scans.agg(
            F.sum("scan.n_words").alias("words"),
            F.sum(F.size("scan.passages")).alias("passages"),
            F.round(F.sum(excess), 4).alias("excess"),
        )
        .fillna(0)
        .first()
    )
    return ExtremeValueDistribution(
        (num_passages + 1) / (num_words + 1),
        (num_passages + 1) / (total_excess + 1),
        floor,
    )


def _fit_calibration(
    scans: DataFrame, null_dist: ExtremeValueDistribution
) -> tuple[float, float, float]:
    """Fit the baseline rate, intercept and slope on a histogram of at most a few thousand rows."""
    histogram = (
        scans.groupBy(F.round(null_dist.evidence(F.col("scan")), 2), "toxic")
        .count()
        .collect()
    )
    evidence, is_toxic, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    false_negatives = counts * is_toxic * (evidence == 0)
    baseline_rate = false_negatives.sum() / (counts @ (evidence == 0) + 1)
    counts = counts - false_negatives
    # Platt's smoothed targets keep the weights finite when the classes are perfectly separable.
    num_toxic = counts @ is_toxic
    num_clean = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-weights @ features))
        gradient = features @ (counts * (probs - targets)) + _RIDGE_PENALTY * weights
        hessian = features * (
            counts * probs * (1 - probs)
        ) @ features.T + _RIDGE_PENALTY * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(baseline_rate), float(weights[0]), float(weights[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    The null distribution and calibration are fitted on out-of-fold scans, so they generalize to
    unseen text. Label rows with nulls are ignored, and a document with multiple labels is toxic if
    any of them is. If either class has no examples, the lexicon is empty and all texts get the same
    score, which is 0.5 when there are no examples at all.
    """
    with workspace(docs.sparkSession) as materialize:
        examples = materialize(_sample_training_examples(docs, labels, settings)).table
        word_counts = materialize(
            _count_document_frequencies(examples, settings.folds)
        ).table
        *fold_lexicons, lexicon = _build_lexicons(word_counts, settings)
        fold_scans = (
            examples.filter(F.col("fold") == fold).select(
                "toxic",
                scan_passages(F.col("text"), terms, settings.gap_penalty).alias("scan"),
            )
            for fold, terms in enumerate(fold_lexicons)
        )
        scans = materialize(functools.reduce(DataFrame.union, fold_scans)).table
        null_dist = _fit_extreme_value_distribution(
            scans.filter(~F.col("toxic")), settings.min_log_odds
        )
        return ToxicityModel(
            lexicon,
            settings.gap_penalty,
            null_dist,
            *_fit_calibration(scans, null_dist),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Add each document's toxicity probability, `score`, and its significant `passages`.

    A passage has `start` and `end` offsets in code points, `log_odds` and `p_value`. Scores depend
    only on the text. Null or empty text has no passages and scores like any other text without
    them. All rows are preserved, including duplicates. Existing `score` and `passages` columns are
    overwritten, and empty input returns an empty DataFrame.
    """

    def with_p_value(passage: Column) -> Column:
        neg_log_p = model.law.surprise(passage["log_odds"], F.col("scan.n_words"))
        return passage.withField("p_value", F.exp(-neg_log_p))

    scanned = pack_row(
        docs, scan=scan_passages(F.col("text"), model.lexicon, model.gap_penalty)
    )
    log_odds = model.intercept + model.slope * model.law.evidence(F.col("scan"))
    passages = F.transform("scan.passages", with_p_value)
    significant = F.filter(passages, lambda passage: passage["p_value"] <= max_p_value)
    score = 1 - (1 - model.unseen) / (1 + F.exp(log_odds))
    scored = scanned.withColumns({"score": score, "passages": significant})
    return unpack_row(scored, "score", "passages")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
