"""Mix sources to target weights using Pareto order sampling.

Each source's target is met by deterministic full passes over the source, plus a fixed-size sample
for the remainder. Each document is ranked by its random odds divided by its inclusion odds, and the
lowest ranks are selected (Rosén, "On sampling with probability proportional to size", 1997).
The sample size is measured in the same unit as the target, so long documents cannot skew it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.columns import (
    document_key,
    pack_row,
    read_documents,
    unpack_row,
    word_count,
)
from shelfwork.operators.lookup import lookup
from shelfwork.operators.sequences import build_sequences
from shelfwork.scratch import materialize_with_metrics


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the corpus size, with up to `max_copies` per document."""

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 42


def _source_key() -> Column:
    """Build a null-safe join key for `source` that sorts the null source last."""
    return F.struct(F.isnull("source").alias("unnamed"), F.col("source").alias("name"))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select(_source_key().alias("source")).distinct()
    numbered = (
        build_sequences(sources, [], ["source"])
        .with_running_total("place", F.lit(1))
        .rows()
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return numbered.select(F.col("source.name").alias("source"), weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources at capacity."""
    capacity = max_copies * F.col("source_size")
    weight = F.col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = capacity <= budget_per_weight * weight
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - allocated) / uncapped_weight <= budget_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, budget_per_weight * weight)
            )
        budget_per_weight = (budget - allocated) / uncapped_weight


def _pareto_rank(inclusion_prob: Column, seed: int) -> Column:
    """Divide random odds by inclusion odds, giving 0 at probability 1 and infinity at 0."""
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2.0**52
    rank = F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    return F.coalesce(rank, F.lit(float("inf")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
    preference: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` maps each `source` to its `weight`; sources without one are excluded. Null is treated
    as a regular source. `size` is an integer and defaults to the word count; use a constant 1 to
    mix by document count. A document's inclusion probability is proportional to its `preference`.
    This defaults to the logarithm of its size, which downweights very short documents but barely
    favours long ones. A null or negative weight, size or preference is treated as 0.

    Returns one row per document: `key` (see `document_key`), `source`, `size`, `rows`,
    `source_size`, `target`, `inclusion` (its probability) and `copies`. Duplicate rows are sampled
    as one unit: `rows` counts them, and each gets `copies`. No source misses its target by more
    than half of one such unit. Null and empty texts have size 0 and appear only in full passes.
    Rank ties are broken by id, so the sample depends only on the rows and the seed. Other columns
    are ignored, and empty input produces an empty plan.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    preference = F.greatest(
        F.log1p(size) if preference is None else preference, F.lit(0.0)
    )
    volume = F.col("size") * F.col("rows")
    sampling_units = materialize_with_metrics(
        docs.groupBy(document_key().alias("key"), _source_key().alias("source")).agg(
            F.max(size).alias("size"),
            F.max(preference).alias("preference"),
            F.count("*").alias("rows"),
        ),
        volume=F.sum(volume),
    )

    # Sum as decimals so that the total does not depend on row order.
    total_preference = F.sum(
        (volume * F.col("preference")).cast("decimal(38,12)")
    ).cast("double")
    source_weights = weights.groupBy(_source_key().alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize_with_metrics(
        sampling_units.table.groupBy("source")
        .agg(F.sum(volume).alias("source_size"), total_preference.alias("preferred"))
        .join(source_weights, "source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    budget = settings.volume * (sampling_units.metrics["volume"] or 0)
    targets = _allocate_budget(sources.table, budget, settings.max_copies)

    full_passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_passes * F.col("source_size")
    inclusion_prob = F.coalesce(
        F.try_divide(remainder * F.col("preference"), "preferred"), F.lit(0.0)
    )
    ranked = (
        lookup(sampling_units.table, targets, ["source"])
        .withColumn("inclusion", F.least(inclusion_prob, F.lit(1.0)))
        .withColumn("rank", _pareto_rank(F.col("inclusion"), settings.seed))
    )
    ordered = build_sequences(ranked, ["source"], ["rank", "key"]).with_running_total(
        "so_far", volume
    )
    is_sampled = (volume > 0) & (F.col("so_far") - volume / 2 < remainder)
    return ordered.rows().select(
        "key",
        F.col("source.name").alias("source"),
        "size",
        "rows",
        "source_size",
        "target",
        "inclusion",
        (full_passes + is_sampled.cast("int")).cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs`, unchanged, as many times as the plan from `plan_mix` specifies."""
    copy_counts = plan.filter(F.col("copies") > 0).select(
        "key", _source_key().alias("source"), "copies"
    )
    packed = pack_row(docs, key=document_key(), source=_source_key())
    selected = packed.join(copy_counts.hint("shuffle_hash"), ["key", "source"])
    return unpack_row(
        selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with source weights 3, 1, 2, ..."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("rows") * F.col("copies")).alias("taken"),
        "source",
        "inclusion",
        "copies",
    )
