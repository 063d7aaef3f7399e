"""Column expressions for topic mixtures: arrays of weights indexed by zero-based topic id."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_mixture(mixture: Column | str, num_topics: int) -> Column:
    """Check whether a mixture has at most `num_topics` weights, all valid. Never returns null.

    Weights must be non-null, finite and non-negative, and at least one must be positive.
    """
    # Spark orders NaN above infinity, so the upper bound rules out both.
    max_weight = F.array_max(mixture)
    in_range = (
        (F.array_min(mixture) >= 0) & (max_weight > 0) & (max_weight < float("inf"))
    )
    all_non_null = F.forall(mixture, lambda weight: weight.isNotNull())
    return F.coalesce(
        (F.array_size(mixture) <= num_topics) & in_range & all_non_null, F.lit(False)
    )


def pad_mixture(mixture: Column | str, num_topics: int) -> Column:
    """Right-pad a mixture with zeros to length `num_topics`."""
    return F.concat(
        mixture, F.array_repeat(F.lit(0.0), num_topics - F.array_size(mixture))
    )


def best_topic(mixture: Column | str) -> Column:
    """Return the id of the topic with the highest weight, or null if no weight is positive.

    Ties go to the higher topic id.
    """
    max_weight = F.array_max(mixture)
    position_from_end = F.array_position(F.reverse(mixture), max_weight)
    return F.when(max_weight > 0, F.array_size(mixture) - position_from_end).cast("int")


def top_topics(mixture: Column | str, top_n: int = 4) -> Column:
    """Return up to `top_n` (score, topic) structs, sorted descending by score, then topic id.

    Returns null if no weight is positive, because such a mixture favours no topic.
    """
    scored = F.transform(
        mixture,
        lambda weight, topic_id: F.struct(
            weight.alias("score"), topic_id.alias("topic")
        ),
    )
    return F.when(
        F.array_max(mixture) > 0, F.slice(F.sort_array(scored, asc=False), 1, top_n)
    )


def lookup_by_topic(topic_id: Column | str, values: Sequence, data_type: str) -> Column:
    """Look up a topic id in `values` and return the value as Spark type `data_type`.

    The values are embedded in the query plan as a literal, so no join is needed.
    """
    return F.get(
        F.from_json(F.lit(json.dumps(list(values))), f"array<{data_type}>"), topic_id
    )


def topic_label(topic_id: Column | str, labels: Sequence[str]) -> Column:
    """Return the label for a topic id."""
    return lookup_by_topic(topic_id, labels, "string")
