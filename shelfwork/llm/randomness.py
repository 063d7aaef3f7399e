"""Test whether strings were drawn at random from their alphabet, using native Spark expressions.

Each test converts its statistic to a z-score using the exact moments for the string's length, so
results are comparable for short and long strings. A small p-value is evidence against randomness.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.columns import let

# Alphabets commonly used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[-_+/]")
# P-values are clamped to a minimum and rounded up to this many steps per power of ten.
_STEPS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that covers all of a token's characters, or null."""
    matches = (
        F.when(token.rlike(f"^[{re.escape(alphabet)}]++$"), name)
        for name, alphabet in ENCODINGS.items()
    )
    return F.coalesce(*matches)


def _lookup_by_encoding(encoding: Column, values: list) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(ENCODINGS)), F.lit(values)), encoding
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the normal survival function to within 0.3% (Börjesson and Sundberg, 1979)."""

    def tail_probability(z: Column) -> Column:
        density = F.exp(-(z**2) / 2) / F.sqrt(2 * F.pi())
        tail_mass = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z**2 + 5.51))
        return F.when(z >= 0, tail_mass).otherwise(1 - tail_mass)

    return let(z_score, tail_probability)


def uniformity_test(token: Column, encoding: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test for uniform symbol frequencies.

    Keys are too short for the usual chi-squared approximation, so the distribution is matched to
    the statistic's first three moments, then normalized by the Wilson-Hilferty cube root transform.
    """
    alphabet = _lookup_by_encoding(encoding, list(ENCODINGS.values()))
    n = F.length(token).cast("double")
    k = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""), lambda c: (n - F.length(F.replace(token, c))) ** 2
    )
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    standardized = (_array_sum(squared_counts) * k / n - n - (k - 1)) / F.sqrt(variance)
    cbrt_variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (F.cbrt(1 + standardized * F.sqrt(2 / dof)) - 1 + cbrt_variance)
        / F.sqrt(cbrt_variance)
    )


def runs_test(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the number of digit, uppercase, lowercase and symbol runs."""

    def same_class_probability(n_chars: int) -> Column:
        probabilities = [
            sum(
                (len(re.findall(pattern, alphabet)) / len(alphabet)) ** n_chars
                for pattern in class_patterns
            )
            for alphabet in ENCODINGS.values()
        ]
        return _lookup_by_encoding(encoding, probabilities)

    class_patterns = _CHARACTER_CLASSES
    n = F.length(token).cast("double")
    p_pair = same_class_probability(2)
    p_triple = same_class_probability(3)
    transitions = (
        F.regexp_count(
            token, F.lit("|".join(f"{pattern}+" for pattern in class_patterns))
        )
        - 1
    )
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    return 2 * _normal_upper_tail(
        F.abs(transitions - (n - 1) * (1 - p_pair)) / F.sqrt(variance)
    )


def serial_test(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of alphabet positions."""
    alphabet = _lookup_by_encoding(encoding, list(ENCODINGS.values()))
    n_pairs = F.length(token) - 1
    k = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda c: F.position(c, alphabet) - (k + 1) / 2
    )

    def multiply_adjacent(positions: Column) -> Column:
        return F.zip_with(
            F.slice(positions, 1, n_pairs),
            F.slice(positions, 2, n_pairs),
            lambda a, b: a * b,
        )

    return 2 * _normal_upper_tail(
        F.abs(_array_sum(let(centred, multiply_adjacent)))
        * 12
        / (k**2 - 1)
        / F.sqrt(n_pairs)
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the three tests' p-values using the Simes method, which allows for correlation."""
    p_values = F.array(
        *(test(token, encoding) for test in (uniformity_test, runs_test, serial_test))
    )
    combined = F.array_min(
        F.transform(F.sort_array(p_values), lambda p, i: p * 3 / (i + 1))
    )
    clamped = F.least(F.greatest(combined, F.lit(_MIN_P_VALUE)), F.lit(1.0))
    return F.pow(10.0, F.ceil(F.log10(clamped) * _STEPS_PER_DECADE) / _STEPS_PER_DECADE)


def compute_rejection_thresholds(
    test_results: DataFrame, strata: list[str], false_discovery_rate: float
) -> DataFrame:
    """Return the largest rejected `p_value` as `limit` for each stratum with any rejections.

    Applies the Benjamini-Hochberg procedure over all rows. It operates on counts per distinct
    p-value, of which `randomness_p_value` produces only about a thousand.
    """
    stratum_window = Window.partitionBy(*strata)
    rank_fraction = F.sum("count").over(stratum_window.orderBy("p_value")) / F.sum(
        "count"
    ).over(stratum_window)
    return (
        test_results.groupBy(*strata, "p_value")
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
        .filter(F.col("p_value") <= F.col("allowed"))
        .groupBy(*strata)
        .agg(F.max("p_value").alias("limit"))
    )
