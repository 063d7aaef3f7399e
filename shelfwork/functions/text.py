"""Text cleaning and tokenization."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token regexes for lowercased text, keyed by tokenizer name. `word` matches ASCII only.
TOKEN_PATTERNS = {
    "whitespace": r"\S+",
    "word": r"\w+",
    "unicode": r"[\p{L}\p{M}]+",
}

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def trim_white_space(text: Column | str) -> Column:
    """Trim all ASCII whitespace, not just spaces, from both ends."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def boost(text: Column | str, num_copies: int) -> Column:
    """Weight a field by repeating it, each copy followed by a space."""
    return F.repeat(F.concat(text, F.lit(" ")), num_copies)


def letters_only(text: Column | str, letters: str = "a-zA-Z") -> Column:
    """Replace each run of characters outside the regex class `letters` with a space, then trim."""
    return F.trim(F.regexp_replace(text, f"[^{letters}]+", " "))


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace into a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def strip_punct(text: Column | str) -> Column:
    """Remove the 32 ASCII punctuation marks, so `1861-1865` is one word. Null becomes empty."""
    return F.regexp_replace(null_to_empty(text), r"\p{Punct}+", "")


def normalize_terms(terms: Column | str) -> Column:
    """Strip punctuation from each term and lowercase it. Terms are not trimmed or dropped."""
    return F.transform(terms, lambda term: F.lower(strip_punct(term)))


def merge_fields(*fields: Column | str) -> Column:
    """Concatenate arrays in order, keeping duplicates and skipping null arrays."""
    return F.concat(*(F.coalesce(field, F.array()) for field in fields))


def join_text(*fields: Column | str) -> Column:
    """Join array elements with single spaces, skipping null arrays and elements."""
    return F.concat_ws(" ", *fields)


def split_values(values: Column | str, separator: str) -> Column:
    """Split each non-null value on the punctuation mark `separator` and return a flat array."""
    return F.split(F.concat_ws(separator, values), f"\\{separator}")


def tokenize(text: Column | str, tokenizer: str = "word") -> Column:
    """Lowercase and tokenize text using one of `TOKEN_PATTERNS`. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(TOKEN_PATTERNS[tokenizer]), 0
    )


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def subject_keys(subjects: Column | str) -> Column:
    """Normalize and deduplicate subjects for comparison across sources, preserving order.

    Subjects are lowercased, ASCII punctuation is removed and whitespace is collapsed. Null and
    empty subjects are dropped.
    """
    cleaned = F.transform(
        subjects, lambda subject: squeeze(strip_punct(F.lower(subject)))
    )
    return F.coalesce(F.array_distinct(F.array_remove(cleaned, "")), F.array())
