"""Find text passages with a high density of terms from a weighted lexicon."""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.llm.columns import WORD_PATTERN
from shelfwork.llm.words import map_texts, split_words

# A term is either a whole word or a stem of one of these lengths followed by STEM_MARK.
STEM_LENGTHS = (8, 7, 6, 5, 4, 3)
STEM_MARK = "*"

_SCAN_SCHEMA = (
    "n_words bigint, passages array<struct<start:int,end:int,log_odds:double>>"
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()})
)


class Segment(NamedTuple):
    """Positions `first` to `last`, over which the cumulative score rises from `low` to `high`.

    `lower` is the index of the nearest earlier segment with a smaller `low`, or -1 if none exists.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999).

    `positive_steps` holds each position with a positive score, along with the cumulative score
    before and after it.
    """
    segments: list[Segment] = []
    for position, low, high in positive_steps:
        first, lower_index = position, len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index].low >= low:
                lower_index = segments[lower_index].lower
            if lower_index < 0 or segments[lower_index].high >= high:
                break
            extended = segments[lower_index]
            del segments[lower_index:]
            first = extended.first
            low = extended.low
            lower_index = extended.lower
        segments.append(Segment(first, position, low, high, lower_index))
    return segments


def blank_punctuation(text: Column) -> Column:
    """Replace all but letters, digits, combining marks and whitespace with spaces, keeping offsets."""
    return F.regexp_replace(F.make_valid_utf8(text), r"[^\p{L}\s\p{N}\p{M}]", " ")


def _score_words(vocabulary: pa.Array, terms: pa.Array, log_odds: pa.Array) -> pa.Array:
    """Return the log-odds of each word's longest matching lexicon term, or null if none matches."""
    words = pc.utf8_lower(vocabulary).cast(pa.string())
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
        )
        for length in STEM_LENGTHS
    )
    return log_odds.take(
        pc.coalesce(*(pc.index_in(forms, terms) for forms in (words, *stems)))
    )


def scan_passages(
    text: Column, lexicon: Mapping[str, float], gap_penalty: float
) -> Column:
    """Return a struct with the full text's `n_words` and its maximal scoring `passages`.

    A word in the lexicon scores its term's positive log-odds; any other scores `-gap_penalty`. Each
    passage has `start` and `end` offsets in code points, and its total score as `log_odds`.
    """
    terms = pa.array(lexicon.keys(), pa.string())
    log_odds = pa.array(lexicon.values(), pa.float64())

    def find_passages(
        text: str, positions: np.ndarray, scores: np.ndarray
    ) -> list[tuple]:
        totals = np.cumsum(scores) - gap_penalty * (
            positions - np.arange(len(positions))
        )
        positive_steps = zip(
            positions.tolist(), (totals - scores).tolist(), totals.tolist(), strict=True
        )
        hit_positions = set(positions.tolist())
        words = {
            i: word
            for i, word in enumerate(re.finditer(WORD_PATTERN, text))
            if i in hit_positions
        }
        return [
            (
                words[segment.first].start(),
                words[segment.last].end(),
                segment.high - segment.low,
            )
            for segment in find_maximal_segments(positive_steps)
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        scores = (
            _score_words(words.vocabulary, terms, log_odds)
            .fill_null(0)
            .to_numpy()[words.ids]
        )
        end_offsets = np.cumsum(words.counts)
        passages = [[] for _ in end_offsets]
        for row in np.unique(words.owners[scores > 0]):
            row_scores = scores[end_offsets[row] - words.counts[row] : end_offsets[row]]
            passages[row] = find_passages(
                texts[row].as_py(),
                np.flatnonzero(row_scores),
                row_scores[row_scores > 0],
            )
        columns = words.counts, pa.array(passages, _PASSAGES_ARROW_TYPE)
        return pa.StructArray.from_arrays(columns, ["n_words", "passages"])

    return map_texts(blank_punctuation(text), scan_batch, _SCAN_SCHEMA)
