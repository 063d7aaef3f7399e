"""Tokenize Arrow batches of text without creating a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_PIECE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts.

    Word i is `vocabulary[ids[i]]` and belongs to text `owners[i]`. Text t has `counts[t]` words.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, ids[is_word], text_indices, counts)


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into roughly 1 MB chunks of whole texts to bound tokenization memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // _PIECE_BYTES
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column in chunks. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    return apply_in_chunks.asNondeterministic()(text)
