"""Texts of Arrow batches as flat numpy arrays of words.

Words are coded against the distinct words of a slice of a batch, so work per
word (hashing, encoding) is done once per distinct word and the rest is array
arithmetic. Coding waits until codes are asked for: counting words needs none.
Slices are bounded by bytes; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``, as
    places in ``vocabulary``."""

    offsets: np.ndarray
    words: pa.Array

    def coded(self) -> pa.DictionaryArray:
        """The words in order, coded; the uncoded ones are let go."""
        if not pa.types.is_dictionary(self.words.type):
            self.words = self.words.dictionary_encode()
        return self.words

    @property
    def codes(self) -> np.ndarray:
        return self.coded().indices.to_numpy()

    @cached_property
    def vocabulary(self) -> list[str]:
        # to_pylist() makes an Arrow scalar of each word first
        return self.coded().dictionary.to_numpy(zero_copy_only=False).tolist()

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word in order."""
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary))
        return own[self.codes]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        piece = ends // size
        starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        for start, stop in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space; a null text has none. ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts, "")
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = pieces.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
    return Words(before[ends], flat.filter(pa.array(filled)))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``offsets`` (0 where a run is empty)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
