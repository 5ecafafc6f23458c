"""Vectorized splitting of texts into words and lines, represented as byte offsets.

Words are delimited by ASCII whitespace: space, and tab through carriage return.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandledger.llm.arrays import RaggedArray, lengths_to_offsets
from brandledger.llm.hashing import hash_spans, mix

BLANK, NEWLINE = b" \n"


class TextBatch:
    """A batch of texts. A newline is appended to each so that no word or line spans two texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.bytes = RaggedArray.of_binary(concat_bytes(texts, b"\n"))
        self.data = self.bytes.values
        self.is_space = (self.data == BLANK) | (self.data - np.uint8(9) < 5)
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.word_starts = boundaries[0::2]
        self.word_ends = boundaries[1::2]
        self.word_offsets = np.searchsorted(self.word_starts, self.bytes.offsets)

    @cached_property
    def words(self) -> RaggedArray:
        """The hashes of each text's words."""
        return RaggedArray(
            hash_spans(self.data, self.word_starts, self.word_ends), self.word_offsets
        )

    @cached_property
    def line_bytes(self) -> RaggedArray:
        """The bytes of each line, including its newline. An empty text counts as one empty line."""
        return RaggedArray(
            self.data, np.append(0, np.flatnonzero(self.data == NEWLINE) + 1)
        )

    @cached_property
    def lines(self) -> RaggedArray:
        """The hashes of each text's lines."""
        line_offsets = self.line_bytes.offsets
        hashes = hash_spans(self.data, line_offsets[:-1], line_offsets[1:])
        return RaggedArray(hashes, np.searchsorted(line_offsets, self.bytes.offsets))

    @cached_property
    def line_words(self) -> RaggedArray:
        """The hashes of each line's words."""
        return RaggedArray(
            self.words.values,
            np.searchsorted(self.word_starts, self.line_bytes.offsets),
        )

    def spaced_words(self) -> RaggedArray:
        """Return the bytes of each word, followed by a single space."""
        keep = ~self.is_space
        keep[self.word_ends] = True
        word_bytes = RaggedArray(
            self.data[keep], lengths_to_offsets(self.word_ends - self.word_starts + 1)
        )
        word_bytes.values[word_bytes.offsets[1:] - 1] = BLANK
        return word_bytes

    def repeats_earlier_line(self) -> np.ndarray:
        """Return a mask of non-blank lines that duplicate an earlier line in the same text."""
        _, first_indices = np.unique(
            self.lines.values + mix(self.lines.owners), return_index=True
        )
        is_duplicate = self.line_words.lengths > 0
        is_duplicate[first_indices] = False
        return is_duplicate

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Return a mask of words covered by an n-gram that occurs more than once in their text."""
        starts = window_starts(self.words, ngram_size)
        keys = hash_word_ngrams(self.words, ngram_size).values + mix(starts.owners)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        duplicate_starts = starts.values[np.bincount(codes)[codes] > 1]
        is_covered = np.zeros(len(self.word_starts), bool)
        for offset in range(ngram_size):
            is_covered[duplicate_starts + offset] = True
        return is_covered


def concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate arrays and byte strings element-wise."""
    binary_type = pa.large_binary()
    binary_parts = [
        pa.scalar(p, binary_type) if isinstance(p, bytes) else p.cast(binary_type)
        for p in (*parts, b"")
    ]
    return pc.binary_join_element_wise(*binary_parts)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def window_starts(rows: RaggedArray, width: int) -> RaggedArray:
    """Return the start index in `rows.values` of each sliding window of `width` values, per row."""
    window_counts = np.maximum(rows.lengths - width + 1, 0)
    offsets = lengths_to_offsets(window_counts)
    shifts = np.repeat((rows.offsets - offsets)[:-1], window_counts)
    return RaggedArray(np.arange(offsets[-1]) + shifts, offsets)


def hash_word_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every n-gram in each row of word hashes."""
    starts = window_starts(words, ngram_size)
    hashes = words.values[starts.values]
    for offset in range(1, ngram_size):
        hashes = mix(hashes) + words.values[starts.values + offset]
    return RaggedArray(hashes, starts.offsets)
