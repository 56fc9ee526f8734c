"""Vectorized word splitting, dictionary-encoded so each distinct word is processed once per batch."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from pagetide.llm.arrays import (
    lengths_to_bounds,
    hash_strings,
    owners,
    pack_binary,
    find_run_bounds,
    segment_sums,
    unpack_binary,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the byte values in a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def classify_bytes(data: np.ndarray, byte_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(byte_table), bool)


NON_WHITESPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Word `i` is `data[starts[i]:ends[i]]`, and equals `vocabulary[codes[i]]`. `text_bounds` holds
    the byte offsets of the texts and `bounds` holds their word offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_bytes: bytes = NON_WHITESPACE_BYTES,
        cut: tuple[bytes, bytes] | None = None,
    ) -> Words:
        """Split `texts`, which must not contain nulls, into maximal runs of `word_bytes`.

        Runs are also split where a byte of the first class in `cut` precedes one of the second.
        """
        data, text_bounds = unpack_binary(texts)
        is_word_byte = classify_bytes(data, word_bytes)
        padded_mask = np.pad(is_word_byte, 1)
        prev_in_word = padded_mask[:-1]
        next_in_word = padded_mask[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_bounds] = True
        if cut:
            is_boundary[1:-1] |= (
                classify_bytes(data, cut[0])[:-1] & classify_bytes(data, cut[1])[1:]
            )
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        encoded = pack_binary(
            data[is_word_byte], lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        bounds = np.searchsorted(starts, text_bounds)
        vocabulary = encoded.dictionary.view(pa.string())
        return cls(data, text_bounds, starts, ends, bounds, codes, vocabulary)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.bounds)

    @cached_property
    def spellings(self) -> np.ndarray:
        """The vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each vocabulary entry, stable across batches."""
        return hash_strings(self.vocabulary)

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes of each vocabulary entry that belong to a `byte_class`."""
        data, bounds = unpack_binary(self.vocabulary)
        return segment_sums(classify_bytes(data, byte_table), bounds)

    def total(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return segment_sums(vocabulary_values[self.codes], self.bounds)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, code, count) arrays, sorted by text and code."""
        pairs = np.sort(self.owners << 32 | self.codes)
        run_bounds = find_run_bounds(pairs)
        distinct_pairs = pairs[run_bounds[:-1]]
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF, np.diff(run_bounds)

    def code_point_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Convert inclusive word ranges to (text index, start, end) spans in code points."""
        if not len(first_words):
            return []
        continuation_offsets = np.flatnonzero(
            ~classify_bytes(self.data, UTF8_START_BYTES)
        )
        text_indices = np.searchsorted(self.bounds, first_words, "right") - 1
        byte_offsets = np.stack(
            [
                self.text_bounds[text_indices],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return list(
            zip(
                text_indices.tolist(),
                (starts - text_starts).tolist(),
                (ends - text_starts).tolist(),
            )
        )
