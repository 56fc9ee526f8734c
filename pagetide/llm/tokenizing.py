"""Batch encoding of texts to token IDs, using a `tokenizers` definition file."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pagetide.llm.arrays import lengths_to_bounds, concat_ranges
from pagetide.llm.words import Words, byte_class

_PUNCTUATION_BOUNDARY = (byte_class(rb"[A-Za-z]"), byte_class(rb"[.,;:!?]"))
# Per-word encoding is enabled only if it gives the same IDs as whole-text encoding on this text.
_PROBE_TEXT = " It's  a\tTest,\n\nwith 42 words... naïve: ones?! (And) more.\r\n"
_MAX_CACHED_IDS = 8_000_000
_WORDS_PER_CALL = 256

TokenIds = tuple[np.ndarray, np.ndarray]


class BatchTokenizer:
    """Tokenizer wrapper that caches token IDs per distinct word if words encode independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.highest_id + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._word_by_word = bool(suffix) and np.array_equal(
            self._by_words(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token IDs and per-text token counts. Adds no special tokens."""
        return self._by_words(texts) if self._word_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> TokenIds:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), int
        )

    def _by_words(self, texts: pa.Array) -> TokenIds:
        words = Words.of(texts, cut=_PUNCTUATION_BOUNDARY)
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        order = np.argsort(words.hashes)
        hashes = words.hashes[order]
        is_cache_miss = self._hashes[np.searchsorted(self._hashes, hashes)] != hashes
        self._learn(hashes[is_cache_miss], words.vocabulary.take(order[is_cache_miss]))

        cache_indices = np.empty_like(order)
        cache_indices[order] = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][words.codes]
        lengths = self._lengths[cache_indices][words.codes]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_bounds(lengths)[words.bounds]
        )

    def _forget(self) -> None:
        """Reset the word cache, which is sorted by hash and ends with a maximum-hash sentinel."""
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._lengths = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        starts, lengths = np.zeros((2, len(words)), np.int32)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in ((is_alpha, self._plain_words), (~is_alpha, self._whole)):
            ids, lengths[mask] = encode(words.filter(mask))
            starts[mask] = len(self._ids) + lengths_to_bounds(lengths[mask])[:-1]
            self._ids = np.concatenate([self._ids, ids])
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._starts = np.insert(self._starts, insert_positions, starts)
        self._lengths = np.insert(self._lengths, insert_positions, lengths)

    def _plain_words(self, words: pa.Array) -> TokenIds:
        """Encode alphabetic words in space-joined batches, splitting the IDs at end-of-word tokens."""
        word_strings = words.to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        joined_batches = [
            " ".join(word_strings[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids, _ = self._whole(pa.array(joined_batches, pa.string()))
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (ids, lengths) if len(lengths) == len(words) else self._whole(words)


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> BatchTokenizer:
    """Return a per-process tokenizer so that a worker's later tasks reuse its word cache."""
    return BatchTokenizer(definition)
