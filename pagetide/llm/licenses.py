"""Detect license notices using a positional index of their rarest words.

One pass over the corpus computes the inverse document frequency (IDF) of each template word. Each
template is anchored on the highest-IDF word in its key phrases. Wherever a text contains that
anchor, the template's other rare words are checked near their expected offsets. Only candidates
that pass this filter are aligned with the key phrases and the rest of the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagetide.llm.batches import Columns, with_batch_columns, iter_chunks, map_batches
from pagetide.llm.frames import text_or_empty
from pagetide.llm.license_templates import MARKERS, TEMPLATES
from pagetide.llm.words import ALPHANUMERIC_BYTES, Words

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SUPPORTING_WORDS = 4
_OUTPUT_SCHEMA = (
    "n_words bigint, "
    "matches array<struct<"
    "start: bigint, end: bigint, label: string, score: double, marker: boolean>>"
)


class LicenseMatch(NamedTuple):
    start: int
    end: int
    label: str
    score: float
    marker: bool


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    markers: Sequence[tuple[str, str]] = MARKERS,
    min_score: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `n_words` and the license `matches` in text order for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    spans the zero-based word range [`start`, `end`). Its `score` is the IDF-weighted fraction of
    the template matched in order. A match nested in a longer one is dropped unless it is a
    `marker`. See `license_templates` for the template and marker format.

    Null text is treated as empty. Null ids and duplicate rows get no special handling. Output
    columns overwrite `keep` columns of the same name, and empty input produces no rows.
    """
    entries = [(*entry, False) for entry in templates] + [
        (*entry, True) for entry in markers
    ]
    vocabulary = sorted({word for _, text, _ in entries for word in _split_words(text)})
    idf = _compute_idf(documents, vocabulary)
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    encoded_templates = [
        _EncodedTemplate.of(*entry, word_to_id, idf) for entry in entries
    ]

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words, vocab_ids = _encode_license_words(chunk["text"], vocabulary)
        word_ids = vocab_ids[words.codes]
        is_indexed = np.zeros(len(vocabulary) + 1, bool)
        is_indexed[
            [
                template.words[pos]
                for template in encoded_templates
                for pos in template.rare
            ]
        ] = True
        positions = np.flatnonzero(is_indexed[word_ids])
        postings = np.sort(word_ids[positions] << 32 | positions)

        matches_by_row = [[] for _ in range(len(chunk))]
        for template in encoded_templates:
            for position in template.candidates(postings).tolist():
                row = np.searchsorted(words.bounds, position, "right") - 1
                start, end = words.bounds[row : row + 2].tolist()
                match = template.verify(word_ids[start:end], position - start)
                if match and match.score >= min_score:
                    matches_by_row[row].append(match)
        return {
            "n_words": np.diff(words.bounds),
            "matches": [_drop_nested_matches(matches) for matches in matches_by_row],
        }

    return with_batch_columns(
        documents, {"text": text_or_empty()}, scan_chunk, _OUTPUT_SCHEMA, keep
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template as word ids. `phrases` and `rare` hold positions; `rare[0]` is the anchor."""

    label: str
    marker: bool
    words: list[int]
    weights: np.ndarray
    phrases: list[range]
    rare: list[int]
    slack: int

    @classmethod
    def of(
        cls,
        label: str,
        text: str,
        marker: bool,
        word_to_id: dict[str, int],
        idf: np.ndarray,
    ) -> _EncodedTemplate:
        words, phrases = [], []
        for part_index, part in enumerate(re.split(r"[\[\]]", text)):
            start = len(words)
            words += [word_to_id[word] for word in _split_words(part)]
            if part_index % 2 and len(words) > start:
                phrases.append(range(start, len(words)))
        if not phrases:
            raise ValueError(f"A template of {label} has no key phrase in brackets")
        by_rarity = np.argsort(-idf[words], kind="stable").tolist()
        anchor = next(
            pos for pos in by_rarity if any(pos in phrase for phrase in phrases)
        )
        by_rarity.remove(anchor)
        slack = 0 if len(phrases[0]) == len(words) else 3 + len(words) // 5
        rare = [anchor, *by_rarity[:_SUPPORTING_WORDS]]
        return cls(label, marker, words, idf[words], phrases, rare, slack)

    def candidates(self, postings: np.ndarray) -> np.ndarray:
        """Return anchor positions with at least half the other rare words near their offsets.

        `postings` must be sorted, with a word id in the high 32 bits and a position in the low 32.
        """
        anchor, *supporting = self.rare
        key = self.words[anchor] << 32
        start, end = np.searchsorted(postings, [key, key + (1 << 32)])
        positions = postings[start:end] - key
        support = np.zeros(len(positions), int)
        for pos in supporting if len(positions) else ():
            expected = (self.words[pos] << 32) + positions + pos - anchor
            upper_bound = np.searchsorted(postings, expected + self.slack, "right")
            support += upper_bound > np.searchsorted(postings, expected - self.slack)
        return positions[2 * support >= len(supporting)]

    def verify(self, word_ids: np.ndarray, position: int) -> LicenseMatch | None:
        """Align the template with the text around `position`. All key phrases must match exactly."""
        expected_start = position - self.rare[0]
        window_start = max(expected_start - self.slack, 0)
        window = word_ids[
            window_start : expected_start + len(self.words) + self.slack
        ].tolist()
        if window == self.words:
            return LicenseMatch(
                window_start, window_start + len(window), self.label, 1.0, self.marker
            )
        blocks = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        for phrase in self.phrases:
            if not any(
                block.a <= phrase.start and phrase.stop <= block.a + block.size
                for block in blocks
            ):
                return None
        matched_positions = [
            pos for block in blocks for pos in range(block.a, block.a + block.size)
        ]
        score = float(self.weights[matched_positions].sum() / self.weights.sum())
        end = window_start + blocks[-1].b + blocks[-1].size
        return LicenseMatch(
            window_start + blocks[0].b, end, self.label, score, self.marker
        )


def _split_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.encode().lower().decode())


def _encode_license_words(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[Words, np.ndarray]:
    """Return the words of `texts` and each distinct word's index in `vocabulary` (-1 if absent)."""
    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC_BYTES)
    vocab_ids = pc.index_in(words.vocabulary, pa.array(vocabulary, pa.string()))
    return words, vocab_ids.fill_null(-1).to_numpy().astype(np.int64)


def _compute_idf(documents: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word. Only those words' counts are collected."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        counts = np.zeros(len(vocabulary), np.int64)
        for chunk in iter_chunks(batches):
            words, vocab_ids = _encode_license_words(chunk["text"], vocabulary)
            doc_word_ids = vocab_ids[words.tally()[1]]
            counts += np.bincount(
                doc_word_ids[doc_word_ids >= 0], minlength=len(vocabulary)
            )
        yield {"word": np.flatnonzero(counts), "texts": counts[counts > 0]}

    texts = documents.select(text_or_empty().alias("text"))
    counts = (
        map_batches(texts, count_document_frequencies, "word bigint, texts bigint")
        .groupBy("word")
        .sum("texts")
    )
    frequencies = np.zeros(len(vocabulary))
    for word_id, doc_count in counts.collect():
        frequencies[word_id] = doc_count
    return 1 + np.log((1 + documents.count()) / (1 + frequencies))


def _drop_nested_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    """Deduplicate matches and drop non-markers nested in a longer or higher-scoring non-marker."""
    retained, max_end = [], 0
    for match in sorted(
        set(matches), key=lambda m: (m.start, -m.end, -m.score, m.label, m.marker)
    ):
        if match.marker or match.end > max_end:
            retained.append(match)
            max_end = max_end if match.marker else match.end
    return retained
