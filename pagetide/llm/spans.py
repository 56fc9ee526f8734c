"""Regex-based span detection and replacement. Offsets are in code points and end-exclusive."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost non-overlapping matches of `pattern`, filtered by `accepts`.

    `hint` is a simple RE2 prefilter pattern that must occur in every accepted match. Texts that
    match no hint are never converted from Arrow to Python strings.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[regex.Match], bool] = bool


def detect_spans(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Span]]:
    """Return the spans in each text, sorted by start offset and then by detector order."""
    spans_by_row = [[] for _ in range(len(texts))]
    prefilter_pattern = "|".join(f"(?:{detector.hint})" for detector in detectors)
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    )
    candidate_texts = texts.take(candidate_rows)
    for detector in detectors:
        pattern = regex.compile(detector.pattern)
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, detector.hint)
        ).to_pylist():
            matches = filter(detector.accepts, pattern.finditer(texts[row].as_py()))
            spans_by_row[row] = sort_by_start(
                [*spans_by_row[row], *(Span(detector.kind, *m.span()) for m in matches)]
            )
    return spans_by_row


def sort_by_start(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span.start)


def rewrite(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits. Overlapping edits merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def rewrite_all(
    texts: pa.Array, edits: Sequence[Sequence[tuple[int, int, str]]]
) -> pa.Array:
    """Apply each row's edits to the corresponding text."""
    edited_texts = [
        rewrite(texts[row].as_py(), row_edits)
        for row, row_edits in enumerate(edits)
        if row_edits
    ]
    has_edits = pa.array([bool(row_edits) for row_edits in edits], pa.bool_())
    return pc.replace_with_mask(texts, has_edits, pa.array(edited_texts, texts.type))
