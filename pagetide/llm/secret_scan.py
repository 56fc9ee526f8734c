"""Detect credentials with three high-precision regexes and a conditional random field (CRF).

The CRF tagger is trained on corpus excerpts labelled by the regexes, and on synthetic credentials
inserted into those excerpts. It finds secrets in formats and contexts that the regexes miss.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import Columns, with_batch_columns, iter_chunks, map_batches
from pagetide.llm.crf import BEGIN, INSIDE, OUTSIDE, CrfTagger
from pagetide.llm.frames import sample_by_hash, save, text_or_empty
from pagetide.llm.secret_examples import Example, generate_synthetic_examples
from pagetide.llm.secret_features import (
    N_FEATURES,
    extract_token_features,
    tokenize_texts,
)
from pagetide.llm.spans import (
    SPANS_SCHEMA,
    Detector,
    Span,
    sort_by_start,
    detect_spans,
    rewrite,
)

TAGGED_KIND = "tagged"

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        "(?i:passw|secret|token|api_?key)",
        lambda m: len(m[2]) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    Detector("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)

_EXCERPT_MARGIN = 60
_MAX_EXAMPLE_SECRET_LENGTH = 400
_DIGIT_PATTERN = re.compile("[0-9]")
_EXCERPT_KINDS = ("secret", "number", "prose")


def scan_secrets(
    documents: DataFrame,
    tagger: CrfTagger | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, secret `spans`, `n_tagged` and `redacted` text for each row.

    `spans` holds the `SECRET_DETECTORS` matches, plus any tagger spans (kind `tagged`) that are not
    contained in one of them. `n_tagged` counts all tagger spans, and `redacted` is null if there
    are no spans. If `tagger` is omitted, one is trained on `documents`.

    Null text is treated as empty. Null ids and duplicate rows get no special handling. Output
    columns overwrite `keep` columns of the same name. Empty input returns no rows.
    """
    tagger = tagger or fit_tagger(build_training_examples(documents))

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        tagged = tag_secrets(chunk["text"], tagger)
        spans_by_row = list(
            map(_merge_spans, detect_spans(chunk["text"], SECRET_DETECTORS), tagged)
        )
        redacted = [
            _redact_secrets(chunk["text"][row].as_py(), spans) if spans else None
            for row, spans in enumerate(spans_by_row)
        ]
        return {
            "spans": spans_by_row,
            "n_tagged": list(map(len, tagged)),
            "redacted": redacted,
        }

    output_schema = f"spans {SPANS_SCHEMA}, n_tagged bigint, redacted string"
    return with_batch_columns(
        documents, {"text": text_or_empty()}, scan_chunk, output_schema, keep
    )


def tag_secrets(texts: pa.Array, tagger: CrfTagger) -> list[list[Span]]:
    """Return the spans that the tagger labels as secrets in each text."""
    tokens = tokenize_texts(texts)
    tags = tagger.decode(extract_token_features(tokens), tokens.bounds)
    is_span_end = (tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)
    spans_by_row = [[] for _ in range(len(texts))]
    locations = tokens.code_point_spans(
        np.flatnonzero(tags == BEGIN), np.flatnonzero(is_span_end)
    )
    for row, start, end in locations:
        spans_by_row[row].append(Span(TAGGED_KIND, start, end))
    return spans_by_row


def build_training_examples(
    documents: DataFrame, max_excerpts: int = 1500, n_synthetic: int = 2000
) -> list[Example]:
    """Return up to `max_excerpts` labelled document excerpts plus `n_synthetic` synthetic examples.

    Excerpts are sampled by hash across all documents and stratified by kind: a third each from
    around regex-detected secrets, from around numbers, and from plain prose.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            spans_by_row = detect_spans(chunk["text"], SECRET_DETECTORS)
            yield dict(
                zip(
                    ("kind", "text"),
                    zip(
                        *map(_extract_excerpt, chunk["text"].to_pylist(), spans_by_row)
                    ),
                )
            )

    texts = documents.select(text_or_empty().alias("text"))
    excerpts = save(
        map_batches(texts, extract_excerpts, "kind string, text string").distinct()
    )
    max_per_kind = max_excerpts // len(_EXCERPT_KINDS)
    samples_by_kind = (
        sample_by_hash(
            excerpts.filter(F.col("kind") == kind), F.xxhash64("text"), max_per_kind
        )
        for kind in _EXCERPT_KINDS
    )
    sampled_texts = [row["text"] for rows in samples_by_kind for row in rows]
    labelled = [
        Example(text, [_secret_value_bounds(text, span) for span in spans])
        for text, spans in zip(
            sampled_texts,
            detect_spans(pa.array(sampled_texts, pa.string()), SECRET_DETECTORS),
        )
    ]
    clean_texts = [example.text for example in labelled if not example.secrets]
    return [*labelled, *generate_synthetic_examples(clean_texts, n_synthetic)]


def fit_tagger(examples: Sequence[Example]) -> CrfTagger:
    """Train a CRF on BIO tags that mark the tokens overlapping each example's secrets."""
    tokens = tokenize_texts(
        pa.array([example.text for example in examples], pa.string())
    )
    token_indices = np.arange(len(tokens.codes))
    tags, prev_secret = [], None
    for row, start, end in tokens.code_point_spans(token_indices, token_indices):
        overlapping = (
            (row, *bounds)
            for bounds in examples[row].secrets
            if bounds[0] < end and start < bounds[1]
        )
        secret = next(overlapping, None)
        tags.append(
            OUTSIDE if secret is None else INSIDE if secret == prev_secret else BEGIN
        )
        prev_secret = secret
    return CrfTagger.fit(
        extract_token_features(tokens), np.array(tags), tokens.bounds, N_FEATURES
    )


def _extract_excerpt(text: str, spans: list[Span]) -> tuple[str, str]:
    if spans:
        kind, start = "secret", spans[0].start
        end = min(spans[0].end, start + _MAX_EXAMPLE_SECRET_LENGTH)
    elif digit_match := _DIGIT_PATTERN.search(text):
        kind, (start, end) = "number", digit_match.span()
    else:
        kind = "prose"
        start = len(text) // 2
        end = len(text) // 2
    return kind, text[max(start - _EXCERPT_MARGIN, 0) : end + _EXCERPT_MARGIN]


def _secret_value_bounds(text: str, span: Span) -> tuple[int, int]:
    """Return the secret's offsets: only the value for an assignment, otherwise the whole span."""
    if span.kind == "assign":
        return regex.match(_ASSIGNMENT_PATTERN, text, pos=span.start).span(2)
    return span.start, span.end


def _redact_secrets(text: str, spans: list[Span]) -> str:
    return rewrite(
        text, [(*_secret_value_bounds(text, span), "[secret]") for span in spans]
    )


def _merge_spans(sure: list[Span], tagged: list[Span]) -> list[Span]:
    starts = [span.start for span in sure]
    running_max_end = [0, *accumulate((span.end for span in sure), max)]
    return sort_by_start(
        sure
        + [s for s in tagged if running_max_end[bisect_right(starts, s.start)] < s.end]
    )
