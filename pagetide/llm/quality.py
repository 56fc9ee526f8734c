"""Filter low-quality documents with two fixed rules and an isolation forest on text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pagetide.llm.arrays import combine_hashes, segment_sums
from pagetide.llm.batches import Columns, with_batch_columns, map_batches
from pagetide.llm.frames import (
    sample_by_hash,
    save,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from pagetide.llm.isolation_forest import IsolationForest
from pagetide.llm.words import NON_WHITESPACE_BYTES, UTF8_START_BYTES, Words, byte_class

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Isolation forest features, each mapped to the tolerance within which values count as similar.
RATIO_FEATURES = {
    "mean_word_length": 1.0,
    "symbols_per_word": 0.05,
    "alphanumeric_share": 0.05,
    "capital_share": 0.1,
    "digit_share": 0.1,
    "punctuation_word_share": 0.05,
    "marked_word_share": 0.05,
    "top_word_share": 0.05,
    "repeated_line_share": 0.2,
    "repeated_word_share": 0.2,
}

_SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
_SPECIAL_CHAR_BYTES = byte_class(rb"[#*$%&|<>!?^~{}\[\]\\]")
_ALPHANUMERIC_BYTES = byte_class(rb"[0-9A-Za-z\xC0-\xFF]")
_DIGIT_BYTES = byte_class(rb"[0-9]")
_UPPERCASE_BYTES = byte_class(rb"[A-Z]")
_NON_NEWLINE_BYTES = byte_class(rb"[^\n]")
_SCORE_BINS = 1000
_SCORING_BATCH_SIZE = 1024


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `COUNT_COLUMNS` and a `ratios` array of `RATIO_FEATURES` per row.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts the words covered by a repeated word trigram.
    """
    output_schema = (
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS) + ", ratios array<double>"
    )
    keyed = documents.select("doc_id", text_hash(), "text")
    return with_batch_columns(
        keyed,
        {"text": text_or_empty()},
        _compute_chunk_statistics,
        output_schema,
        ["doc_id", "text_hash"],
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_fit_rows: int = 25_600,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `anomaly_score`, `text_hash` per row.

    A text fails the fixed rules if it has fewer than `min_words` words or more than
    `max_repeat_percent` percent of its words are repeated. Among the texts that pass, the forest is
    fitted on up to `max_fit_rows` distinct ones labelled with `quality` 1, and the score threshold
    minimizes misclassifications over all labelled ones. With fewer than two positive examples, the
    score is null and only the fixed rules apply.

    Null text has zero words. Duplicate rows and null ids get no special handling. Labels that
    contain a null are ignored, as are other columns, and empty input produces no rows.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    statistics = save(
        compute_rule_statistics(documents).withColumn("base_failed", base_failed)
    )

    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    labelled = statistics.filter(~F.col("base_failed")).join(
        valid_labels.distinct(), "doc_id"
    )
    labelled = save(labelled.select("text_hash", "good", "ratios").distinct())
    examples = sample_by_hash(labelled.filter("good"), F.col("text_hash"), max_fit_rows)

    if len(examples) < 2:
        scored = statistics.withColumn("anomaly_score", F.lit(None).cast("double"))
        threshold = 1.0
    else:
        features = np.array([example["ratios"] for example in examples])
        forest = IsolationForest.fit(features, np.array(list(RATIO_FEATURES.values())))
        scored = _with_anomaly_scores(statistics, forest)
        threshold = _select_threshold(_with_anomaly_scores(labelled, forest))
    is_anomalous = F.coalesce(F.col("anomaly_score") >= threshold, F.lit(False))
    passes_filters = (~F.col("base_failed") & ~is_anomalous).alias("kept")
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_filters,
        "anomaly_score",
        "text_hash",
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of `documents` that pass `evaluate_quality`, unchanged."""
    return exclude_documents(
        documents, evaluate_quality(documents, labels).filter(~F.col("kept"))
    )


def _with_anomaly_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _SCORING_BATCH_SIZE):
                chunk = batch.slice(start, _SCORING_BATCH_SIZE)
                features = (
                    chunk["ratios"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(RATIO_FEATURES))
                )
                yield dict(
                    zip(chunk.schema.names, chunk.columns),
                    anomaly_score=forest.score(features),
                )

    schema = StructType(
        [*statistics.schema, StructField("anomaly_score", DoubleType())]
    )
    return map_batches(statistics, score_batches, schema)


def _select_threshold(labelled: DataFrame) -> float:
    """Return the median of the thresholds with the fewest errors, using a score histogram."""
    score_bin = F.floor(F.col("anomaly_score") * _SCORE_BINS)
    histogram = np.zeros((2, _SCORE_BINS + 2))
    for is_good, bin_index, count in (
        labelled.groupBy("good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_index + 1] = count
    bad_below, good_below = histogram.cumsum(axis=1)
    errors = bad_below + good_below[-1] - good_below
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    n_words = np.diff(words.bounds)
    word_chars = words.total(words.count_bytes(UTF8_START_BYTES))
    n_symbols = words.total(words.count_bytes(_SYMBOL_BYTES))
    n_repeat_words = segment_sums(_flag_repeated_ngrams(words), words.bounds)
    n_lines, n_dup_lines = _count_lines(chunk["text"])

    alphanumeric_counts = words.count_bytes(_ALPHANUMERIC_BYTES)
    text_indices, _, occurrences = words.tally()
    top_word_count = np.zeros(len(chunk), np.int64)
    np.maximum.at(top_word_count, text_indices, occurrences)
    fractions = {
        "mean_word_length": (word_chars, n_words),
        "symbols_per_word": (n_symbols, n_words),
        "alphanumeric_share": (words.total(alphanumeric_counts), word_chars),
        "capital_share": (words.total(words.count_bytes(_UPPERCASE_BYTES)), word_chars),
        "digit_share": (words.total(words.count_bytes(_DIGIT_BYTES)), word_chars),
        "punctuation_word_share": (words.total(alphanumeric_counts == 0), n_words),
        "marked_word_share": (
            words.total(words.count_bytes(_SPECIAL_CHAR_BYTES) > 0),
            n_words,
        ),
        "top_word_share": (top_word_count, n_words),
        "repeated_line_share": (n_dup_lines, n_lines),
        "repeated_word_share": (n_repeat_words, n_words),
    }
    ratios = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(fractions.get, RATIO_FEATURES)
    ]
    counts = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
    return dict(zip(COUNT_COLUMNS, counts), ratios=np.column_stack(ratios).tolist())


def _flag_repeated_ngrams(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Flag the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(
        words.owners[ngram_size - 1 :] == words.owners[: 1 - ngram_size]
    )
    codes = words.codes.view(np.uint64)
    ngram_hashes = words.owners[starts].astype(np.uint64) << np.uint64(32)
    for offset in range(ngram_size):
        ngram_hashes = combine_hashes(ngram_hashes, codes[starts + offset])
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    flags = np.zeros(len(codes), bool)
    flags[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return flags


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = Words.of(texts, _NON_NEWLINE_BYTES)
    has_word = lines.count_bytes(NON_WHITESPACE_BYTES) > 0
    text_indices, codes, _ = lines.tally()
    n_lines = lines.total(has_word)
    return n_lines, n_lines - np.bincount(
        text_indices[has_word[codes]], minlength=len(texts)
    )
