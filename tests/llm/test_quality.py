"""Test rule statistics against a Python reference, and the isolation forest on held-out labels."""

import re
from collections import Counter
from random import Random

import numpy as np

from pagetide.llm.isolation_forest import IsolationForest
from pagetide.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, make_edge_case_documents, text
from tests.samples import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_counts(body):
    words = re.findall("[^ \t-\r]+", body)
    lines = [line for line in body.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", body))
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_counts_and_base_rules_match_python_reference(spark):
    rng = Random(0)
    fragments = [
        "a",
        "A",
        "b#",
        "é\N{GRINNING FACE}",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    repeated_text = f"{text(1, 15)} between {text(1, 15)}"
    texts += [
        text(2, 49),
        text(2, 50),
        f"{repeated_text} {text(3, 29)}",
        f"{repeated_text} {text(3, 28)}",
    ]
    result_df = evaluate_quality(
        make_documents(spark, texts), make_df(spark, [], LABELS_SCHEMA)
    )
    expected = [
        (n, *expected_counts(body), not expected_counts(body)[-1])
        for n, body in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    result_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = result_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(held_out_df.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
        and confusion_matrix[0, False] > 5
    )


def test_detects_outliers_even_in_constant_features():
    features = np.column_stack(
        [np.random.default_rng(0).normal(size=500), np.zeros(500)]
    )
    forest = IsolationForest.fit(features, np.array([0.1, 0.1]))
    inlier, near_inlier, outlier, novelty = forest.score(
        np.array([[0, 0], [0, 0.001], [9, 0], [0, 1]])
    )
    assert max(inlier, near_inlier) < 0.5 < 0.7 < min(outlier, novelty)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = make_df(
        spark,
        [(903, 1), (904, 1), (904, 1), (None, 0), (900, None), (1, 0)],
        LABELS_SCHEMA,
    )
    assert_same_rows(
        drop_low_quality(docs_df, labels_df),
        docs_df.filter("doc_id > 902 OR doc_id IS NULL"),
    )
