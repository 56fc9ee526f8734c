"""Tests for spaced-seed decontamination, checked against brute-force alignment."""

import re
from random import Random

import pytest

from pagetide.llm import decontamination
from pagetide.llm.decontamination import OverlapRule, decontaminate, find_overlaps
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_edge_case_documents,
    generate_words,
    text,
    add_conflicting_columns,
)
from tests.samples import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(texts, items):
    for doc_id, body in enumerate(texts):
        words = re.findall(r"[^\W_]+", body.lower())
        for item_id, item in enumerate(items):
            min_matches = min(len(item), 10)
            for offset in range(-len(item), len(words)) if len(item) >= 6 else ():
                aligned = range(max(-offset, 0), min(len(item), len(words) - offset))
                matches = [i for i in aligned if item[i] == words[i + offset]]
                windows = [
                    (a, b)
                    for a, b in zip(matches, matches[min_matches - 1 :])
                    if b - a < 13
                ]
                if windows:
                    first, last = windows[0][0], windows[-1][1]
                    n_matches = sum(first <= i <= last for i in matches)
                    span = (first + offset, last + offset + 1, first)
                    yield doc_id, item_id, *span, last - first + 1 - n_matches, n_matches / len(
                        item
                    )


@pytest.mark.parametrize("tables", ["small", "too large to broadcast"])
def test_overlaps_match_brute_force(spark, request, tables):
    if tables != "small":
        request.getfixturevalue("nothing_fits_a_broadcast")
    rng = Random(1)
    items = [
        generate_words(100 + n, length)
        for n, length in enumerate([3, 6, 10, 12, 13, 20, 45])
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)[rng.choice([0, 0, 2]) :]
        passage = replace_words(
            item, rng.sample(range(len(item)), rng.randint(0, len(item) // 3))
        )
        prefix, suffix = (text(seed + n, rng.choice([0, 1, 30])) for n in (1000, 2000))
        texts.append(f"{prefix} ({passage.upper().replace(' ', ', ', 2)})\n{suffix}")

    benchmark_df = make_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    expected = list(brute_force_matches(texts, items))
    assert {row[5] for row in expected} >= {0, 1, 2, 3} and len(expected) < len(texts)
    assert_same_rows(
        find_overlaps(make_documents(spark, texts), benchmark_df).drop("text_hash"),
        expected,
    )


def test_drops_passage_with_every_fourth_word_replaced(spark):
    item = generate_words(1, 30)
    df = make_documents(
        spark, [f"{text(2)} {replace_words(item, range(0, 30, 4))}", text(3)]
    )
    benchmark_df = make_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    assert_same_rows(decontaminate(df, benchmark_df), df.filter("doc_id = 1"))


def test_duplicate_items_are_compared_once_per_document(
    spark, monkeypatch, nothing_fits_a_broadcast
):
    original_verify = decontamination._verified
    pair_counts = []

    def verify_spy(pairs_df, rule):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, rule)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    leaked_text = text(-1000, 20)
    df = make_documents(
        spark, [f"{text(n, 20)} {leaked_text}" if n % 3 else text(n) for n in range(90)]
    )
    benchmark_df = make_df(
        spark, [(n, leaked_text) for n in range(200)], BENCHMARK_SCHEMA
    )
    assert_same_rows(decontaminate(df, benchmark_df), df.filter("doc_id % 3 = 0"))
    assert pair_counts == [60]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="spoilt"):
        OverlapRule(masks=("11111",))


def test_handles_edge_case_rows(spark):
    items = [(1, None), (2, ""), (None, text(905)), (4, text(904)), (4, text(904))]
    items.append((5, " ".join(generate_words(903, 400_000)[-20:])))
    benchmark_df = add_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))
    df = make_edge_case_documents(spark)
    overlaps_df = find_overlaps(df, benchmark_df).select("doc_id", "item_id", "doc_end")
    assert_same_rows(overlaps_df, [(None, None, 80), (904, 4, 80), (903, 5, 400_000)])
    assert_same_rows(decontaminate(df, benchmark_df), df.filter("doc_id < 903"))


def test_empty_benchmark_keeps_all_documents(spark):
    df = make_documents(spark, [text(1)])
    assert collect_rows(
        decontaminate(df, make_df(spark, [], BENCHMARK_SCHEMA))
    ) == collect_rows(df)
