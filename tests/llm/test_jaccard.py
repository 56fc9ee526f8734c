"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext

from pagetide.llm import jaccard, queries
from pagetide.llm.jaccard import (
    SimilarityConfig,
    choose_prefix_match_counts,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_edge_case_documents,
    generate_words,
    run_sql,
)


def shingles(text, size):
    words = re.findall(b"[^ \t-\r]+", text.encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield id_a, id_b, len(a & b) / len(a | b)


def generate_near_duplicates(seed):
    """Generate texts near the threshold: edited, truncated, extended, shifted and very short."""
    rng = Random(seed)
    common_prefix = generate_words(-1, 25)
    texts = [
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    for group_id in range(14):
        words = common_prefix * (group_id % 2) + generate_words(
            group_id, rng.choice([12, 40, 150])
        )
        for _ in range(rng.choice([1, 4, 40])):
            excerpt = words[
                rng.randrange(3) : len(words) - rng.randrange(len(words) // 6)
            ]
            texts.append(
                replace_words(
                    excerpt, rng.sample(range(len(excerpt)), rng.randrange(4))
                )
            )
    texts += [
        " ".join(generate_words(99, 300)[start : start + 100])
        for start in range(0, 200, 6)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, crowded",
    [(SimilarityConfig(4, 85), 10**9), (SimilarityConfig(2, 50, max_matches=12), 0)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, crowded):
    monkeypatch.setattr(jaccard, "_CROWDED", crowded)
    texts = generate_near_duplicates(similarity.percent)
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    component_ids = list(range(len(texts)))
    for id_a, id_b, _ in brute_force_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted((component_ids[id_a], component_ids[id_b]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]

    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts).repartition(3), similarity
    )
    assert_same_rows(
        groups_df, list(zip(range(len(texts)), map(len, shingle_sets), component_ids))
    )


def test_pairs_match_brute_force_after_task_retry(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    texts = list(dict.fromkeys(generate_near_duplicates(0)))
    expected = list(
        brute_force_similar_pairs([shingles(text, 5) for text in texts], 80)
    )
    duplicated_id = expected[0][0]
    df = make_documents(spark, [*texts, texts[duplicated_id]]).repartition(2)
    flaky_df = df.mapInArrow(fail_at_end_of_first_attempt, df.schema)
    actual = collect_rows(find_similar_pairs(flaky_df))
    undirected_pairs = [(*sorted(pair), score) for *pair, score in actual]
    assert_same_rows(undirected_pairs, [*expected, (duplicated_id, len(texts), 1.0)])


def test_large_groups_of_near_duplicates_and_near_misses_need_few_comparisons(
    spark, monkeypatch
):
    rng = Random(0)
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    truncated = [
        " ".join([*generate_words(1, 200)[: 160 + n % 40], f"n{n}"])
        for n in range(2000)
    ]
    templated = [
        replace_words(generate_words(2, 150), rng.sample(range(150), 2))
        for _ in range(500)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, truncated + templated), SimilarityConfig(4, 85)
    )
    assert groups_df.filter("component_id = 0").count() == len(truncated)
    assert sum(pair_counts) < 0.03 * 2000**2 / 2


def test_prefix_extends_over_rare_shingles_only():
    frequencies = np.array(
        [*[2] * 10, 2, 2, 2, *[9000] * 7, 2, 2, *[9000] * 8, 2, 2, 2]
    )
    offsets = np.array([0, 10, 20, 30, 33])
    base_lengths = np.full(4, 2)
    sizes = np.full(4, 1000)
    assert choose_prefix_match_counts(
        offsets, frequencies, base_lengths, sizes, 6
    ).tolist() == [6, 2, 1, 2]


def test_query_matches_sql_without_broadcast_joins(
    spark, data_dir, nothing_fits_a_broadcast
):
    expected = run_sql(queries.DUPLICATE_GROUPS_SQL, data_dir)
    assert_same_rows(queries.duplicate_groups(spark, data_dir), expected)


def test_handles_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    assert_same_rows(drop_near_duplicates(df), df.distinct())
