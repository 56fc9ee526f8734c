"""Test the array helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm.arrays import hash_strings
from pagetide.llm.batches import (
    BATCH_BYTES,
    CHUNK_BYTES,
    CHUNK_ROWS,
    iter_chunks,
    map_batches,
)
from pagetide.llm.frames import with_running_total
from pagetide.llm.words import Words
from pagetide.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.samples import make_df


@settings(deadline=None)
@given(
    st.lists(st.text("ab \t\n\x0b\x1f\xa0é\N{GRINNING FACE}", max_size=12), max_size=6)
)
def test_words_and_spans_match_regex_reference(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    indices = np.arange(len(words.codes))
    expected = [
        (n, m) for n, text in enumerate(texts) for m in re.finditer("[^ \t-\r]+", text)
    ]
    assert list(words.spellings[words.codes]) == [match[0] for _, match in expected]
    assert words.code_point_spans(indices, indices) == [
        (n, *match.span()) for n, match in expected
    ]


def test_string_hashes_are_distinct_and_order_independent():
    strings = [f"{n:b}" for n in range(200_000)] + ["\0" * n for n in range(40)]
    strings += ["aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert np.array_equal(hash_strings(pa.array(strings[::-1])), hashes[::-1])


def test_chunks_preserve_rows_and_respect_size_limits():
    texts = [""] * 40_000 + ["a" * (CHUNK_BYTES + 1)] + ["b" * 1000] * 5000
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(c) <= CHUNK_ROWS and sum(map(len, c[:-1])) <= CHUNK_BYTES for c in chunks
    )


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n bigint"
    )
    assert max(size for (size,) in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_running_total_accumulates_across_range_partitions(spark):
    df = make_df(
        spark, [(n, n) for n in reversed(range(200))], "place int, weight bigint"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_total(df, ["place"], "weight")
    assert_same_rows(totals_df, [(n, n, n * (n - 1) // 2, 19_900) for n in range(200)])
