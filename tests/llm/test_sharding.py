"""Test Hilbert curve properties, shard balance and data skipping."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from pagetide.llm import queries
from pagetide.llm.sharding import (
    assign_hilbert_shards,
    compute_shard_ranges,
    with_curve_index,
    write_shards,
)
from pagetide.session import temporary_settings
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, list_data_files, collect_rows
from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.samples import make_df


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("axes, bits", [("x", 4), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    schema = ", ".join(f"{name} bigint" for name in ("number", *axes))
    points_df = make_df(
        spark, [(cell_id, *cell) for cell_id, cell in enumerate(cells)], schema
    )
    path = sorted(
        (index, cells[n])
        for n, index in collect_rows(with_curve_index(points_df, list(axes), bits))
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in pairwise(path)
    )


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    rng = Random(0)
    rows = [
        (n, f"site{rng.randrange(100):02}", rng.paretovariate(1)) for n in range(4000)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, site string, weight double")
    sharded_df = assign_hilbert_shards(docs_df, ["site", "weight"], 36)
    ranges_df = compute_shard_ranges(sharded_df, ["site", "weight"])
    assert ranges_df.filter("'site40' BETWEEN site.low AND site.high").count() <= 12
    assert ranges_df.filter("1.5 BETWEEN weight.low AND weight.high").count() <= 12

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_file = [
        pq.read_table(file)["slot"].to_pylist() for file in list_data_files(tmp_path)
    ]
    assert len(slots_by_file) == 36 and all(
        slots == list(range(len(slots))) for slots in slots_by_file
    )


def test_skewed_cell_is_split_across_shards_in_key_order(spark):
    rows = [(n, "hot", 1) if n % 2 else (n, f"s{n % 7}", n) for n in range(1000)]
    docs_df = make_df(
        spark, rows, "doc_id bigint, source string, size bigint"
    ).repartition(5)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_hilbert_shards(docs_df, ["source", "size"], 24)
    assert_balanced_and_contiguous(sharded_df, 24)
    sort_keys = collect_rows(
        sharded_df.orderBy("shard", "slot").select("curve_index", "doc_id")
    )
    assert sort_keys == sorted(sort_keys)


def test_manifest_lists_size_and_checksum_of_every_document(spark, data_dir):
    manifest_df = queries.shard_manifest(spark, data_dir)
    assert_balanced_and_contiguous(manifest_df, queries.NUM_SHARDS)
    texts = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [(n, len(body.encode()) + 8, crc32(body.encode())) for n, body in texts]
    assert_same_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    sharded_df = assign_hilbert_shards(docs_df, ["source", "lang", "a.b"], 24)
    assert_balanced_and_contiguous(sharded_df, 24)
    assert_same_rows(
        sharded_df.drop("curve_index", "shard", "slot"), docs_df.drop("shard", "slot")
    )
    assert (
        collect_rows(
            assign_hilbert_shards(make_documents(spark, []), ["source", "n_chars"], 24)
        )
        == []
    )
