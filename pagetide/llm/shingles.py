"""Word shingles per document, ordered by ascending exact document frequency in the corpus.

Shingles are shuffled as packed binary messages rather than as rows. Each chunk of documents sends
every counting task the distinct shingles in that task's hash range, and gets back those that occur
in more than one document. A shingle is sent to its counting task at most once per chunk, so
frequent shingles do not cause skew.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    pack_binary,
    concat_ranges,
    find_run_bounds,
    segment_sums,
    unpack_binary,
)
from pagetide.llm.batches import Columns, iter_chunks, map_batches
from pagetide.llm.words import Words

# For each shingle hash in `keys`, `marks` holds the chunk-local index of the only document that
# contains it, or the negated document count if several do. In the latter case the document indices
# bypass counting: they are sent in the one message per chunk whose `roster` lists its documents.
_MESSAGE_SCHEMA = (
    "counter int, chunk bigint, keys binary, marks binary, frequencies binary, "
    "roster array<struct<doc_id: bigint, original: bigint, n_shingles: bigint>>"
)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (64-bit shingle hash, text index) pairs, sorted by hash and then index.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but
    fewer than `shingle_size` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(word_counts + shingle_size - 1)
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes[
        words.codes
    ]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(padded_bounds[:-1], shingle_counts)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        keys = combine_hashes(keys, padded_hashes[starts + offset])

    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int16), shingle_counts)[
        order
    ]
    is_distinct = np.ones(len(keys), bool)
    is_distinct[1:] = (keys[1:] != keys[:-1]) | (text_indices[1:] != text_indices[:-1])
    return keys[is_distinct], text_indices[is_distinct]


def count_shingles_by_chunk(
    texts_df: DataFrame, shingle_size: int, num_partitions: int
) -> DataFrame:
    """Count shingles and return the messages that `decode_shared_shingles` decodes per `chunk`.

    `texts_df` has the columns `doc_id`, `original` and `text`. Only rows where `doc_id` equals
    `original` are counted.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        task_context = TaskContext.get()
        chunk_ids = count(task_context.partitionId() << 32)
        for chunk, chunk_id in zip(iter_chunks(batches), chunk_ids):
            yield from _build_count_requests(
                chunk, chunk_id, shingle_size, num_partitions
            )

    # Sort so that a retried task produces the same chunks as the attempt it replaces.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    requests_df = map_batches(sorted_df, build_requests, _MESSAGE_SCHEMA)
    return map_batches(
        requests_df.repartitionById(num_partitions, F.col("counter")),
        _build_count_responses,
        _MESSAGE_SCHEMA,
    )


def decode_shared_shingles(
    messages: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's documents and the bounds, hashes and frequencies of their shared shingles."""
    is_roster = pc.is_valid(messages["roster"])
    roster_message = messages.filter(is_roster)
    responses = messages.filter(pc.invert(is_roster))
    keys = _decode_binary_column(responses, "keys", np.uint64)
    marks = _decode_binary_column(responses, "marks", np.int16)
    frequencies = _decode_binary_column(responses, "frequencies", np.uint32)

    key_order = np.argsort(keys)
    multi_doc_indices = key_order[
        np.searchsorted(
            keys[key_order], _decode_binary_column(roster_message, "keys", np.uint64)
        )
    ]
    key_indices = np.concatenate([np.flatnonzero(marks >= 0), multi_doc_indices])
    doc_indices = np.concatenate(
        [marks[marks >= 0], _decode_binary_column(roster_message, "marks", np.int16)]
    )
    key_indices = key_indices[
        np.lexsort((keys[key_indices], frequencies[key_indices], doc_indices))
    ]

    documents = pa.Table.from_struct_array(roster_message["roster"][0].values)
    bounds = lengths_to_bounds(np.bincount(doc_indices, minlength=len(documents)))
    return (
        documents,
        bounds,
        keys[key_indices].view(np.int64),
        frequencies[key_indices].astype(np.int64),
    )


def _decode_binary_column(
    messages: pa.Table, column_name: str, dtype: type
) -> np.ndarray:
    return np.frombuffer(b"".join(messages[column_name].to_numpy()), dtype)


def _build_count_requests(
    chunk: pa.RecordBatch, chunk_id: int, shingle_size: int, num_partitions: int
) -> Iterator[Columns]:
    keys, doc_indices = compute_shingle_sets(chunk["text"], shingle_size)
    shingle_counts = np.bincount(doc_indices, minlength=len(chunk))
    documents = chunk.select(["doc_id", "original"]).append_column(
        "n_shingles", pa.array(shingle_counts)
    )
    is_original = pc.equal(chunk["doc_id"], chunk["original"]).fill_null(False)
    is_counted = is_original.to_numpy(zero_copy_only=False)[doc_indices]
    keys = keys[is_counted]
    doc_indices = doc_indices[is_counted]

    run_bounds = find_run_bounds(keys)
    local_counts = np.diff(run_bounds)
    is_multi_doc = np.repeat(local_counts > 1, local_counts)
    yield {
        "counter": [sum(divmod(chunk_id, 1 << 32)) % num_partitions],
        "chunk": [chunk_id],
        "keys": [keys[is_multi_doc].tobytes()],
        "marks": [doc_indices[is_multi_doc].tobytes()],
        "frequencies": [None],
        "roster": pa.ListArray.from_arrays(
            [0, len(chunk)], documents.to_struct_array()
        ),
    }

    marks = np.where(
        local_counts > 1, -local_counts, doc_indices[run_bounds[:-1]]
    ).astype(np.int16)
    keys = keys[run_bounds[:-1]]
    shift = np.uint64(32)
    partition_ids = ((keys >> shift) * np.uint64(num_partitions) >> shift).astype(
        np.int32
    )
    bounds = find_run_bounds(partition_ids)
    yield {
        "counter": partition_ids[bounds[:-1]],
        "chunk": np.full(len(bounds) - 1, chunk_id),
        "keys": pack_binary(keys, bounds),
        "marks": pack_binary(marks, bounds),
        "frequencies": [None] * (len(bounds) - 1),
        "roster": [None] * (len(bounds) - 1),
    }


def _build_count_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count one hash range and yield each request's shingles that occur in multiple documents."""
    requests = []
    for batch in batches:
        is_roster = pc.is_valid(batch["roster"])
        yield dict(zip(batch.schema.names, batch.filter(is_roster).columns))
        requests.append(batch.filter(pc.invert(is_roster)))
    requests = [batch for batch in requests if len(batch)]
    if not requests:
        return

    shared_keys, frequencies = _count_shared_hashes(pa.Table.from_batches(requests))
    for batch in requests:
        data, bounds = unpack_binary(batch["keys"])
        keys = data.view(np.uint64)
        marks = unpack_binary(batch["marks"])[0].view(np.int16)
        key_indices = np.minimum(
            np.searchsorted(shared_keys, keys), len(shared_keys) - 1
        )
        is_shared = (
            shared_keys[key_indices] == keys
            if len(shared_keys)
            else np.zeros(len(keys), bool)
        )
        bounds = lengths_to_bounds(segment_sums(is_shared, bounds // keys.itemsize))
        yield dict(
            zip(batch.schema.names, batch.columns),
            keys=pack_binary(keys[is_shared], bounds),
            marks=pack_binary(marks[is_shared], bounds),
            frequencies=pack_binary(frequencies[key_indices[is_shared]], bounds),
        )


def _count_shared_hashes(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes found in two or more documents, and their document frequencies."""
    keys = _decode_binary_column(requests, "keys", np.uint64)
    marks = _decode_binary_column(requests, "marks", np.int16)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    shared_keys, key_indices = np.unique(
        np.concatenate([duplicate_keys, keys[marks < 0]]), return_inverse=True
    )
    extra_counts = np.concatenate([np.ones(len(duplicate_keys)), -marks[marks < 0] - 1])
    frequencies = 1 + np.bincount(key_indices, extra_counts)
    return shared_keys, np.minimum(frequencies, np.iinfo(np.uint32).max).astype(
        np.uint32
    )
