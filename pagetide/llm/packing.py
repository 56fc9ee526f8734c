"""Pack documents into fixed-length token sequences that follow a target source mixture.

Sources are queues scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each cycle, a
queue adds its quantum to its deficit, emits as many whole tokens as the deficit covers and carries
over the remainder. The number of tokens emitted after any cycle has a closed form, so each task can
compute its part of the global schedule without waiting for other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from pagetide.llm.batches import Columns, with_batch_columns, iter_chunks, map_batches
from pagetide.llm.frames import with_running_total, save, text_or_empty
from pagetide.llm.tokenizing import tokenizer_for
from pagetide.operators.joins import LookupTable
from pagetide.session import get_shuffle_partitions

# Fixed-point scale: quanta and deficits are measured in units of 1 / TOKEN_SCALE tokens.
TOKEN_SCALE = 1 << 16

_BUCKETS_PER_PARTITION = 8
_TURNS_PER_BATCH = 1 << 17
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, source string"
)


@dataclass(frozen=True)
class DeficitRoundRobinSchedule:
    """A deficit round-robin schedule over queues with sizes `tokens` and positive `quanta`."""

    tokens: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, tokens: list[int], weights: list[float], cycle_tokens: int
    ) -> DeficitRoundRobinSchedule:
        shares = np.array(weights, float) / (sum(weights) or 1)
        quanta = np.maximum(np.ceil(shares * cycle_tokens * TOKEN_SCALE), 1).astype(
            np.int64
        )
        return cls(np.array(tokens, np.int64), quanta)

    def cycle_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the zero-based cycle in which `queue` emits the token at `position`."""
        return ((position + 1) * TOKEN_SCALE - 1) // self.quanta[queue]

    def due(self, queue: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens `queue` has emitted after `cycles` cycles."""
        cycles_to_drain = self.cycle_of(queue, self.tokens[queue]) + 1
        token_budget = (
            np.minimum(cycles, cycles_to_drain) * self.quanta[queue] // TOKEN_SCALE
        )
        return np.minimum(token_budget, self.tokens[queue])

    def sent_by_others(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return the total tokens emitted by other queues before `queue` is served in `cycle`."""
        all_queues = np.arange(len(self.tokens))
        batch_size = max(_TURNS_PER_BATCH // len(all_queues), 1)
        totals = np.zeros(len(queue), np.int64)
        for start in range(0, len(queue), batch_size):
            batch = slice(start, start + batch_size)
            current_queue = queue[batch, None]
            emitted = self.due(
                all_queues, cycle[batch, None] + (all_queues < current_queue)
            )
            totals[batch] = emitted.sum(axis=1, where=all_queues != current_queue)
        return totals


def pack_mixture(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    separator_id: int = 1,
    weights: Mapping[str | None, float] | None = None,
    windows_per_cycle: int = 1,
) -> DataFrame:
    """Split documents into pieces and assign each a `sequence_id` and an `offset` in that sequence.

    Each document is encoded as its token ids followed by `separator_id`, `doc_tokens` in total. A
    piece holds `length` tokens beginning at `start`, stored in `ids` as little-endian uint32
    values. Every sequence except the last is full.

    A `source`'s target share is proportional to its token count times its entry in `weights`
    (default 1), so without weights every window follows the corpus distribution. When a queue is
    exhausted, its share is redistributed to the others. Sources too small to contribute a token to
    every window share one queue, in which their documents are shuffled together. A larger
    `windows_per_cycle` produces longer pieces and meets the targets over that many windows.

    Documents are queued in a deterministic pseudo-random order, independent of partitioning. Null
    text is treated as empty and a null source as a separate source. Null ids and duplicate rows get
    no special handling. Other columns are ignored, and empty input produces no pieces.
    """
    weights = weights or {}
    if min(window, windows_per_cycle) < 1 or any(
        weight <= 0 for weight in weights.values()
    ):
        raise ValueError("The window, the cycle and all weights must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    fits_uint16 = max(tokenizer_for(tokenizer_json).highest_id, separator_id) < 1 << 16
    storage_dtype = np.dtype("<u2" if fits_uint16 else "<u4")

    tokenized = save(
        _tokenize_documents(documents, tokenizer_json, separator_id, storage_dtype)
    )
    source_totals = save(
        tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    schedule, queue = _build_schedule(
        source_totals, weights, window * windows_per_cycle
    )
    queued = _with_queue_offsets(tokenized.withColumn("queue", queue))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Tokenization is complete, so free the worker's cached tokenizer and its word cache.
        tokenizer_for.cache_clear()
        for chunk in iter_chunks(batches, "ids"):
            yield _split_into_pieces(chunk, schedule, window, storage_dtype)

    return map_batches(queued, split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return `ids` padded to `window`, `n_tokens` and the offsets of `pieces` per `sequence_id`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(padding_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, 4 * window, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_documents(
    documents: DataFrame,
    tokenizer_json: str,
    separator_id: int,
    storage_dtype: np.dtype,
) -> DataFrame:
    def encode(chunk: pa.RecordBatch) -> Columns:
        ids, lengths = tokenizer_for(tokenizer_json).encode(chunk["text"])
        ids_with_separators = np.insert(
            ids.astype(storage_dtype), np.cumsum(lengths), separator_id
        )
        return {
            "ids": pack_binary(ids_with_separators, lengths_to_bounds(lengths + 1)),
            "doc_tokens": lengths + 1,
        }

    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.xxhash64("doc_id", text_or_empty()).alias("draw"),
        "text",
    )
    passthrough_columns = ["doc_id", "source", "draw"]
    return with_batch_columns(
        rows,
        {"text": text_or_empty()},
        encode,
        "ids binary, doc_tokens bigint",
        passthrough_columns,
    )


def _with_queue_offsets(tokenized: DataFrame) -> DataFrame:
    """Add token offsets, ordering by `queue` and then by the `draw` hash.

    `before` is the global offset of the row's hash bucket, and `ahead` is the row's offset in it.
    """
    bucket_bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(tokenized.sparkSession)
    ).bit_length()
    bucketed = tokenized.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    bucket_keys = ["queue", "bucket"]
    bucket_totals = save(
        bucketed.groupBy(*bucket_keys).agg(F.sum("doc_tokens").alias("tokens"))
    )
    bucket_offsets = LookupTable.of(
        with_running_total(bucket_totals, bucket_keys, "tokens").select(
            *bucket_keys, "before"
        ),
        bucket_keys,
    )
    cumulative_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw", "doc_id", "source")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_in_bucket = F.sum("doc_tokens").over(cumulative_window) - F.col("doc_tokens")
    return (
        bucket_offsets.attach(bucketed)
        .withColumn("ahead", offset_in_bucket)
        .drop("draw")
    )


def _build_schedule(
    source_totals: DataFrame, weights: Mapping[str | None, float], cycle_tokens: int
) -> tuple[DeficitRoundRobinSchedule, Column]:
    """Return the schedule and a column expression that maps each source to its queue index.

    Apart from weighted sources, at most `cycle_tokens` are large enough to be collected to the driver.
    """
    total_tokens = source_totals.agg(F.sum("tokens")).first()[0] or 0
    source = F.col("source")
    has_weight = source.isin(*weights.keys() - {None}) | source.isNull() & F.lit(
        None in weights
    )
    tokens_by_source = dict(
        source_totals.filter(
            has_weight | (F.col("tokens") >= total_tokens / cycle_tokens)
        ).collect()
    )
    names = sorted(tokens_by_source, key=lambda name: (name is None, name))

    queue_tokens = [
        *(tokens_by_source[name] for name in names),
        total_tokens - sum(tokens_by_source.values()),
    ]
    queue_weights = [
        *(tokens_by_source[name] * weights.get(name, 1) for name in names),
        queue_tokens[-1],
    ]
    queue = F.when(F.lit(False), 0)
    for queue_index, name in enumerate(names):
        queue = queue.when(source.eqNullSafe(name), queue_index)
    return DeficitRoundRobinSchedule.of(
        queue_tokens, queue_weights, cycle_tokens
    ), queue.otherwise(len(names))


def _split_into_pieces(
    chunk: pa.RecordBatch,
    schedule: DeficitRoundRobinSchedule,
    window: int,
    storage_dtype: np.dtype,
) -> Columns:
    """Split documents at round-robin turn boundaries, then at window boundaries."""
    queue = chunk["queue"].to_numpy()
    sizes = chunk["doc_tokens"].to_numpy()
    queue_offset = chunk["before"].to_numpy() + chunk["ahead"].to_numpy()
    queue_offset -= lengths_to_bounds(schedule.tokens)[queue]

    first_index = schedule.cycle_of(queue, queue_offset)
    n_turns = schedule.cycle_of(queue, queue_offset + sizes - 1) - first_index + 1
    row, cycle = np.repeat(np.arange(len(chunk)), n_turns), concat_ranges(
        first_index, n_turns
    )
    turn_start = np.maximum(schedule.due(queue[row], cycle) - queue_offset[row], 0)
    turn_end = np.minimum(
        schedule.due(queue[row], cycle + 1) - queue_offset[row], sizes[row]
    )
    row, cycle, turn_start, turn_end = (
        values[turn_end > turn_start] for values in (row, cycle, turn_start, turn_end)
    )
    # The global offset the document's first token would have if it were emitted in this turn.
    base_offset = queue_offset[row] + schedule.sent_by_others(queue[row], cycle)

    first_index = (base_offset + turn_start) // window
    n_pieces = (base_offset + turn_end - 1) // window - first_index + 1
    sequence_id = concat_ranges(first_index, n_pieces)
    row, base_offset, turn_start, turn_end = (
        np.repeat(values, n_pieces)
        for values in (row, base_offset, turn_start, turn_end)
    )
    start = np.maximum(turn_start, sequence_id * window - base_offset)
    length = np.minimum(turn_end, (sequence_id + 1) * window - base_offset) - start

    ids = unpack_binary(chunk["ids"])[0].view(storage_dtype).astype("<u4")
    return {
        **{name: chunk[name].take(row) for name in ("doc_id", "source", "doc_tokens")},
        "start": start,
        "length": length,
        "ids": pack_binary(ids, lengths_to_bounds(length)),
        "sequence_id": sequence_id,
        "offset": base_offset + start - sequence_id * window,
    }
