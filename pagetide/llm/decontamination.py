"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) is a mask such as `110111`: words at the 1 positions are
hashed and words at the 0 positions are ignored. A hash shared by a document and a benchmark item
gives a candidate alignment, which is then verified word by word. Everything runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import (
    DOCUMENT_KEY,
    materialize_with_broadcast_hint,
    save,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from pagetide.operators.joins import LookupTable, get_broadcast_budget, null_safe_join

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# Each Bloom filter block is one row holding the block index and a 64-bit bitmask.
_BLOOM_BLOCK_BYTES = 16
_NUM_SALTS = 16


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A passage overlaps if at most `substitutions` of `window` aligned words differ.

    Items shorter than `window - substitutions` words must match in full. Items shorter than
    `min_item_words` are ignored as common phrases. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 3
    min_item_words: int = 6
    masks: tuple[str, ...] = ("111101", "1100111", "110001011")

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("No mask fits into the shortest item")
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(
                all(start + offset not in replaced for offset in _mask_offsets(mask))
                for mask in self.masks
                for start in range(self.window - len(mask) + 1)
            ):
                raise ValueError(f"Every mask is spoilt by substitutions at {replaced}")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment where a document overlaps a benchmark item (`item_id`, `text`).

    Columns are `doc_id`, `item_id`, the word range `doc_start` to `doc_end` (0-based, end exclusive),
    the corresponding `item_start`, the number of `substitutions`, the fraction of item words matched
    (`item_share`) and the document's `text_hash`. Words are lowercased runs of letters and digits.

    Null and empty texts never match. Null ids are preserved, duplicate rows are reported once,
    and other columns are ignored. The result is empty if either input is empty.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = items.select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        _split_words().alias("words"),
    )
    items = LookupTable.of(
        items.filter(F.size("words") >= rule.min_item_words), ["item"]
    )

    alignments = _find_candidate_alignments(documents, items.rows, rule)
    candidates = null_safe_join(
        documents.select("doc_id", text_hash(), "text"), alignments, DOCUMENT_KEY
    )
    start, shift = F.col("start"), F.col("shift")
    excerpts = (
        candidates.select(*DOCUMENT_KEY, "alignments", _split_words().alias("words"))
        .select(*DOCUMENT_KEY, "words", F.inline("alignments"))
        .withColumn(
            "excerpt", F.slice("words", start + shift + 1, F.col("end") - start)
        )
        .drop("words")
    )
    return _verified(items.attach(excerpts), rule).distinct()


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the `documents` flagged by `find_overlaps` and return the rest unchanged."""
    # A constant id deduplicates items by text, so each text is compared with a document only once.
    overlaps = find_overlaps(
        documents, benchmark.select(F.lit(0).alias("item_id"), "text"), rule
    )
    return exclude_documents(documents, overlaps.select(*DOCUMENT_KEY).distinct())


def _split_words() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty()), _WORD_SEPARATOR_PATTERN), ""
    )


def _compute_seed_hashes(
    texts: DataFrame, keys: tuple[str, ...], rule: OverlapRule
) -> DataFrame:
    """Compute the `seed` hash of each mask at every `position` in `words` where the mask fits."""
    position = F.col("position")
    length = F.size("words")
    hashes = [
        F.when(
            position + len(mask) <= length,
            F.xxhash64(
                F.lit(mask_id),
                *(F.get("words", position + i) for i in _mask_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(rule.masks)
    ]
    return (
        texts.select(
            *keys, "words", F.explode(F.sequence(F.lit(0), length)).alias("position")
        )
        .select(*keys, "position", F.explode(F.array(*hashes)).alias("seed"))
        .filter(F.col("seed").isNotNull())
    )


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter `doc_seeds` with a blocked Bloom filter of `item_seeds` before any shuffle.

    The filter is sized to the broadcast budget; only non-empty blocks are broadcast.
    """
    seed = F.col("seed")
    block = F.pmod(
        seed,
        F.lit(
            max(get_broadcast_budget(doc_seeds.sparkSession) // _BLOOM_BLOCK_BYTES, 1)
        ),
    )
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bitmask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, i) for i in bit_positions)
    )
    bloom_filter = item_seeds.groupBy(block.alias("block")).agg(
        F.bit_or(bitmask).alias("known")
    )
    might_contain = (block == F.col("block")) & (
        F.col("known").bitwiseAND(bitmask) == bitmask
    )
    return doc_seeds.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _join_on_seed(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join on `seed`, by broadcast if possible, else with salting to reduce skew from common passages."""
    if LookupTable.of_stored(item_seeds, ()).is_small:
        return doc_seeds.join(F.broadcast(item_seeds), "seed")
    salted = doc_seeds.withColumn(
        "salt", F.pmod(F.hash(*DOCUMENT_KEY), F.lit(_NUM_SALTS))
    )
    replicated = item_seeds.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), ["seed", "salt"]).drop("salt")


def _find_candidate_alignments(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """For each document with seed hits, collect every `item`, `shift` and item word range to verify."""
    item_seeds = save(
        _compute_seed_hashes(items, ("item",), rule).withColumnRenamed(
            "position", "item_position"
        )
    )
    doc_words = documents.select("doc_id", text_hash(), _split_words().alias("words"))
    doc_seeds = _apply_bloom_filter(
        _compute_seed_hashes(doc_words, DOCUMENT_KEY, rule), item_seeds
    )

    shift = (F.col("position") - F.col("item_position")).alias("shift")
    hits = (
        _join_on_seed(doc_seeds, item_seeds)
        .groupBy(*DOCUMENT_KEY, "item", shift)
        .agg(
            F.min("item_position").alias("first"), F.max("item_position").alias("last")
        )
    )
    start = F.greatest(F.col("first") - rule.window, -F.col("shift"), F.lit(0)).alias(
        "start"
    )
    alignment = F.struct(
        "item", "shift", start, (F.col("last") + rule.window).alias("end")
    )
    return materialize_with_broadcast_hint(
        hits.groupBy(*DOCUMENT_KEY).agg(F.collect_list(alignment).alias("alignments"))
    )


def _verified(pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the excerpts where enough words in at least one window match the item's `words`."""
    start = F.col("start")
    match_positions = F.col("agreeing")
    min_matches = F.least(F.size("words"), F.lit(rule.window - rule.substitutions))
    positions_or_null = F.transform(
        "excerpt", lambda word, i: F.when(word == F.get("words", start + i), start + i)
    )
    spans = F.transform(
        match_positions,
        lambda first, i: F.struct(
            first.alias("first"),
            F.get(match_positions, i + min_matches - 1).alias("last"),
        ),
    )
    windows = F.filter(spans, lambda span: span["last"] - span["first"] < rule.window)
    overlap_span = F.struct(
        F.array_min("windows.first").alias("first"),
        F.array_max("windows.last").alias("last"),
    )
    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    match_count = F.size(
        F.filter(match_positions, lambda pos: pos.between(first, last))
    )
    return (
        pairs.withColumn("agreeing", F.array_compact(positions_or_null))
        .withColumn("windows", windows)
        # The generator blocks predicate pushdown, which would duplicate the comparison in the filter.
        .select("*", F.inline(F.array(overlap_span)))
        .filter(first.isNotNull())
        .select(
            "doc_id",
            "item_id",
            (first + shift).alias("doc_start"),
            (last + shift + 1).alias("doc_end"),
            first.alias("item_start"),
            (last - first + 1 - match_count).alias("substitutions"),
            (match_count / F.size("words")).alias("item_share"),
            "text_hash",
        )
    )
