"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each shingle set is sorted by ascending frequency. Two sets with enough overlap share at least one
prefix shingle, and at least `n` if the prefixes are extended by `n - 1`. Each document chooses the
`n` that minimizes the estimated cost of scanning postings and verifying candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    find_run_bounds,
)
from pagetide.llm.frames import materialize_with_broadcast_hint, save, text_or_empty
from pagetide.llm.shingles import count_shingles_by_chunk, decode_shared_shingles
from pagetide.operators.graphs import connected_components
from pagetide.operators.joins import LookupTable, null_safe_join
from pagetide.session import get_shuffle_partitions

_TEXT_BYTES_PER_COUNTER = 32 * 1024 * 1024
# Verifying a candidate costs about one posting read, plus one more per this many shingles.
_SHINGLES_PER_POSTING = 32
# Merge hubs first if expanding the matched posting groups adds more rows per document than this.
_CROWDED = 64
_SIGNATURE_WORDS = 8
_POSTING_GROUP_KEYS = ("shingle", "other_hub", "other_size")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their `words`-word shingles have a Jaccard index of at least `percent`%.

    `max_matches` caps the prefix extension. It affects performance only, never the result.
    """

    words: int = 5
    percent: int = 80
    max_matches: int = 6

    def __post_init__(self) -> None:
        if min(self.words, self.max_matches) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Out of range: {self}")


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) for each row.

    Each document is first compared with a candidate hub: the most typical document that matches
    its prefix. Documents linked to the same hub are not compared with each other, so a large group
    of near-duplicates costs one comparison per member. All other candidates are verified.

    Null texts and texts without words match nothing. Rows with a null id also match nothing and
    get a null component. Rows with the same id form one node, but all are returned. Other columns
    are ignored, and empty input produces no rows.
    """
    sets = _build_ordered_shingle_sets(documents, similarity)
    edges = save(_verified(_find_hub_candidates(sets, similarity), sets, similarity))
    prefixes = _assign_hubs(sets, edges.groupBy("doc_id").agg(F.min("other_id")))
    group_matches = _match_posting_groups(prefixes, similarity)
    while _has_excessive_fanout(group_matches, prefixes):
        # A cluster is split across several hubs. Merge them cheaply by comparing each document
        # with the representative of its largest matching posting group.
        representative = F.max_by("delegate", F.struct("members", "delegate")).alias(
            "other_id"
        )
        new_edges = save(
            _verified(
                group_matches.groupBy("doc_id").agg(representative), sets, similarity
            )
        )
        if new_edges.isEmpty():
            break
        edges = edges.unionByName(new_edges)
        prefixes = _assign_hubs(sets, _find_components(edges))
        group_matches = _match_posting_groups(prefixes, similarity)

    remaining_edges = _verified(
        _find_candidate_pairs(group_matches, prefixes, similarity), sets, similarity
    )
    components = LookupTable.of(
        _find_components(edges.unionByName(save(remaining_edges))), ["node"]
    )
    node = F.when(F.col("n_shingles") > 0, F.col("original")).otherwise(F.col("doc_id"))
    members = sets.select("doc_id", "n_shingles", node.alias("node"))
    return components.attach(members, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair once, in either order, as `doc_id`, `other_id` and `jaccard`.

    Exact duplicates are paired only with the copy that has the minimum id, which represents them
    in all other pairs. Edge cases are handled as in `find_near_duplicate_groups`.
    """
    sets = _build_ordered_shingle_sets(documents, similarity)
    prefixes = _select_prefixes(sets).withColumn("hub", F.col("doc_id"))
    candidates = _find_candidate_pairs(
        _match_posting_groups(prefixes, similarity), prefixes, similarity
    )
    exact_duplicates = sets.filter(
        (F.col("doc_id") != F.col("original")) & (F.col("n_shingles") > 0)
    )
    exact_duplicates = exact_duplicates.select(
        "doc_id", F.col("original").alias("other_id"), F.lit(1.0)
    )
    return _verified(candidates, sets, similarity).union(exact_duplicates).distinct()


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each group's minimum-id row unchanged, deduplicating rows with the same id and text."""
    is_duplicate = F.coalesce(F.col("component_id") != F.col("doc_id"), F.lit(False))
    flagged_ids = save(
        find_near_duplicate_groups(documents, similarity)
        .groupBy("doc_id")
        .agg(F.bool_and(is_duplicate).alias("goes"), F.count("*").alias("rows"))
        .filter(F.col("goes") | (F.col("rows") > 1))
    )
    rows = documents.select("doc_id", F.struct("*").alias("document"))
    retained = null_safe_join(
        rows,
        materialize_with_broadcast_hint(flagged_ids.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    repeated_ids = flagged_ids.filter(~F.col("goes")).select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = null_safe_join(
            rows, materialize_with_broadcast_hint(repeated_ids), ["doc_id"], "left_semi"
        )
        deduplicated = repeated_rows.groupBy("doc_id", "document.text").agg(
            F.first("document").alias("document")
        )
        retained = retained.unionByName(deduplicated.drop("text"))
    return retained.select("document.*")


def choose_prefix_match_counts(
    bounds: np.ndarray,
    frequencies: np.ndarray,
    base_lengths: np.ndarray,
    sizes: np.ndarray,
    max_matches: int,
) -> np.ndarray:
    """Return the required number of prefix matches that minimizes each document's estimated cost.

    `base_lengths` is the number of shared shingles in each document's shortest prefix. Shingles of
    similar frequency usually come from one passage and occur in the same documents, so each
    power-of-two frequency band contributes candidates only once. Requiring `n` matches is assumed
    to reduce the candidates by a factor of `n`.
    """
    log_frequencies = np.log2(
        frequencies[concat_ranges(bounds[:-1], base_lengths)]
    ).astype(int)
    bands = owners(lengths_to_bounds(base_lengths)) << 6 | log_frequencies
    bands = bands[find_run_bounds(bands)[:-1]]
    candidates = np.bincount(bands >> 6, 2.0 ** (bands & 63), len(base_lengths))
    verification_cost = candidates * (1 + sizes / _SHINGLES_PER_POSTING)

    matches = np.arange(1, max_matches + 1)
    prefix_ends = (bounds[:-1] + base_lengths)[:, None] + matches - 1
    cumulative_postings = lengths_to_bounds(frequencies - 1)
    scan_cost = (
        cumulative_postings[np.minimum(prefix_ends, bounds[1:, None])]
        - cumulative_postings[bounds[:-1, None]]
    )
    cost = np.where(
        prefix_ends <= bounds[1:, None],
        scan_cost + verification_cost[:, None] / matches,
        np.inf,
    )
    return matches[cost.argmin(axis=1)]


def _build_ordered_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's canonical id (`original`), `n_shingles` and similarity join inputs.

    The inputs are the `shared` shingles, the longest usable `prefix`, the number of `unshared`
    shingles that sort before it, the required number of `matches`, a bitmap `signature` and a
    `typical` score (mean log shingle frequency). The arrays are empty for the many documents with
    too few shared shingles to reach the similarity threshold.
    """
    digest = F.unhex(F.md5(text_or_empty())).alias("digest")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), digest, text_or_empty().alias("text")
    )
    digests = save(
        texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    )
    duplicate_digests = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_digests = LookupTable.of(
        duplicate_digests.filter(F.col("n") > 1).drop("n"), ["digest"]
    )
    canonical_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    texts = duplicate_digests.attach(texts, "left").select(
        "doc_id", canonical_id.alias("original"), "text"
    )

    def build_chunk_sets(messages: pa.Table) -> pa.Table:
        doc_metadata, bounds, keys, frequencies = decode_shared_shingles(messages)
        sizes = doc_metadata["n_shingles"].to_numpy()
        n_shared = np.diff(bounds)
        min_overlap = np.maximum(-(-sizes * similarity.percent // 100), 1)
        base_lengths = np.maximum(n_shared - min_overlap + 1, 0)

        def take_prefixes(lengths: np.ndarray) -> pa.Array:
            lengths = np.where(base_lengths > 0, np.minimum(lengths, n_shared), 0)
            return pa.ListArray.from_arrays(
                lengths_to_bounds(lengths), keys[concat_ranges(bounds[:-1], lengths)]
            )

        log_frequency_sums = np.bincount(
            owners(bounds), np.log(frequencies), len(doc_metadata)
        )
        return pa.table(
            dict(
                zip(doc_metadata.column_names, doc_metadata.columns),
                shared=take_prefixes(n_shared),
                prefix=take_prefixes(base_lengths + similarity.max_matches - 1),
                signature=_compute_bitmap_signatures(bounds, keys, base_lengths > 0),
                unshared=sizes - n_shared,
                matches=choose_prefix_match_counts(
                    bounds, frequencies, base_lengths, sizes, similarity.max_matches
                ),
                typical=log_frequency_sums / np.maximum(sizes, 1),
            )
        )

    total_bytes = digests.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        total_bytes // _TEXT_BYTES_PER_COUNTER,
    )
    schema = (
        "doc_id bigint, original bigint, n_shingles bigint, shared array<bigint>, "
        "prefix array<bigint>, signature array<bigint>, unshared bigint, matches bigint, "
        "typical double"
    )
    messages = count_shingles_by_chunk(texts, similarity.words, num_partitions)
    return save(messages.groupBy("chunk").applyInArrow(build_chunk_sets, schema))


def _compute_bitmap_signatures(
    bounds: np.ndarray, keys: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the symmetric difference size."""
    bitmaps = np.zeros((len(mask), _SIGNATURE_WORDS), np.int64)
    word = (keys >> 38) % _SIGNATURE_WORDS
    bit = keys >> 32 & 63
    np.bitwise_xor.at(bitmaps, (owners(bounds), word), 1 << bit)
    return pa.ListArray.from_arrays(
        lengths_to_bounds(mask * _SIGNATURE_WORDS), bitmaps[mask].ravel()
    )


def _select_prefixes(sets: DataFrame) -> DataFrame:
    return sets.filter(F.size("prefix") > 0).drop("shared", "original")


def _assign_hubs(sets: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the prefixes with a `hub` column: a document known to be in the same component."""
    prefixes = _select_prefixes(sets).join(hubs.toDF("doc_id", "hub"), "doc_id", "left")
    return save(prefixes.withColumn("hub", F.coalesce("hub", "doc_id")))


def _find_components(edges: DataFrame) -> DataFrame:
    graph = edges.select("doc_id", "other_id").toDF("node", "neighbour")
    return connected_components(graph).select("node", "component")


def _is_within_prefix(
    position: str, size: str, overlap: Column, matches: Column | int
) -> Column:
    """Check whether `position` can hold one of the first `matches` of `overlap` common shingles."""
    return F.col(position) < F.col(size) - overlap + matches


def _min_overlap(size_sum_expr: str, similarity: SimilarityConfig) -> Column:
    """Return the overlap two sets need to be similar, given SQL for the sum of their sizes."""
    denominator = 100 + similarity.percent
    return F.expr(
        f"(({size_sum_expr}) * {similarity.percent} + {denominator - 1}) DIV {denominator}"
    )


def _postings(prefixes: DataFrame) -> DataFrame:
    exploded = prefixes.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return exploded.withColumn("position", F.col("position") + F.col("unshared")).drop(
        "prefix"
    )


def _build_probe_postings(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the postings within each document's adaptive prefix."""
    overlap = F.expr(f"(n_shingles * {similarity.percent} + 99) DIV 100")
    in_probe_prefix = _is_within_prefix(
        "position", "n_shingles", overlap, F.col("matches")
    )
    return _postings(prefixes).filter(in_probe_prefix)


def _find_hub_candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pick at most one candidate hub per document.

    Each of the document's posting lists votes for its most typical member, weighted by list length.
    """
    probes = _build_probe_postings(_select_prefixes(sets), similarity)
    posting_lists = probes.groupBy("shingle").agg(
        F.max_by("doc_id", F.struct("typical", "doc_id")).alias("other_id"),
        F.count("*").alias("length"),
    )
    return (
        probes.join(save(posting_lists.filter(F.col("length") > 1)), "shingle")
        .groupBy("doc_id", "other_id", "matches")
        .agg(F.sum("length").alias("weight"), F.count("*").alias("found"))
        .filter(F.col("found") >= F.col("matches"))
        .groupBy("doc_id")
        .agg(F.max_by("other_id", F.struct("weight", "other_id")).alias("other_id"))
        .filter(F.col("doc_id") != F.col("other_id"))
    )


def _build_inverted_index(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the postings used to look up a document as the smaller set of a pair."""
    overlap = _min_overlap("2 * n_shingles", similarity)
    in_index_prefix = _is_within_prefix(
        "position", "n_shingles", overlap, similarity.max_matches
    )
    return (
        _postings(prefixes)
        .filter(in_index_prefix)
        .select(
            "shingle",
            "hub",
            "n_shingles",
            "doc_id",
            "position",
            "signature",
            "unshared",
        )
        .toDF(
            *_POSTING_GROUP_KEYS,
            "other_id",
            "other_position",
            "other_signature",
            "other_unshared",
        )
    )


def _match_posting_groups(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join probes to the posting groups of other hubs, keeping those with enough prefix matches.

    A posting group aggregates the postings with the same shingle, hub and set size. This lets a
    document prune a whole group without being joined to each of its `members`.
    """
    posting_groups = save(
        _build_inverted_index(prefixes, similarity)
        .groupBy(*_POSTING_GROUP_KEYS)
        .agg(
            F.min("other_position").alias("other_position"),
            F.min("other_id").alias("delegate"),
            F.count("*").alias("members"),
        )
    )
    size = F.col("n_shingles")
    other_size = F.col("other_size")
    matches = F.col("matches")
    overlap = _min_overlap("n_shingles + other_size", similarity)
    in_own_prefix = _is_within_prefix("position", "n_shingles", overlap, matches)
    in_other_prefix = _is_within_prefix(
        "other_position", "other_size", overlap, matches
    )
    is_smaller = (other_size < size) | (other_size == size) & (
        F.col("other_hub") < F.col("hub")
    )
    large_enough = 100 * other_size >= similarity.percent * size
    match_count = F.count("*").over(
        Window.partitionBy("doc_id", "other_hub", "other_size")
    )
    return save(
        _build_probe_postings(prefixes, similarity)
        .join(posting_groups, "shingle")
        .filter(F.col("other_hub") != F.col("hub"))
        .filter(is_smaller & large_enough & in_own_prefix & in_other_prefix)
        .withColumn("found", match_count)
        .filter(F.col("found") >= matches)
        .select("doc_id", *_POSTING_GROUP_KEYS, "delegate", "members")
    )


def _has_excessive_fanout(group_matches: DataFrame, prefixes: DataFrame) -> bool:
    extra_postings = group_matches.agg(F.sum(F.col("members") - 1)).first()[0] or 0
    return extra_postings > _CROWDED * prefixes.count()


def _find_candidate_pairs(
    group_matches: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that pass the signature filter and reach the larger set's prefix match count."""
    overlap = _min_overlap("n_shingles + other_size", similarity)
    hamming_distances = (
        F.bit_count(F.col("signature")[word].bitwiseXOR(F.col("other_signature")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    min_difference = sum(hamming_distances, F.col("unshared") + F.col("other_unshared"))
    matched_keys = (
        group_matches.select("other_hub", "other_size")
        .toDF("hub", "n_shingles")
        .distinct()
    )
    return (
        group_matches.join(prefixes, "doc_id")
        .join(
            _build_inverted_index(
                prefixes.join(
                    materialize_with_broadcast_hint(matched_keys), matched_keys.columns
                ),
                similarity,
            ),
            list(_POSTING_GROUP_KEYS),
        )
        .filter(
            _is_within_prefix("other_position", "other_size", overlap, F.col("matches"))
        )
        .filter(
            min_difference <= F.col("n_shingles") + F.col("other_size") - 2 * overlap
        )
        .groupBy("doc_id", "other_id")
        .agg((F.count("*") >= F.min("matches")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates that meet the threshold. Unshared shingles count only towards the union."""
    left_sets = sets.filter(F.size("shared") > 0).select(
        "doc_id", "n_shingles", "shared"
    )
    right_sets = left_sets.toDF("other_id", "other_size", "other_shared")
    # Wrapping it in a generator stops the filter from recomputing the intersection per reference.
    intersection = F.explode(
        F.array(F.size(F.array_intersect("shared", "other_shared")))
    )
    intersection_size = F.col("common").cast("bigint")
    union_size = F.col("n_shingles") + F.col("other_size") - intersection_size
    return (
        candidates.join(left_sets.hint("merge"), "doc_id")
        .join(right_sets.hint("merge"), "other_id")
        .withColumn("common", intersection)
        .filter(100 * intersection_size >= similarity.percent * union_size)
        .select("doc_id", "other_id", (intersection_size / union_size).alias("jaccard"))
    )
