"""Redirect suggestions for titles at edit distance 1 from a more popular title.

Two titles match if they differ at a single position, which one of them may lack. Each title
therefore yields two patterns, one of its own length and one a position longer, and titles are
grouped by their prefix and suffix around a wildcard segment of the pattern. A segment is split
further only if another title shares that prefix and suffix, so long titles are cheap. No pairwise
join is needed: all titles in a group with a single wildcard position match each other.

A segment has a `width`, the title's `text` within it, and a hash of everything outside it, `rest`.
Splitting only ever subdivides a group, so it runs within the partition, without another shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.plans.popularity import page_totals
from pagetide.schema import PAGE_KEY
from pagetide.workspace import store

# Split rounds per shuffle and fan-out per split. Together they reduce a width of 64 to 1.
_SPLIT_ROUNDS = 3
_SEGMENTS_PER_SPLIT = 4

_SEGMENTS_PER_TASK = 1_000_000
# Segments are counted per hash bucket to detect skewed groups that are too large for one task.
_NUM_BUCKETS = 8192
MAX_GROUP_SIZE = 50_000


def suggest_redirects(
    records: DataFrame, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Suggest a redirect for each page whose project has a matching title with more hits.

    Titles match if inserting, deleting or replacing one code point turns one into the other.
    The target is the match with the most hits, with ties broken by ascending title. Groups of more
    than `max_group_size` similar titles are split across tasks, which does not affect the result.
    """
    # `standing` is a surrogate key that follows this sort order and is shuffled in place of the title.
    sorted_pages = page_totals(records).orderBy(
        F.desc("total_hits"), "page_title", "project_code"
    )
    pages = store(sorted_pages.withColumn("standing", F.monotonically_increasing_id()))

    title_length = F.length("page_title")
    patterns = pages.select(
        "standing",
        F.xxhash64("project_code").alias("rest"),
        F.col("page_title").alias("text"),
        F.explode(F.array(title_length, title_length + 1)).alias("width"),
    )
    width = F.col("width")
    initial_segments = _split_segments(patterns.filter(width > 0), F.lit(2))
    candidates = segments = _find_candidate_segments(
        _repartition_by_group(initial_segments, max_group_size)
    )
    while not segments.filter(width > 1).isEmpty():
        segments = _find_candidate_segments(
            _repartition_by_group(segments.filter(width > 1), max_group_size)
        )
        candidates = candidates.unionByName(segments)

    best_matches = (
        candidates.filter((width == 1) & (F.col("target") < F.col("standing")))
        .groupBy("standing")
        .agg(F.min("target").alias("target"))
    )
    return _join_titles(best_matches, pages).filter(
        F.col("target_hits") > F.col("total_hits")
    )


def _split_segments(segments: DataFrame, num_parts: Column) -> DataFrame:
    """Split each segment into parts and hash each part's prefix and suffix into its `rest`."""
    width = F.col("width")
    low = F.col("low")
    step = F.col("step")
    high = F.least(low + step, width)
    prefix = F.left("text", low)
    suffix = F.right("text", width - high)
    missing_chars = width - F.length("text")
    return (
        segments.withColumn("step", F.ceil(width / num_parts).cast("int"))
        .withColumn("low", F.explode(F.sequence(F.lit(0), width - 1, step)))
        .withColumns(
            {
                "rest": F.xxhash64("rest", width, prefix, suffix),
                "text": F.substring("text", low + 1, high - low - missing_chars),
                "width": high - low,
            }
        )
        .drop("step", "low")
    )


def _repartition_by_group(segments: DataFrame, max_group_size: int) -> DataFrame:
    """Repartition segments by `group`, after splitting the segments of skewed groups.

    A group of width 1 has at most one title per code point, so the alphabet bounds its size.
    """
    bucket = F.when(F.col("width") > 1, F.pmod("rest", F.lit(_NUM_BUCKETS)))
    while True:
        bucket_counts = dict(segments.groupBy(bucket).count().collect())
        total_segments = sum(bucket_counts.values())
        skew_threshold = max_group_size + 2 * total_segments / _NUM_BUCKETS
        skewed_ids = [
            bucket_id
            for bucket_id, n in bucket_counts.items()
            if bucket_id is not None and n > skew_threshold
        ]
        if not skewed_ids:
            break
        segments = _split_segments(
            segments, F.when(bucket.isin(skewed_ids), _SEGMENTS_PER_SPLIT).otherwise(1)
        )

    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_segments / _SEGMENTS_PER_TASK))
    return segments.withColumnRenamed("rest", "group").repartition(
        num_partitions, "group"
    )


def _find_candidate_segments(partitioned_segments: DataFrame) -> DataFrame:
    """Return sub-segments whose prefix and suffix are shared, with the top-ranked page as `target`."""
    match_window = Window.partitionBy("group", "rest")

    def drop_singletons(df: DataFrame) -> DataFrame:
        with_counts = df.withColumn("titles", F.count("*").over(match_window))
        return with_counts.filter(F.col("titles") > 1).drop("titles")

    segments = drop_singletons(
        partitioned_segments.withColumn("rest", F.xxhash64("group"))
    )
    for _ in range(_SPLIT_ROUNDS):
        segments = drop_singletons(
            _split_segments(segments, F.lit(_SEGMENTS_PER_SPLIT))
        )
    best_target = F.min("standing").over(match_window)
    return store(
        segments.select(
            "standing", "rest", "text", "width", best_target.alias("target")
        )
    )


def _join_titles(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """Look up the source and target page of each match in a single pass over `pages`."""
    lookup_keys = matches.select(
        F.col("standing").alias("choice"),
        F.explode(F.array("standing", "target")).alias("standing"),
    )
    is_source = F.col("standing") == F.col("choice")

    def max_where(name: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.col(name)))

    return (
        pages.join(lookup_keys, "standing")
        .groupBy("choice")
        .agg(
            *(
                max_where(name, is_source).alias(name)
                for name in (*PAGE_KEY, "total_hits")
            ),
            max_where("page_title", ~is_source).alias("target_title"),
            max_where("total_hits", ~is_source).alias("target_hits"),
        )
        .drop("choice")
    )
