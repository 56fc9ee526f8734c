"""Keyword search over page titles, backed by a persisted inverted index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.titles import title_terms
from pagetide.operators.ranking import top_k_per_group
from pagetide.plans.popularity import page_totals
from pagetide.plans.terms import explode_distinct_terms
from pagetide.schema import PAGE_KEY
from pagetide.sources.folders import Folder
from pagetide.sources.tables import (
    create_empty_df,
    read_parquet_or_empty,
    create_overwrite_writer,
)
from pagetide.workspace import materialize

TERM_SHARDS = 32

_PAGES_SCHEMA = (
    "page_id bigint, project_code string, page_title string, total_hits bigint"
)
_POSTINGS_SCHEMA = "term string, page_id bigint, shard int"


class TitleIndex:
    """An inverted index stored as two tables: `pages`, and `postings` mapping terms to page ids.

    Ids are assigned in descending order of popularity, so a search ranks matches from the postings
    alone and reads only the top pages. Each title is stored once rather than once per term.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._pages = Folder(spark, path) / "pages"
        self._postings = Folder(spark, path) / "postings"

    def build(self, records: DataFrame) -> None:
        """Index all pages in `records`, overwriting any existing index."""
        if self._postings.exists():
            # Clear the postings first so a failed build can't leave stale ids pointing at new pages.
            self._write_postings(create_empty_df(self._spark, _POSTINGS_SCHEMA))

        sorted_pages = page_totals(records).orderBy(F.desc("total_hits"), *PAGE_KEY)
        pages = sorted_pages.select(
            F.monotonically_increasing_id().alias("page_id"), "*"
        )
        create_overwrite_writer(pages, self._pages.path).save()

        self._write_postings(
            explode_distinct_terms(read_parquet_or_empty(self._pages, _PAGES_SCHEMA))
            .select("term", "page_id", _term_shard(F.col("term")).alias("shard"))
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "term", "page_id")
        )

    def search(self, queries: Sequence[str], k: int = 20) -> DataFrame:
        """Return, for each query, the `k` most viewed pages whose title contains all its terms."""
        if not self._postings.exists():
            raise FileNotFoundError(f"There is no index at {self._postings.path}")

        query_terms = (
            self._spark.range(1, numPartitions=1)
            .select(
                F.explode(F.lit(sorted(set(queries))).cast("array<string>")).alias(
                    "search_text"
                )
            )
            .withColumn("terms", F.array_distinct(title_terms(F.col("search_text"))))
            .withColumns({"needed": F.size("terms"), "term": F.explode("terms")})
        )
        # Collect terms and page ids so they are pushed down as literals, enabling partition pruning
        # and row group skipping. The queries bound the size of both lists.
        keys = query_terms.select(
            "term", _term_shard(F.col("term")).alias("shard")
        ).collect()
        postings = read_parquet_or_empty(self._postings, _POSTINGS_SCHEMA).filter(
            F.col("shard").isin([key.shard for key in keys])
            & F.col("term").isin([key.term for key in keys])
        )
        matches = (
            postings.join(F.broadcast(query_terms), "term")
            .groupBy("search_text", "needed", "page_id")
            .count()
            .filter(F.col("count") == F.col("needed"))
        )
        top_matches = materialize(
            top_k_per_group(matches, ["search_text"], ["page_id"], k)
        )
        page_ids = [row.page_id for row in top_matches.collect()]
        return (
            read_parquet_or_empty(self._pages, _PAGES_SCHEMA)
            .filter(F.col("page_id").isin(page_ids))
            .join(F.broadcast(top_matches), "page_id")
            .select("search_text", "place", *PAGE_KEY, "total_hits")
        )

    def _write_postings(self, postings: DataFrame) -> None:
        create_overwrite_writer(
            postings, self._postings.path, partition_by="shard"
        ).save()


def _term_shard(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TERM_SHARDS))
