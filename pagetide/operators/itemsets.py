"""Frequent itemset mining with a maximum itemset size."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable
from pagetide.session import get_shuffle_partitions
from pagetide.workspace import materialize


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of up to `max_size` items that occur in at least `min_baskets` baskets.

    `basket_items_df` has one row per `basket` and `item`, a string without spaces. The result has
    `item_set` (the sorted items, space-separated), `set_size` and the exact `basket_count`.

    Itemsets grow one item at a time, as in Apriori: a basket generates candidate `a b c` only if
    `a b` and `a c` are both frequent. MLlib's FP-Growth has no size limit and would enumerate
    every subset of a large recurring basket.
    """
    candidates_df = basket_items_df.select("basket", F.lit("").alias("prefix"), "item")
    itemset_dfs = []
    for size in range(1, max_size + 1):
        counts_df = candidates_df.groupBy("prefix", "item").agg(
            F.count("*").alias("basket_count")
        )
        frequent_itemsets = LookupTable.of(
            counts_df.filter(F.col("basket_count") >= min_baskets), ["prefix", "item"]
        )
        itemset_dfs.append(
            frequent_itemsets.rows.select(
                _extend_prefix().alias("item_set"),
                F.lit(size).alias("set_size"),
                "basket_count",
            )
        )
        if size == max_size or frequent_itemsets.row_count <= size:
            break
        candidates_df = _generate_next_candidates(
            frequent_itemsets.attach(candidates_df)
        )
    return reduce(DataFrame.unionByName, itemset_dfs)


def _generate_next_candidates(frequent_df: DataFrame) -> DataFrame:
    """Append each frequent item to its prefix and pair it with each later item in the same group."""
    # A fixed partition count spreads the few large baskets across tasks: they are small here but
    # expensive to explode.
    repartitioned_df = frequent_df.repartition(
        get_shuffle_partitions(frequent_df.sparkSession), "basket", "prefix"
    )
    prefix_groups_df = materialize(
        repartitioned_df.groupBy("basket", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        prefix_groups_df.select("*", F.posexplode("items").alias("position", "item"))
        .select(
            "basket", _extend_prefix().alias("prefix"), later_items.alias("later_items")
        )
        .select("basket", "prefix", F.explode("later_items").alias("item"))
    )


def _extend_prefix() -> Column:
    return F.ltrim(F.concat_ws(" ", "prefix", "item"))
