"""Term frequency, TF-IDF and bigram analysis of page titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_or_zero
from pagetide.functions.projects import ENGLISH
from pagetide.functions.titles import build_bigrams, title_terms
from pagetide.operators.joins import LookupTable
from pagetide.operators.ranking import top_k_with_rank, top_k_per_group
from pagetide.workspace import materialize

# Round scores to this many decimals when ranking, so floating-point noise never breaks a tie.
SCORE_DECIMALS = 9


def explode_terms(records: DataFrame) -> DataFrame:
    """Explode each record into one row per occurrence of a `term` in its title."""
    return records.withColumn("term", F.explode(title_terms(F.col("page_title"))))


def explode_distinct_terms(records: DataFrame) -> DataFrame:
    """Explode each record into one row per distinct `term` in its title."""
    return records.withColumn(
        "term", F.explode(F.array_distinct(title_terms(F.col("page_title"))))
    )


def term_counts(records: DataFrame) -> DataFrame:
    """Count each term's occurrences, and the rows and non-null projects that contain it."""
    # The exploded array holds a title's distinct terms (for row counts), then all its terms (for
    # occurrence counts). Most titles have no repeated terms, so one copy serves both counts.
    total_count = F.size("terms")
    distinct_count = F.size("distinct_terms")
    has_duplicates = distinct_count < total_count
    exploded_terms = (
        records.select("project_code", title_terms(F.col("page_title")).alias("terms"))
        .withColumn("distinct_terms", F.array_distinct("terms"))
        .select(
            "project_code",
            distinct_count.alias("rows_end"),
            F.when(has_duplicates, distinct_count)
            .otherwise(0)
            .alias("occurrences_start"),
            F.posexplode(
                F.when(has_duplicates, F.concat("distinct_terms", "terms")).otherwise(
                    F.col("terms")
                )
            ).alias("position", "term"),
        )
    )
    return (
        exploded_terms.groupBy("term", "project_code")
        .agg(
            F.count_if(F.col("position") >= F.col("occurrences_start")).alias(
                "occurrences"
            ),
            F.count_if(F.col("position") < F.col("rows_end")).alias("row_count"),
        )
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("row_count").alias("row_count"),
            F.count("project_code").alias("project_count"),
        )
    )


def top_terms_per_project(records: DataFrame, k: int = 10) -> DataFrame:
    """Return each project's `k` most frequent terms."""
    order_by = [F.desc("occurrences"), "term"]
    return top_k_per_group(_count_project_terms(records), ["project_code"], order_by, k)


def top_terms_by_hits(
    records: DataFrame, k: int = 100, english_code: str = ENGLISH
) -> DataFrame:
    """Return the top `k` terms by total hits, with their hits in the English project.

    A record's hits are counted once for each distinct term in its title.
    """
    english_hits = F.when(F.col("project_code") == english_code, F.col("page_hits"))
    term_totals = (
        explode_distinct_terms(records.dropna(subset=["page_hits"]))
        .groupBy("term")
        .agg(
            F.sum("page_hits").alias("total_hits"),
            sum_or_zero(english_hits).alias("english_hits"),
        )
    )
    return top_k_with_rank(term_totals, [F.desc("total_hits"), "term"], k)


def distinctive_project_terms(records: DataFrame, k: int = 5) -> DataFrame:
    """Return each project's top `k` terms by TF-IDF, treating projects as documents."""
    term_frequencies = materialize(_count_project_terms(records))
    num_projects = term_frequencies.agg(F.count_distinct("project_code")).scalar()
    scored = (
        # A term has at most one row per project here, so common terms cannot skew the window.
        term_frequencies.withColumn(
            "project_count", F.count("*").over(Window.partitionBy("term"))
        )
        .withColumn(
            "score", F.col("occurrences") * F.ln(num_projects / F.col("project_count"))
        )
        .filter(F.col("score") > 0)
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "term"]
    return top_k_per_group(scored, ["project_code"], order_by, k)


def term_pairs(records: DataFrame, min_count: int = 3) -> DataFrame:
    """Return the bigrams that occur at least `min_count` times, with their `lift`."""
    bigrams = materialize(
        records.select(title_terms(F.col("page_title")).alias("terms"))
        .select(F.inline(build_bigrams(F.col("terms"))))
        .groupBy("first_term", "second_term")
        .agg(F.count("*").alias("pair_count"))
    )

    def build_totals(term_col: str, total_col: str) -> LookupTable:
        totals = bigrams.groupBy(term_col).agg(
            F.sum("pair_count").alias(total_col),
            F.max("pair_count").alias("best_count"),
        )
        return LookupTable.of(
            totals.filter(F.col("best_count") >= min_count).select(term_col, total_col),
            [term_col],
        )

    first_totals = build_totals("first_term", "starts")
    second_totals = build_totals("second_term", "ends")
    frequent_bigrams = second_totals.attach(
        first_totals.attach(bigrams.filter(F.col("pair_count") >= min_count))
    )
    total_bigrams = bigrams.agg(F.sum("pair_count")).scalar()
    lift = (F.col("pair_count") / F.col("starts")) * (total_bigrams / F.col("ends"))
    return frequent_bigrams.select(*bigrams.columns, lift.alias("lift"))


def _count_project_terms(records: DataFrame) -> DataFrame:
    return (
        explode_terms(records.dropna(subset=["project_code"]))
        .groupBy("project_code", "term")
        .agg(F.count("*").alias("occurrences"))
    )
