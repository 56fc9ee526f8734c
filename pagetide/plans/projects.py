"""Traffic metrics by project, language and site type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import exact_mean, sum_or_zero
from pagetide.functions.projects import MOBILE_SITE, extract_language, extract_site
from pagetide.functions.titles import (
    IMAGE_EXTENSIONS,
    extract_file_extension,
    is_image,
    namespace,
)
from pagetide.operators.joins import LookupTable
from pagetide.schema import PAGE_KEY
from pagetide.session import get_shuffle_partitions
from pagetide.workspace import materialize


def project_summary(records: DataFrame) -> DataFrame:
    """Compute row, title, hit, size and image metrics per project, plus its share of all hits."""
    global_hits = records.agg(F.sum("page_hits")).scalar()
    return (
        records.groupBy("project_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("page_title").alias("title_count"),
            sum_or_zero("page_hits").alias("total_hits"),
            F.min("page_size").alias("min_size"),
            F.max("page_size").alias("max_size"),
            exact_mean("page_size").alias("avg_size"),
            F.count_if(is_image(F.col("page_title"))).alias("image_count"),
        )
        .select(
            "project_code",
            "row_count",
            "title_count",
            "total_hits",
            F.try_divide("total_hits", global_hits).alias("hit_share"),
            "min_size",
            "max_size",
            "avg_size",
            "image_count",
        )
    )


def language_site_totals(records: DataFrame) -> DataFrame:
    """Aggregate rows, hits and size by language and site, with subtotals and a grand total.

    `total_level` is `language_site`, `language`, `site` or `all`.
    """
    # Pre-aggregate by project, because a cube replicates its input once per grouping set.
    project_totals = (
        records.dropna(subset=["project_code"])
        .groupBy("project_code")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("page_hits").alias("total_hits"),
            sum_or_zero("page_size").alias("total_size"),
        )
    )
    code = F.col("project_code")
    level = F.get(
        F.lit(["language_site", "language", "site", "all"]), F.grouping_id().cast("int")
    )
    metric_cols = ("row_count", "total_hits", "total_size")
    return (
        project_totals.withColumns(
            {"language": extract_language(code), "site": extract_site(code)}
        )
        .cube("language", "site")
        .agg(
            level.alias("total_level"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .select("total_level", "language", "site", *metric_cols)
    )


def image_formats_by_project(records: DataFrame) -> DataFrame:
    """Compute row counts per format and image hits, size and size share for projects with images."""
    extension = F.col("extension")
    has_image_extension = extension.isin(*IMAGE_EXTENSIONS)
    image_size = sum_or_zero(F.when(has_image_extension, F.col("page_size")))
    return (
        records.dropna(subset=["project_code"])
        .withColumn("extension", extract_file_extension(F.col("page_title")))
        .groupBy("project_code")
        .agg(
            *(
                F.count_if(extension == name).alias(f"{name}_count")
                for name in IMAGE_EXTENSIONS
            ),
            sum_or_zero(F.when(has_image_extension, F.col("page_hits"))).alias(
                "image_hits"
            ),
            image_size.alias("image_size"),
            F.try_divide(image_size, F.sum("page_size")).alias("size_share"),
            F.bool_or(has_image_extension).alias("has_images"),
        )
        .filter("has_images")
        .drop("has_images")
    )


def mobile_desktop_pages(records: DataFrame) -> DataFrame:
    """Compare each title's hits on a language's desktop (`de`) and mobile (`de.m`) sites."""
    code = F.col("project_code")
    is_desktop = code == F.col("language")
    is_mobile = code == F.concat("language", F.lit(f".{MOBILE_SITE}"))

    def sum_hits(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("page_hits")))

    return (
        records.dropna(subset=[*PAGE_KEY, "page_hits"])
        .withColumn("language", extract_language(code))
        .filter((F.col("language") != "") & (is_desktop | is_mobile))
        .groupBy("language", "page_title")
        .agg(
            sum_hits(is_desktop).alias("desktop_hits"),
            sum_hits(is_mobile).alias("mobile_hits"),
            F.try_divide(
                sum_hits(is_mobile), sum_hits(is_desktop) + sum_hits(is_mobile)
            ).alias("mobile_share"),
        )
    )


def namespace_traffic(records: DataFrame) -> DataFrame:
    """Aggregate rows and hits by project and title namespace, with the share of project hits."""
    # Any text can precede a colon, so namespace cardinality may be too high for a per-project window.
    namespace_totals = materialize(
        records.dropna(subset=[*PAGE_KEY, "page_hits"])
        .groupBy("project_code", namespace(F.col("page_title")).alias("namespace"))
        .agg(F.count("*").alias("row_count"), F.sum("page_hits").alias("total_hits"))
    )
    project_totals = namespace_totals.groupBy("project_code").agg(
        F.sum("total_hits").alias("project_hits")
    )
    return (
        LookupTable.of(project_totals, ["project_code"])
        .attach(namespace_totals)
        .withColumn("hit_share", F.try_divide("total_hits", "project_hits"))
        .drop("project_hits")
    )


def project_title_overlap(records: DataFrame) -> DataFrame:
    """Compute the shared title count and Jaccard index for each pair of overlapping projects.

    To avoid a self-join on title, each title is reduced to the set of projects that request it,
    and titles are counted per distinct set. Exploding a set into pairs only produces keys that
    are in the result anyway, and partial aggregation sums their counts before the shuffle.
    """
    project_sets = materialize(
        records.dropna(subset=list(PAGE_KEY))
        .groupBy("page_title")
        .agg(F.sort_array(F.collect_set("project_code")).alias("projects"))
        .groupBy("projects")
        .agg(F.count("*").alias("titles"))
    )
    title_counts = LookupTable.of(
        project_sets.select(F.explode("projects").alias("project_a"), "titles")
        .groupBy("project_a")
        .agg(F.sum("titles").alias("titles_a")),
        ["project_a"],
    )

    remaining_projects = F.slice("projects", F.col("position") + 2, F.size("projects"))
    overlaps = (
        project_sets.filter(F.size("projects") > 1)
        .repartition(get_shuffle_partitions(records.sparkSession), "projects")
        .select("*", F.posexplode("projects").alias("position", "project_a"))
        .select("project_a", F.explode(remaining_projects).alias("project_b"), "titles")
        .groupBy("project_a", "project_b")
        .agg(F.sum("titles").alias("shared_titles"))
    )
    joined = title_counts.renamed(project_a="project_b", titles_a="titles_b").attach(
        title_counts.attach(overlaps)
    )
    union_size = F.col("titles_a") + F.col("titles_b") - F.col("shared_titles")
    return joined.select(
        *overlaps.columns, (F.col("shared_titles") / union_size).alias("jaccard")
    )
