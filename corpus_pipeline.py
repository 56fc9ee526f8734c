"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve their input columns, including any extra ones. Texts are never truncated,
and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.decontamination import decontaminate
from pagetide.llm.frames import save
from pagetide.llm.jaccard import SimilarityConfig, drop_near_duplicates
from pagetide.llm.packing import pack_mixture
from pagetide.llm.quality import drop_low_quality
from pagetide.llm.queries import resolve_tokenizer_path
from pagetide.llm.sanitisation import sanitise
from pagetide.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or anomalous.

    Null and empty texts count as too short. Duplicate rows and null ids are filtered on text alone.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Rows with the same id and text are reduced to one. Otherwise, rows with a null id or a text
    with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept. Duplicate rows and null ids are filtered on text alone.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute `n_chars` for the masked rows.

    All rows are kept, including duplicates and rows with nulls. A null text stays null.
    """
    input_df = docs.select("text", F.struct("*").dropFields("text").alias("given"))
    original = F.col("given")
    overrides = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new_length = F.when(F.size("spans") > 0, F.length("text"))
        overrides["n_chars"] = new_length.otherwise(original["n_chars"])
    columns = (overrides.get(name, original[name]).alias(name) for name in docs.columns)
    return sanitise(input_df, keep=["given"]).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into segments of 2,048-token sequences that mix all sources.

    Every row is packed. A null or empty text yields only a separator token, and a null source is
    treated as a distinct source.
    """
    return pack_mixture(docs, resolve_tokenizer_path())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
