"""Helpers for building small synthetic test corpora."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that could collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash document words spans kept shard Slot before total key row host rule verdict terms "
    "ids start matches component_id n_words digest original position other_columns given a.b"
).split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram matches."""
    rng = Random(seed)
    syllables = [onset + vowel for onset in "bdklmnrst" for vowel in "aeiouü"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def text(seed: int, length: int = 80) -> str:
    return " ".join(generate_words(seed, length))


def replace_words(words: list[str], positions) -> str:
    """Join `words` into a text, replacing those at `positions` with unique tokens."""
    positions = set(positions)
    salt = hash(frozenset(positions))
    return " ".join(
        f"x{salt % 10**9}y{i}" if i in positions else w for i, w in enumerate(words)
    )


def make_documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    languages = ("en", "de", None)
    sources = (None, "a", "b", "a")
    rows = [
        (
            doc_id,
            body,
            languages[(doc_id or 0) % 3],
            sources[(doc_id or 0) % 4],
            len(body or ""),
        )
        for doc_id, body in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


# Null, empty, whitespace-only and very long texts, a duplicate row, and a row with a null ID.
EDGE_CASE_IDS = [900, 901, 902, 903, 904, 904, None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    text(903, 400_000),
    text(904),
    text(904),
    text(905),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS)
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))
