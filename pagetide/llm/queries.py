"""Corpus queries that run the LLM data operators on a directory of standard tables.

``documents``  doc_id, text, lang, source, n_chars
``labels``     doc_id, quality (1 for good), toxic; covers a subset of the documents
``benchmark``  item_id, text
``pages``      page_id, url, html
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.decontamination import find_overlaps
from pagetide.llm.frames import text_or_empty
from pagetide.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from pagetide.llm.licenses import scan_licenses
from pagetide.llm.packing import pack_mixture
from pagetide.llm.quality import evaluate_quality
from pagetide.llm.sanitisation import PII_DETECTORS, sanitise
from pagetide.llm.secret_scan import SECRET_DETECTORS, scan_secrets
from pagetide.llm.sharding import assign_hilbert_shards
from pagetide.llm.site_templates import extract_main_text
from pagetide.llm.spans import Detector
from pagetide.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from pagetide.sources.tables import read_table

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=4, percent=85)
NUM_SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_ID_BYTES = 8


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document passages that match a benchmark item, allowing a few word substitutions."""
    documents = read_table(spark, data_dir, "documents")
    return find_overlaps(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text_hash"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and keep/drop decision."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(documents, read_table(spark, data_dir, "labels")).drop(
        "text_hash"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus a size and checksum to verify the stored text."""
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.octet_length(text_or_empty()).cast("bigint") + _ID_BYTES).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_hilbert_shards(entries, SHARD_DIMENSIONS, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    return pack_mixture(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of its marker phrases."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    markers = F.filter(matches, lambda match: match["marker"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(markers).cast("bigint").alias("n_base"),
        F.array_min(markers["start"]).alias("first_word"),
        F.array_max(markers["start"]).alias("last_word"),
        format_labels(markers).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that disclose it."""
    sanitised_df = sanitise(read_table(spark, data_dir, "documents"))
    return sanitised_df.select("doc_id", *_span_summary_columns(PII_DETECTORS))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
intersections AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT intersections.doc_id, other_id
    FROM intersections
    JOIN sizes one ON one.doc_id = intersections.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "template_chars",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials detected in each document."""
    scanned_df = scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", *_span_summary_columns(SECRET_DETECTORS), "n_tagged"
    )


def _span_summary_columns(detectors: Sequence[Detector]) -> list[Column]:
    """Build columns for per-detector span counts, a hash of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [detector.kind for detector in detectors]
    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
