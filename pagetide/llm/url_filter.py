"""URL filtering by host and path, for allowlists and blocklists of any size.

Each URL is expanded into the expressions that a rule could match: a host suffix plus a path prefix.
These are equi-joined to the rules on a four-byte prefix of their SHA-256 digests, and each match is
verified against the full digest. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import ascii_lower, named, exclude_columns, text_or_empty
from pagetide.operators.joins import LookupTable, null_safe_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the path, query or fragment, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    key: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and the `verdict` to a DataFrame with a `url` column.

    `rules_df` has the columns `host`, `path` and `verdict`. A rule matches its host and all
    subdomains if the URL path starts with the rule's path. The longest rule takes precedence, then
    the longer host, then block over allow.

    If no rule matches the raw URL, `rule` is null and the verdict comes from the normalized URL,
    without user info, port, trailing dot or repeated slashes, so these cannot be used to bypass a
    block. If that has no match either, the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. All rows are preserved, including
    those with null or duplicate keys, and output columns replace input columns of the same name.
    Rules without a host or a valid verdict are ignored, and a null rule path matches every path.
    With no rules every URL gets `default`, and an empty `pages_df` produces no rows.
    """
    rule_lookup = _build_rule_lookup(rules_df, prefix_bytes)
    url = text_or_empty("url")
    parsed_df = pages_df.select(
        F.struct(*map(named, exclude_columns(pages_df.columns, _OUTPUT_COLUMNS))).alias(
            "page"
        ),
        named(key).alias("key"),
        extract_host(url).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    # Include the row key to avoid skew when many rows share the same URL.
    join_keys = ("key", "host", "path")
    candidates_df = _build_lookup_expressions(
        parsed_df.select(*join_keys), rule_lookup.rows
    )
    candidates_df = candidates_df.withColumn(
        "prefix", _hash_prefix(F.col("digest"), prefix_bytes)
    )

    precedence = F.struct(
        "as_written",
        (F.col("entry.host_length") + F.col("entry.path_length")).alias("length"),
        "entry.host_length",
        "entry.verdict",
        "entry.rule",
    )
    best_matches_df = (
        rule_lookup.attach(candidates_df)
        .withColumn("entry", F.explode("entries"))
        .filter(F.col("entry.digest") == F.col("digest"))
        .groupBy(*join_keys)
        .agg(F.max(precedence).alias("winner"))
    )
    return null_safe_join(parsed_df, best_matches_df, join_keys, "left").select(
        "page.*",
        "host",
        "path",
        F.when(F.col("winner.as_written"), F.col("winner.rule")).alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _url_digest(host: Column, path: Column) -> Column:
    # A host never contains a slash, so it is an unambiguous delimiter.
    return F.unhex(F.sha2(F.concat(host, F.lit("/"), path), 256))


def _hash_prefix(digest: Column, length: int) -> Column:
    return F.substring(digest, 1, length)


def _build_rule_lookup(rules_df: DataFrame, prefix_bytes: int) -> LookupTable:
    """Build a lookup table of the deduplicated valid rules, keyed by hash `prefix`."""
    host, path = F.col("host"), F.col("path")
    valid_df = (
        rules_df.select(
            ascii_lower(text_or_empty("host")), text_or_empty("path"), "verdict"
        )
        .toDF("host", "path", "verdict")
        .filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    entry = F.struct(
        _url_digest(host, path).alias("digest"),
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(host).alias("host_length"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    by_prefix = valid_df.groupBy(
        _hash_prefix(_url_digest(host, path), prefix_bytes).alias("prefix")
    )
    return LookupTable.of(
        by_prefix.agg(F.collect_list(entry).alias("entries")), ["prefix"]
    )


def _build_lookup_expressions(
    urls_df: DataFrame, rule_entries_df: DataFrame
) -> DataFrame:
    """Explode each URL into one `digest` per combination of host suffix and path prefix.

    Only lengths that occur in the rules are generated. The two lists of distinct lengths collected
    to the driver are bounded by the length of the longest rule.
    """
    label_counts, path_lengths = (
        F.lit(sorted(lengths)).cast("array<int>")
        for lengths in rule_entries_df.select(F.inline("entries"))
        .agg(F.collect_set("labels"), F.collect_set("path_length"))
        .first()
    )
    host, path = F.col("host"), F.col("path")
    normalized_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", ""
    )
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), path), "//+", "/")
    url_forms = F.stack(
        F.lit(2),
        F.lit(True),
        host,
        path,
        F.lit(False),
        normalized_host,
        normalized_path,
    )
    form_host = F.col("form_host")
    form_path = F.col("form_path")

    def extract_host_suffix(num_labels: Column) -> Column:
        return F.call_function("substring_index", form_host, F.lit("."), -num_labels)

    host_suffixes = F.array_distinct(F.transform(label_counts, extract_host_suffix))
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda length: F.left(form_path, length))
    )
    return (
        urls_df.select("*", url_forms.alias("as_written", "form_host", "form_path"))
        .filter(F.col("as_written") | (form_host != host) | (form_path != path))
        .withColumn("suffix", F.explode(host_suffixes))
        .withColumn("beginning", F.explode(path_prefixes))
        .withColumn("digest", _url_digest(F.col("suffix"), F.col("beginning")))
        .select(*urls_df.columns, "as_written", "digest")
    )
