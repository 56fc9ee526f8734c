"""DuckDB SQL fragments shared by the reference statements."""

IS_IMAGE = "coalesce(regexp_matches(page_title, '(?i)[.](jpg|png|gif)$'), false)"


def extract_terms(text_expr: str) -> str:
    """Return SQL that tokenizes a text expression into a list of terms."""
    cleaned = f"regexp_replace({text_expr}, '[^a-z0-9_]', '', 'g')"
    return f"regexp_extract_all({cleaned}, '[^_]+')"


def parse_bigint(text_expr: str) -> str:
    """Return SQL that parses a text expression as a 64-bit integer, or null if it is invalid."""
    is_integer = f"regexp_full_match({text_expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({text_expr} AS BIGINT) END"


TERMS_EXPR = extract_terms("lower(page_title)")

# Each constant below holds one or more common table expressions; the last one is its output.

RECORDS_CTE = rf"""
inspected AS (
    SELECT line_id, file_id, line, len(fields) AS field_count,
           fields[1] AS project_code, fields[2] AS page_title,
           {parse_bigint("fields[3]")} AS page_hits, {parse_bigint("fields[4]")} AS page_size
    FROM (SELECT *, regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS fields FROM log_lines)
),
records AS (SELECT * FROM inspected WHERE page_hits IS NOT NULL AND page_size IS NOT NULL)
"""

EXPORTED_CTE = f"""
export_fields AS (
    SELECT nullif(fields[1], '') AS project_code, nullif(fields[2], '') AS page_title,
           nullif(fields[3], '') AS page_hits, nullif(fields[4], '') AS page_size
    FROM (SELECT string_split(line, ' ') AS fields FROM delimited_lines WHERE trim(line, ' ') <> '')
),
exported AS (
    SELECT project_code, page_title,
           {parse_bigint("page_hits")} AS page_hits, {parse_bigint("page_size")} AS page_size
    FROM export_fields
)
"""

DATED_FILES_CTE = """
dated_files AS (
    SELECT * FROM (SELECT *, try_strptime(file_name[7:17], '%Y%m%d-%H') AS log_hour FROM log_files)
    WHERE regexp_full_match(file_name, 'views-[0-9]{8}-([01][0-9]|2[0-3])([0-5][0-9]){2}[.]out')
      AND year(log_hour) > 0
)
"""

FEED_CTE = """
whole_feed AS (SELECT * REPLACE (timezone('UTC', log_hour) AS log_hour) FROM hourly_views),
feed AS (SELECT *, log_hour::DATE AS log_day FROM whole_feed WHERE log_hour IS NOT NULL)
"""

PAGES_CTE = """
pages AS (
    SELECT project_code, page_title, sum(page_hits)::BIGINT AS total_hits
    FROM page_views
    WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL
    GROUP BY ALL
)
"""

TITLES_CTE = f"""
titles AS (
    SELECT page_title, {TERMS_EXPR} AS terms
    FROM (SELECT DISTINCT page_title FROM page_views WHERE page_title IS NOT NULL)
)
"""

LATEST_CORRECTIONS_CTE = """
deciding AS (
    SELECT * REPLACE (timezone('UTC', log_hour) AS log_hour)
    FROM view_corrections
    QUALIFY row_number() OVER (
        PARTITION BY log_hour, project_code, page_title ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
"""


def size_stats(table: str) -> str:
    return f"""
    SELECT coalesce(min(page_size), 0) AS min_size, coalesce(max(page_size), 0) AS max_size,
           coalesce(avg(page_size), 0) AS avg_size
    FROM {table}
    """


def image_counts(table: str) -> str:
    return f"""
    SELECT count(*) AS image_title_count,
           count(*) FILTER (project_code <> 'en') AS non_english_image_count
    FROM {table} WHERE {IS_IMAGE}
    """


def top_terms(table: str, terms_expr: str = TERMS_EXPR) -> str:
    return f"""
    SELECT term, count(*) AS "count" FROM (SELECT unnest({terms_expr}) AS term FROM {table})
    GROUP BY term ORDER BY 2 DESC, term LIMIT 10
    """


def top_projects(table: str) -> str:
    return f"""
    SELECT project_code, sum(page_hits)::BIGINT AS total_hits FROM {table}
    GROUP BY project_code ORDER BY total_hits DESC NULLS LAST, project_code NULLS LAST LIMIT 5
    """


def top_titles(table: str) -> str:
    return f"""
    SELECT project_code, page_title, page_hits FROM {table}
    QUALIFY row_number() OVER (
        PARTITION BY project_code ORDER BY page_hits DESC NULLS LAST, page_title NULLS LAST
    ) = 1
    """


def report(table: str) -> str:
    """Return SQL that combines the five headline queries in the report's long format."""
    sizes_sql = size_stats(table)
    images_sql = image_counts(table)
    return f"""
    SELECT 'page_size_stats' AS query, 'min_size' AS item, NULL::VARCHAR AS detail,
           min_size AS long_value, NULL::DOUBLE AS double_value FROM ({sizes_sql})
    UNION ALL SELECT 'page_size_stats', 'max_size', NULL, max_size, NULL FROM ({sizes_sql})
    UNION ALL SELECT 'page_size_stats', 'avg_size', NULL, NULL, avg_size FROM ({sizes_sql})
    UNION ALL SELECT 'image_counts', 'image_title_count', NULL, image_title_count, NULL
              FROM ({images_sql})
    UNION ALL SELECT 'image_counts', 'non_english_image_count', NULL, non_english_image_count, NULL
              FROM ({images_sql})
    UNION ALL SELECT 'top_terms', term, NULL, "count", NULL FROM ({top_terms(table)})
    UNION ALL SELECT 'top_projects', project_code, NULL, total_hits, NULL
              FROM ({top_projects(table)})
    UNION ALL SELECT 'top_title_per_project', project_code, page_title, page_hits, NULL
              FROM ({top_titles(table)})
    """
