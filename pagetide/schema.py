"""Schema and key columns of a page-view record."""

RECORD_SCHEMA = (
    "project_code string, page_title string, page_hits bigint, page_size bigint"
)
RECORD_COLUMNS = ("project_code", "page_title", "page_hits", "page_size")

# Pages are keyed by exact project code and title, with no trimming, case folding or URL decoding.
PAGE_KEY = ("project_code", "page_title")
PAGE_HOUR_KEY = ("log_hour", *PAGE_KEY)
