"""Column expressions for splitting text lines into fields and parsing numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.schema import RECORD_COLUMNS

# Matches a run of characters other than Unicode whitespace and the separators U+001C to U+001F.
# Java matches this several times faster than the equivalent explicit character ranges.
LOG_FIELD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def log_fields(line: Column) -> Column:
    """Split a raw log line into fields on runs of whitespace."""
    return F.regexp_extract_all(line, F.lit(LOG_FIELD_PATTERN), 0)


def split_delimited_fields(line: Column) -> Column:
    """Split an export line on single spaces, leaving any extra fields in one trailing element."""
    return F.split(line, " ", len(RECORD_COLUMNS) + 1)


def to_measure(field: Column) -> Column:
    """Parse an optionally signed ASCII integer as a bigint; return null if invalid or out of range.

    The cast alone is too lenient: it ignores control characters around the digits.
    """
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
