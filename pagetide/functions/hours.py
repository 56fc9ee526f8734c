"""UTC hour and day expressions. Epoch arithmetic makes them independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600

# Matches views-YYYYMMDD-HHMMSS.out. A log file's hour is recorded only in its name.
LOG_FILE_NAME_PATTERN = (
    r"\Aviews-(\d{4})(\d\d)(\d\d)-([01]\d|2[0-3])[0-5]\d[0-5]\d\.out\z"
)


def to_epoch_hour(instant: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour to its start timestamp; the inverse of `to_epoch_hour`."""
    return F.timestamp_seconds(epoch_hour.cast("bigint") * SECONDS_PER_HOUR)


def hour_of_day(instant: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(to_epoch_hour(instant), F.lit(HOURS_PER_DAY)).cast("int")


def to_epoch_day(instant: Column) -> Column:
    """Convert a timestamp to whole days since the Unix epoch."""
    return F.floor(to_epoch_hour(instant) / HOURS_PER_DAY).cast("int")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_epoch_day(instant))


def file_hour(file_name: Column) -> Column:
    """Parse the hour from a log file name; return null if the format or timestamp is invalid."""
    year, month, day, hour = (
        F.regexp_extract(file_name, LOG_FILE_NAME_PATTERN, group).try_cast("int")
        for group in (1, 2, 3, 4)
    )
    hour_start = F.try_make_timestamp(
        year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC")
    )
    return F.when(year > 0, hour_start)
