"""Date, timestamp and time-of-day helpers. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
DAY_MINUTES = 1440
MICROS_PER_SECOND = 1_000_000

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def event_date(timestamp: Column | str = "date_time") -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), F.expr(_EPOCH)).cast(
        "string"
    )


def parse_date(col_name: str) -> Column:
    """Strictly parse a yyyy-MM-dd date, returning null for invalid dates or other formats."""
    return F.expr(
        rf"if({col_name} RLIKE r'\A{DATE_PATTERN}\z', try_cast({col_name} AS date), NULL)"
    )


def parse_timestamp(col_name: str) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss timestamp, returning null for invalid timestamps or other formats."""
    epoch_seconds = f"bigint(try_cast({col_name} AS timestamp_ntz) - {_EPOCH})"
    return F.expr(
        rf"if({col_name} RLIKE r'\A{DATE_PATTERN} {_TIME_PATTERN}\z', timestamp_seconds({epoch_seconds}), NULL)"
    )


def minute_of_day(hhmm: str) -> Column:
    """Convert an HHmm time such as 1345 to minutes after midnight. 2400 maps to 0; invalid times are null."""
    minutes = f"int({hhmm} div 100 * 60 + {hhmm} % 100) % {DAY_MINUTES}"
    return F.expr(
        f"if({hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60, {minutes}, NULL)"
    )
