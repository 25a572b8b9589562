"""Event-time parsing and UTC time bucketing. All results are independent of the session time zone.

Each function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_csv

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"


def event_time(text: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset; null if invalid.

    The format is validated first because Spark's cast also accepts partial values such as ``2024``.
    """
    return expr(
        rf"""try_cast(CASE WHEN {text} RLIKE r'{_LOCAL_TIME}{_ZONE}\z' THEN {text}
                           WHEN {text} RLIKE r'{_LOCAL_TIME}\z' THEN concat({text}, 'Z') END AS timestamp)"""
    )


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp in UTC with microsecond precision, e.g. ``2025-03-05T09:30:00.250000+00:00``."""
    format_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
        "timeZone": "UTC",
    }
    return to_csv(struct(expr(timestamp)), format_options)


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(cast(floor(unix_seconds({timestamp}) / {DAY}) AS int))"
    )


def floor_timestamp(timestamp: str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    return expr(
        f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"
    )


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )


def from_utc_ntz(timestamp_ntz: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return expr(
        f"timestamp_seconds(cast({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6)))"
    )
