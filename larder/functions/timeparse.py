"""Timestamp parsing and calendar fields.

Order times arrive as ISO-8601 text: a date and a time joined by ``T`` or one
blank, an optional fraction of a second and an optional ``Z`` or ``+hh:mm``
offset. Offsets convert to UTC and text without a zone is read as UTC. Anything
else, including a bare date, becomes null rather than failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def is_iso_date_time(text: Column) -> Column:
    """True when the text has the accepted ISO date-time shape (null for null)."""
    return text.rlike(ISO_DATE_TIME)


def parse_iso_utc(text: Column) -> Column:
    """ISO text to a timestamp; zone-less text is UTC; bad text gives null.

    A ``Z`` is appended to zone-less text, so the result does not depend on the
    session time zone.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(is_iso_date_time(text), F.try_to_timestamp(zoned))


def day_name(ts: Column) -> Column:
    """Full English weekday name in the session zone (UTC in larder jobs)."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday; false when the time is null."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Order date, hour, weekday name and weekend flag of a timestamp."""
    return {
        "order_date": F.to_date(ts),
        "order_hour": F.hour(ts).cast("int"),
        "day_of_week": day_name(ts),
        "is_weekend": is_weekend(ts),
    }
