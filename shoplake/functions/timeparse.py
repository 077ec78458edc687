"""Time parsing that never fails a job on bad input (ANSI mode is on)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO-8601 date-time accepted from click payloads: date 'T' time, optional
# fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def iso_timestamp(col: Column) -> Column:
    """ISO-8601 text -> UTC timestamp; any other text, empty or null -> NULL.

    Text without an offset is read as UTC regardless of the session zone
    (a 'Z' is appended before the cast).  Impossible dates such as month 13
    give NULL instead of an error.
    """
    zoned = F.when(col.rlike(_HAS_ZONE), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(ISO_DATETIME), F.try_to_timestamp(zoned))


def epoch_millis_to_ts(col: Column) -> Column:
    """Epoch milliseconds -> timestamp (UTC instant)."""
    return F.timestamp_millis(col)
