"""Time functions over epoch milliseconds and zoneless timestamps.

Event times arrive as epoch milliseconds in ``bigint`` columns. The warehouse keeps
them as zoneless (``timestamp_ntz``) whole seconds, so every function here is
independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch plus ``floor(ms / 1000)`` seconds as ``timestamp_ntz``; milliseconds are dropped.

    Integer arithmetic only: ``(ms - pmod(ms, 1000)) div 1000`` floors negative times too.
    """
    c = _col(ms)
    seconds = ((c - F.pmod(c, F.lit(1000))) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a zoneless timestamp.

    The week follows ISO 8601 while the year stays the calendar year, so
    2020-12-30 is week 53 of 2020 and 2024-12-30 is week 1 of 2024.
    """
    c = _col(ts)
    return {
        "hour": F.hour(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
        "week": F.weekofyear(c).cast("int"),
        "month": F.month(c).cast("int"),
        "year": F.year(c).cast("int"),
    }


def weekday_number(ts: Column | str) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """English day name, blank-padded on the right to nine characters ('Sunday   ')."""
    return F.rpad(F.date_format(_col(ts), "EEEE"), 9, " ")
