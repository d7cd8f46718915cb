"""Time buckets that do not depend on the session time zone.

``F.window`` aligns windows to the Unix epoch, so hours and days are UTC
hours and days whatever ``spark.sql.session.timeZone`` says.  Dates are derived
from epoch microseconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def duration_micros(size: str) -> int:
    """``"15 minutes"`` -> 900000000; fixed-length units only (no months)."""
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unsupported window unit in {size!r}")
    return int(amount) * _UNITS[unit]


def window_start(ts: Column | str, size: str) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``ts``,
    by integer arithmetic on epoch microseconds."""
    width = duration_micros(size)
    micros = F.unix_micros(_as_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def with_window(df, time_col: str, size: str, slide: str | None = None):
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window(s) of ``time_col``.

    Tumbling windows are computed arithmetically; with ``slide`` shorter than
    ``size`` Spark's ``window`` repeats each row once per window it falls in.
    Grouping on these two timestamps is several times faster than grouping on
    the ``window`` struct.
    """
    if slide is None or slide == size:
        start = window_start(time_col, size)
        return df.withColumn("window_start", start).withColumn(
            "window_end", F.col("window_start") + F.expr(f"INTERVAL {duration_micros(size)} MICROSECONDS")
        )
    w = F.window(time_col, size, slide)
    return (
        df.withColumn("_window", w)
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as double."""
    return (F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))) / F.lit(1_000_000.0)
