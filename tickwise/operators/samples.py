"""The sample table: which rows count, which are rejected and why, and reports
on keys, labels and repeats.

The sample table has ``key, ts, seq, market, instrument, price, volume,
volume_quote``.  Rows sharing a ``seq`` are copies of one arrival; statistics
count every copy (a repeated message is counted twice by a keyed aggregator),
while per-sample reports take one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.functions.time import duration_micros, seconds_between, with_window


def measures_present(measures=MEASURES) -> Column:
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return cond


def is_counted(measures=MEASURES) -> Column:
    """A row counts when its key is valid and every measure is non-null."""
    return key_is_valid("key") & measures_present(measures)


def counted_samples(samples: DataFrame, measures=MEASURES) -> DataFrame:
    """Rows the statistics use; negative and zero values count, copies count."""
    return samples.where(measures_present(measures)).where(key_is_valid("key"))


def reject_reason(measures=MEASURES) -> Column:
    """First failing check: ``null_key``, ``no_instrument``, ``null_measure``; null if none."""
    return (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~key_is_valid("key"), F.lit("no_instrument"))
        .when(~measures_present(measures), F.lit("null_measure"))
    )


def sample_rejects(samples: DataFrame) -> DataFrame:
    """One row per rejected sample (``seq``) with the first reason it fails.

    Rejects are filtered before copies are removed, so only the few rejected
    rows are shuffled on ``seq``.
    """
    return (
        samples.select("seq", "key", "ts", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def key_split(samples: DataFrame) -> DataFrame:
    """Every distinct non-null key with its market, instrument and validity."""
    keys = samples.where(F.col("key").isNotNull()).select("key").distinct()
    return keys.select(
        "key",
        key_market("key").alias("market"),
        key_instrument("key").alias("instrument"),
        key_is_valid("key").alias("valid"),
    )


def label_mismatches(samples: DataFrame) -> DataFrame:
    """Counted samples whose stored labels differ from the parts of their key.

    Null labels differ from any text.  Only mismatching rows are shuffled to
    remove copies.
    """
    km = key_market("key")
    ki = key_instrument("key")
    differs = ~F.col("market").eqNullSafe(km) | ~F.col("instrument").eqNullSafe(ki)
    return (
        counted_samples(samples)
        .where(differs)
        .select(
            "seq",
            "key",
            "market",
            "instrument",
            km.alias("key_market"),
            ki.alias("key_instrument"),
        )
        .distinct()
    )


def duplicate_report(samples: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per key and window, rows, distinct ``seq`` values and repeated rows.

    Copies share ``key``, ``ts`` and ``seq``, so they fall in one group; the
    first aggregation collapses them to ``(key, window, seq, copies)`` with a
    partial aggregate, the second counts per window.
    """
    per_seq = (
        with_window(samples.where(F.col("key").isNotNull()), "ts", size)
        .groupBy("key", "window_start", "seq")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_seq.groupBy("key", "window_start")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_seqs"),
        )
        .where(F.col("row_count") > F.col("distinct_seqs"))
        .select(
            "key",
            "window_start",
            "row_count",
            "distinct_seqs",
            (F.col("row_count") - F.col("distinct_seqs")).alias("repeated_rows"),
        )
    )


def stale_keys(samples: DataFrame, silence: str = "1 hour") -> DataFrame:
    """Keys whose last counted sample is more than ``silence`` older than the newest row of all."""
    newest = samples.agg(F.max("ts")).scalar()
    last = counted_samples(samples).groupBy("key").agg(F.max("ts").alias("last_ts"))
    silent = seconds_between(newest, "last_ts")
    return last.withColumn("silent_seconds", silent).where(
        F.col("silent_seconds") > duration_micros(silence) / 1_000_000
    )
