"""Spike alert and notification jobs (``tick_samples``, ``spike_notices``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import to_json_keep_nulls
from tickwise.functions.exact import exceeds_multiple_of
from tickwise.functions.time import window_start
from tickwise.operators import alerts as A
from tickwise.operators import changelog as C
from tickwise.operators import messages as M
from tickwise.operators import samples as S
from tickwise.operators.rows import rows_where
from tickwise.plans.changelog import statistics_upsert
from tickwise.session import run_folder
from tickwise.sources.sinks import write_folder
from tickwise.sources.tables import read_table

NOTIFICATION_COLUMNS = ["seq", "key", "ts", "metric", "value", "baseline"]


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    return S.counted_samples(read_table(spark, folder, "tick_samples"))


def _notices(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_notices(read_table(spark, folder, "spike_notices"))


def previous_hour_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample with its key's mean measures over the previous hour."""
    return A.previous_hour_baseline(_counted(spark, folder))


def spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples above 3x their key's previous-hour mean, written to a notifications sink.

    Each notification is one JSON message keyed by the sample key.  Returns
    the notifications as written.
    """
    alerts = A.spike_alerts(_counted(spark, folder), factor=3)
    out = os.path.join(run_folder(spark, "spike_alerts"), "notifications")
    message = to_json_keep_nulls(F.struct(*NOTIFICATION_COLUMNS))
    write_folder(alerts.withColumn("message", message), out)
    return spark.read.parquet(out).select(*NOTIFICATION_COLUMNS)


def notification_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One digest per 15 minutes of notices, written to a digest sink; returns the digests."""
    digests = A.digest(_notices(spark, folder), "15 minutes")
    out = os.path.join(run_folder(spark, "notification_digest"), "digests")
    message = to_json_keep_nulls(F.struct("window_start", "window_end", "notices", "keys"))
    write_folder(digests.withColumn("message", message), out)
    return spark.read.parquet(out).select("window_start", "window_end", "notices", "keys")


def notification_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Spike notices without redeliveries, one row per notice id."""
    return _notices(spark, folder)


def spike_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Notices and distinct keys per UTC day, market and metric."""
    return A.daily_counts(_notices(spark, folder))


def notice_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Published notices that break the alert rule, with the first failing check."""
    return A.validate(_notices(spark, folder), factor=3)


def notification_latency_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: notices, mean and max publish delay, notices later than 60 s."""
    return A.latency(_notices(spark, folder), late_seconds=60.0)


def changelog_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sample messages above 3x the stored previous-hour mean of their key.

    Baselines are the latest changelog revision per key and hour, with means
    read as exact decimals.  Notifications are written to a sink and returned
    as written.
    """
    samples = M.decode_samples(M.distinct_records(read_table(spark, folder, "sample_messages")))
    records = M.distinct_records(read_table(spark, folder, "stat_changelog"))
    decoded = rows_where(C.with_revision_decoding(records), F.col("reason").isNull())
    revisions = C.with_exact_means(decoded)
    order = F.struct("emitted_at", "partition", "offset")
    exact = ["price_mean_exact", "volume_mean_exact", "volume_quote_mean_exact"]
    baselines = (
        revisions.groupBy("key", "window_start")
        .agg(F.max_by(F.struct(*exact), order).alias("_b"))
        .select("key", F.col("window_start").alias("baseline_start"), *[F.col(f"_b.{c}").alias(c) for c in exact])
    )
    timed = samples.withColumn("baseline_start", window_start("ts", "1 hour") - F.expr("INTERVAL 1 hour"))
    joined = A.join_hourly(timed, baselines, ["partition", "offset"])
    candidates = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(m).alias("value"),
                F.col(f"{m}_mean_exact").cast("double").alias("baseline"),
                F.coalesce(exceeds_multiple_of(m, 3, f"{m}_mean_exact"), F.lit(False)).alias("spike"),
            )
            for m in ("price", "volume", "volume_quote")
        ]
    )
    alerts = (
        joined.select("partition", "offset", "key", "ts", F.inline(candidates))
        .where(F.col("spike"))
        .drop("spike")
    )
    out = os.path.join(run_folder(spark, "changelog_spike_alerts"), "notifications")
    cols = ["partition", "offset", "key", "ts", "metric", "value", "baseline"]
    write_folder(alerts.withColumn("message", to_json_keep_nulls(F.struct(*cols))), out)
    return spark.read.parquet(out).select(*cols)


def spike_incidents(spark: SparkSession, folder: str, gap: str = "15 minutes") -> DataFrame:
    """Spike notices bundled into one incident per unbroken run, written to a notification sink."""
    columns = ["key", "measure", "started_at", "ended_at", "notices", "peak_value", "peak_ratio"]
    out = os.path.join(run_folder(spark, "spike_incidents"), "incidents")
    found = A.incidents(_notices(spark, folder), gap)
    write_folder(found.withColumn("message", to_json_keep_nulls(F.struct(*columns))), out)
    return spark.read.parquet(out).select(*columns)


def notice_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes nobody was told about, and notices without a spike behind them."""
    return A.reconcile_notices(A.spike_alerts(_counted(spark, folder), factor=3), _notices(spark, folder))


def notice_context(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Each notice with its key's usual level over the day before, from the stored statistics.

    ``table`` is a stored table that :func:`statistics_upsert` keeps; without one,
    the changelog is first folded into a new table.
    """
    stored = C.read_stored(spark, table) if table else statistics_upsert(spark, folder)
    return A.notice_context(_notices(spark, folder), stored)
