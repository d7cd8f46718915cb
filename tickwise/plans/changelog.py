"""Jobs over the statistics changelog (``stat_changelog``) and the stored table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import changelog as C
from tickwise.operators import rollup as R
from tickwise.operators.messages import distinct_records
from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.functions.time import utc_date
from tickwise.operators.repair import repaired_statistics
from tickwise.session import run_folder
from tickwise.sources.sinks import overwrite_partitions, read_folder, with_date
from tickwise.sources.tables import read_table

POOLED_COLUMNS = [f"{m}_{f}" for m in ("price", "volume", "volume_quote") for f in C.STAT_FIELDS]


def _revisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.decode_revisions(distinct_records(read_table(spark, folder, "stat_changelog")))


def _with_copies(spark: SparkSession, folder: str) -> DataFrame:
    return C.decode_revisions(read_table(spark, folder, "stat_changelog"))


def stored_statistics(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The latest revision per key and window: the stored table at ``table``, or
    without one, what the changelog folds to.

    Copies of a record don't change which one is the latest, so they stay in.
    """
    if table:
        return C.read_stored(spark, table)
    return C.latest_revisions(_with_copies(spark, folder)).select(*C.STORED_COLUMNS)


def statistics_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, flat revision rows of the statistics changelog."""
    return _revisions(spark, folder)


def statistics_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded revisions encoded back to nested JSON changelog messages."""
    return C.encode_revisions(_revisions(spark, folder))


def statistics_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fold the changelog into the stored table, partitioned by UTC date.

    Running it again over the same changelog leaves the table unchanged.  ``out`` holds the table (a fresh run folder by
    default).  Returns the stored table as read back.
    """
    out = out or run_folder(spark, "statistics_upsert")
    table = os.path.join(out, "table")
    C.upsert_statistics(spark, C.latest_revisions(_with_copies(spark, folder)), table, out)
    return C.read_stored(spark, table)


def latest_statistics(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """For each key, the stored statistics of its most recent window."""
    return C.latest_per_key(stored_statistics(spark, folder, table))


def statistics_lookup(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2024, 3, 5, 0, 0, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc),
    instrument_suffix: str = "usd",
    table: str | None = None,
) -> DataFrame:
    """Stored rows in ``[start, end)`` whose instrument ends in ``usd``."""
    if table:
        return C.lookup_stored_table(spark, table, start, end, instrument_suffix=instrument_suffix)
    return C.lookup(stored_statistics(spark, folder), start, end, instrument_suffix=instrument_suffix)


def statistics_rollup_daily(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stored hourly statistics pooled into daily statistics per key."""
    stored = stored_statistics(spark, folder, table).withColumn("day", utc_date("window_start"))
    return R.pool(stored, ["key", "day"]).select("key", "day", *POOLED_COLUMNS)


def statistics_rollup_market(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stored hourly statistics pooled across the instruments of each market, per hour."""
    stored = stored_statistics(spark, folder, table).where(key_is_valid("key"))
    stored = stored.withColumn("market", key_market("key"))
    return R.pool(stored, ["market", "window_start"]).select("market", "window_start", *POOLED_COLUMNS)


def statistics_rollup_instrument(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stored hourly statistics pooled across markets for each instrument, per hour."""
    stored = stored_statistics(spark, folder, table).where(key_is_valid("key"))
    stored = stored.withColumn("instrument", key_instrument("key"))
    return R.pool(stored, ["instrument", "window_start"]).select(
        "instrument", "window_start", *POOLED_COLUMNS
    )


def statistics_rollup_cube(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Daily pooled statistics by market and instrument with all subtotals (null = all)."""
    cube = R.daily_cube(stored_statistics(spark, folder, table))
    return cube.select("market", "instrument", "day", *POOLED_COLUMNS)


def statistics_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored hourly statistics rebuilt so that restarted windows keep their earlier samples.

    The repaired table is written by UTC date to ``out`` (a fresh run folder by default).
    """
    table = os.path.join(out or run_folder(spark, "statistics_repair"), "repaired")
    repaired = repaired_statistics(_with_copies(spark, folder))
    dated = with_date(repaired, "window_start")
    overwrite_partitions(dated, table, "date")
    return read_folder(spark, table, dated.schema).select(*repaired.columns)


def changelog_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and window: revisions, emit times, greatest and final sample count."""
    return C.revision_counts(_revisions(spark, folder))


def changelog_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions whose sample count fell below an earlier revision's."""
    return C.count_regressions(_revisions(spark, folder))


def statistics_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored statistics against statistics recomputed from the sample history."""
    from tickwise.plans.statistics import hourly_statistics

    return C.reconcile(stored_statistics(spark, folder), hourly_statistics(spark, folder))
