"""Jobs over landed all-markets snapshots (``market_snapshots``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import snapshots as SN
from tickwise.operators import statistics as ST
from tickwise.session import run_folder
from tickwise.sources.sinks import append_run, folder_exists, read_runs, remove_own_folder, with_date, write_folder
from tickwise.sources.tables import read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return SN.parse_snapshots(SN.distinct_snapshots(read_table(spark, folder, "market_snapshots")))


def snapshot_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landed snapshots to typed samples, with rejects and audit rows written beside them.

    ``out`` holds the tables (a fresh run folder under the shared folder by
    default) and the ids of all snapshots taken in so far.  Only snapshots with an
    id of their own are parsed, and their rows are appended in new files: a rerun
    over the same files adds nothing, and no landing rewrites an earlier one.  One
    ingest at a time may write to ``out``.  Returns all sample rows in it.
    """
    out = out or run_folder(spark, "snapshot_ingest")
    run = f"r{uuid.uuid4().hex}"
    landed = read_table(spark, folder, "market_snapshots")
    if folder_exists(spark, os.path.join(out, "runs")):
        known = read_runs(spark, out, "ingested", "snapshot_id bigint, run string")
        landed = landed.join(known, "snapshot_id", "left_anti")
    # Written once to a folder of this run, so that the outputs read parsed
    # bodies instead of parsing every body again.
    parsed_path = os.path.join(out, f"_parsed-{run}")
    write_folder(SN.parse_snapshots(SN.distinct_snapshots(landed)), parsed_path)
    parsed = spark.read.parquet(parsed_path)
    samples = with_date(SN.snapshot_samples(parsed), "ts")
    append_run(
        spark,
        out,
        {
            "samples": samples,
            "rejects": with_date(SN.snapshot_rejects(parsed), "fetched_at"),
            "audit": with_date(SN.snapshot_audit(parsed), "fetched_at"),
            "ingested": parsed.select("snapshot_id"),
        },
        run,
    )
    remove_own_folder(spark, parsed_path)
    return read_runs(spark, out, "samples", samples.schema.add("run", "string")).select(*SN.SAMPLE_COLUMNS)


def snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected snapshot (key null) and rejected entry, with the reason."""
    return SN.snapshot_rejects(_parsed(spark, folder)).drop("fetched_at")


def snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per accepted poll: entries, credits spent and left."""
    return SN.snapshot_audit(_parsed(spark, folder))


def low_credit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: polls, credits spent, lowest balance and polls below 1.0 credit."""
    return SN.low_credit_report(SN.snapshot_audit(_parsed(spark, folder)), threshold=1.0)


def snapshot_flatten_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of accepted snapshots with all 24-hour summary fields."""
    return SN.flatten_full(_parsed(spark, folder))


def snapshot_hourly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics per key straight from landed snapshots."""
    return ST.window_statistics(SN.snapshot_samples(_parsed(spark, folder)), "1 hour")
