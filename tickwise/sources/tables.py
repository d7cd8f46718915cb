"""Fixed schemas of the tracker's tables and readers for them.

Schemas are declared, never inferred: a reader that infers would change type
when a file happens to hold only integers, and streaming sources need a schema
up front anyway.  A *folder* is a directory holding one ``<table>.parquet``
(file or directory) per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEC = T.DecimalType(38, 18)

TICK_SAMPLES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("price", DEC),
        T.StructField("volume", DEC),
        T.StructField("volume_quote", DEC),
    ]
)

# Broker records: samples on topic ``samples``, statistics on ``statistics``.
BROKER_RECORDS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MARKET_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SPIKE_NOTICES = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", DEC),
        T.StructField("baseline", DEC),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "tick_samples": TICK_SAMPLES,
    "index_samples": TICK_SAMPLES,
    "sample_messages": BROKER_RECORDS,
    "stat_changelog": BROKER_RECORDS,
    "market_snapshots": MARKET_SNAPSHOTS,
    "spike_notices": SPIKE_NOTICES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table: a landing folder of Parquet files, or one file.

    New files are picked up as they land; with ``max_files_per_trigger`` each
    micro-batch takes at most that many, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # The file stream source treats a plain path as a folder; a glob that
        # matches only this file reads it as the one landed file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def all_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The samples of all feeds, those of index feeds included."""
    return read_table(spark, folder, "tick_samples").unionByName(read_table(spark, folder, "index_samples"))
