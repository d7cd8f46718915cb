"""File sinks that are safe to rerun.

Parquet folders have no ``MERGE``; a table partitioned by date is kept right
by rewriting whole date partitions.  ``replace_partitions`` stages the new
content first (a job cannot overwrite files it is reading) and then swaps in
only the dates present in the staged data with a dynamic partition overwrite,
so rerunning a batch rewrites the same dates with the same rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` as a new folder (fails if it exists)."""
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_folder(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    w = df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what stands in the folder at ``path``; none if there is no folder."""
    if not folder_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the ``partition_col`` partitions at ``path`` that occur in ``df``.

    Only for a ``df`` that does not read ``path`` itself; otherwise use
    :func:`replace_partitions`, which stages first.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(
    spark: SparkSession, df: DataFrame, path: str, partition_col: str, staging_root: str
) -> None:
    """Replace the ``partition_col`` partitions of the table at ``path`` that
    occur in ``df``; other partitions are left untouched."""
    staging = os.path.join(staging_root, f"staging-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    remove_own_folder(spark, staging)


def read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table; no rows if nothing was ever written there."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs (``run``) that finished writing under ``root``, with their time."""
    return read_folder(spark, os.path.join(root, "runs"), "run string, finished_at timestamp")


def append_run(spark: SparkSession, root: str, tables: dict[str, DataFrame], run: str) -> None:
    """Add one run's rows to tables under ``root``, in files of its own.

    Earlier files stay as they are.  The run counts only once its name is listed,
    which comes last, so readers never see a run that broke off.
    """
    for name, df in tables.items():
        partition_by = ["date"] if "date" in df.columns else []
        write_folder(df, os.path.join(root, name, f"run={run}"), partition_by)
    done = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
    append_folder(done.coalesce(1), os.path.join(root, "runs"))


def read_runs(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Table ``name`` as the finished runs of :func:`append_run` left it."""
    rows = read_folder(spark, os.path.join(root, name), schema)
    return rows.join(committed_runs(spark, root).select("run"), "run", "left_semi")


def with_date(df: DataFrame, ts_col: str, name: str = "date") -> DataFrame:
    from tickwise.functions.time import utc_date

    return df.withColumn(name, utc_date(F.col(ts_col)))
