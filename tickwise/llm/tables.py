"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def written(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage after an expensive step, so that later passes, retries and
    lost executors read files instead of computing it again.  ``compression`` is a
    Parquet codec; whole texts take much less space with zstd than by default.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them once the objects behind them are collected as garbage, which
    may be long after large steps on a driver with memory to spare.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def own_rows(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as ``row``, a number of each row's own, and ``document``, all its columns.

    Whatever a step adds stands beside the columns of ``df``, so equal names don't clash.
    """
    return written(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), job, "zstd")


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, chunks: int = 256) -> DataFrame:
    """Number the rows of each group of ``keys`` from 0, in the column ``name``.

    A group is dealt to ``chunks`` tasks by a hash of ``order``; one row for each
    chunk says how many rows come before it, so a group that holds a large share
    of the table is never sorted in one task.  ``df`` is read twice.  ``keys``
    and ``order`` must not be null.
    """
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    group = [*keys, "_chunk"]
    before = (
        dealt.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_chunk")) - F.col("_rows"))
        .drop("_rows")
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64(*order), *order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(before, group)
        .withColumn(name, F.col("_before") + F.col("_place"))
        .drop("_chunk", "_before", "_place")
    )
