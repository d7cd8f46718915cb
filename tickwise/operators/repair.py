"""Stored statistics with the samples that restarted windows forgot.

An aggregator that has dropped a closed window starts it again from empty when a
late sample arrives, and its next revision replaces the full result.  The changelog
still holds both: a revision after the window's end that counts fewer samples than
the one before it opens a new run, and each run stands by its fullest revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.time import window_start
from tickwise.operators.scans import reduce_runs

SUMMARY = ("count", "min", "max", "mean", "stddev")
GROUP = ["key", "window_start"]


def restarts(previous: Column, revision: Column) -> Column:
    """Whether the window started again from empty between two revisions."""
    closed = revision["emitted_at"] >= revision["window_end"]
    return closed & (revision["price_count"] < previous["price_count"])


def window_runs(revisions: DataFrame, chunk: str = "10 minutes") -> DataFrame:
    """Per key, window and ``run``: the revision with the greatest price count, the latest of equal ones.

    A window's revisions are sorted within ``chunk`` of emit time only.
    """
    order = ["emitted_at", "partition", "offset"]
    names = [f"{m}_{f}" for m in MEASURES for f in SUMMARY]
    rank = F.struct(F.col("price_count").alias("count"), *order)
    best = F.max_by(F.struct(rank.alias("rank"), *names), rank).alias("_best")
    runs = reduce_runs(
        revisions.where(F.col("price_count").isNotNull()).select(*GROUP, "window_end", *order, *names),
        by=GROUP,
        order=order,
        opens=restarts,
        state=["emitted_at", "window_end", "price_count"],
        chunk=window_start("emitted_at", chunk),
        partial=[best],
        final=[F.max_by("_best", F.col("_best.rank")).alias("_best")],
    )
    return runs.select(*GROUP, "run", *[F.col(f"_best.{n}").alias(n) for n in names])


def repaired_statistics(revisions: DataFrame, chunk: str = "10 minutes") -> DataFrame:
    """Per key and window: ``runs`` and the pooled statistics of the runs.

    ``revisions`` are decoded changelog records; copies of one don't matter.  Per
    measure, runs without a count, mean or stddev are left out.  All steps after
    the first sort work on one small row for each run and share its partitions.
    """
    runs = window_runs(revisions, chunk)
    same = Window.partitionBy(*GROUP)
    used, means = {}, {}
    for m in MEASURES:
        known = F.col(f"{m}_mean").isNotNull() & F.col(f"{m}_stddev").isNotNull()
        used[m] = F.when(known & (F.col(f"{m}_count") > 0), F.col(f"{m}_count"))
        total = F.sum(used[m] * F.col(f"{m}_mean")).over(same) / F.sum(used[m]).over(same)
        # A single run keeps its very own mean.
        one = F.count(used[m]).over(same) == 1
        means[f"_mean_{m}"] = F.when(one, F.max(F.when(used[m].isNotNull(), F.col(f"{m}_mean"))).over(same)).otherwise(total)
    pooled = []
    for m in MEASURES:
        away = F.col(f"{m}_mean") - F.col(f"_mean_{m}")
        spread = used[m] * (F.col(f"{m}_stddev") * F.col(f"{m}_stddev") + away * away)
        deviation = F.sqrt(F.sum(spread) / F.sum(used[m]))
        counted = lambda field: F.when(used[m].isNotNull(), F.col(f"{m}_{field}"))
        pooled += [
            F.sum(used[m]).alias(f"{m}_count"),
            F.min(counted("min")).alias(f"{m}_min"),
            F.max(counted("max")).alias(f"{m}_max"),
            F.max(F.when(used[m].isNotNull(), F.col(f"_mean_{m}"))).alias(f"{m}_mean"),
            F.when(F.count(used[m]) == 1, F.max(counted("stddev"))).otherwise(deviation).alias(f"{m}_stddev"),
        ]
    return runs.withColumns(means).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("runs"), *pooled)
