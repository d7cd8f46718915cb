"""Ordered scans split into chunks so a hot group never lands in one task.

"The greatest value among earlier rows of the same group" is a running
aggregate, and a window function over the whole group would sort a hot key's
entire history in a single task.  Here the order axis is cut into chunks by a
monotone ``chunk`` expression: rows are ordered only inside (group, chunk),
each chunk is reduced to one row by a partial aggregate, and a small window
over those chunk rows supplies the maximum of all earlier chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prior_max(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    out: str = "prior_max",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``by`` group
    that come strictly earlier in ``order`` (null for the first row).

    ``order`` must be unique within a group and ``chunk`` must never decrease
    along it (for example ``floor(seq / width)``).
    """
    by = list(by)
    keyed = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = keyed.withColumn("_local_max", F.max(value).over(inside))
    per_chunk = keyed.groupBy(*by, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select(*by, "_chunk", F.max("_chunk_max").over(earlier).alias("_before_max"))
    joined = local.join(before, [*by, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_local_max", "_before_max")).drop(
        "_chunk", "_local_max", "_before_max"
    )


def reduce_runs(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    opens: Callable[[Column, Column], Column],
    state: Sequence[str],
    chunk: Column,
    partial: Sequence[Column],
    final: Sequence[Column],
) -> DataFrame:
    """One row per run of rows that follow each other within a ``by`` group.

    ``opens(previous, row)`` says of two neighbours in ``order``, given as structs of
    the columns ``state``, whether the later one opens a new run.  ``partial`` aggregates the rows
    of a run that stand in one chunk, ``final`` the results of ``partial``.  ``run``
    numbers a group's runs from 0.

    Rows are sorted only inside (group, chunk); one row for each run in a chunk says
    how its neighbours in other chunks join on.
    """
    by = list(by)
    row = F.struct(*state)
    inside = Window.partitionBy(*by, "_chunk").orderBy(*order)
    breaks = F.coalesce(opens(F.lag("_row").over(inside), F.col("_row")), F.lit(False)).cast("int")
    parts = (
        df.withColumn("_row", row)
        .withColumn("_chunk", chunk)
        .withColumn("_opens", breaks)
        .withColumn("_part", F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*by, "_chunk", "_part")
        .agg(
            F.min_by("_row", F.struct(*order)).alias("_first"),
            F.max_by("_row", F.struct(*order)).alias("_last"),
            *partial,
        )
    )
    across = Window.partitionBy(*by).orderBy("_chunk", "_part")
    breaks = F.coalesce(opens(F.lag("_last").over(across), F.col("_first")), F.lit(False)).cast("int")
    return (
        parts.withColumn("_opens", breaks)
        .withColumn("run", F.sum("_opens").over(across.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*by, "run")
        .agg(*final)
    )
