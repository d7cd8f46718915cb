"""Roll hourly summaries up across time or dimensions without the raw samples.

Summaries with counts ``n_i``, means ``m_i`` and population stddevs ``s_i``
pool to ``N = sum n_i``, ``M = sum(n_i m_i) / N`` and
``stddev = sqrt(sum n_i (s_i^2 + (m_i - M)^2) / N)``, with min of mins and max
of maxes (Chan, Golub and LeVeque, 1983).

``M`` is needed before the squared deviations can be summed, so pooling is two
aggregations: the first computes ``N`` and ``M`` per group; the summaries are
joined to their group's ``M`` and the second sums the deviations.  Both are
partial aggregations, so a group as large as "all keys of a day" is reduced on
the map side; the join is planned by adaptive execution (a broadcast of the
small per-group table when its measured size allows, otherwise a shuffle join
whose skewed partitions are split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.functions.time import utc_date


def _usable(m: str, skip_empty: bool):
    known = F.col(f"{m}_count") > 0 if skip_empty else F.lit(True)
    return (
        known
        & F.col(f"{m}_count").isNotNull()
        & F.col(f"{m}_mean").isNotNull()
        & F.col(f"{m}_stddev").isNotNull()
    )


def pool(stored: DataFrame, by: list[str], measures=MEASURES, skip_empty: bool = False) -> DataFrame:
    """Pooled count, min, max, mean and stddev per group ``by``.

    Per measure, rows with a null count, mean or stddev are left out, with
    ``skip_empty`` also those with a count of 0; a
    measure with no usable row in a group has null outputs.  Grouping columns
    are compared null-safely, so null can stand for "all" in a cube.
    """
    first_aggs = []
    for m in measures:
        ok = _usable(m, skip_empty)
        n = F.when(ok, F.col(f"{m}_count").cast("double"))
        first_aggs += [
            F.sum(F.when(ok, F.col(f"{m}_count"))).alias(f"_N_{m}"),
            F.try_divide(F.sum(n * F.col(f"{m}_mean")), F.sum(n)).alias(f"_M_{m}"),
        ]
    centres = stored.groupBy(*by).agg(*first_aggs)
    centres = centres.select(*[F.col(c).alias(f"_g_{c}") for c in by], *[c for c in centres.columns if c not in by])

    cond = None
    for c in by:
        part = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = part if cond is None else cond & part
    joined = stored.join(centres, cond, "inner").drop(*[f"_g_{c}" for c in by])

    second_aggs = []
    for m in measures:
        ok = _usable(m, skip_empty)
        n = F.col(f"{m}_count").cast("double")
        dev = F.col(f"{m}_mean") - F.col(f"_M_{m}")
        spread = n * (F.col(f"{m}_stddev") * F.col(f"{m}_stddev") + dev * dev)
        second_aggs += [
            F.first(F.col(f"_N_{m}")).alias(f"{m}_count"),
            F.min(F.when(ok, F.col(f"{m}_min"))).alias(f"{m}_min"),
            F.max(F.when(ok, F.col(f"{m}_max"))).alias(f"{m}_max"),
            F.first(F.col(f"_M_{m}")).alias(f"{m}_mean"),
            F.sqrt(F.try_divide(F.sum(F.when(ok, spread)), F.first(F.col(f"_N_{m}")).cast("double"))).alias(
                f"{m}_stddev"
            ),
        ]
    return joined.groupBy(*by).agg(*second_aggs)


def with_grouping_sets(stored: DataFrame, dims: list[str], sets: list[list[str]]) -> DataFrame:
    """One copy of each row per grouping set, dimensions outside the set
    replaced by null (as ``GROUP BY GROUPING SETS`` expands its input)."""
    variants = F.array(
        *[
            F.struct(*[(F.col(d) if d in s else F.lit(None).cast("string")).alias(d) for d in dims])
            for s in sets
        ]
    )
    rest = [c for c in stored.columns if c not in dims]
    return stored.select(*rest, F.inline(variants))


def daily_cube(stored: DataFrame, skip_empty: bool = False) -> DataFrame:
    """Per UTC day, pooled statistics of each market and instrument with all subtotals (null = all).

    A day's hours are pooled first, so only one row per market, instrument and day is
    copied for the subtotals.
    """
    dims = ["market", "instrument"]
    named = (
        stored.where(key_is_valid("key"))
        .withColumn("market", key_market("key"))
        .withColumn("instrument", key_instrument("key"))
        .withColumn("day", utc_date("window_start"))
    )
    days = pool(named, [*dims, "day"], skip_empty=skip_empty)
    return pool(with_grouping_sets(days, dims, [dims, ["market"], ["instrument"], []]), [*dims, "day"], skip_empty=skip_empty)
