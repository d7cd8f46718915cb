"""Count, min, max, mean and population standard deviation of a measure.

Each statistic is a built-in aggregate with a fixed-size buffer, so Spark runs
a map-side partial aggregation and shuffles one row per group and task rather
than the raw samples.  ``measure_aggregates`` produces the buffers and
``measure_outputs`` turns them into the published columns:

* ``min`` and ``max`` stay exact ``decimal(38,18)``;
* ``mean`` is the exact total over the count, rounded once to double
  (see :mod:`tickwise.functions.exact`);
* ``stddev`` is ``stddev_pop`` over doubles, and exactly 0 when the exact
  minimum equals the exact maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.exact import DEC, exact_sum, mean_as_double


def measure_aggregates(measure: str, source: Column | None = None) -> list[Column]:
    """Aggregate buffers for one measure: ``m_min``, ``m_max``, ``m__w``, ``m__f``, ``m__sd``."""
    x = F.col(measure) if source is None else source
    return [
        F.min(x).alias(f"{measure}_min"),
        F.max(x).alias(f"{measure}_max"),
        *exact_sum(x, measure),
        F.stddev_pop(x.cast("double")).alias(f"{measure}__sd"),
    ]


def variance_aggregates(measure: str) -> list[Column]:
    """Buffers for the population variance of one measure."""
    x = F.col(measure)
    return [
        F.min(x).alias(f"{measure}_min"),
        F.max(x).alias(f"{measure}_max"),
        F.var_pop(x.cast("double")).alias(f"{measure}__var"),
    ]


def stddev_or_zero(minimum: Column, maximum: Column, stddev: Column) -> Column:
    """``stddev``, but exactly 0.0 when every value of the group was equal."""
    return F.when(minimum == maximum, F.lit(0.0)).otherwise(stddev)


def measure_outputs(
    measure: str, count: str = "sample_count", clamp_max_at_zero: bool = False
) -> list[Column]:
    """Published columns ``m_min``, ``m_max``, ``m_mean``, ``m_stddev`` from the buffers.

    ``clamp_max_at_zero`` reports ``max(true maximum, 0)``, the behaviour of
    trackers that seed their running maximum with zero.
    """
    lo = F.col(f"{measure}_min")
    hi = F.col(f"{measure}_max")
    shown_hi = F.greatest(hi, F.lit(0).cast(DEC)) if clamp_max_at_zero else hi
    return [
        lo.alias(f"{measure}_min"),
        shown_hi.alias(f"{measure}_max"),
        mean_as_double(f"{measure}__w", f"{measure}__f", count).alias(f"{measure}_mean"),
        stddev_or_zero(lo, hi, F.col(f"{measure}__sd")).alias(f"{measure}_stddev"),
    ]


def variance_output(measure: str) -> Column:
    """``m_variance`` from :func:`variance_aggregates`, 0 when all values are equal."""
    return stddev_or_zero(
        F.col(f"{measure}_min"), F.col(f"{measure}_max"), F.col(f"{measure}__var")
    ).alias(f"{measure}_variance")
