"""Statistics whose standard deviation holds where doubles can't tell the values apart.

Each value is taken as its exact decimal distance from its window's minimum, so
1000000000000.000001 and 1000000000000.000003 deviate by 0.000001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.exact import frac_part, whole_part
from tickwise.functions.keys import key_instrument, key_market
from tickwise.functions.stats import measure_aggregates, measure_outputs
from tickwise.functions.time import with_window
from tickwise.operators.alerts import join_hourly


def distance(value: Column, low: Column) -> Column:
    """``value - low`` as double, rounded once; beyond 1e18 the fraction is below its last digit."""
    whole = whole_part(value) - whole_part(low)
    frac = (frac_part(value) - frac_part(low)).cast("decimal(29,18)")
    near = whole.try_cast("decimal(18,0)") + frac
    return F.coalesce(near.cast("double"), whole.cast("double"))


def centred_statistics(samples: DataFrame, size: str = "1 hour", measures=MEASURES) -> DataFrame:
    """Count, min, max, mean and population stddev per key and window of counted samples.

    The windows' minima are found first and joined to the samples; both passes
    aggregate on the map side, and the join spreads each window over several tasks.
    """
    rows = with_window(samples, "ts", size).withColumn("baseline_start", F.col("window_start"))
    lows = rows.groupBy("key", "baseline_start").agg(*[F.min(m).alias(f"_low_{m}") for m in measures])
    aggs = [F.count(F.lit(1)).alias("sample_count")]
    for m in measures:
        deviation = F.stddev_pop(distance(F.col(m), F.col(f"_low_{m}")))
        aggs += [*measure_aggregates(m)[:-1], deviation.alias(f"{m}__sd")]
    grouped = join_hourly(rows, lows, ["seq"]).groupBy("key", "window_start", "window_end").agg(*aggs)
    return grouped.select(
        "key",
        key_market("key").alias("market"),
        key_instrument("key").alias("instrument"),
        "window_start",
        "window_end",
        "sample_count",
        *[c for m in measures for c in measure_outputs(m)],
    )
