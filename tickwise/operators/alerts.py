"""Spike alerts against the previous hour's mean, and the notification stream.

The baseline of a sample is the exact mean of its key's measure over the
previous tumbling hour.  Baselines are one partial aggregation per (key, hour)
kept as exact sums; samples meet them through an equi-join on
``(key, window_start - 1 hour)``.  The samples of a hot key's hour are dealt to
``SALTS`` tasks, with a copy of the hour's one row of sums for each.  The spike test
``value > 3 * mean`` is decided exactly on the sums, so a value equal to
three times the mean never alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.exact import exact_sum, exceeds_multiple, exceeds_multiple_of, mean_as_double
from tickwise.functions.keys import key_market
from tickwise.functions.time import duration_micros, seconds_between, utc_date, window_start, with_window
from tickwise.operators.scans import reduce_runs

NOTICE_METRICS = ("price", "volume", "volumeQuote")


SALTS = 16


def join_hourly(samples: DataFrame, hourly: DataFrame, spread_by: list[str]) -> DataFrame:
    """Join samples to one row per (key, baseline_start), no hour in one task only."""
    salted = samples.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)).cast("int"))
    copies = hourly.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["key", "baseline_start", "_salt"]).drop("_salt")


def hourly_sums(counted: DataFrame, size: str = "1 hour", measures=MEASURES) -> DataFrame:
    """Per key and window: count and exact sums of each measure."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for m in measures:
        aggs += exact_sum(m, f"_b_{m}")
    return with_window(counted, "ts", size).groupBy("key", "window_start").agg(*aggs).withColumnRenamed(
        "window_start", "baseline_start"
    )


def with_baseline(counted: DataFrame, size: str = "1 hour", measures=MEASURES) -> DataFrame:
    """Counted samples joined to their key's sums over the previous window.

    Samples whose previous window holds no row of their key are dropped.
    """
    sums = hourly_sums(counted, size, measures)
    previous = with_window(counted, "ts", size).withColumn(
        "baseline_start", F.col("window_start") - F.expr(f"INTERVAL {size}")
    )
    return join_hourly(previous, sums, ["seq"])


def baseline_columns(measures=MEASURES) -> list[Column]:
    return [
        mean_as_double(f"_b_{m}__w", f"_b_{m}__f", "_n").alias(f"baseline_{m}") for m in measures
    ]


def previous_hour_baseline(counted: DataFrame, size: str = "1 hour") -> DataFrame:
    """One row per distinct ``seq`` that has a baseline, with the three means."""
    joined = with_baseline(counted, size)
    return joined.select(
        "seq", "key", "ts", *MEASURES, "baseline_start", *baseline_columns()
    ).distinct()


def spike_alerts(counted: DataFrame, factor: int = 3, size: str = "1 hour") -> DataFrame:
    """One row per distinct ``seq`` and measure whose value exceeds ``factor``
    times the key's mean over the previous window (strictly, exactly)."""
    joined = with_baseline(counted, size)
    candidates = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(m).alias("value"),
                mean_as_double(f"_b_{m}__w", f"_b_{m}__f", "_n").alias("baseline"),
                exceeds_multiple(m, factor, f"_b_{m}__w", f"_b_{m}__f", "_n").alias("spike"),
            )
            for m, name in zip(MEASURES, NOTICE_METRICS)
        ]
    )
    return (
        joined.select("seq", "key", "ts", F.inline(candidates))
        .where(F.col("spike"))
        .drop("spike")
        .distinct()
    )


def distinct_notices(notices: DataFrame) -> DataFrame:
    """One row per ``notice_id``; a redelivered notice is an identical row."""
    return notices.distinct()


def digest(notices: DataFrame, every: str = "15 minutes") -> DataFrame:
    """One digest per window holding notices: distinct notices and sorted keys."""
    return (
        with_window(notices, "ts", every)
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.sort_array(F.collect_set("key")).alias("keys"),
        )
    )


def daily_counts(notices: DataFrame) -> DataFrame:
    """Notices and distinct keys per UTC day, market of the key and stored metric."""
    return notices.groupBy(
        utc_date("ts").alias("day"), key_market("key").alias("market"), "metric"
    ).agg(F.count(F.lit(1)).alias("notices"), F.count_distinct("key").alias("keys"))


def validate(notices: DataFrame, factor: int = 3) -> DataFrame:
    """Notices breaking the alert rule, with the first failing check."""
    reason = (
        F.when(~F.coalesce(F.col("metric").isin(list(NOTICE_METRICS)), F.lit(False)), F.lit("unknown_metric"))
        .when(F.col("baseline").isNull(), F.lit("null_baseline"))
        .when(~exceeds_multiple_of("value", factor, "baseline"), F.lit("not_above"))
    )
    return notices.select("notice_id", "key", "metric", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def latency(notices: DataFrame, late_seconds: float = 60.0, size: str = "1 hour") -> DataFrame:
    """Per window of ``ts``: notices, mean and max publish delay, late notices."""
    delay = seconds_between("published_at", "ts")
    return (
        with_window(notices.withColumn("_delay", delay), "ts", size)
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.avg("_delay").alias("mean_delay"),
            F.max("_delay").alias("max_delay"),
            F.count(F.when(F.col("_delay") > F.lit(float(late_seconds)), F.lit(1))).alias("late_notices"),
        )
        .withColumnRenamed("window_start", "hour_start")
    )


def measure_name(metric: Column | str) -> Column:
    """The published name of a measure, whichever way a producer spells it; other names stay."""
    stored = F.col(metric) if isinstance(metric, str) else metric
    plain = F.replace(F.lower(stored), F.lit("_"), F.lit(""))
    return F.coalesce(*[F.when(plain == n.lower(), F.lit(n)) for n in NOTICE_METRICS], stored)


def incidents(notices: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """One row per unbroken run of spikes of a key and measure.

    A notice belongs to the run of the one before it if it comes at most ``gap`` later.
    """
    width = duration_micros(gap)
    at = lambda row: F.unix_micros(row["ts"])
    ratio = F.when(F.col("baseline") > 0, F.col("value").cast("double") / F.col("baseline").cast("double"))
    return reduce_runs(
        notices.select("key", measure_name("metric").alias("measure"), "ts", "notice_id", "value", "baseline"),
        by=["key", "measure"],
        order=["ts", "notice_id"],
        opens=lambda previous, row: at(row) - at(previous) > width,
        state=["ts"],
        chunk=window_start("ts", "1 hour"),
        partial=[
            F.min("ts").alias("_from"),
            F.max("ts").alias("_to"),
            F.count(F.lit(1)).alias("_n"),
            F.max("value").alias("_peak"),
            F.max(ratio).alias("_ratio"),
        ],
        final=[
            F.min("_from").alias("started_at"),
            F.max("_to").alias("ended_at"),
            F.sum("_n").alias("notices"),
            F.max("_peak").alias("peak_value"),
            F.max("_ratio").alias("peak_ratio"),
        ],
    ).drop("run")


def reconcile_notices(alerts: DataFrame, notices: DataFrame) -> DataFrame:
    """Alerts that the samples call for against notices that were published.

    They belong together by key, time, measure and value.  Both sides are counted in one
    aggregation, so nothing is joined.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    columns = ["key", "ts", measure_name("metric").alias("measure"), "value"]
    both = alerts.select(*columns, one.alias("a"), none.alias("n")).unionByName(
        notices.select(*columns, none.alias("a"), one.alias("n"))
    )
    counted = both.groupBy("key", "ts", "measure", "value").agg(F.sum("a").alias("alerts"), F.sum("n").alias("notices"))
    status = F.when(F.col("notices") == 0, "missed").when(F.col("alerts") == 0, "unfounded").otherwise("delivered")
    return counted.withColumn("status", status)


def notice_context(notices: DataFrame, stored: DataFrame, hours: int = 24) -> DataFrame:
    """Each notice with its key's usual level in the ``hours`` before the notice's hour.

    The level comes from stored hourly statistics and is worked out once per key,
    hour and measure.  Notices without stored hours have ``hours`` 0 and nulls.
    """
    names = dict(zip(MEASURES, NOTICE_METRICS))
    measure = F.when(measure_name("metric").isin(list(NOTICE_METRICS)), measure_name("metric"))
    timed = notices.withColumn("measure", measure).withColumn("_hour", window_start("ts", "1 hour"))
    before = F.explode(F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: F.unix_micros("_hour") - h * 3_600_000_000))
    asked = timed.select("key", "_hour").distinct().withColumn("_at", before)
    summaries = F.inline(
        F.array(*[
            F.struct(F.lit(n).alias("measure"), *[F.col(f"{m}_{f}").alias(f"_{f}") for f in ("count", "min", "max", "mean")])
            for m, n in names.items()
        ])
    )
    levels = (
        stored.select("key", F.unix_micros(window_start("window_start", "1 hour")).alias("_at"), summaries)
        .where("_count > 0 and _min is not null and _max is not null and _mean is not null")
        .join(asked, ["key", "_at"])
        .groupBy("key", "_hour", "measure")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.min("_min").alias("usual_min"),
            F.max("_max").alias("usual_max"),
            (F.sum(F.col("_mean") * F.col("_count")) / F.sum("_count")).alias("usual_mean"),
        )
    )
    return timed.join(levels, ["key", "_hour", "measure"], "left").select(
        "notice_id", "key", "ts", "measure", "value",
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        "usual_min", "usual_max", "usual_mean",
    )
