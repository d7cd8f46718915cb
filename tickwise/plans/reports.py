"""Data-quality and coverage reports over the sample history and all inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import exact_sum, mean_as_double
from tickwise.functions.keys import key_instrument, key_market
from tickwise.functions.stats import stddev_or_zero
from tickwise.functions.time import seconds_between, utc_date, with_window
from tickwise.operators import messages as M
from tickwise.operators import samples as S
from tickwise.operators import snapshots as SN
from tickwise.operators.scans import with_prior_max
from tickwise.plans.changelog import stored_statistics
from tickwise.sources.tables import all_samples, read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_samples")


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    return S.counted_samples(_samples(spark, folder))


def sample_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows the statistics cannot use, with the first reason."""
    return S.sample_rejects(_samples(spark, folder)).select("seq", "key", "reason")


def key_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct key split into market and instrument, marked valid or not."""
    return S.key_split(_samples(spark, folder))


def label_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counted samples whose labels disagree with their key."""
    return S.label_mismatches(_samples(spark, folder))


def duplicate_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and hour: rows, distinct samples and repeated rows, where any repeat."""
    return S.duplicate_report(_samples(spark, folder), "1 hour")


def late_sample_report(
    spark: SparkSession, folder: str, lateness_seconds: float = 3600.0, chunk: int = 1 << 16
) -> DataFrame:
    """Samples more than an hour older than an earlier-arriving sample of their key.

    Copies of a sample carry the same time, so they cannot make each other
    late; they are removed after the filter, when only late rows remain.
    """
    samples = _samples(spark, folder).where(F.col("key").isNotNull()).select("seq", "key", "ts")
    scanned = with_prior_max(
        samples, ["key"], ["seq"], "ts", F.floor(F.col("seq") / F.lit(chunk))
    )
    lateness = seconds_between("prior_max", "ts")
    return (
        scanned.where(lateness > F.lit(float(lateness_seconds)))
        .select("seq", "key", "ts", "prior_max", lateness.alias("lateness_seconds"))
        .distinct()
    )


def sample_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hours without a counted sample between a key's first and last sampled hour."""
    present = with_window(_counted(spark, folder), "ts", "1 hour").select("key", "window_start").distinct()
    spans = present.groupBy("key").agg(F.min("window_start").alias("_lo"), F.max("window_start").alias("_hi"))
    hours = spans.select(
        "key", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 hour"))).alias("window_start")
    )
    return hours.join(present, ["key", "window_start"], "left_anti").withColumnRenamed(
        "window_start", "gap_start"
    )


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the counted sample with the greatest time (then greatest seq)."""
    row = F.struct("ts", "seq", "price", "volume", "volume_quote")
    latest = _counted(spark, folder).groupBy("key").agg(F.max_by(row, F.struct("ts", "seq")).alias("_r"))
    return latest.select("key", *[F.col(f"_r.{c}").alias(c) for c in ("ts", "seq", "price", "volume", "volume_quote")])


def top_volatile_keys(spark: SparkSession, folder: str, top: int = 10, min_samples: int = 5) -> DataFrame:
    """Per hour, the keys with the largest price coefficient of variation.

    The rank filter over a per-hour window lets Spark keep only the top rows
    of each hour on the map side (window group limit) before the shuffle.
    """
    per_key = (
        with_window(_counted(spark, folder), "ts", "1 hour")
        .groupBy("key", "window_start")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.min("price").alias("_lo"),
            F.max("price").alias("_hi"),
            *exact_sum("price", "_p"),
            F.stddev_pop(F.col("price").cast("double")).alias("_sd"),
        )
    )
    zero_mean = (F.floor("_p__f") == F.col("_p__f")) & (F.col("_p__w") == -F.floor("_p__f"))
    mean = mean_as_double("_p__w", "_p__f", "sample_count")
    cv = stddev_or_zero(F.col("_lo"), F.col("_hi"), F.col("_sd")) / F.abs(mean)
    qualified = per_key.where((F.col("sample_count") >= min_samples) & ~zero_mean).withColumn("price_cv", cv)
    order = Window.partitionBy("window_start").orderBy(F.desc("price_cv"), F.asc("key"))
    ranked = qualified.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "key", "sample_count", "price_cv")


def price_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th price percentile per key and hour.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error
    about n / accuracy) and merges sketches across tasks.
    """
    grouped = (
        with_window(_counted(spark, folder), "ts", "1 hour")
        .groupBy("key", "window_start")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return grouped.select(
        "key", "window_start", "sample_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def active_keys_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys with a counted sample per hour (HyperLogLog++)."""
    return (
        with_window(_counted(spark, folder), "ts", "1 hour")
        .groupBy("window_start")
        .agg(F.approx_count_distinct("key", rsd).alias("active_keys"))
    )


def market_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and UTC day: distinct keys, distinct instruments and counted samples."""
    per_key = (
        _counted(spark, folder)
        .groupBy(utc_date("ts").alias("day"), "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("market", key_market("key"))
        .withColumn("instrument", key_instrument("key"))
    )
    return per_key.groupBy("day", "market").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_distinct("instrument").alias("instruments"),
        F.sum("_n").alias("samples"),
    )


def reject_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rejects by source and reason across snapshots, messages and sample rows."""
    snaps = SN.snapshot_rejects(
        SN.parse_snapshots(SN.distinct_snapshots(read_table(spark, folder, "market_snapshots")))
    ).select(utc_date("fetched_at").alias("day"), F.lit("snapshots").alias("source"), "reason")
    msgs = M.message_rejects(read_table(spark, folder, "sample_messages")).select(
        utc_date("timestamp").alias("day"), F.lit("messages").alias("source"), "reason"
    )
    rows = S.sample_rejects(_samples(spark, folder)).select(
        utc_date("ts").alias("day"), F.lit("samples").alias("source"), "reason"
    )
    return (
        snaps.unionByName(msgs)
        .unionByName(rows)
        .groupBy("day", "source", "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def stale_key_report(spark: SparkSession, folder: str, silence: str = "1 hour") -> DataFrame:
    """Keys that fell silent: their last usable sample is over an hour older than the newest of all feeds."""
    return S.stale_keys(all_samples(spark, folder), silence)


def stage_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and hour, samples polled, sent and counted, and the stage that lost some."""
    polled = SN.snapshot_samples(SN.parse_snapshots(SN.distinct_snapshots(read_table(spark, folder, "market_snapshots"))))
    sent = M.decode_samples(M.distinct_records(read_table(spark, folder, "sample_messages")))
    counted = stored_statistics(spark, folder).select("key", "window_start", F.coalesce("price_count", F.lit(0)).alias("counted"))
    hour = ["key", "window_start"]
    stages = ("polled", "sent", "counted")

    def counts(df: DataFrame, stage: str) -> DataFrame:
        return df.select(*hour, *[(F.col(s) if s == stage else F.lit(0).cast("bigint")).alias(s) for s in stages])

    rows = {name: with_window(df, "ts", "1 hour").groupBy(*hour).count() for name, df in (("polled", polled), ("sent", sent))}
    all_counts = counts(counted, "counted")
    for name, df in rows.items():
        all_counts = all_counts.unionByName(counts(df.withColumnRenamed("count", name), name))
    lost = F.when(F.col("sent") < F.col("polled"), "sampler").when(F.col("counted") < F.col("sent"), "aggregator")
    return all_counts.groupBy(*hour).agg(*[F.sum(s).alias(s) for s in stages]).withColumn("lost_at", lost)
