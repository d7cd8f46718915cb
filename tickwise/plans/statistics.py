"""Statistics jobs over the sample history (``tick_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import samples as S
from tickwise.operators import statistics as ST
from tickwise.operators.centred import centred_statistics
from tickwise.operators import markets as MK
from tickwise.sources.tables import all_samples, read_table


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    return S.counted_samples(read_table(spark, folder, "tick_samples"))


def hourly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and UTC hour: count, min, max, mean, population stddev of the three measures."""
    return ST.window_statistics(_counted(spark, folder), "1 hour")


def hourly_statistics_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics with each maximum floored at zero, for parity with zero-seeded trackers."""
    return ST.window_statistics(_counted(spark, folder), "1 hour", clamp_max_at_zero=True)


def hourly_statistics_by_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics grouped by key and the labels as sent, exposing label drift."""
    return ST.window_statistics(
        _counted(spark, folder), "1 hour", by=("key", "market", "instrument"), split_key=False
    )


def window_statistics(spark: SparkSession, folder: str, size: str = "15 minutes") -> DataFrame:
    """Statistics over a caller-chosen tumbling window, 15 minutes by default."""
    return ST.window_statistics(_counted(spark, folder), size)


def daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per key and UTC day, straight from the samples."""
    return ST.window_statistics(_counted(spark, folder), "1 day")


def sliding_window_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour statistics refreshed every 15 minutes (overlapping windows)."""
    return ST.window_statistics(_counted(spark, folder), "1 hour", "15 minutes")


def statistics_records(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics in the published record shape (epoch-ms bounds, nested summaries)."""
    return ST.statistics_records(hourly_statistics(spark, folder))


def hourly_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Population variance of each measure per key and hour."""
    return ST.window_variance(_counted(spark, folder), "1 hour")


def window_sample_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and hour, the raw values as aligned lists in arrival order."""
    return ST.window_sample_lists(_counted(spark, folder), "1 hour")


def last_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and hour, the labels of the last sample to arrive."""
    return ST.last_labels(_counted(spark, folder), "1 hour")


def negative_value_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Key-hour-measure windows whose true maximum is negative."""
    return ST.negative_maximum_windows(_counted(spark, folder), "1 hour")


def revision_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision a streaming aggregator would emit, one per arriving sample."""
    return ST.revision_replay(_counted(spark, folder), "1 hour")


def hourly_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and hour, first and last price by sample time and the relative move."""
    return ST.price_change(_counted(spark, folder), "1 hour")


def hourly_statistics_centred(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics of all feeds, with deviations that doubles could not tell from zero."""
    return centred_statistics(S.counted_samples(all_samples(spark, folder)))


def reference_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and hour, one volume-weighted price over all markets and the leading market."""
    return MK.reference_prices(_counted(spark, folder))


def price_comovement(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, the correlation of hourly price changes for every pair of its keys."""
    return MK.price_comovement(_counted(spark, folder))


def cross_market_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and hour, the cheapest and the dearest market by mean price."""
    return ST.market_spread(_counted(spark, folder))
