"""Broker message logs of samples: decode, reject, deduplicate, encode, report.

A message log has ``key, value, topic, partition, offset, timestamp``.  Records
repeating a ``(partition, offset)`` are the same message delivered twice and
are removed first; a producer retry at a new offset is a different message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import (
    SAMPLE_MEASURE_FIELDS,
    SAMPLE_VALUE,
    SAMPLE_VALUE_KINDS,
    is_json_number,
    is_json_object,
    is_missing_or_null,
    to_json_keep_nulls,
)
from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.functions.time import seconds_between, with_window
from tickwise.operators.rows import rows_where
from tickwise.operators.scans import with_prior_max


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``.

    Records sharing a position are identical copies, so a whole-row
    ``distinct`` keeps one of each; it runs as a hash aggregate, where
    ``dropDuplicates`` on the two columns would sort every record.
    """
    return records.distinct()


def with_sample_decoding(records: DataFrame) -> DataFrame:
    """Parse each record's value and add ``reason``: null when it decodes, else
    the first failing check (``null_key``, ``no_instrument``, ``malformed``,
    ``null_measure``, ``bad_measure``).  Decoded fields come as ``market``,
    ``instrument``, ``price``, ``volume``, ``volume_quote`` and ``ts``.
    """
    exact = F.from_json("value", SAMPLE_VALUE)
    kinds = F.from_json("value", SAMPLE_VALUE_KINDS)
    parsed = records.select(
        "*", exact.alias("_v"), kinds.alias("_k"), is_json_object("value").alias("_obj")
    )
    missing = F.lit(False)
    bad = F.lit(False)
    for out, field in SAMPLE_MEASURE_FIELDS.items():
        kind = F.col(f"_k.{field}")
        missing = missing | is_missing_or_null(kind)
        bad = bad | ~is_json_number(kind) | F.col(f"_v.{field}").isNull()
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~key_is_valid("key"), F.lit("no_instrument"))
        .when(F.col("value").isNull() | ~F.col("_obj"), F.lit("malformed"))
        .when(missing, F.lit("null_measure"))
        .when(bad, F.lit("bad_measure"))
    )
    return parsed.select(
        *records.columns,
        F.col("timestamp").alias("ts"),
        F.col("_v.market").alias("market"),
        F.col("_v.instrument").alias("instrument"),
        *[F.col(f"_v.{field}").alias(out) for out, field in SAMPLE_MEASURE_FIELDS.items()],
        reason.alias("reason"),
    )


DECODED_COLUMNS = [
    "partition",
    "offset",
    "key",
    "ts",
    "market",
    "instrument",
    "price",
    "volume",
    "volume_quote",
]


def decode_samples(records: DataFrame) -> DataFrame:
    """Typed samples from a (deduplicated) sample message log."""
    return rows_where(with_sample_decoding(records), F.col("reason").isNull()).select(*DECODED_COLUMNS)


def message_rejects(records: DataFrame) -> DataFrame:
    """Messages that do not decode, with the first reason.

    ``records`` may hold copies; only those of rejected messages are shuffled to remove them.
    """
    rejects = rows_where(with_sample_decoding(records), F.col("reason").isNotNull())
    return rejects.select("partition", "offset", "key", "reason", "timestamp").distinct()


def first_copies(records: DataFrame) -> DataFrame:
    """One record per group of equal ``(key, value, timestamp)`` (nulls equal):
    the copy with the smallest ``(partition, offset)``, unchanged."""
    first = F.min(F.struct("partition", "offset", "topic")).alias("_first")
    return records.groupBy("key", "value", "timestamp").agg(first).select(
        "key",
        "value",
        F.col("_first.topic").alias("topic"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "timestamp",
    )


def encode_samples(samples: DataFrame) -> DataFrame:
    """Keyed JSON messages from sample rows with valid keys.

    ``market`` and ``instrument`` in the value are the parts of the key, not
    the label columns; null measures are written as JSON ``null``.
    """
    value = to_json_keep_nulls(
        F.struct(
            key_market("key").alias("market"),
            key_instrument("key").alias("instrument"),
            F.col("price").alias("price"),
            F.col("volume").alias("volume"),
            F.col("volume_quote").alias("volumeQuote"),
        )
    )
    return samples.where(key_is_valid("key")).select(
        "seq", "key", F.col("ts").alias("timestamp"), value.alias("value")
    )


def key_partition(key: Column | str, partitions: int) -> Column:
    """Stable partition of a key, so one key always lands in one partition."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(partitions)).cast("int")


def late_records(records: DataFrame, slack_seconds: float = 60.0, chunk: int = 1 << 16) -> DataFrame:
    """Records whose time is more than ``slack_seconds`` older than the latest
    earlier record (smaller offset) of the same partition."""
    scanned = with_prior_max(
        records.select("partition", "offset", "key", "timestamp"),
        by=["partition"],
        order=["offset"],
        value="timestamp",
        chunk=F.floor(F.col("offset") / F.lit(chunk)),
    )
    lateness = seconds_between("prior_max", "timestamp")
    return scanned.where(lateness > F.lit(float(slack_seconds))).select(
        "partition", "offset", "key", "timestamp", "prior_max", lateness.alias("lateness_seconds")
    )


def partition_load(records: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per partition and window: messages, distinct keys, null keys and the
    largest share of one key.  Counted per key first, with a partial aggregate."""
    per_key = (
        with_window(records, "timestamp", size)
        .groupBy("partition", "window_start", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    has_key = F.col("key").isNotNull()
    return per_key.groupBy("partition", "window_start").agg(
        F.sum("_n").alias("messages"),
        F.count("key").alias("keys"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_n"))), F.lit(0)).alias("null_keys"),
        (F.coalesce(F.max(F.when(has_key, F.col("_n"))), F.lit(0)) / F.sum("_n")).alias(
            "max_key_share"
        ),
    )
