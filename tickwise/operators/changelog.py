"""The statistics changelog: decode, encode, fold to the latest revision, report.

Each changelog record is one revision of a key's hourly window.  A revision
replaces the previous one, and "latest" means the greatest
``(timestamp, partition, offset)``, even when a late restart made its count
smaller.  Folding is a ``max_by`` aggregate, so it pre-aggregates on the map
side and a hot key's many revisions never meet in one task as raw rows.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.codecs import (
    STATS_MEASURE_FIELDS,
    STATS_VALUE,
    STATS_VALUE_EXACT_MEANS,
    STATS_VALUE_KINDS,
    is_json_number,
    is_json_object,
    is_missing_or_null,
    stats_struct,
    to_json_keep_nulls,
)
from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.functions.time import window_start
from tickwise.operators.rows import rows_where
from tickwise.operators.scans import with_prior_max

STAT_FIELDS = ("count", "min", "max", "mean", "stddev")

STORED_COLUMNS = [
    "key",
    "window_start",
    "window_end",
    "market",
    "instrument",
    "emitted_at",
    *[f"{m}_{f}" for m in MEASURES for f in STAT_FIELDS],
]

_TYPES = {"key": "string", "market": "string", "instrument": "string"} | {
    c: "timestamp" for c in ("window_start", "window_end", "emitted_at")
}
STORED_SCHEMA = ", ".join(
    f"{c} {_TYPES.get(c) or ('bigint' if c.endswith('_count') else 'double')}" for c in STORED_COLUMNS
)
# Bounds, in epoch milliseconds, of the years 1 to 9999.
WINDOW_LIMITS = (-62_135_596_800_000, 253_402_300_799_999)

DECODED_COLUMNS = [
    "partition",
    "offset",
    "key",
    "emitted_at",
    "market",
    "instrument",
    "window_start",
    "window_end",
    *[f"{m}_{f}" for m in MEASURES for f in STAT_FIELDS],
]


def with_revision_decoding(records: DataFrame) -> DataFrame:
    """Parse each record and add ``reason``: null when it decodes, else
    ``null_key``, ``malformed`` or ``bad_window``."""
    parsed = records.select(
        "*",
        F.from_json("value", STATS_VALUE).alias("_v"),
        F.from_json("value", STATS_VALUE_KINDS).alias("_k"),
        is_json_object("value").alias("_obj"),
    )
    bounds_ok = F.lit(True)
    for f in ("start", "end"):
        kind = F.col(f"_k.{f}")
        bounds_ok = bounds_ok & ~is_missing_or_null(kind) & is_json_number(kind) & F.col(f"_v.{f}").isNotNull()
        bounds_ok = bounds_ok & F.coalesce(F.col(f"_v.{f}").between(*WINDOW_LIMITS), F.lit(False))
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull() | ~F.col("_obj"), F.lit("malformed"))
        .when(~bounds_ok, F.lit("bad_window"))
    )
    stats = [
        F.col(f"_v.{field}.{f}").alias(f"{m}_{f}")
        for m, field in STATS_MEASURE_FIELDS.items()
        for f in STAT_FIELDS
    ]
    return parsed.select(
        *records.columns,
        F.col("timestamp").alias("emitted_at"),
        F.col("_v.market").alias("market"),
        F.col("_v.instrument").alias("instrument"),
        *[
            F.timestamp_millis(F.when(F.col(f"_v.{f}").between(*WINDOW_LIMITS), F.col(f"_v.{f}").cast("bigint"))).alias(f"window_{f}")
            for f in ("start", "end")
        ],
        *stats,
        reason.alias("reason"),
    )


def decode_revisions(records: DataFrame) -> DataFrame:
    """Typed, flat revision rows of a (deduplicated) changelog."""
    return rows_where(with_revision_decoding(records), F.col("reason").isNull()).select(*DECODED_COLUMNS)


def revision_rejects(records: DataFrame) -> DataFrame:
    return rows_where(with_revision_decoding(records), F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "reason", "timestamp"
    )


def encode_revisions(revisions: DataFrame) -> DataFrame:
    """Decoded revisions back to keyed JSON changelog messages."""
    value = to_json_keep_nulls(
        F.struct(
            F.col("market").alias("market"),
            F.col("instrument").alias("instrument"),
            F.unix_millis("window_start").alias("start"),
            F.unix_millis("window_end").alias("end"),
            *[stats_struct(m).alias(field) for m, field in STATS_MEASURE_FIELDS.items()],
        )
    )
    return revisions.select("partition", "offset", "key", value.alias("value"))


def _order() -> F.Column:
    return F.struct("emitted_at", "partition", "offset")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The stored table: latest revision per key and window, with its source
    position kept as ``source_partition`` and ``source_offset`` so that a later
    upsert can tell newer from older."""
    row = F.struct(*[c for c in STORED_COLUMNS if c not in ("key", "window_start")], "partition", "offset")
    folded = revisions.groupBy("key", "window_start").agg(F.max_by(row, _order()).alias("_r"))
    return folded.select(
        "key",
        "window_start",
        *[F.col(f"_r.{c}").alias(c) for c in STORED_COLUMNS if c not in ("key", "window_start")],
        F.col("_r.partition").alias("source_partition"),
        F.col("_r.offset").alias("source_offset"),
    )


def latest_per_key(stored: DataFrame) -> DataFrame:
    """For each key, the stored row of its most recent window."""
    row = F.struct(*[c for c in STORED_COLUMNS if c != "key"])
    folded = stored.groupBy("key").agg(F.max_by(row, F.col("window_start")).alias("_r"))
    return folded.select("key", *[F.col(f"_r.{c}").alias(c) for c in STORED_COLUMNS if c != "key"])


def lookup(
    stored: DataFrame,
    start,
    end,
    markets: list[str] | None = None,
    instruments: list[str] | None = None,
    instrument_suffix: str | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """Stored rows with ``start <= window_start < end`` whose key's market and
    instrument pass the filters (``None`` passes all).  On the stored table the
    range prunes date partitions, and keys and markets skip files and row groups."""
    cond = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    ki = key_instrument("key")
    if markets is not None:
        # The prefixes reach the Parquet scan, where a computed market doesn't.
        prefixes = [F.col("key").startswith(f"{m}:") for m in markets]
        cond = cond & reduce(or_, prefixes, F.lit(False))
    if keys is not None:
        cond = cond & F.col("key").isin(keys)
    if instruments is not None:
        cond = cond & ki.isin(instruments)
    if instrument_suffix is not None:
        cond = cond & ki.endswith(instrument_suffix)
    cond = cond & key_is_valid("key")
    return stored.where(cond)


def revision_counts(revisions: DataFrame) -> DataFrame:
    """Per key and window: revisions, first and last emit time, greatest and final count."""
    return revisions.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
        F.max("price_count").alias("max_count"),
        F.max_by("price_count", _order()).alias("final_count"),
    )


def count_regressions(revisions: DataFrame, chunk_size: str = "1 hour") -> DataFrame:
    """Revisions whose count is below the greatest count of earlier revisions of
    the same key and window (ordered by emit time, partition, offset)."""
    scanned = with_prior_max(
        revisions.select("partition", "offset", "key", "window_start", "emitted_at", "price_count"),
        by=["key", "window_start"],
        order=["emitted_at", "partition", "offset"],
        value="price_count",
        chunk=window_start("emitted_at", chunk_size),
        out="prior_max_count",
    )
    return scanned.where(F.col("price_count") < F.col("prior_max_count")).select(
        "partition",
        "offset",
        "key",
        "window_start",
        "emitted_at",
        F.col("price_count").alias("count"),
        "prior_max_count",
    )


def with_exact_means(records: DataFrame) -> DataFrame:
    """Add ``m_mean_exact``: each record's three means read as exact decimals."""
    parsed = F.from_json("value", STATS_VALUE_EXACT_MEANS)
    return records.select(
        "*",
        *[parsed[field]["mean"].alias(f"{m}_mean_exact") for m, field in STATS_MEASURE_FIELDS.items()],
    )


def merged_revisions(rows: DataFrame) -> DataFrame:
    """Of the rows of each key and window, the one with the greatest source position."""
    order = F.struct("emitted_at", "source_partition", "source_offset")
    keep = [c for c in rows.columns if c not in ("key", "window_start")]
    latest = rows.groupBy("key", "window_start").agg(F.max_by(F.struct(*keep), order).alias("_r"))
    return latest.select("key", "window_start", *[F.col(f"_r.{c}").alias(c) for c in keep])


def upsert_statistics(spark, changes: DataFrame, table: str, staging_root: str) -> list:
    """Fold ``changes`` (rows shaped like :func:`latest_revisions`) into the
    date-partitioned stored table at ``table``; returns the UTC dates rewritten.

    ``changes`` are computed once, into a staging folder.  Only their dates are
    read back from the table and rewritten; a replayed or older revision leaves
    the table as it was.  Within a date, each file holds a range of keys in order,
    so that a lookup by key or market skips the other files and row groups.
    """
    from tickwise.sources.sinks import folder_exists, overwrite_partitions, remove_own_folder, with_date

    staging = os.path.join(staging_root, f"staging-{uuid.uuid4().hex}")
    fresh = with_date(changes, "window_start")
    fresh.write.mode("errorifexists").parquet(staging)
    rows = staged = spark.read.schema(fresh.schema).parquet(staging)
    # The touched dates: at most one per calendar day in the batch.
    dates = [r["date"] for r in staged.select("date").distinct().collect()]
    if folder_exists(spark, table):
        stored = spark.read.schema(fresh.schema).parquet(table).where(F.col("date").isin(dates))
        rows = merged_revisions(stored.unionByName(staged))
    if dates:
        # New files replace a date's old ones only when all of them are written.
        ranged = rows.repartitionByRange("date", "key").sortWithinPartitions("date", "key", "window_start")
        overwrite_partitions(ranged, table, "date")
    remove_own_folder(spark, staging)
    return dates


def read_stored(spark, table: str) -> DataFrame:
    """The stored statistics table with the published columns."""
    from tickwise.sources.sinks import read_folder

    return read_folder(spark, table, STORED_SCHEMA).select(*STORED_COLUMNS)


def _differs(stored_value, computed_value, rel: float):
    diff = F.abs(stored_value - computed_value)
    limit = F.when(computed_value == 0, F.lit(rel)).otherwise(F.lit(rel) * F.abs(computed_value))
    return stored_value.isNull() | computed_value.isNull() | (diff > limit)


def reconcile(stored: DataFrame, computed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Per key and window in either table: ``missing_stored``,
    ``missing_computed``, ``count_mismatch``, ``value_mismatch`` or ``match``.

    One full outer join on ``(key, window_start)``; both sides hold one row
    per key-window, so neither side is skewed.
    """
    fields = ("min", "max", "mean", "stddev")
    s = stored.select(
        "key",
        "window_start",
        F.lit(True).alias("_in_stored"),
        "price_count",
        *[F.col(f"{m}_{f}").alias(f"_s_{m}_{f}") for m in MEASURES for f in fields],
    )
    c = computed.select(
        "key",
        "window_start",
        F.lit(True).alias("_in_computed"),
        "sample_count",
        *[F.col(f"{m}_{f}").cast("double").alias(f"_c_{m}_{f}") for m in MEASURES for f in fields],
    )
    joined = s.join(c, ["key", "window_start"], "full_outer")
    mismatch = F.lit(False)
    for m in MEASURES:
        for f in fields:
            mismatch = mismatch | _differs(F.col(f"_s_{m}_{f}"), F.col(f"_c_{m}_{f}"), rel)
    status = (
        F.when(F.col("_in_stored").isNull(), F.lit("missing_stored"))
        .when(F.col("_in_computed").isNull(), F.lit("missing_computed"))
        .when(~F.col("price_count").eqNullSafe(F.col("sample_count")), F.lit("count_mismatch"))
        .when(mismatch, F.lit("value_mismatch"))
        .otherwise(F.lit("match"))
    )
    return joined.select("key", "window_start", status.alias("status"))


def lookup_stored_table(spark, table: str, start, end, **filters) -> DataFrame:
    """:func:`lookup` with its ``filters`` over the stored table at ``table``, reading
    only the UTC date partitions that can hold windows in ``[start, end)``."""
    from tickwise.functions.time import utc_date

    stored = spark.read.parquet(table)
    days = (F.col("date") >= utc_date(F.lit(start))) & (F.col("date") <= utc_date(F.lit(end)))
    return lookup(stored.where(days), start, end, **filters).select(*STORED_COLUMNS)
