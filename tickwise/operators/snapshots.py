"""Landed all-markets snapshots: accept, flatten to samples, reject, audit.

A landed snapshot has ``snapshot_id, fetched_at, status, body``.  A poll that
landed twice keeps its id, so snapshots are deduplicated on ``snapshot_id``
before the body is parsed.  A snapshot is accepted when its status is 200 and
its body is a complete JSON object whose ``result`` is an object.  All work on
a body happens inside its row (no shuffle): a key repeated in one body keeps
its last occurrence by an in-row array filter.

A body is read twice.  Read with its exact types, every number keeps all its
digits, but one entry of another shape spoils the whole body.  Read with entries
as variants, each entry stands alone and a number differs from a text, but
numbers with an exponent become doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import SNAPSHOT_BODY, SNAPSHOT_ENTRIES, is_json_number, is_json_object
from tickwise.functions.exact import DEC
from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.functions.time import utc_date
from tickwise.operators.rows import rows_where

# Where each field of an entry stands in its summary.
ENTRY_FIELDS = {
    "last": "price.last",
    "high": "price.high",
    "low": "price.low",
    "change_percentage": "price.change.percentage",
    "change_absolute": "price.change.absolute",
    "volume": "volume",
    "volume_quote": "volumeQuote",
}
# The fields that become a sample's measures.
SAMPLE_FIELDS = {"price": "last", "volume": "volume", "volume_quote": "volume_quote"}

# ``unmeasured``: one of the measures is missing or no number.
ENTRY_TYPE = f"struct<key: string, {', '.join(f'{f}: {DEC}' for f in ENTRY_FIELDS)}, unmeasured: boolean>"

SAMPLE_COLUMNS = [
    "snapshot_id",
    "key",
    "ts",
    "market",
    "instrument",
    "price",
    "volume",
    "volume_quote",
]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``; a poll that landed twice is an identical row."""
    return snapshots.distinct()


def _entry(exact: Column, plain: Column) -> Column:
    """One :data:`ENTRY_TYPE` from an entry read in both ways."""
    fields, numbers = [], {}
    for name, path in ENTRY_FIELDS.items():
        place = f"$.{path}"
        numbers[name] = is_json_number(F.try_variant_get(plain["value"], place, "variant"))
        typed = exact["value"]
        for step in path.split("."):
            typed = typed[step]
        value = F.coalesce(typed, F.try_variant_get(plain["value"], place, DEC))
        fields.append(F.when(numbers[name], value).alias(name))
    unmeasured = F.lit(False)
    for name in SAMPLE_FIELDS.values():
        unmeasured = unmeasured | ~numbers[name]
    return F.struct(plain["key"].alias("key"), *fields, unmeasured.alias("unmeasured"))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``snapshot_reason`` (``status``, ``malformed`` or null when accepted),
    ``entries`` (last occurrence per key, in body order) and the allowance."""
    parsed = snapshots.select(
        "*",
        F.from_json("body", SNAPSHOT_ENTRIES).alias("_b"),
        F.from_json("body", SNAPSHOT_BODY)["result"].alias("_exact"),
        is_json_object("body").alias("_obj"),
    )
    # Entries come in the order of the body both times; a body that can't be
    # read with exact types leaves that side null.
    exact = F.coalesce(F.map_entries("_exact"), F.array())
    paired = F.zip_with(exact, F.map_entries(F.col("_b.result")), _entry)
    # Keep the last occurrence of each key in one fold from the end of the
    # array; the fold state is the keys seen so far and the entries kept.
    # Nothing inside the lambda refers back to the parsed array, so the
    # parse runs once per body.
    empty = F.lit(None).cast(f"array<{ENTRY_TYPE}>")
    init = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.coalesce(empty, F.array().cast(f"array<{ENTRY_TYPE}>")).alias("kept"),
    )
    folded = F.aggregate(
        F.reverse(paired),
        init,
        lambda acc, x: F.when(F.array_contains(acc["seen"], x["key"]), acc).otherwise(
            F.struct(
                F.concat(acc["seen"], F.array(x["key"])).alias("seen"),
                F.concat(F.array(x), acc["kept"]).alias("kept"),
            )
        ),
    )
    # Most bodies repeat no key; only those that do pay for the fold.
    keys = F.map_keys(F.col("_b.result"))
    last_only = F.when(F.size(F.array_distinct(keys)) == F.size(keys), paired).otherwise(folded["kept"])
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(
            F.col("body").isNull() | ~F.col("_obj") | F.col("_b.result").isNull(),
            F.lit("malformed"),
        )
    )
    return parsed.select(
        "snapshot_id",
        "fetched_at",
        "status",
        reason.alias("snapshot_reason"),
        F.when(reason.isNull(), last_only).alias("entries"),
        F.col("_b.allowance.cost").alias("cost"),
        F.col("_b.allowance.remaining").alias("remaining"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Parsed snapshots that were accepted (the body is parsed once)."""
    return rows_where(parsed, F.col("snapshot_reason").isNull())


def _entry_rows(parsed: DataFrame) -> DataFrame:
    """One row per distinct key of an accepted snapshot, with its reason."""
    rows = accepted(parsed).select("snapshot_id", "fetched_at", F.inline("entries"))
    out_of_range = F.lit(False)
    for field in SAMPLE_FIELDS.values():
        out_of_range = out_of_range | F.col(field).isNull()
    reason = (
        F.when(~key_is_valid("key"), F.lit("no_instrument"))
        .when(F.col("unmeasured"), F.lit("null_measure"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    return rows.select(
        "snapshot_id",
        "fetched_at",
        "key",
        *[F.col(field).alias(m) for m, field in SAMPLE_FIELDS.items()],
        reason.alias("reason"),
    )


def snapshot_samples(parsed: DataFrame) -> DataFrame:
    """Typed samples, one per counted entry of an accepted snapshot, timed by ``fetched_at``."""
    return rows_where(_entry_rows(parsed), F.col("reason").isNull()).select(
        "snapshot_id",
        "key",
        F.col("fetched_at").alias("ts"),
        key_market("key").alias("market"),
        key_instrument("key").alias("instrument"),
        "price",
        "volume",
        "volume_quote",
    )


def snapshot_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected snapshots (key null) and rejected entries of accepted ones."""
    whole = rows_where(parsed, F.col("snapshot_reason").isNotNull()).select(
        "snapshot_id", F.lit(None).cast("string").alias("key"), F.col("snapshot_reason").alias("reason"), "fetched_at"
    )
    entries = rows_where(_entry_rows(parsed), F.col("reason").isNotNull()).select(
        "snapshot_id", "key", "reason", "fetched_at"
    )
    return whole.unionByName(entries)


def snapshot_audit(parsed: DataFrame) -> DataFrame:
    """One row per accepted snapshot: distinct entries, credits spent and left."""
    return accepted(parsed).select(
        "snapshot_id",
        "fetched_at",
        F.size("entries").cast("int").alias("entries"),
        "cost",
        "remaining",
    )


def flatten_full(parsed: DataFrame) -> DataFrame:
    """Every distinct entry of accepted snapshots with all summary fields.

    A field that is missing, null, not a number or out of range is null and
    the row is kept.
    """
    rows = accepted(parsed).select("snapshot_id", "fetched_at", F.inline("entries"))
    return rows.drop("unmeasured")


def low_credit_report(audit: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per UTC day: polls, total cost, least credits left, polls below ``threshold``."""
    limit = F.lit(str(threshold)).cast("decimal(38,18)")
    return audit.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("cost").cast("decimal(38,18)").alias("total_cost"),
        F.min("remaining").alias("min_remaining"),
        F.count(F.when(F.col("remaining") < limit, F.lit(1))).alias("low_polls"),
    )
