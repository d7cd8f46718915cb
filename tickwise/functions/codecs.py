"""JSON codecs for broker messages and landed snapshots, as column expressions.

Decoding uses three built-in passes over the text, all JVM-side:

* ``json_object_keys`` is non-null only for a complete JSON object, so it
  catches truncated text, arrays, ``null`` and empty strings that
  ``from_json`` would silently turn into a row of nulls;
* ``from_json`` with ``decimal(38,18)`` fields reads every number exactly,
  exponent forms included, and yields null for values of 1e20 or more;
* ``from_json`` with ``variant`` fields tells a missing field from a JSON
  ``null``, and a number from a string or boolean.

Schemas are fixed; unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.exact import DEC

# Sample message value: {"market","instrument","price","volume","volumeQuote"}.
SAMPLE_VALUE = (
    f"market string, instrument string, price {DEC}, volume {DEC}, volumeQuote {DEC}"
)
SAMPLE_VALUE_KINDS = "price variant, volume variant, volumeQuote variant"
SAMPLE_MEASURE_FIELDS = {"price": "price", "volume": "volume", "volume_quote": "volumeQuote"}

# Statistics record value, as published on the statistics topic.
STATS_MEASURE_FIELDS = {
    "price": "priceStats",
    "volume": "volumeStats",
    "volume_quote": "volumeQuoteStats",
}
_SUMMARY = "struct<count: bigint, min: double, max: double, mean: double, stddev: double>"
STATS_VALUE = (
    "market string, instrument string, start decimal(38,6), end decimal(38,6), "
    + ", ".join(f"{f} {_SUMMARY}" for f in STATS_MEASURE_FIELDS.values())
)
STATS_VALUE_EXACT_MEANS = "start bigint, end bigint, " + ", ".join(
    f"{f} struct<mean: {DEC}>" for f in STATS_MEASURE_FIELDS.values()
)
STATS_VALUE_KINDS = "start variant, end variant"

# All-markets snapshot body.
SNAPSHOT_BODY = (
    "result map<string, struct<"
    f"price: struct<last: {DEC}, high: {DEC}, low: {DEC}, "
    f"change: struct<percentage: {DEC}, absolute: {DEC}>>, "
    f"volume: {DEC}, volumeQuote: {DEC}>>, "
    f"allowance struct<cost: {DEC}, remaining: {DEC}>"
)
# The same body with its entries as they are, whatever their shape.
SNAPSHOT_ENTRIES = f"result map<string, variant>, allowance struct<cost: {DEC}, remaining: {DEC}>"

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is one complete JSON object and nothing else.

    ``json_object_keys`` overlooks text after the object.  Such text would come
    between the object and a second element, the text's own hash, when both are
    read as an array.
    """
    end = F.xxhash64(_as_col(text)).cast("string")
    pair = F.concat(F.lit("["), _as_col(text), F.lit(',"'), end, F.lit('"]'))
    read = F.from_json(pair, "array<string>", {"allowSingleQuotes": "false"})
    alone = F.coalesce((F.size(read) == 2) & (F.get(read, 1) == end), F.lit(False))
    return F.json_object_keys(_as_col(text)).isNotNull() & alone


def is_missing_or_null(field: Column) -> Column:
    """For a ``variant`` field of ``from_json``: absent, or JSON ``null``."""
    return field.isNull() | F.is_variant_null(field)


def is_json_number(field: Column) -> Column:
    """For a ``variant`` field of ``from_json``: a JSON number."""
    return F.coalesce(F.schema_of_variant(field).rlike(_NUMERIC_KINDS), F.lit(False))


def stats_struct(prefix: str) -> Column:
    """A published summary struct from flat ``prefix_count`` ... columns."""
    return F.struct(
        F.col(f"{prefix}_count").alias("count"),
        F.col(f"{prefix}_min").alias("min"),
        F.col(f"{prefix}_max").alias("max"),
        F.col(f"{prefix}_mean").alias("mean"),
        F.col(f"{prefix}_stddev").alias("stddev"),
    )


def to_json_keep_nulls(struct: Column) -> Column:
    """``to_json`` that writes null fields as JSON ``null`` instead of dropping them."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
