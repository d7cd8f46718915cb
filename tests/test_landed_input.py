"""Snapshots that land in several runs, odd entries and values, and means that nearly cancel."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tickwise.functions.codecs import is_json_object
from tickwise.functions.exact import exact_sum, mean_as_double
from tickwise.operators import snapshots as SN
from tickwise.operators.statistics import market_spread
from tickwise.plans import snapshots
from tickwise.sources.tables import read_table


def test_ingest_adds_to_earlier_runs(spark, tmp_path):
    folder, out = data_folder("sf0.001"), str(tmp_path / "out")
    table = read_table(spark, folder, "market_snapshots")
    want = sorted(map(tuple, snapshots.snapshot_ingest(spark, folder).collect()), key=str)
    kept = set()
    for run, part in enumerate((0, 1, 1)):
        landed = str(tmp_path / f"run-{run}")
        table.where(F.col("snapshot_id") % 2 == part).write.parquet(f"{landed}/market_snapshots.parquet")
        found = snapshots.snapshot_ingest(spark, landed, out)
        # Earlier files stay as they are.
        files = {(f, f.stat().st_mtime_ns) for f in (tmp_path / "out" / "samples").rglob("*.parquet")}
        assert kept <= files
        kept = files
    assert sorted(map(tuple, found.collect()), key=str) == want


def test_odd_entry_is_rejected_alone(spark):
    # Made up: one entry is a bare number.
    body = '{"result": {"a:b": 5, "c:d": {"price": {"last": 1.5}, "volume": 2, "volumeQuote": 3}}}'
    rows = spark.createDataFrame([(1, 200, body)], "snapshot_id bigint, status int, body string")
    parsed = SN.parse_snapshots(rows.withColumn("fetched_at", F.current_timestamp()))
    assert [r.key for r in SN.snapshot_samples(parsed).collect()] == ["c:d"]
    assert [(r.key, r.reason) for r in SN.snapshot_rejects(parsed).collect()] == [("a:b", "null_measure")]


def test_numbers_keep_all_digits_and_texts_are_no_numbers(spark):
    # Made up: a long price, one with an exponent, a text, and a text beside an entry of another shape.
    whole = (
        '{"result": {"a:b": {"price": {"last": 12345678901234567.123456789012345678, "high": 1.123456789012345678E3}, '
        '"volume": "2", "volumeQuote": 3}}}'
    )
    odd = whole.replace('"result": {', '"result": {"x:y": 7, ').replace("E3", "")
    rows = spark.createDataFrame([(1, 200, whole), (2, 200, odd)], "snapshot_id bigint, status int, body string")
    parsed = SN.parse_snapshots(rows.withColumn("fetched_at", F.current_timestamp()))
    found = {(r.snapshot_id, r.key): r for r in SN.flatten_full(parsed).collect()}
    for id, high in ((1, "1123.456789012345678"), (2, "1.123456789012345678")):
        row = found[id, "a:b"]
        assert (row.last, row.high) == (Decimal("12345678901234567.123456789012345678"), Decimal(high))
        assert row.volume is None and row.volume_quote == 3
    assert found[2, "x:y"].last is None


def test_equal_means_of_unlike_counts_are_equal(spark):
    prices = [("b:x", "0.2")] + [("a:x", p) for p in ("0.1", "0.2", "0.3")] + [("c:x", "-1"), ("d:x", "0.199999999999999999")]
    at = F.lit("2024-03-04 01:00:00").cast("timestamp").alias("ts")
    samples = spark.createDataFrame(prices, "key string, price string").select("key", at, F.col("price").cast("decimal(38,18)").alias("price"))
    row = market_spread(samples).first()
    assert (row.markets, row.low_market, row.high_market, row.high_price) == (3, "d", "a", 0.2)
    row = market_spread(samples.where("key != 'd:x'")).first()
    assert (row.markets, row.low_market, row.high_market, row.price_ratio) == (2, "a", "a", 1.0)


@pytest.mark.parametrize(
    "text,whole", [("{\"a\": 1}] garbage", False), ('{"a": 1}]', False), ('{"a": 1},{"b": 1}', False), ('{"a": 1}', True), (' {"a": {}} ', True), ('{"a": 1} x', False), ("{}{}", False), ("{'a': 1}", False), ("[]", False), ("", False)]
)
def test_json_object_stands_alone(spark, text, whole):
    assert spark.range(1).select(is_json_object(F.lit(text))).first()[0] is whole


@pytest.mark.parametrize("values", [["-0.0000001"], ["-0.000000000123"], ["5", "-5.000000001"], ["-3", "1.5"], ["1e19", "0.25"]])
def test_mean_keeps_digits(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x string").select(F.col("x").cast("decimal(38,18)").alias("x"))
    found = rows.agg(*exact_sum("x", "s"), F.count("*").alias("n")).select(mean_as_double("s__w", "s__f", "n")).first()[0]
    assert found == pytest.approx(float(sum(map(Decimal, values)) / len(values)), rel=1e-15)
