"""Decoding messages, statistics records and snapshot bodies, with odd inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.functions.keys import key_instrument, key_is_valid, key_market
from tickwise.operators import changelog as C
from tickwise.operators import messages as M
from tickwise.operators import snapshots as SN
from tickwise.sources.tables import BROKER_RECORDS, MARKET_SNAPSHOTS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_key_split(spark):
    keys = ["a:b:perp", "a:", "a::b", "abc", " A:b ", ":b", ""]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    out = {r.key: (r.m, r.i, r.v) for r in df.select("key", key_market("key").alias("m"), key_instrument("key").alias("i"), key_is_valid("key").alias("v")).collect()}
    assert out["a:b:perp"] == ("a", "b", True)
    assert out["a:"] == ("a", "", False)
    assert out["a::b"] == ("a", "", False)
    assert out["abc"] == ("abc", None, False)
    assert out[" A:b "] == (" A", "b ", True)
    assert out[":b"] == ("", "b", False)
    assert out[""] == ("", None, False)


def _records(spark, rows):
    return spark.createDataFrame(
        [(k, v, "samples", 0, i, T0) for i, (k, v) in enumerate(rows)], BROKER_RECORDS
    )


def test_message_decoding_reasons(spark):
    # Made-up broker messages covering each way a value can fail.
    rows = [
        ("a:b", '{"market":"a","instrument":"b","price":123E-8,"volume":1,"volumeQuote":2,"extra":true}'),
        (None, '{"price":1,"volume":1,"volumeQuote":1}'),
        ("abc:", '{"price":1,"volume":1,"volumeQuote":1}'),
        ("a:b", '{bad'),
        ("a:b", '[]'),
        ("a:b", None),
        ("a:b", '{"price":1,"volume":1}'),
        ("a:b", '{"price":null,"volume":1,"volumeQuote":1}'),
        ("a:b", '{"price":"1","volume":1,"volumeQuote":1}'),
        ("a:b", '{"price":1.5E21,"volume":1,"volumeQuote":1}'),
        ("a:b", '{"price": 0.10, "volume": 1.0e2, "volumeQuote": 3}'),
    ]
    out = {r.offset: r for r in M.with_sample_decoding(_records(spark, rows)).collect()}
    reasons = [out[i].reason for i in range(len(rows))]
    assert reasons == [None, "null_key", "no_instrument", "malformed", "malformed", "malformed",
                       "null_measure", "null_measure", "bad_measure", "bad_measure", None]
    assert out[0].price == Decimal("0.00000123") and out[0].market == "a"
    assert out[10].volume == Decimal("100")


def test_statistics_encode_decode_round_trip(spark):
    value = ('{"market":"a","instrument":"b","start":1704067200000,"end":1704070800000,'
             '"priceStats":{"count":4,"min":1,"max":5,"mean":3,"stddev":1.5811388300841898},'
             '"volumeStats":{"count":4,"min":10,"max":50,"mean":30,"stddev":15.811388300841896},'
             '"volumeQuoteStats":{"count":4,"min":10,"max":250,"mean":115.0,"stddev":null}}')
    recs = spark.createDataFrame([("a:b", value, "statistics", 1, 7, T0)], BROKER_RECORDS)
    decoded = C.decode_revisions(recs)
    again = C.decode_revisions(
        C.encode_revisions(decoded).select(
            "key", "value", F.lit("statistics").alias("topic"), "partition", "offset", F.lit(T0).alias("timestamp")
        )
    )
    a, b = decoded.collect()[0], again.collect()[0]
    assert a == b
    assert a.price_stddev == 1.5811388300841898 and a.volume_quote_stddev is None
    assert a.window_start.replace(tzinfo=None) == dt.datetime(2024, 1, 1)


def test_snapshot_entries(spark):
    # A made-up all-markets snapshot body with one entry of each kind.
    body = ('{"result": {'
            '"alpha:btcusd": {"price": {"last": 1.0, "high": 5.0, "low": 0.5, "change": {"percentage": 0.25, "absolute": 0.2}}, "volume": 10, "volumeQuote": 10},'
            '"beta:ethusd:perp": {"price": {"last": 0.00001234}, "volume": 1000000, "volumeQuote": 12.34},'
            '"nocolon": {"price": {"last": 2}, "volume": 1, "volumeQuote": 2},'
            '"alpha:": {"price": {"last": 2}, "volume": 1, "volumeQuote": 2},'
            '"alpha:noprice": {"volume": 1, "volumeQuote": 2},'
            '"alpha:big": {"price": {"last": 1.5E21}, "volume": 1, "volumeQuote": 2},'
            '"alpha:btcusd": {"price": {"last": 2.0}, "volume": 11, "volumeQuote": 22}},'
            '"allowance": {"cost": 0.015, "remaining": 9.985}}')
    snaps = spark.createDataFrame(
        [(1, T0, 200, body), (2, T0, 429, "{}"), (3, T0, 200, "{bad"), (4, T0, 200, '{"result":{}}'), (1, T0, 200, body)],
        MARKET_SNAPSHOTS,
    )
    parsed = SN.parse_snapshots(SN.distinct_snapshots(snaps))
    samples = {r.key: r for r in SN.snapshot_samples(parsed).collect()}
    assert set(samples) == {"alpha:btcusd", "beta:ethusd:perp"}
    assert samples["alpha:btcusd"].price == Decimal("2")  # last occurrence wins
    assert samples["beta:ethusd:perp"].instrument == "ethusd"
    rejects = {(r.snapshot_id, r.key): r.reason for r in SN.snapshot_rejects(parsed).collect()}
    assert rejects == {
        (1, "nocolon"): "no_instrument",
        (1, "alpha:"): "no_instrument",
        (1, "alpha:noprice"): "null_measure",
        (1, "alpha:big"): "out_of_range",
        (2, None): "status",
        (3, None): "malformed",
    }
    audit = {r.snapshot_id: (r.entries, r.remaining) for r in SN.snapshot_audit(parsed).collect()}
    assert audit == {1: (6, Decimal("9.985")), 4: (0, None)}
