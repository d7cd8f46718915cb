"""Statistics on small hand-built inputs, including numeric edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwise.functions.exact import exceeds_multiple, exceeds_multiple_of
from tickwise.operators import statistics as ST

T0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = "key string, ts timestamp, seq bigint, market string, instrument string, price decimal(38,18), volume decimal(38,18), volume_quote decimal(38,18)"


def samples(spark, values, key="alpha:btcusd", start=T0, step=dt.timedelta(minutes=1)):
    rows = [
        (key, start + i * step, i + 1, "alpha", "btcusd", Decimal(v), Decimal(v), Decimal(v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stats_of(spark, values, **kw):
    out = ST.window_statistics(samples(spark, values), "1 hour", **kw).collect()
    assert len(out) == 1
    return out[0]


@pytest.mark.parametrize(
    "values, count, lo, hi, mean, sd",
    [
        (["1.0"], 1, 1.0, 1.0, 1.0, 0.0),
        (["1.0", "2.0", "4.0", "5.0"], 4, 1.0, 5.0, 3.0, 1.5811388300841898),
    ],
)
def test_basic_cases_exact(spark, values, count, lo, hi, mean, sd):
    r = stats_of(spark, values)
    assert r.sample_count == count
    assert float(r.price_min) == lo and float(r.price_max) == hi
    assert r.price_mean == mean
    assert r.price_stddev == sd


def test_negative_window_true_max_and_clamped(spark):
    r = stats_of(spark, ["-3", "-1"])
    assert r.price_max == Decimal("-1") and r.price_mean == -2.0
    assert r.price_stddev == pytest.approx(1.0, rel=1e-9)
    c = stats_of(spark, ["-3", "-1"], clamp_max_at_zero=True)
    assert c.price_max == Decimal("0") and c.price_min == Decimal("-3")


def test_repeated_values_count_and_give_zero(spark):
    r = stats_of(spark, ["7", "7", "7"])
    assert r.sample_count == 3 and r.price_stddev == 0.0 and r.price_mean == 7.0


def test_tiny_values_keep_precision(spark):
    r = stats_of(spark, ["0.00001234", "0.00001236"])
    assert r.price_min == Decimal("0.00001234")
    assert r.price_mean == pytest.approx(0.00001235, rel=1e-12)
    assert r.price_stddev == pytest.approx(1e-8, rel=1e-6)


def test_mean_exact_for_large_values(spark):
    r = stats_of(spark, ["1000000000000.000001", "1000000000000.000003"])
    assert r.price_mean == float(Decimal("1000000000000.000002"))
    assert r.price_max == Decimal("1000000000000.000003")


def test_sum_beyond_decimal_range_does_not_overflow(spark):
    # Two values whose total exceeds 1e20, the limit of decimal(38,18).
    r = stats_of(spark, ["90000000000000000000.5", "90000000000000000000.25"])
    assert r.price_mean == float(Decimal("90000000000000000000.375"))


def test_empty_input_gives_no_rows(spark):
    assert ST.window_statistics(samples(spark, []).limit(0), "1 hour").count() == 0


def test_hour_boundary(spark):
    rows = [
        ("k:a", dt.datetime(2024, 1, 1, 0, 59, 59, 999000, tzinfo=dt.timezone.utc), 1, "k", "a", Decimal(1), Decimal(1), Decimal(1)),
        ("k:a", dt.datetime(2024, 1, 1, 1, 0, 0, tzinfo=dt.timezone.utc), 2, "k", "a", Decimal(2), Decimal(2), Decimal(2)),
    ]
    out = ST.window_statistics(spark.createDataFrame(rows, SCHEMA), "1 hour").orderBy("window_start").collect()
    assert [r.sample_count for r in out] == [1, 1]
    assert out[1].window_start.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 1, 0)


def test_result_does_not_depend_on_partitioning(spark):
    df = samples(spark, [str(i * 1.5) for i in range(200)], step=dt.timedelta(seconds=7))
    a = sorted(ST.window_statistics(df.repartition(7), "15 minutes").collect())
    b = sorted(ST.window_statistics(df.coalesce(1), "15 minutes").collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.sample_count == y.sample_count and x.price_min == y.price_min
        assert x.price_mean == pytest.approx(y.price_mean, rel=1e-12)
        assert x.price_stddev == pytest.approx(y.price_stddev, rel=1e-9, abs=1e-12)


def test_revision_replay_last_row_equals_window_statistics(spark):
    values = [str(v) for v in (5, 1, 4, 4, 9, 2, 6, 5, 3, 5)]
    df = samples(spark, values)
    df = df.unionByName(df.where("seq = 4"))  # a repeated row counts twice
    replay = ST.revision_replay(df, "1 hour", chunk=3).orderBy("seq").collect()
    assert [r.seq for r in replay] == list(range(1, 11))
    final = ST.window_statistics(df, "1 hour").collect()[0]
    last = replay[-1]
    assert last.sample_count == final.sample_count == 11
    assert last.price_mean == pytest.approx(final.price_mean, rel=1e-12)
    assert last.price_stddev == pytest.approx(final.price_stddev, rel=1e-9)
    # After seq 4 the window holds 5, 1, 4 and two copies of 4.
    r4 = replay[3]
    assert r4.sample_count == 5 and r4.price_mean == pytest.approx(3.6)


def test_exact_threshold(spark):
    df = spark.createDataFrame(
        [(Decimal("9"), Decimal("12"), 4), (Decimal("9.000000000000000001"), Decimal("12"), 4), (Decimal("1"), Decimal("0"), 3)],
        "v decimal(38,18), total decimal(38,18), n bigint",
    )
    out = df.select(
        exceeds_multiple("v", 3, F.floor("total"), F.pmod("total", F.lit(1)), "n").alias("a"),
        exceeds_multiple_of("v", 3, (F.col("total") / F.col("n")).cast("decimal(38,18)")).alias("b"),
    ).collect()
    # 9 is exactly 3 times the mean 3: no alert; one unit in the 18th place more alerts;
    # a zero baseline alerts on any positive value.
    assert [r.a for r in out] == [False, True, True]
    assert [r.b for r in out] == [False, True, True]
