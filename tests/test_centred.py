"""Deviations that doubles can't hold, against exact decimal arithmetic."""

import datetime as dt
from decimal import Decimal, getcontext

import pytest

from tickwise.operators.centred import centred_statistics
from tickwise.plans import changelog
from tickwise.sources.tables import TICK_SAMPLES
from tests.conftest import data_folder

getcontext().prec = 90

WINDOWS = [
    ["1000000000000.000001", "1000000000000.000003"],
    ["5", "5", "5"],
    ["0.999999999999999999", "1", "1"],
    ["-7.25", "3.5", "0", "0"],
    ["99999999999999999999", "-99999999999999999999", "0.5"],
    ["123456789012345.123456789", "123456789012345.123456788", "123456789012346.1"],
    ["42"],
]


def test_centred_deviation(spark):
    at = dt.datetime(2024, 3, 4, 5, 6)
    rows = [
        (f"m:w{i}", at, 100 * i + j, None, None, *[Decimal(x)] * 3)
        for i, values in enumerate(WINDOWS)
        for j, x in enumerate(values)
    ]
    found = {r.key: r for r in centred_statistics(spark.createDataFrame(rows, TICK_SAMPLES)).collect()}
    for i, values in enumerate(WINDOWS):
        exact = [Decimal(x) for x in values]
        mean = sum(exact) / len(exact)
        want = (sum((x - mean) ** 2 for x in exact) / len(exact)).sqrt()
        row = found[f"m:w{i}"]
        assert row.price_stddev == pytest.approx(float(want), rel=1e-9, abs=0)
        assert row.price_mean == pytest.approx(float(mean), rel=1e-12)
        assert (row.sample_count, row.price_min, row.price_max) == (len(exact), min(exact), max(exact))


def test_stored_table_serves_the_same_answers(spark, tmp_path):
    folder = data_folder("sf0.001")
    changelog.statistics_upsert(spark, folder, str(tmp_path))
    for job in (changelog.latest_statistics, changelog.statistics_lookup):
        from_table, folded = job(spark, folder, table=str(tmp_path / "table")), job(spark, folder)
        assert from_table.count() > 0
        assert from_table.exceptAll(folded).count() == folded.exceptAll(from_table).count() == 0
