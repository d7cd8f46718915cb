"""Physical plans: one shuffle for the flagship, no Python, pushed-down
filters and pruned columns, and date-partition pruning for lookups."""

import datetime as dt

from tests.conftest import data_folder
from tickwise.operators import changelog as C
from tickwise.plans import changelog, statistics
from tickwise.session import run_folder

FOLDER = data_folder("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_one_exchange_and_no_python(spark):
    plan = plan_of(statistics.hourly_statistics(spark, FOLDER))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(volume), IsNotNull(volume_quote)" in plan
    # seq, market and instrument are not read.
    assert "ReadSchema: struct<key:string,ts:timestamp,price:decimal(38,18)" in plan
    assert "seq:bigint" not in plan and "market:string" not in plan


def test_lookup_prunes_date_partitions(spark):
    table = run_folder(spark, "lookup_test") + "/table"
    C.upsert_statistics(spark, C.latest_revisions(changelog._revisions(spark, FOLDER)), table, table + "-staging")
    start = dt.datetime(2024, 3, 5, 0, 0, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    df = C.lookup_stored_table(spark, table, start, end, instrument_suffix="usd")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    expected = changelog.statistics_lookup(spark, FOLDER).collect()
    assert sorted(df.collect()) == sorted(expected)
