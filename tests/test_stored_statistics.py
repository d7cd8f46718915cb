"""Repairing, storing and looking up hourly statistics."""

import datetime as dt
import math
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.test_plans import plan_of
from tickwise.operators import changelog as C
from tickwise.operators.repair import repaired_statistics
from tickwise.operators.scans import reduce_runs
from tickwise.plans import changelog

HOUR = dt.datetime(2024, 3, 4, 10)


def repaired_by_hand(rows):
    """Counts, means and deviations of one window's runs, revision by revision."""
    runs, last = [], None
    for row in sorted(rows, key=lambda r: r[:2]):
        at, _, count, _, _ = row
        if last is None or (at >= HOUR + dt.timedelta(hours=1) and count < last):
            runs.append(row)
        elif count >= runs[-1][2]:
            runs[-1] = row
        last = count
    used = [r for r in runs if r[2] > 0 and r[3] is not None]
    if not used:
        return len(runs), None, None, None
    n = sum(r[2] for r in used)
    mean = sum(r[2] * r[3] for r in used) / n
    return len(runs), n, mean, math.sqrt(sum(r[2] * (r[4] ** 2 + (r[3] - mean) ** 2) for r in used) / n)


def test_repair_with_many_restarts(spark):
    draw = random.Random(5)
    windows = {}
    for key in "abcdefgh":
        rows, count = [], 0
        for offset in range(draw.choice([1, 5, 60])):
            at = HOUR + dt.timedelta(minutes=draw.choice([7, 11]) * offset)
            count = draw.choice([count + 1, count + 1, count, 1, 0])
            rows.append((at, offset, count, draw.choice([None, 1.0, 2.5, 100.0]), draw.random()))
        windows[key] = rows
    fields = ["count", "min", "max", "mean", "stddev"]
    flat = [
        (key, HOUR, HOUR + dt.timedelta(hours=1), at, 0, offset, *(count, mean, mean, mean, sd) * 3)
        for key, rows in windows.items()
        for at, offset, count, mean, sd in rows
    ]
    names = [f"{m}_{f}" for m in ("price", "volume", "volume_quote") for f in fields]
    types = ", ".join(f"{n} {'bigint' if n.endswith('count') else 'double'}" for n in names)
    schema = "key string, window_start timestamp, window_end timestamp, emitted_at timestamp, partition int, offset bigint, " + types
    revisions = spark.createDataFrame(flat + flat[::3], schema)  # every third one twice
    found = {r.key: r for r in repaired_statistics(revisions).collect()}
    for key, rows in windows.items():
        runs, n, mean, deviation = repaired_by_hand(rows)
        row = found[key]
        assert (row.runs, row.price_count) == (runs, n), key
        for value, want in ((row.volume_mean, mean), (row.volume_quote_stddev, deviation)):
            assert value is None if want is None else math.isclose(value, want, rel_tol=1e-9, abs_tol=1e-12)


def test_runs_do_not_depend_on_chunks(spark):
    draw = random.Random(3)
    rows = [(k, t) for k in range(3) for t in sorted(draw.sample(range(1000), 90))]
    df = spark.createDataFrame(rows, "k int, t int")
    want = []
    for k in range(3):
        times = [t for key, t in rows if key == k]
        runs = [[times[0]]]
        for a, b in zip(times, times[1:]):
            runs.append([b]) if b - a > 12 else runs[-1].append(b)
        want += [(k, r[0], r[-1], len(r)) for r in runs]
    for width in (1, 7, 100, 5000):
        found = reduce_runs(
            df, ["k"], ["t"], lambda a, b: b["t"] - a["t"] > 12, ["t"], F.floor(F.col("t") / width),
            [F.min("t").alias("a"), F.max("t").alias("b"), F.count("*").alias("n")],
            [F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("n")],
        )
        assert sorted((r.k, r.a, r.b, r.n) for r in found.collect()) == sorted(want)


def test_lookup_of_one_key_skips_most_of_its_date(spark, tmp_path):
    day = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    changes = C.latest_revisions(changelog.statistics_decode(spark, data_folder("sf0.01")))
    # Every window under a hundred keys, so that a date holds many rows.
    copies = changes.withColumn("copy", F.explode(F.sequence(F.lit(100), F.lit(199))))
    many = copies.withColumn("key", F.concat(F.lit("m"), "copy", F.lit(":"), "key")).drop("copy")
    table = str(tmp_path / "table")
    # So little data would otherwise end up in one file.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    C.upsert_statistics(spark, many, table, str(tmp_path))
    for name, value in usual.items():
        spark.conf.set(name, value)
    date = os.path.join(table, "date=2024-03-04")
    read = rows = 0
    for name in (n for n in os.listdir(date) if n.endswith(".parquet")):
        meta = pq.ParquetFile(os.path.join(date, name)).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            keys = group.column(meta.schema.names.index("key")).statistics
            rows += group.num_rows
            read += group.num_rows if keys.min <= "m150:~" and keys.max >= "m150:" else 0
    assert 0 < read < rows / 3
    found = C.lookup_stored_table(spark, table, day, day + dt.timedelta(days=1), markets=["m150"])
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    assert "StringStartsWith(key,m150:)" in plan_of(found)
    assert found.count() == changes.where(F.col("window_start").between(day, day + dt.timedelta(hours=23))).count()
    # A replayed revision changes nothing.
    before = sorted(map(str, C.read_stored(spark, table).collect()))
    C.upsert_statistics(spark, many.limit(50), table, str(tmp_path))
    assert sorted(map(str, C.read_stored(spark, table).collect())) == before
