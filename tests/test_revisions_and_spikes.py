"""Revision emission, late data and spike alerts on small hand-built inputs."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwise.operators import alerts as A
from tickwise.streaming import jobs as J

SCHEMA = "key string, ts timestamp, seq bigint, market string, instrument string, price decimal(38,18), volume decimal(38,18), volume_quote decimal(38,18)"


def at(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=dt.timezone.utc)


def rows(spark, items, start_seq=1):
    data = [
        ("alpha:btcusd", t, start_seq + i, "alpha", "btcusd", Decimal(str(p)), Decimal(10), Decimal(10))
        for i, (t, p) in enumerate(items)
    ]
    return spark.createDataFrame(data, SCHEMA)


BATCHES = [
    [(at(0, 10), 1), (at(0, 20), 2)],
    [(at(0, 30), 4)],
    [(at(1, 10), 10)],
    [(at(0, 40), 5)],
]


def run_batches(spark, tmp_path, lateness):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "job")
    job = J.StatisticsChangelogJob(spark, landing + "/*", root, max_files_per_trigger=1, lateness=lateness)
    seq = 1
    for i, batch in enumerate(BATCHES):
        rows(spark, batch, seq).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        seq += len(batch)
        job.run()
    changelog = spark.read.parquet(os.path.join(root, "changelog"))
    # Watermark changes can add batches without data, so revisions are
    # compared in emit order rather than by batch number.
    emitted = [
        (r.window_start.hour, r.sample_count, round(r.price_mean * r.sample_count, 9))
        for r in changelog.orderBy("batch_id", "window_start").collect()
    ]
    return emitted, job


@pytest.mark.parametrize(
    "lateness, last",
    [("0 seconds", []), ("23 hours", [(0, 4, 12.0)])],
)
def test_revisions_and_late_rows(spark, tmp_path, lateness, last):
    emitted, job = run_batches(spark, tmp_path, lateness)
    assert emitted[:3] == [(0, 2, 3.0), (0, 3, 7.0), (1, 1, 10.0)]
    assert emitted[3:] == last
    # The 00:40 row arrives after 01:10 was seen: dropped only without slack.
    assert job.dropped_rows() == (1 if not last else 0)


def test_hour_boundary_instants(spark):
    df = rows(spark, [(at(0, 59, 59, 999000), 1), (at(1, 0), 2)])
    hours = [r.baseline_start.hour for r in A.hourly_sums(df).orderBy("baseline_start").collect()]
    assert hours == [0, 1]


def test_spikes_against_previous_hour(spark):
    hour0 = [(at(0, 5), 1), (at(0, 15), 2), (at(0, 25), 4), (at(0, 35), 5)]  # mean 3
    later = [(at(1, 0), 9.5), (at(1, 5), 9), (at(1, 10), 10), (at(1, 50), 12), (at(3, 10), 500)]
    alerts = A.spike_alerts(rows(spark, hour0 + later)).orderBy("ts").collect()
    assert [(r.ts.hour, r.ts.minute, r.metric) for r in alerts] == [(1, 0, "price"), (1, 10, "price"), (1, 50, "price")]
    assert all(r.baseline == 3.0 for r in alerts)

    notices = A.spike_alerts(rows(spark, hour0 + later)).select(
        F.col("seq").alias("notice_id"), "key", "ts", "metric", "value",
        F.col("baseline").cast("decimal(38,18)").alias("baseline"), F.col("ts").alias("published_at"),
    )
    digests = A.digest(notices, "15 minutes").orderBy("window_start").collect()
    assert [(d.window_start.hour, d.window_start.minute, d.notices) for d in digests] == [(1, 0, 2), (1, 45, 1)]
    assert digests[0].keys == ["alpha:btcusd"]
