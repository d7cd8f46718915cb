"""Continuous jobs: land a table in several files, stop and restart between
landings, and compare the final output with the batch job."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import canon, close
from tests.conftest import data_folder
from tickwise.operators import alerts as A
from tickwise.operators import samples as S
from tickwise.plans import alerts, changelog, snapshots, statistics
from tickwise.sources.tables import read_table
from tickwise.streaming import jobs as J

FOLDER = data_folder("sf0.001")


def land(spark, df, order_col, landing, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order; yield after each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))
        yield i


def rows_by_key(df, key):
    cols = df.columns
    out = {}
    for r in df.collect():
        c = tuple(canon(v) for v in r)
        out[tuple(c[cols.index(k)] for k in key)] = c
    return cols, out


def assert_same_frames(a, b, key):
    ca, ra = rows_by_key(a, key)
    cb, rb = rows_by_key(b.select(*ca), key)
    assert set(ra) == set(rb), (len(set(ra) - set(rb)), len(set(rb) - set(ra)))
    for k in ra:
        assert close(ra[k], rb[k], 1e-9, 1e-12), (k, ra[k], rb[k])


def _landing(tmp_path, name):
    return str(tmp_path / name / "landing"), str(tmp_path / name / "job")


def test_statistics_stream_restarts_equal_batch(spark, tmp_path):
    landing, root = _landing(tmp_path, "stats")
    table = read_table(spark, FOLDER, "tick_samples")
    job = J.StatisticsChangelogJob(spark, landing + "/*", root, max_files_per_trigger=1)
    for i in land(spark, table, "seq", landing, 4):
        if i % 2 == 0:
            job.run()  # each run resumes from the checkpoint
    job.run()
    assert_same_frames(job.result(), statistics.hourly_statistics(spark, FOLDER), ["key", "window_start"])
    # Every uncounted row reached the rejects sink once, with its reason.
    rejects = spark.read.parquet(os.path.join(root, "rejects"))
    assert rejects.count() == table.where(S.reject_reason().isNotNull()).count()
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_snapshot_ingest_stream_drops_redelivered_polls(spark, tmp_path):
    landing, root = _landing(tmp_path, "snapshots")
    table = read_table(spark, FOLDER, "market_snapshots")
    job = J.SnapshotIngestJob(spark, landing + "/*", root, max_files_per_trigger=1)
    for _ in land(spark, table, "snapshot_id", landing, 3):
        job.run()
    # The whole table lands again later: every poll is a redelivery.
    table.coalesce(1).write.parquet(os.path.join(landing, "part-again"))
    job.run()
    batch = snapshots.snapshot_ingest(spark, FOLDER)
    assert_same_frames(job.result(), batch, ["snapshot_id", "key"])
    assert job.result().count() == batch.count()


def test_upsert_stream_replay_changes_nothing(spark, tmp_path):
    landing, root = _landing(tmp_path, "upsert")
    table = read_table(spark, FOLDER, "stat_changelog")
    job = J.StatisticsUpsertJob(spark, landing + "/*", root, max_files_per_trigger=1)
    for _ in land(spark, table, "offset", landing, 3):
        job.run()
    table.coalesce(1).write.parquet(os.path.join(landing, "part-replay"))
    job.run()
    assert_same_frames(job.result(), changelog.stored_statistics(spark, FOLDER), ["key", "window_start"])


def test_spike_alert_stream_equals_batch(spark, tmp_path):
    landing, root = _landing(tmp_path, "spikes")
    table = read_table(spark, FOLDER, "tick_samples")
    job = J.SpikeAlertJob(spark, landing + "/*", root, max_files_per_trigger=1)
    for _ in land(spark, table, "seq", landing, 2):
        job.run()
    job.close()
    batch = A.spike_alerts(S.counted_samples(table)).replace("volumeQuote", "volume_quote", "metric")
    assert_same_frames(job.result(), batch, ["seq", "metric"])


def test_spike_alert_stream_with_bounded_state_equals_batch(spark, tmp_path):
    landing, root = _landing(tmp_path, "spikes_bounded")
    table = read_table(spark, FOLDER, "tick_samples")
    job = J.SpikeAlertJob(spark, landing + "/*", root, max_files_per_trigger=1, lateness="48 hours")
    for _ in land(spark, table, "seq", landing, 2):
        job.run()
    job.close()
    batch = A.spike_alerts(S.counted_samples(table)).replace("volumeQuote", "volume_quote", "metric")
    assert_same_frames(job.result(), batch, ["seq", "metric"])


def test_digest_stream_equals_batch(spark, tmp_path):
    landing, root = _landing(tmp_path, "digests")
    table = read_table(spark, FOLDER, "spike_notices")
    job = J.DigestJob(spark, landing + "/*", root, max_files_per_trigger=1)
    for _ in land(spark, table, "published_at", landing, 3):
        job.run()
    job.close()
    assert_same_frames(job.result(), alerts.notification_digest(spark, FOLDER), ["window_start"])


def test_late_data_policy_drops_rows_behind_watermark(spark, tmp_path):
    landing, root = _landing(tmp_path, "late")
    table = read_table(spark, FOLDER, "tick_samples")
    job = J.StatisticsChangelogJob(spark, landing + "/*", root, max_files_per_trigger=1, lateness="1 hour")
    for _ in land(spark, table, "seq", landing, 3):
        job.run()
    unlimited = statistics.hourly_statistics(spark, FOLDER)
    kept = job.result()
    assert job.dropped_rows() > 0
    # Dropping late rows can only lower counts, never add windows or rows.
    joined = kept.alias("k").join(unlimited.alias("u"), ["key", "window_start"])
    assert joined.count() == kept.count()
    assert joined.where(F.col("k.sample_count") > F.col("u.sample_count")).count() == 0


def test_upsert_stream_survives_a_batch_of_rejects(spark, tmp_path):
    landing, root = _landing(tmp_path, "rejects")
    table = read_table(spark, FOLDER, "stat_changelog")
    job = J.StatisticsUpsertJob(spark, landing + "/*", root)
    # Made-up records that can't be decoded: no JSON, and a time beyond any calendar.
    bad = table.limit(1).withColumn("value", F.lit("{bad"))
    late = table.limit(1).withColumn("value", F.lit('{"start": 9000000000000000000, "end": 9000000000000000001}'))
    for i, rows in enumerate((bad.unionByName(late), table, bad)):
        rows.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        job.run()
    assert_same_frames(job.result(), changelog.stored_statistics(spark, FOLDER), ["key", "window_start"])
