"""Continuous jobs: statistics changelogs, ingest, upsert, alerts and digests.

Every job takes a ``root`` folder on shared storage.  Under it, each streaming
query keeps ``checkpoints/<query>`` and writes its sinks; nothing is kept on
the driver.  A job object starts its queries with ``run()``; with the default
``availableNow`` trigger a run processes what has landed and stops, so
calling ``run()`` again later resumes from the checkpoints.  ``close()``
declares the input complete: append-mode jobs then emit every window that is
still open.

Append-mode windows close when the event-time watermark passes them.  With
unlimited lateness (``lateness=None``) the watermark delay is effectively
infinite, and ``close()`` lands a marker row in the job's own control folder
whose far-future time moves the watermark past every window.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import MEASURES
from tickwise.functions.codecs import STATS_MEASURE_FIELDS, to_json_keep_nulls
from tickwise.functions.exact import exact_sum, exceeds_multiple, mean_as_double
from tickwise.operators import changelog as C
from tickwise.operators import messages as M
from tickwise.operators import samples as S
from tickwise.operators import snapshots as SN
from tickwise.operators import statistics as ST
from tickwise.operators.rollup import daily_cube
from tickwise.operators.rows import rows_where
from tickwise.sources.sinks import folder_exists, overwrite_partitions, read_folder
from tickwise.sources.tables import SCHEMAS, read_table_stream

# Event time of the end-of-input marker, later than any real event.
END_OF_INPUT = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
# Watermark delay standing in for "no lateness limit" in append mode: about
# 2,700 years, so real events never close a window, while the marker moves
# the watermark past every event before the year 7000.
UNLIMITED = "1000000 days"


def _replace_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing what an
    earlier attempt of the same batch wrote, so a replay adds nothing."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *(partition_by or []))
        .parquet(path)
    )


def data_rows(condition, ts_col: str = "ts"):
    """``condition`` for real rows, false for the end-of-input marker.

    Written as one expression on the event-time column: a filter that does
    not mention the event time would be pushed below the watermark and hide
    the marker from it.
    """
    return F.coalesce(condition & (F.col(ts_col) < F.lit(END_OF_INPUT)), F.lit(False))


def latest_revision(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The last revision per ``keys`` in a changelog written by batch id."""
    columns = [c for c in changelog.columns if c != "batch_id"]
    others = [c for c in columns if c not in keys]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_r"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in columns])


class StreamingJob:
    """Shared plumbing: source, checkpoints, trigger and run/close."""

    table = "tick_samples"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        *,
        max_files_per_trigger: int | None = None,
        trigger: dict | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.root = root
        self.max_files_per_trigger = max_files_per_trigger
        self.trigger = trigger or {"availableNow": True}
        self.queries = []
        self.progress: list[dict] = []

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def stream(self) -> DataFrame:
        return read_table_stream(self.spark, self.source, self.table, self.max_files_per_trigger)

    def _start(self, writer, name: str):
        q = (
            writer.option("checkpointLocation", self.path("checkpoints", name))
            .trigger(**self.trigger)
            .queryName(f"{name}_{os.path.basename(self.root)}")
            .start()
        )
        self.queries.append(q)
        return q

    def build(self) -> list:
        raise NotImplementedError

    # True when a later query reads an earlier query's sink, so the queries
    # of one run must go one after the other.
    sequential = False

    def run(self) -> None:
        """Start the queries; with ``availableNow`` wait until they are caught up."""
        self.queries = []
        finite = "availableNow" in self.trigger or "once" in self.trigger
        started = []
        for build in self.build():
            q = build()
            if finite and self.sequential:
                q.awaitTermination()
            started.append(q)
        if finite:
            for q in started:
                q.awaitTermination()
                self.progress.extend(q.recentProgress)

    def dropped_rows(self) -> int:
        """Rows the event-time watermark dropped as too late, over the runs of
        this job object (from the queries' progress reports)."""
        return sum(
            op.get("numRowsDroppedByWatermark", 0)
            for p in self.progress
            for op in p.get("stateOperators", [])
        )

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


class StatisticsChangelogJob(StreamingJob):
    """Hourly statistics re-emitted for every changed window, as a changelog.

    Counted samples feed ``window_statistics`` in update mode; each trigger's
    changed windows are written under their batch id.  The state store holds
    one fixed-size buffer per open key-window.  Rows that cannot be counted
    go to ``rejects`` with a reason, from a second query on the same source.
    With ``lateness`` set, rows further behind the stream's event time are
    dropped and finished windows leave the state store.
    """

    def __init__(self, spark, source, root, *, size: str = "1 hour", lateness: str | None = None, **kw):
        super().__init__(spark, source, root, **kw)
        self.size = size
        self.lateness = lateness

    def samples(self) -> DataFrame:
        s = self.stream()
        return s.withWatermark("ts", self.lateness) if self.lateness else s

    def counted(self) -> DataFrame:
        return S.counted_samples(self.samples())

    def rejects(self) -> DataFrame:
        s = self.stream()
        return s.select("seq", "key", "ts", S.reject_reason().alias("reason")).where(F.col("reason").isNotNull())

    def _changelog_writer(self, batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, self.path("changelog"), batch_id)

    def build(self) -> list:
        stats = ST.window_statistics(self.counted(), self.size)
        return [
            lambda: self._start(
                stats.writeStream.outputMode("update").foreachBatch(self._changelog_writer), "statistics"
            ),
            lambda: self._start(
                self.rejects().writeStream.format("parquet").option("path", self.path("rejects")), "rejects"
            ),
        ]

    def result(self) -> DataFrame:
        """The last revision per key and window written so far."""
        schema = ST.window_statistics(self.counted(), self.size).schema.add("batch_id", T.LongType())
        return latest_revision(read_folder(self.spark, self.path("changelog"), schema), ["key", "window_start"])


class MessageStatisticsJob(StatisticsChangelogJob):
    """The aggregator over the sample topic: decode with a fixed schema, drop
    broker redeliveries of the same ``(partition, offset)``, and emit hourly
    statistics revisions keyed by sample key, with the statistics record as
    the JSON value."""

    table = "sample_messages"

    def decoded(self) -> DataFrame:
        records = self.stream()
        if self.lateness:
            # Redeliveries are remembered only while within the lateness, so
            # the deduplication state stays bounded; the watermark on the
            # record time also closes the statistics windows.
            records = records.withWatermark("timestamp", self.lateness).dropDuplicatesWithinWatermark(
                ["partition", "offset"]
            )
        else:
            records = records.dropDuplicates(["partition", "offset"])
        return M.with_sample_decoding(records)

    def counted(self) -> DataFrame:
        return rows_where(self.decoded(), F.col("reason").isNull()).select(*M.DECODED_COLUMNS)

    def rejects(self) -> DataFrame:
        return rows_where(self.decoded(), F.col("reason").isNotNull()).select(
            "partition", "offset", "key", "timestamp", "reason"
        )

    def _changelog_writer(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _replace_batch(batch, self.path("changelog"), batch_id)
            records = ST.statistics_records(batch)
            value = to_json_keep_nulls(
                F.struct(
                    "market",
                    "instrument",
                    "start",
                    "end",
                    *[F.col(f"{m}_stats").alias(f) for m, f in STATS_MEASURE_FIELDS.items()],
                )
            )
            _replace_batch(records.select("key", value.alias("value")), self.path("messages"), batch_id)
        finally:
            batch.unpersist()


class SnapshotIngestJob(StreamingJob):
    """Landed snapshots to samples, rejects and audit rows, per micro-batch.

    A snapshot id already ingested in an earlier batch is dropped by the
    streaming deduplication state, so a redelivered poll adds nothing.
    """

    table = "market_snapshots"

    def parsed(self) -> DataFrame:
        return SN.parse_snapshots(self.stream().dropDuplicates(["snapshot_id"]))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _replace_batch(SN.snapshot_samples(batch), self.path("samples"), batch_id)
            _replace_batch(SN.snapshot_rejects(batch), self.path("rejects"), batch_id)
            _replace_batch(SN.snapshot_audit(batch), self.path("audit"), batch_id)
        finally:
            batch.unpersist()

    def build(self) -> list:
        return [lambda: self._start(self.parsed().writeStream.foreachBatch(self._write), "ingest")]

    def result(self) -> DataFrame:
        schema = SN.snapshot_samples(self.parsed()).schema
        return read_folder(self.spark, self.path("samples"), schema).select(*SN.SAMPLE_COLUMNS)


class SnapshotStatisticsJob(SnapshotIngestJob):
    """The whole tracker in one job: snapshots to samples to an hourly
    statistics changelog.  The ingest query writes samples, rejects and audit
    rows; the statistics query aggregates the same parsed stream."""

    def build(self) -> list:
        samples = SN.snapshot_samples(self.parsed())
        stats = ST.window_statistics(samples, "1 hour")
        return super().build() + [
            lambda: self._start(
                stats.writeStream.outputMode("update").foreachBatch(
                    lambda b, i: _replace_batch(b, self.path("changelog"), i)
                ),
                "statistics",
            )
        ]

    def result(self) -> DataFrame:
        stats = ST.window_statistics(SN.snapshot_samples(self.parsed()), "1 hour")
        schema = stats.schema.add("batch_id", T.LongType())
        return latest_revision(read_folder(self.spark, self.path("changelog"), schema), ["key", "window_start"])


class StatisticsUpsertJob(StreamingJob):
    """Consume the statistics changelog and upsert each micro-batch into the
    date-partitioned stored table.  Upserting is idempotent, so a replayed
    batch changes nothing; undecodable records go to ``rejects``."""

    table = "stat_changelog"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            decoded = C.with_revision_decoding(batch)
            _replace_batch(
                rows_where(decoded, F.col("reason").isNotNull()).select("partition", "offset", "key", "reason"),
                self.path("rejects"),
                batch_id,
            )
            revisions = rows_where(decoded, F.col("reason").isNull()).select(*C.DECODED_COLUMNS)
            dates = C.upsert_statistics(self.spark, C.latest_revisions(revisions), self.path("table"), self.root)
            self._upserted(dates)
        finally:
            batch.unpersist()

    def _upserted(self, dates: list) -> None:
        """Called with the UTC dates that a batch changed in the stored table."""

    def build(self) -> list:
        return [lambda: self._start(self.stream().writeStream.foreachBatch(self._write), "upsert")]

    def result(self) -> DataFrame:
        return C.read_stored(self.spark, self.path("table"))


class StatisticsRollupJob(StatisticsUpsertJob):
    """Daily roll-ups by market and instrument, kept up to date beside the stored table.

    After a batch's revisions are in the table, the days they touch are pooled again from
    it and replace the stored roll-ups of those days; no other day is read.  A revision
    that was replaced thus leaves no trace, and a batch that runs again changes nothing.
    """

    def _upserted(self, dates: list) -> None:
        if dates:
            # The dates are those of one batch, at most one per calendar day.
            stored = self.spark.read.parquet(self.path("table")).where(F.col("date").isin(dates))
            overwrite_partitions(daily_cube(stored, skip_empty=True), self.path("rollups"), "day")

    def result(self) -> DataFrame:
        pooled = [c for c in C.STORED_SCHEMA.split(", ") if c.split()[0].endswith(tuple(f"_{f}" for f in C.STAT_FIELDS))]
        columns = ["market string", "instrument string", "day date", *pooled]
        rollups = read_folder(self.spark, self.path("rollups"), ", ".join(columns))
        return rollups.select(*[c.split()[0] for c in columns])


class _ClosableJob(StreamingJob):
    """An append-mode job whose windows can be closed by an end-of-input marker."""

    def __init__(self, spark, source, root, *, lateness: str | None = None, **kw):
        super().__init__(spark, source, root, **kw)
        self.lateness = lateness or UNLIMITED

    def marker_row(self) -> dict:
        raise NotImplementedError

    def control(self) -> DataFrame:
        """The job's control folder, where the end-of-input marker lands."""
        control_path = self.path("control")
        if not folder_exists(self.spark, control_path):
            # An empty control folder with the right schema.
            self.spark.createDataFrame([], SCHEMAS[self.table]).write.mode("ignore").parquet(control_path)
        return self.spark.readStream.schema(SCHEMAS[self.table]).parquet(control_path)

    def with_control(self, stream: DataFrame, ts_col: str) -> DataFrame:
        """The data stream plus the job's control folder, watermarked on ``ts_col``."""
        return stream.unionByName(self.control()).withWatermark(ts_col, self.lateness)

    def close(self) -> None:
        """Declare the input complete and emit every window still open."""
        row = self.marker_row()
        marker = self.spark.createDataFrame([row], SCHEMAS[self.table])
        marker.write.mode("append").parquet(self.path("control"))
        self.run()


class SpikeAlertJob(_ClosableJob):
    """Append-only spike notifications over arriving samples.

    One query keeps exact per-(key, hour) sums and appends each hour's
    baseline once its window closes; a second query joins arriving samples
    (deduplicated on ``seq``) with the baseline stream on
    ``(key, previous hour)`` and appends the spikes.  Both sinks are
    exactly-once file sinks.
    """

    sequential = True

    def marker_row(self) -> dict:
        return {"key": None, "ts": END_OF_INPUT, "seq": None}

    def baselines(self) -> DataFrame:
        samples = self.with_control(self.stream(), "ts")
        counted = samples.where(data_rows(S.is_counted()))
        aggs = [F.count(F.lit(1)).alias("_n")]
        for m in MEASURES:
            aggs += exact_sum(m, f"_b_{m}")
        names = ["_n"] + [f"_b_{m}__{p}" for m in MEASURES for p in ("w", "f")]
        return (
            counted.groupBy("key", F.window("ts", "1 hour").alias("window"))
            .agg(*aggs)
            .select("key", F.col("window.start").alias("baseline_start"), *names)
        )

    def alerts(self) -> DataFrame:
        baselines = self.spark.readStream.schema(self.baselines().schema).parquet(self.path("baselines"))
        samples = self.stream().withColumn(
            "baseline_start", F.window("ts", "1 hour").start - F.expr("INTERVAL 1 hour")
        )
        if self.lateness == UNLIMITED:
            # Every sample and baseline may still find its partner: keep all.
            samples = samples.dropDuplicates(["seq"])
        else:
            # Both sides watermarked on the join's time key, so Spark can drop
            # join and deduplication state once a baseline hour is too old.
            samples = samples.withWatermark("baseline_start", self.lateness).dropDuplicatesWithinWatermark(["seq"])
            baselines = baselines.withWatermark("baseline_start", self.lateness)
        joined = S.counted_samples(samples).join(baselines, ["key", "baseline_start"])
        candidates = F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(m).alias("value"),
                    mean_as_double(f"_b_{m}__w", f"_b_{m}__f", "_n").alias("baseline"),
                    exceeds_multiple(m, 3, f"_b_{m}__w", f"_b_{m}__f", "_n").alias("spike"),
                )
                for m in MEASURES
            ]
        )
        return joined.select("seq", "key", "ts", F.inline(candidates)).where("spike").drop("spike")

    def build(self) -> list:
        def start_baselines():
            return self._start(
                self.baselines().writeStream.outputMode("append").format("parquet").option("path", self.path("baselines")),
                "baselines",
            )

        def start_alerts():
            if not folder_exists(self.spark, self.path("baselines")):
                return _Done()
            return self._start(
                self.alerts().writeStream.outputMode("append").format("parquet").option("path", self.path("notifications")),
                "notifications",
            )

        return [start_baselines, start_alerts]

    def result(self) -> DataFrame:
        cols = ["seq", "key", "ts", "metric", "value", "baseline"]
        if not folder_exists(self.spark, self.path("notifications")):
            return self.spark.createDataFrame([], "seq bigint, key string, ts timestamp, metric string, value decimal(38,18), baseline double")
        return self.spark.read.parquet(self.path("notifications")).select(*cols)


class DigestJob(_ClosableJob):
    """The digest consumer: drop notices seen in earlier batches and append
    one digest per 15-minute window once the window closes."""

    table = "spike_notices"

    def __init__(self, spark, source, root, *, every: str = "15 minutes", **kw):
        super().__init__(spark, source, root, **kw)
        self.every = every

    def marker_row(self) -> dict:
        return {"notice_id": None, "ts": END_OF_INPUT}

    def digests(self) -> DataFrame:
        notices = self.with_control(self.stream(), "ts").dropDuplicates(["notice_id", "ts"])
        notices = notices.where(data_rows(F.col("notice_id").isNotNull()))
        return (
            notices.groupBy(F.window("ts", self.every).alias("window"))
            .agg(F.count(F.lit(1)).alias("notices"), F.sort_array(F.collect_set("key")).alias("keys"))
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "notices",
                "keys",
            )
        )

    def build(self) -> list:
        return [
            lambda: self._start(
                self.digests().writeStream.outputMode("append").format("parquet").option("path", self.path("digests")),
                "digests",
            )
        ]

    def result(self) -> DataFrame:
        if not folder_exists(self.spark, self.path("digests")):
            return self.spark.createDataFrame([], "window_start timestamp, window_end timestamp, notices bigint, keys array<string>")
        return self.spark.read.parquet(self.path("digests"))


class _Done:
    """Stands in for a query that had nothing to start."""

    isActive = False

    def awaitTermination(self):
        return None

    def stop(self):
        return None
