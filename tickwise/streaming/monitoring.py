"""Active monitoring: from sample messages to means, to notifications, to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.codecs import to_json_keep_nulls
from tickwise.functions.exact import exceeds_multiple, mean_as_double
from tickwise.operators import messages as M
from tickwise.operators import statistics as ST
from tickwise.operators.alerts import NOTICE_METRICS
from tickwise.operators.rows import rows_where
from tickwise.functions.stats import measure_aggregates, measure_outputs
from tickwise.functions.keys import key_instrument, key_market
from tickwise.sources.sinks import folder_exists, read_folder
from tickwise.streaming.jobs import END_OF_INPUT, UNLIMITED, _ClosableJob, _Done, data_rows

DIGEST = "window_start timestamp, window_end timestamp, notifications bigint, keys array<string>"


class ActiveMonitoringJob(_ClosableJob):
    """Three queries, each reading the sink of the one before.

    ``statistics`` publishes each key's hour once it has closed, with the exact sums
    that thresholds need.  ``notifications`` gets one message for each measure of a
    sample above ``factor`` times its key's mean over the hour before, ``digests`` one
    message for each window of ``every``.  All sinks are exactly-once file sinks with
    checkpoints of their own, so any query, or the whole chain, can run again without
    adding anything.
    """

    table = "sample_messages"
    sequential = True

    def __init__(self, spark, source, root, *, every: str = "15 minutes", factor: int = 3, **kw):
        super().__init__(spark, source, root, **kw)
        self.every = every
        self.factor = factor

    def marker_row(self) -> dict:
        return {"key": None, "timestamp": END_OF_INPUT}

    def once(self, records: DataFrame) -> DataFrame:
        """Records without redeliveries, which are remembered within the lateness."""
        position = ["partition", "offset"]
        if self.lateness == UNLIMITED:
            return records.dropDuplicates(position)
        return records.dropDuplicatesWithinWatermark(position)

    def counted(self, records: DataFrame, keep: Column) -> DataFrame:
        return rows_where(M.with_sample_decoding(self.once(records)), keep & F.col("reason").isNull())

    def statistics(self) -> DataFrame:
        counted = self.counted(self.with_control(self.stream(), "timestamp"), data_rows(F.lit(True)))
        sums = [c for m in MEASURES for c in measure_aggregates(m)]
        hours = counted.groupBy("key", F.window("ts", "1 hour").alias("window")).agg(F.count(F.lit(1)).alias("sample_count"), *sums)
        exact = [F.col(f"{m}__{part}") for m in MEASURES for part in ("w", "f")]
        flat = hours.select(
            "key",
            key_market("key").alias("market"),
            key_instrument("key").alias("instrument"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "sample_count",
            *exact,
            *[c for m in MEASURES for c in measure_outputs(m)],
        )
        return flat.select("key", "window_start", ST.statistics_value().alias("value"), "sample_count", *exact)

    def notifications(self) -> DataFrame:
        hour = F.expr("INTERVAL 1 hour")
        statistics = self.spark.readStream.schema(self.statistics().schema).parquet(self.path("statistics"))
        means = statistics.withColumnRenamed("window_start", "baseline_start").drop("value")
        records = self.stream()
        if self.lateness != UNLIMITED:
            records = records.withWatermark("timestamp", self.lateness)
            means = means.withWatermark("baseline_start", self.lateness)
        samples = self.counted(records, F.lit(True)).withColumn("baseline_start", F.window("ts", "1 hour").start - hour)
        if self.lateness != UNLIMITED:
            # Lets Spark drop samples and means that can't find a partner any more.
            samples = samples.withWatermark("baseline_start", self.lateness)
        candidates = F.array(
            *[
                F.struct(
                    F.lit(name).alias("metric"),
                    F.col(m).alias("value"),
                    mean_as_double(f"{m}__w", f"{m}__f", "sample_count").alias("baseline"),
                    exceeds_multiple(m, self.factor, f"{m}__w", f"{m}__f", "sample_count").alias("spike"),
                )
                for m, name in zip(MEASURES, NOTICE_METRICS)
            ]
        )
        found = samples.join(means, ["key", "baseline_start"]).select("partition", "offset", "key", "ts", F.inline(candidates))
        spikes = found.where("spike").drop("spike")
        return spikes.withColumn("message", to_json_keep_nulls(F.struct(*spikes.columns)))

    def digests(self) -> DataFrame:
        found = self.spark.readStream.schema(self.notifications().schema).parquet(self.path("notifications"))
        # The end of the messages is also the end of what they can raise.
        ends = self.control().select(F.lit(None).cast("string").alias("key"), F.col("timestamp").alias("ts"))
        windows = (
            found.select("key", "ts")
            .unionByName(ends)
            .withWatermark("ts", self.lateness)
            .where(data_rows(F.lit(True)))
            .groupBy(F.window("ts", self.every).alias("window"))
            .agg(F.count(F.lit(1)).alias("notifications"), F.sort_array(F.collect_set("key")).alias("keys"))
        )
        digests = windows.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "notifications", "keys"
        )
        return digests.withColumn("message", to_json_keep_nulls(F.struct(*digests.columns)))

    def build(self) -> list:
        def start(name: str, rows, needs: str | None = None):
            def begin():
                if needs and not folder_exists(self.spark, self.path(needs)):
                    return _Done()
                sink = rows().writeStream.outputMode("append").format("parquet").option("path", self.path(name))
                return self._start(sink, name)

            return begin

        return [
            start("statistics", self.statistics),
            start("notifications", self.notifications, "statistics"),
            start("digests", self.digests, "notifications"),
        ]

    def result(self) -> DataFrame:
        """The digests written so far."""
        return read_folder(self.spark, self.path("digests"), DIGEST)
