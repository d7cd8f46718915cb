"""The aggregator from topic to topic: sample messages in, statistics messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators import statistics as ST
from tickwise.sources.topics import FolderTopic, KafkaTopic
from tickwise.streaming.jobs import MessageStatisticsJob


class StatisticsPublishJob(MessageStatisticsJob):
    """Publish every revision of a key's hourly statistics under the sample key.

    ``source`` and ``sink`` are topics in folders or on a broker.  A revision is the
    whole record of its window, replaces earlier ones, and carries the time of the
    newest sample in it.  State and read positions are in the job's checkpoint, so a
    restart goes on where the last run ended.
    """

    def __init__(self, spark, source: FolderTopic | KafkaTopic, sink: FolderTopic | KafkaTopic, root: str, **kw):
        super().__init__(spark, source, root, **kw)
        self.sink = sink

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark, self.max_files_per_trigger)

    def revisions(self) -> DataFrame:
        return ST.window_statistics(self.counted(), self.size, clamp_max_at_zero=True, newest="timestamp")

    def build(self) -> list:
        def publish(batch: DataFrame, batch_id: int) -> None:
            self.sink.publish(batch.select("key", ST.statistics_value().alias("value"), "timestamp"), batch_id)

        rejects = self.rejects().writeStream.format("parquet").option("path", self.path("rejects"))
        return [
            lambda: self._start(self.revisions().writeStream.outputMode("update").foreachBatch(publish), "publish"),
            lambda: self._start(rejects, "rejects"),
        ]

    def result(self) -> DataFrame:
        """The last message published per key and window."""
        messages = self.sink.read(self.spark)
        start = F.timestamp_millis(F.from_json("value", "start bigint")["start"])
        order = F.struct("timestamp", "partition", "offset")
        return (
            messages.withColumn("window_start", start)
            .groupBy("key", "window_start")
            .agg(F.max_by("value", order).alias("value"))
        )
