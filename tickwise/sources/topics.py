"""Message topics that a job reads from and publishes to: a folder or a broker.

Both give records of the same columns (``BROKER_RECORDS``), so jobs don't know which
one they have.  A folder topic numbers its messages as a broker does: a key always
goes to the same partition, and a batch that is published again gets the same
positions, so that readers recognise the copies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.messages import key_partition
from tickwise.sources.sinks import read_folder
from tickwise.sources.tables import BROKER_RECORDS, read_table_stream

# Messages of one partition in one batch stay below this number.
BATCH_ROOM = 1 << 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet files under ``path``."""

    path: str
    name: str = "samples"
    partitions: int = 12

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        records = read_table_stream(spark, self.path, "sample_messages", max_files_per_trigger)
        return records.select(*BROKER_RECORDS.names)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_folder(spark, self.path, BROKER_RECORDS).select(*BROKER_RECORDS.names)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Write ``messages`` (key, value, timestamp) as one batch; publishing it again replaces it."""
        placed = (
            messages.withColumn("partition", key_partition("key", self.partitions))
            .repartition(self.partitions, "partition")
            .sortWithinPartitions("partition", "key", "timestamp", "value")
        )
        # A partition is in one task, so the row's place in the task is unique in it.
        place = F.monotonically_increasing_id() % F.lit(BATCH_ROOM)
        (
            placed.select(
                "key",
                "value",
                F.lit(self.name).alias("topic"),
                "partition",
                (F.lit(batch_id * BATCH_ROOM) + place).alias("offset"),
                "timestamp",
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker; needs Spark's Kafka connector.

    ``options`` go to the connector as they are.  A batch that is published again
    after a failure adds its messages once more, as Kafka can't replace them.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def _typed(self, records: DataFrame) -> DataFrame:
        return records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BROKER_RECORDS])

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.options)
        reader = reader.option("kafka.bootstrap.servers", self.servers).option("subscribe", self.name)
        return self._typed(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.options)
        reader = reader.option("kafka.bootstrap.servers", self.servers).option("subscribe", self.name)
        return self._typed(reader.load())

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        writer = messages.select("key", "value").write.format("kafka").options(**self.options)
        writer.option("kafka.bootstrap.servers", self.servers).option("topic", self.name).save()
