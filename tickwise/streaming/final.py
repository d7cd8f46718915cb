"""Statistics that are published once, and the messages that came too late for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.exact import DEC, frac_part, mean_as_double, whole_part
from tickwise.functions.keys import key_instrument, key_market
from tickwise.functions.stats import stddev_or_zero
from tickwise.functions.time import duration_micros, seconds_between, with_window
from tickwise.operators import messages as M
from tickwise.operators.rows import rows_where
from tickwise.operators.scans import with_prior_max
from tickwise.sources.sinks import folder_names, read_folder, remove_own_folder
from tickwise.streaming.jobs import StreamingJob, _replace_batch

# What is kept of the samples of one window: their number and, per measure, the
# least and greatest value, the exact sum in two parts, and the sum of squared distances
# from the mean.
PARTS = {"min": DEC, "max": DEC, "w": "decimal(38,0)", "f": DEC, "m2": "double"}
WINDOW = ["key", "partition", "window_start", "window_end"]
BUFFER = "n bigint, " + ", ".join(f"{m}_{part} {kind}" for m in MEASURES for part, kind in PARTS.items())

OPEN = f"key string, partition int, window_start timestamp, window_end timestamp, {BUFFER}"


def window_buffers(samples: DataFrame) -> DataFrame:
    """One row per key, partition and window with the :data:`BUFFER` columns."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in MEASURES:
        aggs += [
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
            F.sum(whole_part(m)).alias(f"{m}_w"),
            F.sum(frac_part(m)).alias(f"{m}_f"),
            (F.var_pop(F.col(m).cast("double")) * F.count(F.lit(1))).alias(f"{m}_m2"),
        ]
    return samples.groupBy(*WINDOW).agg(*aggs)


def pooled_buffers(buffers: DataFrame, by: list[str]) -> DataFrame:
    """The buffers of each group as one, by the formula of Chan, Golub and LeVeque."""
    same = Window.partitionBy(*by)
    mean = lambda m, total: mean_as_double(total(f"{m}_w"), total(f"{m}_f"), total("n"))
    aggs, spreads = [F.sum("n").alias("n")], {}
    for m in MEASURES:
        away = mean(m, F.col) - mean(m, lambda c: F.sum(c).over(same))
        spreads[f"{m}_m2"] = F.col(f"{m}_m2") + F.col("n") * away * away
        aggs += [F.min(f"{m}_min").alias(f"{m}_min"), F.max(f"{m}_max").alias(f"{m}_max")]
        aggs += [F.sum(f"{m}_{part}").alias(f"{m}_{part}") for part in ("w", "f", "m2")]
    return buffers.withColumns(spreads).groupBy(*by).agg(*aggs)


def buffer_statistics(m: str) -> list[Column]:
    """The published statistics of one measure from its buffer."""
    low, high = F.col(f"{m}_min"), F.col(f"{m}_max")
    deviation = F.sqrt(F.col(f"{m}_m2") / F.col("n"))
    return [
        low.alias(f"{m}_min"),
        high.alias(f"{m}_max"),
        mean_as_double(f"{m}_w", f"{m}_f", "n").alias(f"{m}_mean"),
        stddev_or_zero(low, high, deviation).alias(f"{m}_stddev"),
    ]


class FinalStatisticsJob(StreamingJob):
    """Publish each key's hour once, when nothing on time can come for it any more.

    A message is late if an earlier one of the same key and broker partition is
    already ``grace`` past the end of its hour.  So each key goes by its own
    clock, and one feed with a wrong date makes no other late.  Late messages go to
    ``late`` with their delay behind that clock, undecodable ones to ``rejects``.

    Between batches the job keeps one time per key and one buffer per open hour, in
    ``state`` under the number of the batch.  A batch that runs again starts from the
    state before it and replaces what it had written.  Messages have to come in the order
    of their offsets, as a broker gives them; where batches begin makes no difference.
    """

    table = "sample_messages"

    def __init__(self, spark, source, root, *, grace: str = "1 hour", size: str = "1 hour", **kw):
        super().__init__(spark, source, root, **kw)
        self.grace = grace
        self.size = size
        self.written: list[int] = []

    def _state(self, batch_id: int, name: str) -> str:
        return self.path("state", str(batch_id), name)

    def _write(self, records: DataFrame, batch_id: int) -> None:
        decoded_path = self._state(batch_id, "decoded")
        M.with_sample_decoding(records).write.mode("overwrite").parquet(decoded_path)
        decoded = self.spark.read.parquet(decoded_path)
        rejects = decoded.where(F.col("reason").isNotNull())
        _replace_batch(rejects.select("partition", "offset", "key", "timestamp", "reason"), self.path("rejects"), batch_id)

        samples = with_window(decoded.where(F.col("reason").isNull()).select(*M.DECODED_COLUMNS), "ts", self.size)
        clock = ["key", "partition"]
        seen = with_prior_max(samples, clock, ["offset"], "ts", F.floor(F.col("offset") / F.lit(1 << 16)), out="clock")
        marks = read_folder(self.spark, self._state(batch_id - 1, "clocks"), "key string, partition int, mark timestamp")
        timed = seen.join(marks, clock, "left").withColumn("clock", F.greatest("clock", "mark")).drop("mark")
        late = F.coalesce(F.unix_micros("clock") >= F.unix_micros("window_end") + duration_micros(self.grace), F.lit(False))
        timed_path = self._state(batch_id, "timed")
        timed.withColumn("late", late).write.mode("overwrite").parquet(timed_path)
        timed = self.spark.read.parquet(timed_path)
        delay = seconds_between("clock", "ts").alias("delay_seconds")
        _replace_batch(timed.where("late").select(*M.DECODED_COLUMNS, "window_start", delay), self.path("late"), batch_id)

        newest = samples.groupBy(*clock).agg(F.max("ts").alias("mark")).unionByName(marks)
        newest.groupBy(*clock).agg(F.max("mark").alias("mark")).write.mode("overwrite").parquet(self._state(batch_id, "clocks"))
        marks = self.spark.read.parquet(self._state(batch_id, "clocks"))
        earlier = read_folder(self.spark, self._state(batch_id - 1, "open"), OPEN)
        fresh = window_buffers(timed.where("NOT late"))
        hours = pooled_buffers(earlier.unionByName(fresh), WINDOW).join(marks, clock)
        closed = F.unix_micros("mark") >= F.unix_micros("window_end") + duration_micros(self.grace)
        hours_path = self._state(batch_id, "hours")
        hours.withColumn("closed", closed).write.mode("overwrite").parquet(hours_path)
        hours = self.spark.read.parquet(hours_path)
        _replace_batch(hours.where("closed").drop("closed", "mark"), self.path("published"), batch_id)
        hours.where("NOT closed").drop("closed", "mark").write.mode("overwrite").parquet(self._state(batch_id, "open"))
        for path in (decoded_path, timed_path, hours_path):
            remove_own_folder(self.spark, path)
        self.written.append(batch_id)
        if batch_id - 2 in self.written:  # only the state before this batch can be needed again
            remove_own_folder(self.spark, self.path("state", str(batch_id - 2)))

    def build(self) -> list:
        records = self.stream().dropDuplicates(["partition", "offset"])
        return [lambda: self._start(records.writeStream.foreachBatch(self._write), "final")]

    def close(self) -> None:
        """Declare the input complete: publish the hours still open."""
        self.run()
        batches = [int(name) for name in folder_names(self.spark, self.path("state"))]
        if batches:
            still_open = self.spark.read.parquet(self._state(max(batches), "open"))
            _replace_batch(still_open, self.path("published"), max(batches) + 1)

    def result(self) -> DataFrame:
        """Per key and hour: its statistics, if published, and how many messages were late."""
        published = read_folder(self.spark, self.path("published"), f"key string, window_start timestamp, {BUFFER}")
        late = read_folder(self.spark, self.path("late"), "key string, window_start timestamp")
        return final_statistics(published, late, self.size)


def final_statistics(published: DataFrame, late: DataFrame, size: str = "1 hour") -> DataFrame:
    """Published buffers as statistics, beside the number of late messages of each hour."""
    hour = ["key", "window_start"]
    late = late.groupBy(*hour).agg(F.count(F.lit(1)).alias("late_count"))
    end = F.col("window_start") + F.expr(f"INTERVAL {duration_micros(size)} MICROSECONDS")
    none = F.lit(0).cast("bigint")
    # A key has one buffer for each broker partition that carried it, as a rule one.
    return pooled_buffers(published, hour).join(late, hour, "full_outer").select(
        "key",
        key_market("key").alias("market"),
        key_instrument("key").alias("instrument"),
        "window_start",
        end.alias("window_end"),
        F.coalesce("n", none).alias("sample_count"),
        F.coalesce("late_count", none).alias("late_count"),
        *[c for m in MEASURES for c in buffer_statistics(m)],
    )
