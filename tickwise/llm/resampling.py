"""Draw documents that look like a target set, by importance resampling on hashed n-grams.

Runs of one to three words are counted in hashed buckets, for all documents and for the
target texts.  A document's weight is the sum, over its runs, of how much more often
their buckets occur in the target.  Random numbers with an extreme-value distribution are
added, so that taking the highest sums draws without replacement in proportion to
the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tickwise.llm.tables import table, written

# Digits, lower-case letters and all that is not ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONGEST = 3  # words in a run
BUCKETS = 10_000
BLOCK = 20_000  # characters that are split at once


@lru_cache(maxsize=1)
def word_splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORDS), behavior="removed", invert=True)


def word_blocks(text: str | None) -> Iterator[str]:
    """The lower-cased text in blocks that end at a space or at the end."""
    at, text = 0, text or ""
    while at < len(text):
        end = text.find(" ", at + BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].translate(LOWER)
        at = end


def run_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of words in the text."""
    n_words, tail, found = 0, [], [np.empty(0, np.uint32)]
    for block in word_blocks(text):
        words = [w.encode() for w, _ in word_splitter().pre_tokenize_str(block)]
        n_words += len(words)
        # Runs may have started in the block before.
        known, words = len(tail), tail + words
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends.tolist()
        for more in range(LONGEST):
            first = max(known - more, 0)
            runs = map(slice, starts[first : len(words) - more], ends[first + more :])
            found.append(np.fromiter(map(crc32, map(joined.__getitem__, runs)), np.uint32))
        tail = words[1 - LONGEST :]
    return n_words, np.concatenate(found) % np.uint32(BUCKETS)


def hashed_runs(texts: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept``, ``n_words``, and the buckets of all runs of each text, as 16-bit integers."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            found = [run_buckets(text.as_py()) for text in batch.column("text")]
            columns = [*(batch.column(c) for c in kept), pa.array([n for n, _ in found], pa.int64())]
            columns.append(pa.array([b.astype("<u2").tobytes() for _, b in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "buckets"])

    schema = texts.select(*kept).schema.add("n_words", LongType()).add("buckets", BinaryType())
    return texts.select(*kept, "text").mapInArrow(hashed, schema)


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How many runs fall in each bucket; every task passes on one row for each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column("buckets"):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in hashed.select("buckets").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, in thousandths, the logarithm of its share in the target over its share in all."""
    all_runs, target_runs = float(everything.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = lambda s, t: (float(t) + 1) * all_runs / ((float(s) + 1) * target_runs)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(everything, target)], np.int64)


def random_part(doc_id: Column, seed: int) -> Column:
    """A document's own number, in thousandths, drawn by the hash of its id from a Gumbel distribution."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def with_rank(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Add ``rank`` by falling score, ties by doc_id, to the highest ``percent`` of the documents
    with ``least_words``; null to all others.

    Documents are dealt to tasks by score, and one row for each task says how many come before
    it, so no task sees more than its share.
    """
    enough = scored.filter(F.col("n_words") >= least_words)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    placed = written(
        enough.select("row", "doc_id", "score")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("row", F.monotonically_increasing_id().alias("place")),
        "ranked_documents",
    )
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    all_rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all_rows"))
    rank = F.col("before") + F.col("place") % (1 << 33) + 1
    drawn = (
        placed.withColumn("part", part)
        .join(before.drop("n"), "part")
        .select("row", rank.alias("rank"))
        .filter(F.col("rank") <= F.floor(all_rows.scalar() * percent / 100))
    )
    return scored.join(drawn, "row", "left")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and, if it is drawn, ``rank`` from 1.

    Reads doc_id and the whole text of ``documents``, and the text of ``target``.  Null and
    empty texts have no runs and a weight of 0.  Every row is a document of its own; rows that
    share a doc_id share its random number.  Equal scores go to the smaller doc_id.
    """
    hashed = written(hashed_runs(documents, "doc_id").withColumn("row", F.monotonically_increasing_id()), "hashed_runs")
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(hashed_runs(target)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column("buckets")]
            weights = pa.array([int(gains[r].sum()) for r in runs], pa.int64())
            columns = [batch.column(c) for c in ("row", "doc_id", "n_words")]
            counts = pa.array([len(r) for r in runs], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, counts, weights], ["row", "doc_id", "n_words", "n_features", "weight"])

    schema = hashed.select("row", "doc_id", "n_words").schema.add("n_features", LongType()).add("weight", LongType())
    weights = hashed.select("row", "doc_id", "n_words", "buckets").mapInArrow(weighed, schema)
    scored = written(weights.withColumn("score", F.col("weight") + random_part(F.col("doc_id"), seed)), "document_scores")
    return with_rank(scored, least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` a draw of 5% takes to resemble the ``benchmark`` texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
