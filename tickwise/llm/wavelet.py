"""Token ids of a corpus in compressed wavelet-matrix shards.

A shard holds the ids of consecutive documents as one plane of bits for each
binary digit, highest first; every plane is ordered by the digits above it.
Counting set bits then answers, from the one compressed file and without the
text: which id stands at a position, how often an id occurs before it, and
where its k-th occurrence is.  Shards are rows of a Parquet table, so they can
be written to and read from any store that Spark reaches.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import table, written
from tickwise.llm.tokens import text_encoder

MAGIC = b"TWM1"
SHARD_IDS = 1 << 20
END_ID = 2

SHARDS = "shard bigint, documents bigint, ids bigint, content binary"
DOCUMENTS = "shard bigint, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"


class WaveletMatrix:
    """A sequence of unsigned integers that answers access, rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.zeros = length, planes, zeros
        self._ones: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        left = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in reversed(range(bits)):
            ones = (left & (1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            left = np.concatenate([low := left[~ones], left[ones]])
            zeros.append(len(low))
        return cls(len(ids), planes, zeros)

    def all(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            out[zeros:] |= 1 << level
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:]
            out = above
        return out.astype(np.uint32, copy=False)

    def _rank(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        if self._ones[level] is None:
            self._ones[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(self.planes[level]), dtype=np.int64)])
        byte, bit = divmod(place, 8)
        rest = int(self.planes[level][byte]) >> (8 - bit) if bit else 0
        return int(self._ones[level][byte]) + rest.bit_count()

    def access(self, place: int) -> int:
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, place)
            one = self._rank(level, place + 1) - before
            place = zeros + before if one else place - before
            value = value << 1 | one
        return value

    def _range(self, value: int, place: int) -> tuple[int, int]:
        """Where, below the last plane, the occurrences of ``value`` before ``place`` stand."""
        low, high = 0, place
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, low), self._rank(level, high)
            if value >> (len(self.zeros) - 1 - level) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def rank(self, value: int, place: int) -> int:
        """How often ``value`` occurs before ``place``."""
        if value >> len(self.zeros):
            return 0
        low, high = self._range(value, place)
        return high - low

    def select(self, value: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``value``, from 0."""
        if not 0 <= k < self.rank(value, self.length):
            raise IndexError(k)
        low, high = 0, self.length
        while high - low > 1:  # the last place with at most k occurrences before it
            middle = (low + high) // 2
            low, high = (middle, high) if self.rank(value, middle) <= k else (low, middle)
        return low

    def to_bytes(self) -> bytes:
        pack = zstandard.ZstdCompressor(level=1).compress
        planes = [pack(plane.tobytes()) for plane in self.planes]
        head = struct.pack("<QI", self.length, len(planes))
        return head + b"".join(struct.pack("<QQ", z, len(p)) for z, p in zip(self.zeros, planes, strict=True)) + b"".join(planes)

    @classmethod
    def from_bytes(cls, content: bytes) -> WaveletMatrix:
        length, bits = struct.unpack_from("<QI", content)
        sizes = [struct.unpack_from("<QQ", content, 12 + 16 * i) for i in range(bits)]
        at, planes = 12 + 16 * bits, []
        for _, size in sizes:
            planes.append(np.frombuffer(zstandard.decompress(content[at : at + size]), np.uint8))
            at += size
        return cls(length, planes, [z for z, _ in sizes])


def shard_bytes(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    """One shard: which documents it holds, how many ids each has, and the ids."""
    rows = struct.pack("<Q", len(doc_ids)) + np.array([d or 0 for d in doc_ids], "<i8").tobytes()
    rows += np.array([d is None for d in doc_ids], "u1").tobytes() + np.array(counts, "<i8").tobytes()
    return MAGIC + rows + WaveletMatrix.build(ids).to_bytes()


def read_shard(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    if content[:4] != MAGIC:
        raise ValueError("not a token shard")
    n = struct.unpack_from("<Q", content, 4)[0]
    doc_ids = np.frombuffer(content, "<i8", n, 12).tolist()
    null = np.frombuffer(content, "u1", n, 12 + 8 * n)
    counts = np.frombuffer(content, "<i8", n, 12 + 9 * n)
    return [None if x else d for d, x in zip(doc_ids, null, strict=True)], counts, WaveletMatrix.from_bytes(content[12 + 17 * n :])


def write_shards(documents: DataFrame, tokenizer: str, end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode ``text`` of every document and write shards in ascending ``doc_id`` order.

    Reads the columns doc_id and text only.  A null or empty text has just the
    end id; null doc_ids come first; rows that repeat a doc_id are all kept.  A
    shard ends with the document that takes it to ``shard_ids`` ids, so a task
    holds that many ids and one document.  No documents: no shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space=True)
        end = struct.pack("<I", end_id)
        number = TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            content = shard_bytes(doc_ids, [len(t) // 4 for t in texts], np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_pydict({"shard": [number], "documents": [len(doc_ids)], "ids": [size], "content": [content]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= shard_ids:
                    yield shard()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if doc_ids:
            yield shard()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(shards, SHARDS), "token_shards")


def shard_documents(shards: DataFrame) -> DataFrame:
    """Read shards back: for each document its place, length and checksum in the corpus."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                doc_ids, counts, matrix = read_shard(content.as_py())
                ids = matrix.all().astype("<u4", copy=False)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * len(doc_ids), pa.int64()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "place": pa.array(ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(ids[e - n : e]) for e, n in zip(ends, counts, strict=True)], pa.int64()),
                })

    # One row for each shard of about a million ids.
    starts = shards.select(
        "shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("ids_before")
    )
    return (
        shards.select("shard", "content")
        .mapInArrow(documents, DOCUMENTS)
        .join(starts, "shard")
        .select("doc_id", (F.col("ids_before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "shard")
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of ``documents`` as shards; list what the shards hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return shard_documents(write_shards(table(spark, folder, "documents"), tokenizer))
