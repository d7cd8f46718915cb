"""Pack tokenized documents into training sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each
length, and there are at most ``capacity`` lengths.  The packing is therefore
planned on those counts, and each piece then finds its place in the plan by its
number among the pieces of its length, on the executors.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickwise.llm.tables import numbered, table, written
from tickwise.llm.tokens import text_encoder

CAPACITY = 4096
END_ID = 1
PIECES = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode every text, add the end id, and cut only what exceeds ``capacity``.

    Reads doc_id and text.  A null or empty text is one piece with the end id.
    ``row`` tells rows that share a doc_id apart.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space=False)
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((row, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["row", "doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return written(rows.mapInArrow(pieces, PIECES), "packing_pieces")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts[length]`` items: (number of bins, [(length, items in each)]).

    Items over a third of the capacity fit at most twice in a bin: from the
    longest down, each is matched with the longest other one that still fits.
    The smaller ones, longest first, each go to the smallest gap that holds them.
    """
    left = {n: c for n, c in counts.items() if c}
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    sizes: list[int] = []  # the gaps' sizes, ascending

    def put(bins: int, content: list[tuple[int, int]]) -> None:
        gap = capacity - sum(n * each for n, each in content)
        if bins and gap not in gaps:
            gaps[gap] = []
            insort(sizes, gap)
        if bins:
            gaps[gap].append((bins, content))

    def match(bins: int, *content: tuple[int, int]) -> None:
        for n, each in content:
            left[n] -= bins * each
        put(bins, [*content])

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large.pop()
        if 2 * a <= capacity:
            match(left[a] // 2, (a, 2))
        while left[a]:
            at = bisect_right(large, capacity - a) - 1
            if at < 0:
                match(left[a], (a, 1))
            else:
                match(min(left[a], left[large[at]]), (a, 1), (large[at], 1))
                if not left[large[at]]:
                    large.pop(at)

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(sizes, n)
            if at < len(sizes):
                gap = sizes[at]
                bins, content = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, bins, content = capacity, left[n], []
            each = min(gap // n, left[n])
            filled = min(bins, left[n] // each)
            left[n] -= filled * each
            put(filled, [*content, (n, each)])
            if content:
                put(bins - filled, content)
    return [group for gap in sizes for group in gaps[gap]]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    Needs a ``length`` from 1 to ``capacity`` and the columns row and piece, which
    together name a piece; keeps all other columns.  Sequences have no gaps.
    """
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for bins, content in plan_bins(counts, capacity):
        offset = 0
        for n, each in content:
            slots[n].append((used[n], sequence, each, offset))
            used[n] += bins * each
            offset += n * each
        sequence += bins
    plan = {n: np.array(rows, np.int64).T for n, rows in slots.items()}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            ids, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for n in np.unique(lengths):
                mine = lengths == n
                first, sequences, each, offset = plan[int(n)]
                slot = np.searchsorted(first, numbers[mine], "right") - 1
                bins, within = np.divmod(numbers[mine] - first[slot], each[slot])
                ids[mine], offsets[mine] = sequences[slot] + bins, offset[slot] + within * n
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep), pa.array(ids), pa.array(offsets)],
                [*(batch.schema.names[i] for i in keep), "sequence_id", "offset"],
            )

    ranked = numbered(pieces, ["length"], ["row", "piece"], "_number")
    schema = ranked.drop("_number").schema.add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(places, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's pieces; see :func:`cut_pieces` and :func:`place_pieces`."""
    placed = place_pieces(cut_pieces(documents, tokenizer, capacity), capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, folder, "documents"), tokenizer)
