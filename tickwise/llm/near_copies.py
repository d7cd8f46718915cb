"""Join texts whose sets of word shingles are similar, by PartEnum signatures.

Sets of similar size differ in few shingles: in at most k.  If all possible
shingles are dealt to more than k parts, two such sets agree in at least one
part.  Each set thus gets a signature for every part (for small sets: for every
subset of parts of a certain number), and only sets that share one are compared.

With more parts than needed, as many signatures of each set can go.  Those that
most sets share go: they stem from passages that many texts quote, or are empty.

Large groups of near copies mostly derive from one text, which then shares more
signatures with others than they share among themselves.  Each set is compared with
such a hub first; after that, only sets that no links connect yet are compared, once
for all signatures that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickwise.llm.components import connected_components
from tickwise.llm.tables import free_shuffles, own_rows, table, written

# Odd 64-bit multipliers.
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
SUBSET = 3
# Sets that are almost similar share many signatures.  Each row remembers this many that come before its own.
EARLIER = 16

# Columns of 64 bits that hold, for 512 parts of all shingles, whether a set has an odd number of each.
ODD = [f"odd_{i}" for i in range(8)]

SETS = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, " + ", ".join(f"{c} bigint" for c in ODD)
SIGNATURES = "doc_id bigint, signature bigint, spare int"


def mixed(x: np.ndarray, how: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[how]
    x = (x ^ (x >> np.uint64(29))) * MIX[how - 1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < width:
        return np.array([xxh3_64_intdigest(hashes.tobytes())], np.uint64)[: len(words)]
    out = hashes[: len(words) - width + 1]
    for i in range(1, width):
        out = mixed(out) + hashes[i : len(words) - width + 1 + i]
    return np.unique(mixed(out))


@lru_cache(maxsize=None)
def size_bands(percent: int, size: int) -> tuple[tuple[int, int], ...]:
    """For a set's size: (band, most differences of two similar sets up to that band)
    of its own band and, if a similar set can be there, of the next one."""
    band, low = 0, 1
    while True:
        high = max(low, low * 100**2 // percent**2)
        if size <= high:
            break
        band, low = band + 1, high + 1
    most = lambda high: 2 * high * (100 - percent) // (100 + percent)
    found = [(band, most(high))]
    if 100 * size >= percent * (high + 1):
        found.append((band + 1, most(max(high + 1, (high + 1) * 100**2 // percent**2))))
    return tuple(found)


def set_signatures(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """For each band, signatures and how many of them can go: two sets of which
    ``percent`` or more is common share one of those left, whichever order of all
    signatures decides.  The lowest bit tells a set's two bands apart.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles, 1), dtype=np.uint64)])
    found = []
    for band, most in size_bands(percent, len(shingles)):
        few = 0 < most <= SUBSET
        spare = 0 if most <= SUBSET else 4 + most // 6
        parts = most + (SUBSET if few else 1 + spare)
        # Hashes are even, so equal ranges of them are parts of equal size.
        width = np.uint64(min(2**64 - 1, 2**64 // parts + 1))
        edges = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * width)
        edges = np.concatenate([[0], edges, [len(shingles)]])
        each = sums[edges[1:]] - sums[edges[:-1]]
        if few:
            each = each[np.array(list(combinations(range(parts), SUBSET)))].sum(1, dtype=np.uint64)
        names = np.arange(len(each), dtype=np.uint64) + np.uint64(band << 32)
        each = mixed(each + mixed(names, 2)) & ~np.uint64(1) | np.uint64(band % 2)
        found.append((each.view(np.int64), spare))
    return found


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that only equal sets share."""
    return tuple(int(mixed(shingles, how).sum(dtype=np.uint64).view(np.int64)) for how in (1, 2))


def odd_parts(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount((mixed(shingles, 2) >> np.uint64(55)).astype(np.int64), minlength=64 * len(ODD))
    return np.packbits((counts % 2).astype(np.uint8)).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """Whether rows a and b can be similar: sets differ in at least as many shingles
    as there are parts of which just one has an odd number."""
    differ = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ODD)
    return differ * (100 + percent) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent)


def open_pairs(rest: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a signature but no component, and can be similar.

    ``rest`` has a row for each signature of a document.  The first signature that two
    documents share makes a pair; later ones make it again only if none of the last
    ``EARLIER`` signatures of both is shared, so few pairs are made twice.
    """
    one_pair = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.doc_id") > F.col("b.doc_id"))
    new = may_be_similar(percent) & ~F.arrays_overlap("a.earlier", "b.earlier")
    return (
        rest.alias("a")
        .join(rest.alias("b"), one_pair & (F.col("a.component") != F.col("b.component")) & new)
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    )


def with_earlier(signatures: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each distinct signature of the documents that ``columns`` tell apart,
    with the ``EARLIER`` ones before it in ascending order."""
    start, length = F.greatest(F.col("place") - EARLIER + 1, F.lit(1)), F.least("place", F.lit(EARLIER))
    return (
        signatures.groupBy(*columns)
        .agg(F.sort_array(F.collect_set("signature")).alias("all"))
        .select(*columns, "all", F.posexplode("all").alias("place", "signature"))
        .select(*columns, "signature", F.slice("all", start, length).alias("earlier"))
    )


def document_sets(documents: DataFrame, width: int) -> DataFrame:
    """Each document's number of shingles, the key of its set and its odd parts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), width) for text in batch.column("text").cast(pa.binary())]
            rows = np.array([(len(x), *set_key(x), *odd_parts(x)) for x in found], np.int64).reshape(len(found), -1)
            columns = rows.T if len(rows) else [np.empty(0, np.int64)] * (3 + len(ODD))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_shingles", "key_a", "key_b", *ODD]
            )

    return documents.select("doc_id", "text").mapInArrow(sets, SETS)


def document_signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The signatures of each document's set, but for sets that the same task has already seen."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()), strict=True):
                    shingles = shingle_set(text.as_py(), width)
                    if doc_id is not None and len(shingles) and (key := set_key(shingles)) not in seen:
                        seen.add(key)
                        rows += [(doc_id, *found) for found in set_signatures(shingles, percent)]
                if rows:
                    counts = [len(found) for _, found, _ in rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(np.array([r[0] for r in rows], np.int64), counts)),
                            pa.array(np.concatenate([r[1] for r in rows])),
                            pa.array(np.repeat(np.array([r[2] for r in rows], np.int32), counts)),
                        ],
                        ["doc_id", "signature", "spare"],
                    )

    return documents.select("doc_id", "text").mapInArrow(signatures, SIGNATURES)


def repeated_signatures(signatures: DataFrame) -> DataFrame:
    """The signatures that several sets share, with the number of these ``sets``."""
    return signatures.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("signature"))).filter("sets > 1")


def shared_signatures(repeated: DataFrame) -> DataFrame:
    """What is left to compare: (signature, doc_id) of repeated signatures, without the
    ``spare`` most frequent ones of each set.  ``weight`` tells how many other sets a
    set shares them with, each counted as often as it does."""
    own = Window.partitionBy("doc_id", F.col("signature").bitwiseAND(1))
    band = own.orderBy(F.col("sets").desc(), "signature")
    return (
        repeated.withColumn("place", F.row_number().over(band))
        .filter("place > spare")
        .select("signature", "doc_id", F.sum("sets").over(own).alias("weight"))
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets have ``percent`` of their union in common."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(64)(lambda text: shingle_set(text, width))
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a").cast(pa.binary()), batch.column("text_b").cast(pa.binary()), strict=True):
                a, b = shingles(a.as_py()), shingles(b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return sides.mapInArrow(similar, "a bigint, b bigint")


def near_copy_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its ``n_shingles`` and ``component_id``, the smallest doc_id that
    links of ``percent`` similarity or more reach.

    Reads doc_id and the whole text.  Documents without words, or with a null
    doc_id, are linked with nothing; rows that share a doc_id are one document.
    """
    sets = written(document_sets(documents, width), "shingle_sets")
    known = sets.filter("doc_id is not null and n_shingles > 0")
    key = ["key_a", "key_b"]
    first = known.groupBy(*key).agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    equal = written(known.select("doc_id", *key).join(first, key).select(F.col("doc_id").alias("a"), "b"), "equal_sets")

    repeated = written(repeated_signatures(document_signatures(documents, width, percent)), "repeated_signatures")
    free_shuffles(documents.sparkSession)  # of all signatures, the most that any step here shuffles

    # Of the sets that share a signature, the one of the greatest weight is their hub.
    same = Window.partitionBy("signature")
    shared = written(
        shared_signatures(repeated)
        .withColumns({"hub": F.max(F.struct("weight", "doc_id")).over(same), "least": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)})
        .filter("least != last")
        .select("signature", "doc_id", "hub"),
        "shared_signatures",
    )
    free_shuffles(documents.sparkSession)  # before texts are joined
    texts = written(documents.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id"), "candidate_texts", "zstd")
    free_shuffles(documents.sparkSession)  # of whole texts

    # One hub for each set first: that joins most groups of near copies.
    hubs = shared.filter("doc_id != hub.doc_id").groupBy(F.col("doc_id").alias("a")).agg(F.max("hub")["doc_id"].alias("b"))
    links = equal.unionByName(similar_pairs(hubs, texts, width, percent))
    groups = written(connected_components(links), "groups")

    # Then every pair that shares a signature but no group yet.
    grouped = shared.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "signature", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    # Signatures of the very same sets lead to the same pairs, so one of them is enough.
    total = lambda seed: F.sum(F.xxhash64("doc_id", F.lit(seed)).cast("decimal(20,0)"))
    open_ones = (
        grouped.groupBy("signature")
        .agg(F.min("component").alias("_a"), F.max("component").alias("_b"), total(1).alias("_sets"), total(2).alias("_same"))
        .filter("_a != _b")
        .groupBy("_sets", "_same")
        .agg(F.min("signature").alias("signature"))
    )
    rest = written(
        with_earlier(grouped.join(open_ones.select("signature"), "signature"), ["doc_id", "component"])
        .join(known.select("doc_id", "n_shingles", *ODD), "doc_id"),
        "open_signatures",
    )
    more = similar_pairs(open_pairs(rest, percent).distinct(), texts, width, percent)
    stars = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    groups = connected_components(stars.unionByName(more))
    return (
        sets.join(groups, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one of the smallest doc_id.

    Every row is a document of its own, also if it has no doc_id or shares it.
    Documents without words all stay.
    """
    rows = own_rows(documents, "near_copy_documents")
    groups = near_copy_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), width, percent)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("row")).select("row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 90% of their three-word shingles."""
    return near_copy_groups(table(spark, folder, "documents"), width=3, percent=90)
