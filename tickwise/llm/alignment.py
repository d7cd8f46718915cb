"""How the tokens of two tokenizers lie on each other, and which of them go together.

Both give the same bytes back, so their tokens are two ways to cut a text.  Where
both cut, a group of tokens ends.  Two tokens are linked where they overlap; how often
a pair is linked in all texts says which token of one vocabulary stands for which
of the other, for example to carry embeddings over.

All texts of a batch are cut at once in Arrow: ids are flattened, their lengths summed
up to byte positions, and the ends of both sides joined on them.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from tickwise.llm.tables import table, written
from tickwise.llm.tokens import TextEncoder, byte_letters

# Before spaces that follow something else: no piece has a space after its first other character.
CUT = re.compile(r"(?<=[^ ])(?= )")
BATCH = 300_000  # characters whose tokens are joined together; one text may be longer
WORDS = 200_000  # words whose tokens a worker remembers, on each side
FREQUENT = 1 << 19  # most pairs whose counts every task gets


class PieceEncoder(dict):
    """Encodes texts with a sentencepiece model; as a dict, it maps words to their ids.

    Ids are unsigned 32-bit integers.  ``words`` bounds the dictionary.
    """

    def __init__(self, path: str, words: int):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.words = words
        self[" "] = array("I", [self.model.piece_to_id("▁")]).tobytes()

    def __missing__(self, word: str) -> bytes:
        # The model puts the first space there itself.
        found = array("I", self.model.encode(word[1:])).tobytes()
        if len(self) < self.words:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, CUT.split(f" {text}")))


class Vocabulary:
    """The bytes, their number and the decimal id of every token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.names = pa.array([str(i) for i in range(len(tokens))])


@lru_cache(maxsize=1)
def tokenizers(byte_path: str, piece_path: str):
    """Both encoders with their vocabularies, once for each worker process."""
    a, b = TextEncoder(byte_path, keeps_space=True, words=WORDS), PieceEncoder(piece_path, WORDS)
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    known = a.tokenizer.get_vocab_size()
    own = [bytes(byte_of.get(c, 0) for c in a.tokenizer.id_to_token(i)) for i in range(known)]
    m = b.model
    pieces = [
        bytes([int(p[3:5], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(map(m.id_to_piece, range(m.get_piece_size())))
    ]
    return a, b, Vocabulary(own), Vocabulary(pieces)


def whole_texts(texts: list[str | None], byte_path: str, piece_path: str) -> tuple[pa.ListArray, pa.ListArray]:
    """The ids of each text on both sides; none where either side doesn't give its bytes back."""
    a, b, own, pieces = tokenizers(byte_path, piece_path)
    wanted = [f" {text}".encode() if text else b"" for text in texts]
    sides = [[a.encode(f" {text}") if text else b"" for text in texts], [b.encode(text) if text else b"" for text in texts]]
    kept = np.ones(len(texts), bool)
    for side, vocabulary in zip(sides, (own, pieces)):
        for i, (ids, want) in enumerate(zip(side, wanted)):
            tokens = np.frombuffer(ids, np.uint32)
            given = vocabulary.tokens.take(pa.array(tokens)).buffers()[2]
            same = vocabulary.lengths[tokens].sum() == len(want)
            kept[i] &= same and (not want or given.to_pybytes()[: len(want)] == want)
    lists = []
    for side in sides:
        side = [ids if keep else b"" for ids, keep in zip(side, kept)]
        ends = np.cumsum([0, *map(len, side)]) // 4
        lists.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.frombuffer(b"".join(side), np.uint32))))
    return lists[0], lists[1]


def joined_ends(ids_a: pa.ListArray, ids_b: pa.ListArray, own: Vocabulary, pieces: Vocabulary) -> pa.Table:
    """Every byte position where a token ends, in order: ``end``, its text's place ``doc``, whether
    both sides end there (``both``), and the tokens ``a`` and ``b`` that reach up to or over it.

    Positions count on from text to text, so they name the text, too.
    """
    sides = []
    for name, ids, vocabulary in (("a", ids_a, own), ("b", ids_b, pieces)):
        flat = pc.list_flatten(ids)
        ends = pc.cumulative_sum(pa.array(vocabulary.lengths[flat.to_numpy()]))
        sides.append(pa.table({"end": ends, name: flat, f"doc_{name}": pc.list_parent_indices(ids)}))
    ends = sides[0].join(sides[1], "end", join_type="full outer").sort_by("end").combine_chunks()
    both = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    return pa.table(
        {
            "end": ends["end"],
            "doc": pc.coalesce(ends["doc_a"], ends["doc_b"]),
            "both": both,
            "ends_a": pc.is_valid(ends["a"]),
            "ends_b": pc.is_valid(ends["b"]),
            # A token that ends later covers this position, too.
            "a": pc.fill_null_backward(ends["a"]),
            "b": pc.fill_null_backward(ends["b"]),
        }
    )


def group_digests(ends: pa.Table, ids_a: pa.ListArray, ids_b: pa.ListArray, own: Vocabulary, pieces: Vocabulary) -> list[str]:
    """Per text the digest of its groups, written a1,a2|b1;a3|b2,b3; empty without tokens."""
    both = ends["both"].to_numpy()
    sides = []
    for name, ids, vocabulary in (("a", ids_a, own), ("b", ids_b, pieces)):
        last = np.flatnonzero(both[ends[f"ends_{name}"].to_numpy()]) + 1
        groups = pa.LargeListArray.from_arrays(np.concatenate([[0], last]), vocabulary.names.take(pc.list_flatten(ids)))
        sides.append(pc.binary_join(groups, ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    counts = np.bincount(ends["doc"].to_numpy()[both], minlength=len(ids_a))
    texts = pc.binary_join(pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), groups), ";")
    return [hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(texts, counts)]


def aligned_texts(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per document ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and ``links``.

    A link is a * (size of the second vocabulary) + b.  Documents without text, or whose
    text one side doesn't give back, have no tokens.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            edges = [0, *np.flatnonzero(np.diff(sizes // BATCH)) + 1, batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids = whole_texts(batch.column("text").to_pylist(), byte_path, piece_path)
            own, pieces = tokenizers(byte_path, piece_path)[2:]
            ends = joined_ends(*ids, own, pieces)
            docs = ends["doc"].to_numpy()
            count = lambda x: np.bincount(x, minlength=batch.num_rows)
            n_links = count(docs)
            links = ends["a"].to_numpy().astype(np.int64) * len(pieces.tokens) + ends["b"].to_numpy()
            columns = {
                "n_a": pc.list_value_length(ids[0]).cast(pa.int64()),
                "n_b": pc.list_value_length(ids[1]).cast(pa.int64()),
                "n_groups": pa.array(count(docs[ends["both"].to_numpy()])),
                "n_links": pa.array(n_links),
                "groups_sha256": pa.array(group_digests(ends, *ids, own, pieces), pa.string()),
                "links": pa.ListArray.from_arrays(np.cumsum([0, *n_links]).astype(np.int32), pa.array(links)),
            }
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns.values()], ["doc_id", *columns])

    schema = documents.select("doc_id").schema
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        schema = schema.add(name, LongType())
    schema = schema.add("groups_sha256", StringType()).add("links", ArrayType(LongType()))
    return documents.select("doc_id", "text").mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``n``, how often each pair is linked, and whether that is the most for its second token (``best``)."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts.withColumn("b", F.col("pair") % second_size), "token_pairs")
    # One row for each token of the second vocabulary.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row`` of the aligned texts ``n_best`` and ``count_sum`` of its links.

    Pairs that make up more than one in FREQUENT links are fewer than that, so each task
    gets their counts.  Links of other pairs are joined with theirs; none of these is
    frequent enough to fill a task.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.filter(F.col("n") > total / FREQUENT)
    links = aligned.select("row", F.explode_outer("links").alias("pair")).join(F.broadcast(frequent), "pair", "left")
    # For each text, a row without a pair for all frequent ones together and one for each other pair.
    scores = written(
        links.groupBy("row", F.when(F.col("n").isNull(), F.col("pair")).alias("pair")).agg(
            F.count(F.lit(1)).alias("times"), F.sum(F.col("best").cast("bigint")).alias("n_best"), F.sum("n").alias("count_sum")
        ),
        "link_scores",
    )
    rare = (
        scores.select("row", "pair", "times")
        .join(counts, "pair")
        .select("row", (F.col("times") * F.col("best").cast("bigint")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    )
    parts = scores.filter("pair is null").select("row", "n_best", "count_sum").unionByName(rare)
    total_of = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return parts.groupBy("row").agg(total_of("n_best"), total_of("count_sum"))


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Per document how its tokens align, and the counts of all linked pairs.

    Reads doc_id and the whole text.  Every row is a document of its own, also without a
    doc_id or with a repeated one; other columns are not looked at.  Texts that are null, empty or not
    given back by both tokenizers count 0 everywhere.  ``links`` and ``pair`` hold pairs
    as :func:`aligned_texts` writes them.
    """
    from sentencepiece import SentencePieceProcessor

    size = SentencePieceProcessor(model_file=piece_path).get_piece_size()
    rows = aligned_texts(documents, byte_path, piece_path).withColumn("row", F.monotonically_increasing_id())
    aligned = written(rows, "aligned_texts")
    counts = written(pair_counts(aligned, size), "pair_counts")
    return aligned.join(link_scores(aligned, counts), "row").drop("row"), counts


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of ``documents`` align between the byte-level and the piece vocabulary."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(table(spark, folder, "documents"), *files)[0].drop("links")
