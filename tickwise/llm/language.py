"""Name the language of a text by cross-parsing it with texts of each language.

A suffix automaton accepts every substring of a language's sample.  A text is
cut into phrases, each the longest match from where the last one ended; the
language whose sample parses it into the fewest phrases wins.  As a phrase that
can't go on starts anew at the root, one table (state, letter) -> state holds
the whole parse, and many pieces of text take a step at once.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tickwise.llm.tables import table

UNKNOWN = "und"
PIECE = 512
NEW = np.int32(1 << 30)  # added to a state: a phrase ended before this letter


def suffix_automaton(letters: list[int], width: int) -> np.ndarray:
    """Rows of next states, -1 for none; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for c in letters:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = links[p]
        if p >= 0:
            q = moves[p][c]
            if lengths[p] + 1 != lengths[q]:
                copy = len(moves)
                moves.append(dict(moves[q]))
                lengths.append(lengths[p] + 1)
                links.append(links[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = links[p]
                links[q] = q = copy
            links[new] = q
        last = new
    out = np.full((len(moves), width), -1, np.int32)
    for state, row in enumerate(moves):
        out[state, list(row)] = list(row.values())
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``letters``: the symbol of each known lower-case letter, from 2; 1 is any
    other letter, 0 what stands between words.  ``parsers``: a table for each language."""

    letters: dict[str, int]
    parsers: dict[str, np.ndarray]

    def symbols(self) -> np.ndarray:
        """The symbol of every character."""
        out = np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), np.uint8)
        for letter, symbol in self.letters.items():
            out[ord(letter)] = symbol
        return out


def as_symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """A text's letters as symbols; other characters in a row are one 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    out = symbols[codes]
    return out[(out != 0) | (np.roll(out, 1) != 0)]


def fit_languages(documents: DataFrame, learn: Column | None = None, texts: int = 100, chars: int = 20_000) -> LanguageModel:
    """Learn from a bounded sample: of each value of ``lang``, the ``texts`` texts with a letter that have
    the least hash of doc_id, and of those up to ``chars`` characters in all."""
    has_letter = F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")
    labelled = documents.filter((F.lit(True) if learn is None else learn) & F.col("lang").isNotNull() & has_letter)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= texts)
    sample = labelled.join(F.broadcast(chosen.select("doc_id", "_n")), "doc_id").select(
        "lang", "_n", F.substring("text", 1, chars).alias("text")
    )
    found: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["_n"], r["text"])):
        found.setdefault(row["lang"], []).append(row["text"].lower())
    each = chars // texts
    # All texts have their say: first their starts, then what follows.
    joined = {
        lang: " ".join(t[at : at + each] for at in range(0, max(map(len, of)), each) for t in of if t[at:])[:chars]
        for lang, of in found.items()
    }
    common = Counter(c for t in joined.values() for c in t if c.isalpha()).most_common(250)
    model = LanguageModel({c: i for i, (c, _) in enumerate(common, 2)}, {})
    symbols = model.symbols()
    for lang, text in joined.items():
        moves = suffix_automaton(as_symbols(text, symbols).tolist(), len(common) + 2)
        root = np.where(moves[0] < 0, 0, moves[0]) + NEW
        pad = np.zeros((len(moves), 1), np.int32)  # one more symbol: nothing follows
        model.parsers[lang] = np.hstack([np.where(moves < 0, root, moves), pad]).astype(np.int32)
    return model


def phrases(pieces: list[np.ndarray], parser: np.ndarray) -> np.ndarray:
    """How many phrases each piece, of ``PIECE`` symbols at most, is cut into."""
    width = parser.shape[1]
    steps = np.full((max(map(len, pieces)), len(pieces)), width - 1, np.int64)
    for i, piece in enumerate(pieces):
        steps[: len(piece), i] = piece
    table, state, count = parser.ravel(), np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
    for step in steps:
        found = table[state * width + step]
        count += found >> 30
        state = (found & (NEW - 1)).astype(np.int64)
    return count


def name_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 to 1, to each row's other columns; reads whole texts.

    Null texts and texts without letters are ``und`` with score 0, as is every text
    if the model knows no language.  ``text`` is left out.
    """
    kept = [c for c in documents.columns if c not in ("text", "lang_pred", "score")]
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample
    langs = sorted(model.parsers)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        symbols = model.symbols()
        for batch in batches:
            names, scores = [], []
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [as_symbols(t.as_py() or "", symbols) for t in part.column("text")]
                pieces = [(i, t[at : at + PIECE]) for i, t in enumerate(texts) for at in range(0, len(t), PIECE)]
                counts = np.zeros((len(langs), len(texts)))
                if pieces:
                    owners = np.array([i for i, _ in pieces])
                    for k, lang in enumerate(langs):
                        counts[k] = np.bincount(owners, phrases([p for _, p in pieces], model.parsers[lang]), len(texts))
                for i, text in enumerate(texts):
                    if langs and text.any():
                        best = int(counts[:, i].argmin())
                        # Each phrase more than the best language's halves a language's share.
                        names.append(langs[best])
                        scores.append(float(1 / np.exp2(np.maximum(-60, counts[best, i] - counts[:, i])).sum()))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "score"],
            )

    schema = documents.select(*kept).schema.add("lang_pred", StringType()).add("score", DoubleType())
    return documents.select(*kept, "text").mapInArrow(named, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of all ``documents``; a quarter of them, by a checksum of doc_id, is never learned from."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents, ~held_out)
    return name_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
