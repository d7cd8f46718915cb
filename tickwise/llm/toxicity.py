"""Find toxic passages by maximal scoring segments of word log-odds.

Each word scores the log-odds of standing in a toxic text, with a Dirichlet
prior from the frequency of the word in all texts; words the labels say little
about cost a little.  A text's maximal segments then come from one pass.  How
high chance alone lifts a segment follows an extreme-value law, so a segment
counts by how far it exceeds what a clean text of that length would reach.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tickwise.llm.tables import table, written

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
NEUTRAL = -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling words and, with a ``*``, of telling stems; the scale of
    segment scores in clean text; and the logistic curve from excess to score."""

    scores: dict[str, float]
    scale: float = 1.0
    start: float = -5.0
    slope: float = 0.0

    def above_chance(self, segments: list[tuple[float, int, int]], words: int) -> list[tuple[float, int, int]]:
        """The segments that exceed the best one expected by chance, each with its excess in nats."""
        chance = math.log(max(words, 1) + 1)
        return [(self.scale * s - chance, start, end) for s, start, end in segments if self.scale * s > chance]

    def score(self, excess: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.start + self.slope * math.log1p(excess)))))


class WordScores(dict):
    """The score of each word; looks a word's stems up when it is first seen."""

    def __init__(self, known: dict[str, float], words: int = 500_000):
        super().__init__()
        self.known, self.words = known, words

    def __missing__(self, word: str) -> float:
        found = [self.known[x] for x in (word, *(word[:n] + "*" for n in STEMS if len(word) >= n)) if x in self.known]
        score = max(found, key=abs, default=NEUTRAL)
        if len(self) < self.words:
            self[word] = score
        return score


def maximal_segments(scores: Iterable[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, start, end) of a sequence, in linear time.

    Each is a contiguous run whose score no longer or shorter run around it beats.
    """
    total, found = 0.0, []  # found: start, end, sum before, sum after
    links: list[int] = []  # the last earlier segment with a smaller sum before
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, end = i, i + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = links[j]
            if j < 0 or found[j][3] >= total:
                found.append((start, end, before, total))
                links.append(j)
                break
            start, before = found[j][0], found[j][2]
            del found[j:], links[j:]
    return [(after - before, start, end) for start, end, before, after in found]


def toxic_segments(text: str | None, scores: WordScores) -> tuple[list[tuple[float, int, int]], int]:
    """A text's maximal segments, by word, and its number of words.

    A word adds nothing where it stood shortly before: where fewer neutral words
    lie between than cost as much as it scores.  So no segment grows by one
    word's repetition, but a later passage counts in full.
    """
    words = WORD.findall((text or "").lower())
    each, last = list(map(scores.__getitem__, words)), {}
    for i in [i for i, score in enumerate(each) if score > 0]:
        if words[i] in last and (last[words[i]] - i) * NEUTRAL < each[i]:
            each[i] = NEUTRAL
        last[words[i]] = i
    return (maximal_segments(each) if each and max(each) > 0 else []), len(words)


def passages(text: str, segments: list[tuple[float, int, int]]) -> str:
    """The segments' places in the text, start:end in code points, end exclusive."""
    if not segments:
        return ""
    words = [m.span() for m in WORD.finditer(text.lower())]
    place = [i for i, letter in enumerate(text) for _ in letter.lower()]  # one letter can become two
    return ",".join(f"{place[words[start][0]]}:{place[words[end - 1][1] - 1] + 1}" for _, start, end in segments)


def labelled_sample(documents: DataFrame, labels: DataFrame, learn: Column, per_label: int) -> DataFrame:
    """Up to ``per_label`` texts of each label, by a hash of doc_id, one of each
    group of near copies: they share the least hash of three words in a row."""
    chosen = labels.filter(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    by_hash = lambda label: chosen.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    sample = F.broadcast(by_hash(0).unionByName(by_hash(1)))  # at most 2 * per_label rows
    words = F.split(F.lower("text"), r"\s+")
    three = lambda i: (F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    least = lambda seed: F.array_min(F.transform("_words", lambda _, i: F.xxhash64(*three(i), F.lit(seed))))
    return (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("_words", words)
        .select("toxic", least(1).alias("a"), F.struct("doc_id", "text", least(2).alias("b")).alias("row"))
        # The smallest row stays, so that reruns learn the same.
        .groupBy("toxic", "a")
        .agg(F.min("row").alias("row"))
        .groupBy("toxic", "row.b")
        .agg(F.min("row").alias("row"))
        .select("row.doc_id", "row.text", "toxic")
    )


def telling_words(sample: DataFrame, prior: float = 0.15, least: int = 5, sure: float = 4.0, most: int = 50_000) -> dict[str, float]:
    """Log-odds of the ``most`` surest words and stems that are in ``least`` texts or more.

    A stem needs that many different words, so it does not just repeat one word.
    ``prior`` is the weight of the prior as a share of the texts.
    """
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return {}
    prior *= texts[0] + texts[1]
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    words = sample.select("toxic", word.alias("unit")).groupBy("unit").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    stem = F.explode(F.array(*(F.when(F.length("unit") >= n, F.concat(F.substring("unit", 1, n), F.lit("*"))) for n in STEMS)))
    stems = (
        words.select(stem.alias("unit"), "toxic", "clean")
        .filter("unit is not null")
        .groupBy("unit")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count(F.lit(1)).alias("words"))
        .filter(F.col("words") >= least)
        .drop("words")
    )
    share = (F.col("toxic") + F.col("clean")) / (texts[0] + texts[1])
    odds = lambda count, n: F.log((F.col(count) + prior * share) / (n + prior))
    spread = F.sqrt(1 / (F.col("toxic") + prior * share) + 1 / (F.col("clean") + prior * share))
    scored = (
        words.unionByName(stems)
        .filter(F.col("toxic") + F.col("clean") >= least)
        .withColumn("score", odds("toxic", texts[1]) - odds("clean", texts[0]))
        .withColumn("sure", F.abs("score") / spread)
        .filter(F.col("sure") >= sure)
        .orderBy(F.col("sure").desc(), "unit")
        .limit(most)
    )
    return {r["unit"]: r["score"] for r in scored.select("unit", "score").collect()}


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Intercept and slope of the logistic curve through few thousand points."""
    rows, weights = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None, per_label: int = 10_000) -> ToxicityModel:
    """Learn from at most ``per_label`` texts of each value of ``labels.toxic``, of
    the rows that ``learn``, a condition on doc_id, admits.  Labels other than 0
    and 1 are left out.  Without texts of both labels, no text is toxic."""
    sample = written(labelled_sample(documents, labels, F.lit(True) if learn is None else learn, per_label), "toxicity_sample")
    model = ToxicityModel(telling_words(sample))
    if not model.scores:
        return model
    best = score_texts(sample, model).filter("toxic = 0").agg(
        F.avg(F.ln(F.col("words") + 1)), F.avg("best")
    ).first()
    # The mean of the standard extreme-value law is 0.577.
    scale = min(4.0, (best[0] + 0.577) / max(best[1], 1e-9))
    model = replace(model, scale=scale)
    rows = score_texts(sample, model).select("toxic", "excess").collect()  # at most 2 * per_label
    start, slope = logistic(np.log1p([r["excess"] for r in rows]), np.array([r["toxic"] for r in rows], float))
    return replace(model, start=start, slope=slope)


def score_texts(documents: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """Add to each row, whole ``text`` read: its number of ``words``, its ``best``
    segment's score, the ``excess`` of all its segments over chance, the ``score``,
    from 0 to 1, and the ``spans`` of the segments above chance (see :func:`passages`).

    Null texts and texts without words score as texts without a toxic passage.
    Other columns are kept, ``text`` only with ``keep_text``; those with a new
    column's name are replaced.
    """
    new = {"words": LongType(), "best": DoubleType(), "excess": DoubleType(), "score": DoubleType(), "spans": StringType()}
    kept = [c for c in documents.columns if c not in new and (keep_text or c != "text")]
    shared = documents.sparkSession.sparkContext.broadcast(model)  # at most 50,000 words

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = WordScores(model.scores)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                segments, words = toxic_segments(text, scores)
                found = model.above_chance(segments, words)
                excess = sum(x for x, _, _ in found)
                best = max((s for s, _, _ in segments), default=0.0)
                rows.append((words, best, float(excess), model.score(excess), passages(text, found)))
            columns = list(zip(*rows, strict=True)) or [()] * len(new)
            kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, columns, kinds)],
                [*kept, *new],
            )

    schema = documents.select(*kept).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(scored, schema)


def drop_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with all their columns as they were."""
    names = {c: c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)}
    scored = score_texts(documents.select(*[F.col(c).alias(n) for c, n in names.items()]), model, keep_text=True)
    return scored.filter(F.col("score") < least).select(*[F.col(n).alias(c) for c, n in names.items()])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a fifth of them, by a checksum of doc_id, is never learned from."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, labels, ~held_out)
    return score_texts(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
