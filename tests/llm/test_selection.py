"""Resampling, line rules and token alignment against plain versions of what they compute."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwise.llm import alignment, line_rules, resampling

TOKENIZERS = os.environ["TOKENIZER_DIR"]
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
BYTES, PIECES = (os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SPACE = re.compile(r"[\x20\x09-\x0D]+")

# Made up to be awkward: white space, case, control characters, repeats, marker look-alikes.
ODD = [
    None, "", " ", "\n\n", "a", "One two\tTHREE  four", "ÄÖ äö İx ǅ 日本語 é é", "x\0y z", "a\x1cb \x85 　c", "</s> <|endoftext|> <s>",
    "▁ under ▁x", "ha " * 40, "one two three four five six seven eight " * 3, "same line\n" * 5 + "\r\n \nsame line", "  lead  and trail  ",
    "😀 #tag *a* 50% $5 & <b> |", "a b c d e f g h " + "x y " * 20 + "a b c d e f g h", "tab\there\x0b\x0c.", "w" * 3000, "l'été d'Ans z",
]


@pytest.fixture(scope="module")
def texts(spark):
    """All documents of the smallest table, with the texts above twice; the last copies have no id."""
    rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()]
    return rows + [(10**6 + i, t, "odd") for i, t in enumerate(ODD)] + [(None, t, None) for t in ODD]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns with the operators' own names must not disturb them.
    schema = "doc_id bigint, text string, source string"
    more = {c: F.lit("x") for c in ("row", "words", "score", "n_words", "pair", "links", "host", "buckets", "rank")}
    return spark.createDataFrame(texts, schema).repartition(5).withColumns(more)


def same_rows(found, want):
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_resampling(spark, documents, texts):
    target = [r.text for r in spark.read.parquet(f"{FOLDER}/benchmark.parquet").collect()] + [None]

    def features(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    everything, aimed = Counter(), Counter()
    for _, text, _ in texts:
        everything.update(features(text)[1])
    for text in target:
        aimed.update(features(text)[1])
    s_all, t_all = everything.total() + 10000, aimed.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((aimed[b] + 1) * s_all / ((everything[b] + 1) * t_all)))
    want = []
    for doc_id, text, _ in texts:
        n_words, runs = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        want.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    enough = [r for r in want if r[5] >= 20]
    for rank, r in enumerate(sorted(enough, key=lambda r: (-r[3], r[0] is None, r[0]))[: 5 * len(enough) // 100], 1):
        r[4] = rank
    marks = spark.createDataFrame([(t,) for t in target], "text string")
    same_rows(resampling.resample(documents, marks).collect(), [tuple(r[:5]) for r in want])
    assert resampling.resample(documents.limit(0), marks.limit(0)).count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"W{i}é" for i in range(50))
    whole = resampling.run_buckets(text)
    monkeypatch.setattr(resampling, "BLOCK", 7)
    n, buckets = resampling.run_buckets(text)
    assert n == whole[0] == 50 and sorted(buckets) == sorted(whole[1]) and len(buckets) == 50 + 49 + 48


def plain_counts(text):
    words = [w for w in SPACE.split(text or "") if w]
    lines = [x for x in (text or "").split("\n") if SPACE.sub("", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_line_rules(documents, texts):
    normal = lambda line: re.sub("[0-9]+", "0", SPACE.sub(" ", line).strip(" ").lower())
    shared, size = Counter(), Counter()
    for source, text in {(s, t or "") for _, t, s in texts}:
        size[source] += 1
        shared.update({(source, normal(x)) for x in text.split("\n") if SPACE.sub("", x)})
    want = []
    for doc_id, text, source in texts:
        n_words, *rest, repeated = plain_counts(text)
        failed = n_words < 20 or 100 * repeated > 30 * n_words
        often = lambda line: shared[source, normal(line)] > max(2, 0.4 * size[source])
        lost = sum(len(SPACE.split(x.strip(" \t\n\v\f\r"))) for x in (text or "").split("\n") if SPACE.sub("", x) and often(x))
        want.append((doc_id, n_words, *rest, repeated, failed, not failed and 2 * lost <= n_words))
    rows = documents.withColumn("row", F.monotonically_increasing_id())
    found = line_rules.judge_lines(rows, "source", most_documents=2, most_share=0.4)
    same_rows(found.drop("row", "frequent").collect(), want)
    assert line_rules.judge_lines(rows.limit(0), "source").count() == 0


def test_shared_lines_go(spark):
    own = lambda i: " ".join(f"{'abcdefghij'[i]}{'klmnopqrst'[k % 10]}{'uvwxyz'[k // 10]}" for k in range(30))
    menu = "Home  About 12 Contact"
    rows = [(i, f"{menu}\n{own(i)}\n\nhome about {i} contact", "a", i) for i in range(6)]
    rows += [(9, "\n".join([own(7)] + [menu] * 20), "a", 9), (10, f"{menu}\n{own(8)}", "b", 10)]
    found = line_rules.clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string, row bigint"), most_documents=3)
    # The document that is mostly menu goes; another host keeps its line.
    assert sorted(map(tuple, found.collect())) == [(i, f"{own(i)}\n", "a", i) for i in range(6)] + [rows[-1]]


def plain_alignment(text, tokenizer, pieces, letters):
    if not text:
        return [], []
    want = f" {text}".encode()
    a = [(i, bytes(letters.get(c, 0) for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in pieces.encode(text)]
    return (a, b) if b"".join(x for _, x in a) == want == b"".join(x for _, x in b) else ([], [])


def test_token_alignment(spark, documents, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    # The letters that byte-level vocabularies write for bytes that can't be printed.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    links, want = [], []
    for _, text, _ in texts:
        spans = []
        for side in plain_alignment(text, tokenizer, pieces, letters):
            end, placed = 0, []
            for i, token in side:
                placed.append((i, end, end := end + len(token)))
            spans.append(placed)
        a, b = spans
        starts = [x[1] for x in b]
        found, k = [], 0
        for i, start, end in a:
            while k and b[k][1] > start:
                k -= 1
            while k < len(b) and b[k][2] <= start:
                k += 1
            j = k
            while j < len(b) and b[j][1] < end:
                found.append((i, b[j][0]))
                j += 1
        links.append(found)
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in spans) for lo, hi in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want.append((len(a), len(b), len(groups), len(found), digest))
    times = Counter(pair for found in links for pair in found)
    most = {}
    for (_, b), n in times.items():
        most[b] = max(n, most.get(b, 0))
    rows = [
        (doc_id, *counts, sum(times[x] == most[x[1]] for x in found), sum(times[x] for x in found))
        for (doc_id, _, _), counts, found in zip(texts, want, links)
    ]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found, counts = alignment.align_tokens(documents, BYTES, PIECES)
    same_rows(found.select(*columns).collect(), rows)
    assert counts.count() == len(times)
    assert alignment.align_tokens(documents.limit(0), BYTES, PIECES)[0].count() == 0


@pytest.mark.parametrize("frequent", [1, 4, 1 << 19])
def test_links_are_counted_without_python_workers(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "written", lambda df, job: df)
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    # Pairs of a second vocabulary of ten tokens.
    links = {0: [11, 11, 21, 32], 1: [11, 32, 42], 2: [], 3: [53]}
    aligned = spark.createDataFrame([*links.items()], "row bigint, links array<bigint>")
    counts = alignment.pair_counts(aligned, 10)
    same_rows(counts.collect(), [(11, 3, True), (21, 1, False), (32, 2, True), (42, 1, False), (53, 1, True)])
    scores = alignment.link_scores(aligned, counts)
    same_rows(scores.select("row", "n_best", "count_sum").collect(), [(0, 3, 9), (1, 2, 6), (2, 0, 0), (3, 1, 1)])
    assert "InArrow" not in scores._jdf.queryExecution().executedPlan().toString()
