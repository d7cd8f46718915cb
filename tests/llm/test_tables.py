"""Near copies, vector searches, source mixing and the pipeline against brute force."""

import os
import random
from functools import reduce
from operator import and_

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import hamming, inner_product, mixing, near_copies
from tickwise.llm.components import connected_components


def groups(links, nodes):
    parent = {n: n for n in nodes}
    find = lambda n: n if parent[n] == n else find(parent[n])
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(60), 60)
    links = [*zip(order, order[1:40]), (100, 101), (101, 101)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    want = groups(links, {n for link in links for n in link})
    assert {r.id: r.component for r in found.collect()} == want


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_copies_by_brute_force(spark, width, percent):
    rng = random.Random(width)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randint(0, 30))
    passage = [word() for _ in range(20)]  # many texts quote it
    texts = [None, "", " \n", "a b", "A  B", "ha " * width, "ha " * (width + 1), "a", " "]
    for size in (1, 4, 6, 11, 14, 30, 60, 150, 700):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, 3, 5, 9, 14):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(rng.randint(1, 30))] + passage) for _ in range(60)]
    sets = {}
    for i, t in enumerate(texts):
        words = [w for w in (t or "").lower().replace("\n", " ").split(" ") if w]
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [
        (a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(5)
    found = near_copies.near_copy_groups(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(links, sets)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_copies.drop_near_copies(docs, width, percent).count() == len(set(groups(links, sets).values()))
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " end"), (None, text), (None, "other words " + text[:60]), (None, "other words " + text[:60]), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = sorted(map(tuple, near_copies.drop_near_copies(docs).collect()), key=str)
    assert found == sorted([(1, text), rows[4], (3, "")], key=str)


def vectors(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 16)).astype("f4").tolist()
    rows[7:9] = rows[5:7]  # ties
    rows += [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    df = spark.createDataFrame([*enumerate(rows)], "vec_id bigint, embedding array<float>")
    valid = {
        i: np.pad(np.array(r, float), (0, 16 - len(r)))
        for i, r in enumerate(rows)
        if r is not None and all(x is not None and np.isfinite(x) for x in r)
    }
    return df, valid


def test_largest_products_are_exact(spark):
    df, valid = vectors(spark)
    whole = {i: np.floor(256 * v).astype(int) for i, v in valid.items()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, inner_product.largest_products(df).collect())) == want
    assert inner_product.largest_products(df.limit(0)).count() == 0


def test_products_beyond_64_bits_are_errors():
    large = np.array([2.0**40, 3.0])
    assert inner_product.products(np.array([2.0**20, 1.0]), large[None]).tolist() == [2**60 + 3]
    with pytest.raises(OverflowError):
        inner_product.products(large, large[None])


def test_near_vectors_recall(spark):
    df, valid = vectors(spark)
    valid = {i: v for i, v in valid.items() if v.any()}
    found = {(r.query_id, r.vec_id): r.score for r in hamming.near_vectors(df, every=10).collect()}
    want = {}
    for q in (i for i in valid if i % 10 == 0):
        best = sorted((float(np.sqrt(((valid[q] - v) ** 2).sum())), i) for i, v in valid.items() if i != q)[:10]
        want |= {(q, i): s for s, i in best}
    hits = [pair for pair in want if pair in found]
    assert len(hits) >= 0.9 * len(want) and len(found) == len(want)
    assert all(found[pair] == pytest.approx(want[pair], rel=1e-12) for pair in hits)
    few = hamming.near_vectors(df.filter("vec_id < 4"), every=2).collect()
    assert len(few) == 6  # all others, if fewer than ten
    assert hamming.near_vectors(df.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    sizes = [0, *(int(rng.paretovariate(1.2) * 20) for _ in range(1500))]
    sources = [None if i % 11 == 0 else f"s{min(4, int(rng.expovariate(0.8)))}" for i in range(len(sizes))]
    rows = [(i, "w " * n if n else None, s) for i, (n, s) in enumerate(zip(sizes, sources))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix_rates(docs).collect()
    assert {r.doc_id: r["size"] for r in found} == dict(enumerate(sizes))
    names = sorted({s for s in sources if s}) + [None]
    total = {s: sum(n for n, x in zip(sizes, sources) if x == s) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ones = {}, 1.5 * sum(sizes), set(names)
    while open_ones:
        level = left / sum(weight[s] for s in open_ones)
        full = {s for s in open_ones if level * weight[s] >= 2 * total[s]}
        target |= {s: 2 * total[s] if s in full else level * weight[s] for s in (full or open_ones)}
        left -= sum(2 * total[s] for s in full)
        open_ones = open_ones - full if full else set()
    for s in names:
        mine = [r for r in found if sources[r.doc_id] == s]
        assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == total[s]
        assert sum(r["size"] * r.copies for r in mine) == pytest.approx(target[s], rel=0.01)
    assert {r.copies for r in found} <= {0, 1, 2}
    assert sorted(map(tuple, mixing.mix_rates(docs).collect())) == sorted(map(tuple, found))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found)
    assert mixing.mix_rates(docs.limit(0)).count() == 0


def test_mix_takes_rows_without_an_id_of_their_own(spark):
    rng = random.Random(4)
    rows = [(doc_id, f"{source}{i} " + "w " * rng.randint(5, 50), source) for source, doc_id in (("a", None), ("b", 7)) for i in range(60)]
    rows += [(100 + i, f"c{i} " + "w " * rng.randint(5, 50), "c") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = {}
    for r in mixing.mixed_documents(docs.repartition(3)).collect():
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
    targets = {r.source: r.target for r in mixing.source_targets(docs.selectExpr("source", "regexp_count(text, '[^ ]+') size")).collect()}
    assert taken.keys() == targets.keys() and all(abs(taken[x] - targets[x]) <= 5 for x in targets)
    again = [sorted(map(str, mixing.mixed_documents(docs.repartition(n)).collect())) for n in (2, 5)]
    assert again[0] == again[1]


def test_pipeline_stages_keep_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "best-fit packing"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    # Names that the stages use themselves.
    names = ["row", "document", "copies", "col", "order", "size", "words", "best", "excess", "score", "spans", "column_0", "hub", "signature"]
    names += ["_row", "_order", "_copies", "_copy", "component_id", "component", "id", "toxic", "weight", "source_no", "target"]
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        own = [F.col(n) == F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names]
        assert found.count() and found.filter(~reduce(and_, own)).count() == 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_large_group_of_differing_near_copies(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]

    def edited(words, n):
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = f"x{rng.randrange(10**6)}"
        return " ".join(words)

    # Copies of one text that all differ, most of them unlike each other; some are too far off.
    texts = [edited(base, 5) for _ in range(250)] + [edited(base, 20) for _ in range(50)] + [" ".join(base)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(4)
    sets = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert found == groups(links, range(len(texts))) and len(set(found.values())) > 40


def test_signatures_of_all_sets_are_shuffled_once_and_freed(spark, monkeypatch):
    steps, write = [], near_copies.written

    def noted(df, job, *options):
        steps.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, job, *options)

    monkeypatch.setattr(near_copies, "written", noted)
    monkeypatch.setattr(near_copies, "free_shuffles", lambda _: steps.append("free"))
    docs = spark.createDataFrame([(i, f"a b c d e f g {i % 3}") for i in range(9)], "doc_id bigint, text string")
    assert near_copies.near_copy_groups(docs).select("component_id").distinct().count() == 3
    at = next(i for i, plan in enumerate(steps) if "hashpartitioning(signature" in plan)
    assert steps[at].count("Exchange hashpartitioning") == 1 and steps[at + 1] == "free"


def test_sets_that_share_many_signatures_are_paired_about_once(spark):
    rng = random.Random(5)
    own = {i: set(rng.sample(range(300), 120)) if i % 5 else {i} for i in range(40)}
    rows = [(i, i % 7, s) for i, found in own.items() for s in [*found, min(found)]]
    signatures = spark.createDataFrame(rows, "doc_id bigint, component bigint, signature bigint")
    rest = near_copies.with_earlier(signatures, ["doc_id", "component"])
    rest = rest.selectExpr("*", "100L as n_shingles", *(f"0L as {c}" for c in near_copies.ODD))
    found = [tuple(r) for r in near_copies.open_pairs(rest, 80).collect()]
    expected = {(a, b) for a in own for b in own if a > b and a % 7 != b % 7 and own[a] & own[b]}
    assert set(found) == expected
    assert len(found) < 1.5 * len(expected)  # they share 48 signatures on average
