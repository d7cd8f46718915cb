"""Approximate jobs against exact brute force, and encode/decode round trips."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_folder
from tickwise.operators import changelog as C
from tickwise.operators import samples as S
from tickwise.plans import changelog, reports
from tickwise.sources.tables import read_table

FOLDER = data_folder("sf0.01")


def test_quantiles_within_rank_error(spark):
    approx = reports.price_quantiles_approx(spark, FOLDER)
    counted = S.counted_samples(read_table(spark, FOLDER, "tick_samples"))
    from tickwise.functions.time import with_window

    exact = (
        with_window(counted, "ts", "1 hour")
        .groupBy("key", "window_start")
        .agg(F.sort_array(F.collect_list("price")).alias("prices"))
    )
    rows = approx.join(exact, ["key", "window_start"]).collect()
    assert len(rows) == approx.count()
    for r in rows:
        n = len(r.prices)
        assert r.sample_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(r.prices) if p == v]
            assert ranks, (r.key, q, v)
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in range(ranks[0], ranks[-1] + 1))


def test_active_keys_within_five_percent(spark):
    approx = {r.window_start: r.active_keys for r in reports.active_keys_approx(spark, FOLDER).collect()}
    from tickwise.functions.time import with_window

    counted = S.counted_samples(read_table(spark, FOLDER, "tick_samples"))
    exact = {
        r.window_start: r.n
        for r in with_window(counted, "ts", "1 hour").groupBy("window_start").agg(F.count_distinct("key").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for w, n in exact.items():
        assert abs(approx[w] - n) <= math.ceil(0.05 * n)


def test_statistics_encode_round_trip(spark):
    decoded = changelog.statistics_decode(spark, FOLDER)
    encoded = changelog.statistics_encode(spark, FOLDER).select(
        "key", "value", F.lit("statistics").alias("topic"), "partition", "offset",
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    again = C.decode_revisions(encoded).drop("emitted_at")
    assert Counter(decoded.drop("emitted_at").collect()) == Counter(again.collect())


def test_upsert_is_idempotent_and_partitioned(spark):
    stored = changelog.statistics_upsert(spark, FOLDER)
    direct = changelog.stored_statistics(spark, FOLDER)
    assert Counter(stored.collect()) == Counter(direct.select(*stored.columns).collect())
    table = os.path.dirname(stored.inputFiles()[0].replace("file:", ""))
    assert os.path.basename(table).startswith("date=")
