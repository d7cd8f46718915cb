"""Chunked ordered scans against a plain whole-group window function."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.scans import with_prior_max


def test_prior_max_matches_unchunked_window(spark):
    rng = random.Random(7)
    # One hot group and a few small ones, with values arriving out of order.
    rows = [("hot", i, rng.randint(0, 10_000)) for i in range(2_000)]
    rows += [(f"k{g}", rng.randint(0, 5_000), rng.randint(-50, 50)) for g in range(30) for _ in range(rng.randint(1, 20))]
    df = spark.createDataFrame(rows, "grp string, pos int, v int").dropDuplicates(["grp", "pos"])
    chunked = with_prior_max(df, ["grp"], ["pos"], "v", F.floor(F.col("pos") / F.lit(37)))
    plain = df.withColumn(
        "prior_max",
        F.max("v").over(Window.partitionBy("grp").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)),
    )
    a = sorted((r.grp, r.pos, r.v, r.prior_max) for r in chunked.collect())
    b = sorted((r.grp, r.pos, r.v, r.prior_max) for r in plain.collect())
    assert a == b


def test_revision_replay_chunks_merge_exactly(spark):
    from tests.conftest import data_folder
    from tickwise.operators import samples as S
    from tickwise.operators import statistics as ST
    from tickwise.sources.tables import read_table

    counted = S.counted_samples(read_table(spark, data_folder("sf0.01"), "tick_samples"))
    small = {r.seq: r for r in ST.revision_replay(counted, chunk=97).collect()}
    whole = {r.seq: r for r in ST.revision_replay(counted, chunk=1 << 40).collect()}
    assert set(small) == set(whole)
    for seq, a in small.items():
        b = whole[seq]
        assert (a.sample_count, a.price_min, a.price_max, a.volume_max) == (b.sample_count, b.price_min, b.price_max, b.volume_max)
        for m in ("price", "volume", "volume_quote"):
            assert abs(getattr(a, f"{m}_mean") - getattr(b, f"{m}_mean")) <= 1e-12 * abs(getattr(b, f"{m}_mean"))
            sa, sb = getattr(a, f"{m}_stddev"), getattr(b, f"{m}_stddev")
            assert abs(sa - sb) <= 1e-7 * max(abs(sb), 1e-300) + 1e-12 * abs(getattr(b, f"{m}_mean")), (seq, m, sa, sb)
