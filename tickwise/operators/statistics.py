"""Windowed statistics over the sample table.

``window_statistics`` is the core: one ``groupBy(key, window).agg(...)`` with
fixed-size buffers, so the plan is scan -> filter -> partial aggregate ->
one exchange on (key, window) -> final aggregate.  A hot key is spread over
its windows and pre-aggregated on the map side before the exchange, so no task
ever holds a hot key's raw rows.  The same function runs on a streaming
DataFrame, where Spark keeps the buffers in its state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import MEASURES
from tickwise.functions.codecs import STATS_MEASURE_FIELDS, to_json_keep_nulls
from tickwise.functions.exact import exact_mean, exact_mean_as_double, exact_sum, frac_part, mean_as_double, whole_part
from tickwise.functions.keys import key_instrument, key_market
from tickwise.functions.time import window_start, with_window
from tickwise.functions.stats import (
    measure_aggregates,
    measure_outputs,
    stddev_or_zero,
    variance_aggregates,
    variance_output,
)


def _window(time_col: str, size: str, slide: str | None) -> Column:
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def grouped_by_window(
    samples: DataFrame,
    by: tuple[str, ...],
    time_col: str,
    size: str,
    slide: str | None = None,
):
    """``groupBy(*by, window_start, window_end)``.

    Batch input groups on the two window timestamps.  Streaming input groups
    on Spark's ``window`` struct, which carries the event-time watermark, and
    the callers read ``window.start`` and ``window.end`` back out.
    """
    if samples.isStreaming:
        return samples.groupBy(*by, _window(time_col, size, slide).alias("window")), True
    return with_window(samples, time_col, size, slide).groupBy(*by, "window_start", "window_end"), False


def _bounds(struct: bool) -> list[Column]:
    if struct:
        return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    return [F.col("window_start"), F.col("window_end")]


def window_statistics(
    samples: DataFrame,
    size: str = "1 hour",
    slide: str | None = None,
    *,
    by: tuple[str, ...] = ("key",),
    time_col: str = "ts",
    measures: tuple[str, ...] = MEASURES,
    clamp_max_at_zero: bool = False,
    split_key: bool = True,
    newest: str | None = None,
) -> DataFrame:
    """Count, min, max, mean and population stddev per group and time window.

    ``samples`` must already hold only counted rows.  Windows are
    ``[start, start + size)`` aligned to the epoch; with ``slide`` they overlap
    and each row falls in ``size / slide`` windows.  With ``split_key`` the
    output carries ``market`` and ``instrument`` taken from the key, computed
    once per group after the aggregation.  ``newest`` names a column for the
    time of the group's newest row.
    """
    aggs = [F.count(F.lit(1)).alias("sample_count")]
    if newest:
        aggs.append(F.max(time_col).alias(newest))
    for m in measures:
        aggs += measure_aggregates(m)
    groups, struct = grouped_by_window(samples, by, time_col, size, slide)
    grouped = groups.agg(*aggs)
    cols: list[Column | str] = [F.col(c) for c in by]
    if split_key:
        cols += [key_market("key").alias("market"), key_instrument("key").alias("instrument")]
    cols += [*_bounds(struct), "sample_count"]
    for m in measures:
        cols += measure_outputs(m, clamp_max_at_zero=clamp_max_at_zero)
    return grouped.select(*cols, *([newest] if newest else []))


def statistics_records(hourly: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Flat statistics to the published record shape.

    Window bounds become epoch milliseconds and each measure one nested
    ``struct<count, min, max, mean, stddev>``.
    """
    nested = [
        F.struct(
            F.col("sample_count").alias("count"),
            F.col(f"{m}_min").alias("min"),
            F.col(f"{m}_max").alias("max"),
            F.col(f"{m}_mean").alias("mean"),
            F.col(f"{m}_stddev").alias("stddev"),
        ).alias(f"{m}_stats")
        for m in measures
    ]
    return hourly.select(
        "key",
        "market",
        "instrument",
        F.unix_millis("window_start").alias("start"),
        F.unix_millis("window_end").alias("end"),
        *nested,
    )


def statistics_value() -> Column:
    """The published JSON record of a row of flat statistics."""
    summary = lambda m: F.struct(
        F.col("sample_count").alias("count"), *[F.col(f"{m}_{f}").alias(f) for f in ("min", "max", "mean", "stddev")]
    )
    return to_json_keep_nulls(
        F.struct(
            "market",
            "instrument",
            F.unix_millis("window_start").alias("start"),
            F.unix_millis("window_end").alias("end"),
            *[summary(m).alias(f) for m, f in STATS_MEASURE_FIELDS.items()],
        )
    )


def window_variance(samples: DataFrame, size: str = "1 hour", measures=MEASURES) -> DataFrame:
    """Population variance (divisor n) per key and window, 0 when values are equal."""
    aggs = [F.count(F.lit(1)).alias("sample_count")]
    for m in measures:
        aggs += variance_aggregates(m)
    return with_window(samples, "ts", size).groupBy("key", "window_start").agg(*aggs).select(
        "key",
        "window_start",
        "sample_count",
        *[variance_output(m) for m in measures],
    )


def window_sample_lists(samples: DataFrame, size: str = "1 hour", measures=MEASURES) -> DataFrame:
    """Per key and window, the values as aligned lists in arrival (``seq``) order.

    The lists are the output, so each group's values end up in one row; the
    sort happens once per group on the reduce side.
    """
    entry = F.struct("seq", *measures)
    grouped = with_window(samples, "ts", size).groupBy("key", "window_start").agg(
        F.sort_array(F.collect_list(entry)).alias("_rows")
    )
    return grouped.select(
        "key",
        "window_start",
        _field_list("_rows", "seq").alias("seqs"),
        *[_field_list("_rows", m).alias(f"{m}_values") for m in measures],
    )


def _field_list(rows: str, field: str) -> Column:
    return F.transform(rows, lambda r: r[field])


def last_labels(samples: DataFrame, size: str = "1 hour") -> DataFrame:
    """Labels of the last sample to arrive (largest ``seq``) per key and window.

    ``max_by`` is a fixed-size buffer, so this stays a partial aggregation.
    """
    grouped = with_window(samples, "ts", size).groupBy("key", "window_start").agg(
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("market", "instrument"), "seq").alias("_labels"),
    )
    return grouped.select(
        "key",
        "window_start",
        "last_seq",
        F.col("_labels.market").alias("market"),
        F.col("_labels.instrument").alias("instrument"),
    )


def negative_maximum_windows(samples: DataFrame, size: str = "1 hour", measures=MEASURES) -> DataFrame:
    """Key-window-measure triples whose true maximum is below zero."""
    grouped = with_window(samples, "ts", size).groupBy("key", "window_start").agg(
        *[F.max(m).alias(m) for m in measures]
    )
    stacked = grouped.select(
        "key",
        "window_start",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("true_max")) for m in measures])
        ),
    )
    return stacked.where(F.col("true_max") < 0)


def revision_replay(
    samples: DataFrame,
    size: str = "1 hour",
    measures: tuple[str, ...] = MEASURES,
    chunk: int = 1 << 16,
) -> DataFrame:
    """The statistics of each key-window after every arriving sample.

    One row per distinct ``seq``: the statistics of all rows of the same key
    and window with ``seq`` at most this one, copies included.

    A running aggregate needs its rows in order, and a plain window function
    would put a hot key-window's rows in one task.  Instead the ``seq`` axis
    is cut into chunks of ``chunk`` positions: rows are ordered only inside
    (key, window, chunk), each chunk is summarised by a partial aggregate, the
    summaries of earlier chunks are prefix-summed (one row per chunk), and the
    two are merged with the parallel variance formula of Chan, Golub and
    LeVeque.  No task holds more than one chunk of one key-window.
    """
    base = samples.select(
        "key",
        window_start("ts", size).alias("window_start"),
        "seq",
        *measures,
    ).withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    group = ["key", "window_start", "_chunk"]

    # Running statistics inside each chunk.  The range frame takes in every
    # copy of the current seq, so copies get identical rows.
    w_run = (
        Window.partitionBy(*group)
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_order = Window.partitionBy(*group).orderBy("seq")
    local_cols = [F.count(F.lit(1)).over(w_run).alias("_ln")]
    for m in measures:
        x = F.col(m)
        local_cols += [
            F.min(x).over(w_run).alias(f"_l_{m}_min"),
            F.max(x).over(w_run).alias(f"_l_{m}_max"),
            F.sum(whole_part(x)).over(w_run).alias(f"_l_{m}_w"),
            F.sum(frac_part(x)).over(w_run).alias(f"_l_{m}_f"),
            F.var_pop(x.cast("double")).over(w_run).alias(f"_l_{m}_var"),
        ]
    local = (
        base.select(*group, "seq", F.lag("seq").over(w_order).alias("_prev_seq"), *local_cols)
        .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
    )

    # One summary row per chunk, then prefix sums over earlier chunks.
    chunk_aggs = [F.count(F.lit(1)).alias("_cn")]
    for m in measures:
        x = F.col(m)
        chunk_aggs += [
            F.min(x).alias(f"_c_{m}_min"),
            F.max(x).alias(f"_c_{m}_max"),
            F.sum(whole_part(x)).alias(f"_c_{m}_w"),
            F.sum(frac_part(x)).alias(f"_c_{m}_f"),
            F.var_pop(x.cast("double")).alias(f"_c_{m}_var"),
        ]
    chunks = base.groupBy(*group).agg(*chunk_aggs)
    w_all = Window.partitionBy("key", "window_start")
    w_before = (
        Window.partitionBy("key", "window_start")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [F.sum("_cn").over(w_before).alias("_pn")]
    for m in measures:
        mean_c = mean_as_double(f"_c_{m}_w", f"_c_{m}_f", "_cn")
        # Centre on the key-window's overall mean so the between-chunk term
        # does not cancel catastrophically.
        centre = mean_as_double(
            F.sum(f"_c_{m}_w").over(w_all), F.sum(f"_c_{m}_f").over(w_all), F.sum("_cn").over(w_all)
        )
        dev = mean_c - centre
        prefix_cols += [
            F.min(f"_c_{m}_min").over(w_before).alias(f"_p_{m}_min"),
            F.max(f"_c_{m}_max").over(w_before).alias(f"_p_{m}_max"),
            F.sum(f"_c_{m}_w").over(w_before).alias(f"_p_{m}_w"),
            F.sum(f"_c_{m}_f").over(w_before).alias(f"_p_{m}_f"),
            F.sum(F.col(f"_c_{m}_var") * F.col("_cn")).over(w_before).alias(f"_p_{m}_m2w"),
            F.sum(F.col("_cn") * dev * dev).over(w_before).alias(f"_p_{m}_q"),
            F.sum(F.col("_cn") * dev).over(w_before).alias(f"_p_{m}_e"),
        ]
    prefix = chunks.select(*group, *prefix_cols)

    joined = local.join(prefix, group, "inner")
    n_p = F.coalesce(F.col("_pn"), F.lit(0)).cast("double")
    n_l = F.col("_ln").cast("double")
    out = [
        "key",
        "window_start",
        "seq",
        (F.coalesce(F.col("_pn"), F.lit(0)) + F.col("_ln")).alias("sample_count"),
    ]
    for m in measures:
        lo = F.least(F.col(f"_l_{m}_min"), F.col(f"_p_{m}_min"))
        hi = F.greatest(F.col(f"_l_{m}_max"), F.col(f"_p_{m}_max"))
        w_tot = F.col(f"_l_{m}_w") + F.coalesce(F.col(f"_p_{m}_w"), F.lit(0))
        f_tot = F.col(f"_l_{m}_f") + F.coalesce(F.col(f"_p_{m}_f"), F.lit(0))
        n_tot = n_p + n_l
        mean_l = mean_as_double(f"_l_{m}_w", f"_l_{m}_f", "_ln")
        mean_p = mean_as_double(f"_p_{m}_w", f"_p_{m}_f", "_pn")
        m2_p = (
            F.col(f"_p_{m}_m2w")
            + F.col(f"_p_{m}_q")
            - F.col(f"_p_{m}_e") * F.col(f"_p_{m}_e") / n_p
        )
        m2_p = F.greatest(m2_p, F.lit(0.0))
        m2_l = F.col(f"_l_{m}_var") * n_l
        delta = mean_l - mean_p
        m2 = F.when(F.col("_pn").isNull(), m2_l).otherwise(
            m2_p + m2_l + delta * delta * n_p * n_l / n_tot
        )
        out += [
            lo.alias(f"{m}_min"),
            hi.alias(f"{m}_max"),
            ((w_tot.cast("double") + f_tot.cast("double")) / n_tot).alias(f"{m}_mean"),
            stddev_or_zero(lo, hi, F.sqrt(m2 / n_tot)).alias(f"{m}_stddev"),
        ]
    return joined.select(*out)


def price_change(samples: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per key and window: the first and last price by sample time (ties by
    ``seq``) and the relative change between them.

    ``min_by`` and ``max_by`` keep fixed-size buffers, so this is one partial
    aggregation like the statistics.
    """
    order = F.struct("ts", "seq")
    grouped = with_window(samples, "ts", size).groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.min_by("price", order).alias("open_price"),
        F.max_by("price", order).alias("close_price"),
    )
    change = (F.col("close_price") - F.col("open_price")).cast("double")
    ratio = F.when(F.col("open_price") != 0, change / F.abs(F.col("open_price").cast("double")))
    return grouped.select(
        "key", "window_start", "sample_count", "open_price", "close_price", ratio.alias("change_ratio")
    )


def market_spread(samples: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per product (the key after its first ``:``) and window, the markets with the
    lowest and the highest mean price above 0, if at least two have one.

    Means are compared exactly; equal ones go to the market first by code point.
    """
    prices = (
        with_window(samples, "ts", size)
        .groupBy("key", "window_start")
        .agg(F.count(F.lit(1)).alias("_n"), *exact_sum("price", "_p"))
        .select("key", "window_start", exact_mean("_p__w", "_p__f", "_n").alias("_mean"))
    )
    mean, market = F.col("_mean"), key_market("key").alias("market")
    fields = ("whole", "digits", "rest")
    # The highest mean is the lowest of the negated ones, so ties fall alike.
    return (
        prices.where((mean["whole"] > 0) | ((mean["whole"] == 0) & ((mean["digits"] > 0) | (mean["rest"] > 0))))
        .groupBy(F.expr("substring(key, instr(key, ':') + 1)").alias("product"), "window_start")
        .agg(
            F.count(F.lit(1)).alias("markets"),
            F.min(F.struct(*[mean[f].alias(f) for f in fields], market)).alias("_low"),
            F.min(F.struct(*[(-mean[f]).alias(f) for f in fields], market)).alias("_high"),
        )
        .where(F.col("markets") > 1)
        .select(
            "product",
            "window_start",
            "markets",
            F.col("_low.market").alias("low_market"),
            exact_mean_as_double(F.col("_low")).alias("low_price"),
            F.col("_high.market").alias("high_market"),
            exact_mean_as_double(F.struct(*[(-F.col("_high")[f]).alias(f) for f in fields])).alias("high_price"),
        )
        .withColumn("price_ratio", F.col("high_price") / F.col("low_price"))
    )
