"""Mix sources to target weights by entropy balancing.

Within a source every document starts at a rate of 1.  Of all rates between 0
and ``MOST`` that bring the source to its target number of words, those closest
to the start in entropy are ``MOST / (1 + exp(-x * size))`` for one x per source:
an exponential tilt that levels off at the largest rate.  Newton's method finds
x on the dual, which is convex, from counts per source and size.  The rates are
then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import numbered, own_rows, table, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
STEPS = 14
REPAIRS = 6

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words each source is to give: ``share`` of all words, dealt by weight, but
    no source above ``MOST`` times its words; what it can't give goes to the others.

    Sources are ordered by code point, null last, and take the weights in turn.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    fills = Window.orderBy("full_at", "source_no")
    all_sources = Window.partitionBy()
    number = F.row_number().over(ordered)
    full = F.col("source_size") * MOST
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("source_no", number)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)))
        # Sources fill up in the order of full_at, the words for each unit of weight.
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("filled", F.sum(full).over(fills) - full)
        .withColumn("open", F.sum("weight").over(all_sources) - F.sum("weight").over(fills) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(all_sources) * share - F.col("filled")) / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(all_sources)["level"])
        .withColumn("target", F.least(full.cast("double"), F.coalesce(F.col("level") * F.col("weight"), full)))
        .select("source", "source_no", "source_size", "documents", "target")
    )


def balanced_copies(cells: DataFrame) -> DataFrame:
    """Add ``copies``, how many copies the documents of a cell (source and size) get in all.

    A cell is one row with its number of documents ``n``, so a large source is
    as many rows as it has different sizes.
    """
    falling = Window.partitionBy("source_no").orderBy(F.col("size").desc())
    # Sums in a fixed order, so that reruns round alike.
    source = falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scaled = F.col("size") * F.col("documents") / F.col("source_size")
    rate = MOST / (1 + F.exp(-F.col("tilt") * scaled))
    words = F.col("n") * F.col("size")

    df = cells.withColumn("tilt", F.lit(0.0))
    for _ in range(STEPS):
        df = (
            df.withColumn("given", F.sum(words * rate).over(source))
            .withColumn("slope", F.sum(words * scaled * rate * (1 - rate / MOST)).over(source))
            .withColumn("tilt", F.col("tilt") + F.coalesce(F.try_divide(F.col("target") - F.col("given"), F.col("slope")), F.lit(0.0)))
            .drop("given", "slope")
        )
    rates = F.when(F.col("target") >= F.col("source_size") * MOST, float(MOST)).otherwise(rate)
    # Rounding the running total errs by less than one document at any size.
    df = df.withColumn("copies", F.sum(F.col("n") * rates).over(falling))
    df = df.withColumn("copies", (F.round("copies") - F.coalesce(F.round(F.lag("copies").over(falling)), F.lit(0.0))).cast("bigint"))
    # What is missing or too much goes to the largest documents that fit in it.
    for _ in range(REPAIRS):
        gap = F.abs("missing")
        free = F.when(F.col("missing") > 0, F.col("n") * MOST - F.col("copies")).otherwise(F.col("copies"))
        step = F.signum("missing") * F.least(free, F.floor(gap / F.col("size")))
        df = (
            df.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
            .withColumn("fits", F.max(F.when((F.col("size") <= gap) & (free > 0), F.col("size"))).over(source))
            .withColumn("copies", F.col("copies") + F.when(F.col("size") == F.col("fits"), step.cast("bigint")).otherwise(0))
            .drop("missing", "fits")
        )
    return df.drop("tilt")


def mix_rates(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, row: str = "doc_id", order: str = "doc_id"
) -> DataFrame:
    """How many ``copies`` (0 to 2) of each document the mix takes.

    Reads text, source and the columns ``row``, which names a document in the
    result, and ``order``, whose hash decides which of the documents of a size get
    one copy more.  ``size`` is the number of words; documents without words get
    no copy.  Equal input gives an equal result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")
    sized = written(documents.select(*dict.fromkeys([row, order]), "source", size.alias("size")), "mixing_sizes")
    targets = source_targets(sized, weights, share).withColumnRenamed("source", "_source")
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    cell = ["source_no", "size"]
    cells = (
        known.filter("size > 0")
        .groupBy(*cell, "source_size", "documents", "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    balanced = balanced_copies(cells).select(*cell, "n", F.col("copies").alias("_all"))
    rest = F.col("_all") % F.col("n")
    copies: Column = F.floor(F.col("_all") / F.col("n")) + (F.col("_number") < rest).cast("bigint")
    return (
        numbered(known, cell, [order], "_number", chunks=16)
        .join(balanced, cell, "left")
        .select(row, "size", "source_size", "target", F.coalesce(copies, F.lit(0)).alias("copies"))
    )


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: each document as often as its number of copies says.

    Every row is a document of its own, also if it has no doc_id or shares it.
    """
    rows = own_rows(documents, "mixing_documents")
    read = rows.select("row", F.xxhash64("document.doc_id", "document.text").alias("order"), "document.text", "document.source")
    copies = mix_rates(read, weights, share, "row", "order").filter("copies > 0").select("row", "copies")
    return rows.join(copies, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes from each of ``documents``."""
    rates = mix_rates(table(spark, folder, "documents"))
    return rates.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
