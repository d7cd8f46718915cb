"""Quality rules on words and lines, and removal of lines that many documents of a host share.

Menus, notices and templates stand in many documents of one host.  Lines are compared in
a normal form by their hashes; exact copies of a text count as one document, so that
text which was only copied whole doesn't count as a template.  A document that loses most of
its words with such lines had little of its own.

All of it is Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import table, written

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8  # words of a repeated passage
LEAST_WORDS = 20
REPEATED = 30  # most per cent of words in repeated passages
MOST_DOCUMENTS = 10  # of one host that may share a line,
MOST_SHARE = 0.001  # or this share of its documents, if that is more
LOST = 50  # most per cent of words in such lines
SALTS = 16

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it occurs."""
    return F.get(F.transform(F.array(value), use), 0)


def covered_words(starts: Column) -> Column:
    """How many words the windows that begin at ``starts`` cover together."""
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    add = lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last"))
    return F.aggregate(F.sort_array(starts), none, add, lambda seen: seen["words"])


def repeated_words(words: Column) -> Column:
    """Words in windows of eight that the array ``words`` holds twice or more."""

    def again(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            # Equal windows are neighbours now.
            beside = lambda x, k: F.get(s, k)["h"].eqNullSafe(x["h"])
            twice = lambda x, k: F.when(beside(x, k + 1) | ((k > 0) & beside(x, F.greatest(k - 1, F.lit(0)))), x["i"])
            return F.filter(F.transform(s, twice), lambda i: i.isNotNull())

        found = covered_words(with_value(placed, starts))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(found)

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        return F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    found = with_value(F.transform(words, lambda w: F.xxhash64(w)), lambda h: with_value(windows(h), again))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, white space or digits."""
    plain = F.trim(F.regexp_replace(F.lower(line), f"{SPACE}+", " "))
    return F.xxhash64(F.regexp_replace(plain, "[0-9]+", "0"))


def text_counts(text: Column) -> Column:
    """The :data:`COUNTS` of a text, the hash of all of it, and ``hash`` and ``words`` of each line with a word."""

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        size = lambda line: F.regexp_count(line, F.lit(f"{WORD}+"))
        one = lambda line: F.struct(line_hash(line).alias("hash"), size(line).alias("words"))
        return with_value(
            lines,
            lambda full: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("bigint").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
                (F.size(full) - F.size(F.array_distinct(full))).cast("bigint").alias("n_dup_lines"),
                repeated_words(words).cast("bigint").alias("n_repeat_words"),
                F.xxhash64(text).alias("text_hash"),
                F.transform(full, one).alias("lines"),
            ),
        )

    return with_value(F.array_remove(F.split(text, f"{SPACE}+"), ""), counts)


def frequent_lines(counted: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """Lines (host, hash) that stand in more different texts of a host than both limits allow."""
    texts = counted.select("host", "text_hash", F.array_distinct("lines.hash").alias("hashes")).dropDuplicates(["host", "text_hash"])
    return (
        texts.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("texts"))
        .filter(F.col("texts") > most_documents)
        .join(texts.groupBy("host").agg(F.count(F.lit(1)).alias("all_texts")), "host")
        .filter(F.col("texts") > most_share * F.col("all_texts"))
        .select("host", "hash")
    )


def judge_lines(
    documents: DataFrame, host: str, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE, lost: int = LOST
) -> DataFrame:
    """Per ``row`` of ``documents`` (row, doc_id, text, and the column ``host``) the counts and verdicts.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated passages.  ``kept``:
    passed that and has at most ``lost`` per cent of its words in frequent lines,
    whose hashes are in ``frequent`` (null without any).
    """
    columns = documents.select("row", "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    counted = columns.select("row", "doc_id", "host", text_counts(F.coalesce("text", F.lit(""))).alias("c"))
    counted = written(counted.select("row", "doc_id", "host", "c.*"), "line_counts")

    # A line that a third of all documents hold is dealt to several tasks.
    lines = counted.select("row", "host", F.inline("lines")).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    frequent = frequent_lines(counted, most_documents, most_share).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))
    )
    removed = (
        lines.join(frequent, ["host", "hash", "salt"])
        .groupBy("row")
        .agg(F.sum("words").alias("words"), F.collect_set("hash").alias("frequent"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED * F.col("n_words"))
    depleted = 100 * F.coalesce("words", F.lit(0)) > lost * F.col("n_words")
    return counted.join(removed, "row", "left").select(
        "row", "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "frequent"
    )


def clean_documents(documents: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass, without the frequent lines of their host; all columns stay.

    ``limits`` are those of :func:`judge_lines`.
    Every row is a document of its own.  Documents with a null ``host`` count as one host.
    Null and empty texts have no words and fail.
    """
    own = F.struct(*documents.columns).alias("document")
    rows = written(documents.select(F.monotonically_increasing_id().alias("row"), own), "documents")
    read = rows.select("row", *[F.col("document")[c].alias(n) for c, n in (("doc_id", "doc_id"), (host, "host"), ("text", "text"))])
    verdicts = judge_lines(read, "host", **limits).filter("kept").select("row", "frequent")
    text = F.col("document.text")
    rest = F.filter(F.split(text, "\n"), lambda line: ~(line.rlike(WORD) & F.array_contains("frequent", line_hash(line))))
    cleaned = F.when(F.col("frequent").isNull(), text).otherwise(F.array_join(rest, "\n"))
    columns = [cleaned.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    return rows.join(verdicts, "row").select(*columns)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all ``documents``, with their source as the host."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text").withColumn("row", F.monotonically_increasing_id())
    return judge_lines(documents, "source").drop("row", "frequent")
