"""tickwise: windowed statistics, alerts and changelog tables for market metrics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on batch history and on Structured
Streaming input.  Reading and writing stay at the edges (``tickwise.sources``),
named end-to-end jobs live in ``tickwise.plans`` and continuous jobs in
``tickwise.streaming``.
"""

MEASURES = ("price", "volume", "volume_quote")
