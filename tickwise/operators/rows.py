"""Keeping rows by a condition on freshly parsed columns, parsing once.

``df.where(cond)`` on columns computed by a projection is pushed below that
projection by the optimizer, with every column reference replaced by its
defining expression.  When those columns are fields of one ``from_json``
result, the pushed filter holds one copy of the parse per field it mentions,
outside whole-stage code generation, so each row is parsed many times.

``rows_where`` evaluates the condition in the projection itself and keeps a
row by generating it from a zero- or one-element array; a generator is not
something a filter can be pushed through, so the parse runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` meeting ``condition``, with every column unchanged."""
    kept = F.filter(F.array(F.when(condition, F.struct(*df.columns))), lambda r: r.isNotNull())
    return df.select(F.inline(kept))
