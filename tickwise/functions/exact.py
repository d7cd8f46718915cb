"""Exact decimal sums and comparisons that cannot overflow ``decimal(38,18)``.

Measures are ``decimal(38,18)``, so a plain ``sum`` overflows (and, with ANSI
mode, fails the job) once a group's total reaches 1e20, which a hot key's
quote volume does long before 100 TB.  Multiplying a ``decimal(38,18)`` by a
count makes Spark drop the scale to 6 digits, so ``value * n > 3 * sum`` is
not exact either.

Both problems go away when each value is split into its integer part
``floor(x)`` and its fraction ``x - floor(x)`` in ``[0, 1)``: the integer parts
sum exactly in ``decimal(38,0)`` (room for 1e38) and the fractions in
``decimal(38,18)`` (room for 1e20 rows), and every product below keeps all 18
fraction digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,18)"

# Widths chosen so that Spark's decimal result types keep every digit:
# counts below 1e12 and fraction totals below 1e12 per group.
_COUNT_T = "decimal(12,0)"
_FRAC_TOTAL_T = "decimal(30,18)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_part(x: Column | str) -> Column:
    """``floor(x)`` as an exact integer decimal, ready to be summed."""
    return F.floor(_as_col(x)).cast("decimal(28,0)")


def frac_part(x: Column | str) -> Column:
    """``x - floor(x)``, in ``[0, 1)``, exact, ready to be summed.

    Below 1e19 in magnitude the subtraction is typed ``decimal(37,18) -
    decimal(19,0)``, which Spark keeps at 18 fraction digits and runs about
    three times faster than ``pmod``; larger values take ``pmod``.
    """
    v = _as_col(x)
    small = F.abs(v) < F.expr("CAST(1e19 AS DECIMAL(20,0))")
    fast = v.cast("decimal(37,18)") - F.floor(v).cast("decimal(19,0)")
    return F.when(small, fast).otherwise(F.pmod(v, F.lit(1))).cast("decimal(28,18)")


def exact_sum(x: Column | str, name: str) -> list[Column]:
    """Two aggregates whose sum is the exact total of ``x``: ``name__w`` and ``name__f``."""
    return [
        F.sum(whole_part(x)).alias(f"{name}__w"),
        F.sum(frac_part(x)).alias(f"{name}__f"),
    ]


def mean_as_double(whole_total: Column | str, frac_total: Column | str, count: Column | str) -> Column:
    """The mean ``(whole + frac) / count`` as double, to its last few bits.

    The fractions' whole part is carried over first, and both parts get the same
    sign, so that adding them as doubles cancels no digits.
    """
    frac = _as_col(frac_total)
    carried = F.floor(frac)
    whole = _as_col(whole_total) + carried
    rest = (frac - carried).cast("decimal(19,18)")
    below = (whole < 0) & (rest > 0)
    up = F.when(below, F.lit(1)).otherwise(F.lit(0))
    total = (whole + up).cast("double") + (rest - up).cast("double")
    return total / _as_col(count).cast("double")


def exact_mean(whole_total: Column | str, frac_total: Column | str, count: Column | str) -> Column:
    """The mean ``(whole + frac) / count`` as ``struct<whole, digits, rest>``, which sorts as the mean does.

    ``whole`` is its floor, ``digits`` the next 18 digits and ``rest`` the share of one unit
    of the last digit, so equal means are equal whatever their counts.
    """
    n = _as_col(count).cast(_COUNT_T)
    total = _as_col(whole_total).cast("decimal(38,0)")
    left = F.pmod(total, n)
    whole = ((total - left) / n).cast("decimal(38,0)")
    # What is left is below twice the count; in units of the 18th digit it is an integer.
    units = ((left.cast("decimal(13,0)") + _as_col(frac_total).cast(_FRAC_TOTAL_T)) * F.expr("CAST(1e18 AS DECIMAL(19,0))")).cast("decimal(38,0)")
    part = F.pmod(units, n)
    digits = ((units - part) / n).cast("decimal(38,0)")
    one = F.expr("CAST(1e18 AS DECIMAL(19,0))")
    return F.struct(
        (whole + F.floor(digits / one)).cast("decimal(38,0)").alias("whole"),
        F.pmod(digits, one).cast("decimal(19,0)").alias("digits"),
        (part.cast("double") / n.cast("double")).alias("rest"),
    )


def exact_mean_as_double(mean: Column) -> Column:
    """A mean from :func:`exact_mean` as double; equal means give equal doubles."""
    fraction = (mean["digits"] / F.expr("CAST(1e18 AS DECIMAL(19,0))")).cast("decimal(19,18)")
    below = (mean["whole"] < 0) & (fraction > 0)
    up = F.when(below, F.lit(1)).otherwise(F.lit(0))
    return (mean["whole"] + up).cast("double") + ((fraction - up).cast("double") + mean["rest"] * 1e-18)


def exceeds_multiple(
    value: Column | str,
    factor: int,
    whole_total: Column | str,
    frac_total: Column | str,
    count: Column | str,
) -> Column:
    """Exactly ``value > factor * (whole_total + frac_total) / count``.

    Rewritten as ``count * value > factor * total`` and split into integer and
    fraction parts: with ``L = count*floor(value) - factor*whole`` (an integer)
    and ``R = factor*frac - count*frac(value)``, the test is ``L > R``, which for
    an integer ``L`` equals ``L > floor(R)``.
    """
    if not isinstance(factor, int) or factor < 0:
        raise ValueError("factor must be a non-negative integer")
    v = _as_col(value)
    n = _as_col(count).cast(_COUNT_T)
    k = F.lit(factor).cast("decimal(10,0)")
    integer_side = n * F.floor(v) - k * _as_col(whole_total).cast("decimal(38,0)")
    fraction_side = (
        F.lit(factor).cast("decimal(4,0)") * _as_col(frac_total).cast(_FRAC_TOTAL_T)
        - n * F.pmod(v, F.lit(1))
    )
    return integer_side > F.floor(fraction_side)


def exceeds_multiple_of(value: Column | str, factor: int, baseline: Column | str) -> Column:
    """Exactly ``value > factor * baseline`` for two ``decimal(38,18)`` columns."""
    b = _as_col(baseline)
    return exceeds_multiple(value, factor, F.floor(b), F.pmod(b, F.lit(1)), F.lit(1))
