"""Sample keys of the form ``market:instrument[:suffix]``.

A key is an opaque, exact string: case and white space are kept.  The market
is the text before the first ``:`` (the whole key when there is none) and the
instrument is the text after it up to the next ``:`` or the end (null when the
key has no ``:``).  A key is valid when both parts are non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _parts(key: Column | str) -> Column:
    # At most three pieces: market, instrument, and the untouched rest.
    return F.split(_as_col(key), ":", 3)


def key_market(key: Column | str) -> Column:
    """Text before the first ``:``; the whole key if it has none."""
    return F.get(_parts(key), 0)


def key_instrument(key: Column | str) -> Column:
    """Text after the first ``:`` up to the next one; null without a ``:``."""
    return F.get(_parts(key), 1)


def key_is_valid(key: Column | str) -> Column:
    """True when market and instrument are both non-empty; false for null keys.

    Both parts are non-empty exactly when the first ``:`` is not the first
    character and the character after it exists and is not ``:``; testing
    that with ``instr`` and ``substring`` avoids splitting every row.
    """
    k = _as_col(key)
    colon = F.instr(k, ":")
    after = F.substring(k, colon + 1, F.lit(1))
    return F.coalesce((colon > 1) & (after != F.lit("")) & (after != F.lit(":")), F.lit(False))
