"""Numeric column expressions.

Shares are computed exactly: ``votes * 100 / total`` rounded to two decimals
with halves away from zero is done in integer arithmetic on hundredths of a
percent, so 29 / 20000 (exactly 0.145 percent) rounds to 0.15 however the
quotient would have been represented as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_share(votes, total) -> Column:
    """``round(votes * 100 / total, 2)`` with halves away from zero, as a double.

    NULL when either input is NULL or ``total`` is 0.  With both magnitudes
    positive, ``q = (2 * |votes| * 10000 + |total|) div (2 * |total|)`` is the
    rounded number of hundredths; the sign is applied afterwards.
    """
    v = _col(votes).cast("long")
    t = _col(total).cast("long")
    wide = "decimal(25,0)"
    small = F.abs(v) < F.lit(1 << 48)
    small = small & (F.abs(t) < F.lit(1 << 48))
    quotient = lambda kind: F.call_function(
        "div", F.lit(20000).cast(kind) * F.abs(v).cast(kind) + F.abs(t).cast(kind), F.lit(2).cast(kind) * F.abs(t).cast(kind))
    hundredths = F.when(small, quotient("long")).otherwise(quotient(wide).cast("long"))
    return F.when(t != 0, (F.signum(v) * F.signum(t) * hundredths) / F.lit(100.0))


def round2(x) -> Column:
    """Round a double to two decimals, halves away from zero."""
    return F.round(_col(x), 2)


def truncate_to_int(x) -> Column:
    """Truncate a double toward zero to an int, as Python's ``int(x)`` does."""
    return _col(x).cast("int")
