"""Text column expressions for report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(name) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter and
    lower-case every other letter; non-letters stay as they are.

    Letters are Unicode letters (``\\p{L}``), so ``DOÑA ANA`` becomes
    ``Doña Ana``, ``O'NEAL`` becomes ``O'Neal`` and ``ST. MARY'S`` becomes
    ``St. Mary'S``.  The text is cut after every non-letter; each piece then
    holds at most one run of letters at its start, which ``initcap`` handles.
    """
    pieces = F.split(_col(name), r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def percent_text(x) -> Column:
    """Shortest decimal text of a double followed by ``%`` (``50.0%``, ``-0.17%``).
    NULL stays NULL."""
    c = _col(x)
    return F.when(c.isNotNull(), F.concat(c.cast("string"), F.lit("%")))


def thousands(x) -> Column:
    """Integer text with comma thousands separators (``-1,234``); NULL stays NULL."""
    c = _col(x)
    return F.when(c.isNotNull(), F.format_number(c.cast("long"), 0))


def signed_percent_label(x, missing: str = "N/A") -> Column:
    """Two-decimal label with its real sign and ``%`` (``+3.71%``, ``-1.50%``),
    or ``missing`` when the value is NULL."""
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string("%+.2f%%", c)).otherwise(F.lit(missing))
