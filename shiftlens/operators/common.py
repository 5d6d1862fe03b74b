"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (``<=>``).

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys, so this
    costs no more than a plain equi-join.  The result keeps the left side's key
    columns and every non-key column of both sides.
    """
    keys = list(keys)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer"):
        key_cols = [F.col(f"_r.`{k}`").alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.`{k}`"), F.col(f"_r.`{k}`")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.`{k}`").alias(k) for k in keys]
    rest_l = [F.col(f"_l.`{c}`") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def not_excluded(spec) -> "F.Column":
    """Report rows: state not exactly one of the excluded states (NULL state stays)."""
    cond = F.lit(True)
    for s in spec.excluded_states:
        cond = cond & ~F.coalesce(F.col("state") == F.lit(s), F.lit(False))
    return cond
