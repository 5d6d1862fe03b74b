"""Match counties whose name is spelt differently in two elections.

Only names that one of the elections lacks take part.  Names are first brought to a
plain form: no accents, punctuation or blanks, and ``SAINT`` as ``ST``.  Two names are
candidates if their plain forms are equal or become equal once each loses at most one
letter.  So candidates meet through equal keys, and names are never compared
in all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

ACCENTED = "ÁÀÂÄÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜÝ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUY"


def plain_name(name: Column) -> Column:
    """Upper case without accents, punctuation and blanks; ``SAINT`` becomes ``ST``."""
    upper = F.translate(F.upper(name), ACCENTED, PLAIN)
    return F.regexp_replace(F.regexp_replace(upper, r"\bSAINT\b", "ST"), r"[^\p{L}\p{N}]", "")


def _keys(plain: Column) -> Column:
    """The plain form and all forms with one letter less."""
    places = F.sequence(F.lit(1), F.greatest(F.length(plain), F.lit(1)))
    shorter = F.transform(places, lambda k: F.concat(F.substring(plain, F.lit(1), k - 1), F.substring(plain, k + 1, F.length(plain))))
    return F.array_distinct(F.array_append(shorter, plain))


def matched_names(returns: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """``state``, ``old_name`` and ``new_name`` of counties that were renamed.

    ``old_name`` occurs in the first compared year only, ``new_name`` in the second.  Of
    all candidates of a state the closest pair is matched first; both names are then
    taken.  Names without a close counterpart stay unmatched.
    """
    names = returns.where(F.col("year").isin(*spec.years) & F.col("state").isNotNull() & F.col("county_name").isNotNull())
    names = cut_lineage(names.groupBy("state", "county_name").agg(F.min("year").alias("first"), F.max("year").alias("last")))
    names = names.where(F.col("first") == F.col("last")).withColumn("plain", plain_name(F.col("county_name")))
    keyed = names.withColumn("key", F.explode(_keys(F.col("plain"))))
    side = lambda year, name: keyed.where(F.col("first") == year).select(
        "state", "key", F.col("county_name").alias(name), F.col("plain").alias(f"plain_{name}"))
    pairs = side(spec.from_year, "old_name").join(side(spec.to_year, "new_name"), ["state", "key"]).drop("key").distinct()
    open_pairs = cut_lineage(pairs.select(
        "state", "old_name", "new_name", F.levenshtein("plain_old_name", "plain_new_name").alias("plain_edits"),
        F.levenshtein("old_name", "new_name").alias("edits")))
    found = open_pairs.limit(0)
    while not open_pairs.isEmpty():
        # Pairs that are the closest of both their names; the closest of a state is one.
        closest = ["plain_edits", "edits", "old_name", "new_name"]
        place = lambda name: F.row_number().over(Window.partitionBy("state", name).orderBy(*closest))
        best = cut_lineage(open_pairs.withColumns({"a": place("old_name"), "b": place("new_name")}).where("a = 1 and b = 1").drop("a", "b"))
        found = found.unionByName(best)
        for name in ("old_name", "new_name"):
            open_pairs = open_pairs.join(best.select("state", name), ["state", name], "left_anti")
        open_pairs = cut_lineage(open_pairs)
    return found.select("state", "old_name", "new_name")
