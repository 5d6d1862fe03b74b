"""Rows set aside before a join, on made-up keys."""

from pyspark.sql import functions as F

from shiftlens.operators.amendments import MERGED_COLUMNS, ROW_KEY, split_amended
from shiftlens.operators.key_filter import mark_candidates
from shiftlens.operators.quality import duplicate_rows
from shiftlens.sources.tables import RAW_RETURN_COLUMNS, ddl


def test_every_match_is_marked_and_few_others(spark):
    rows = spark.range(60_000).selectExpr("if(id % 7 = 0, null, id) as a", "concat('k', id % 5000) as b", "id")
    others = rows.where("id % 20 = 0").select("a", "b")
    marked = mark_candidates(rows, others, ["a", "b"], "found")
    assert marked.columns == ["a", "b", "id", "found"]
    wanted = {tuple(r) for r in others.collect()}
    found = marked.collect()
    assert sorted(r["id"] for r in found) == list(range(60_000))
    assert all(r["found"] for r in found if (r["a"], r["b"]) in wanted)
    strangers = [r["found"] for r in found if (r["a"], r["b"]) not in wanted]
    assert sum(strangers) < 0.1 * len(strangers)
    assert mark_candidates(rows, others.where("false"), ["a", "b"], "found").where("found").isEmpty()


def test_rows_without_an_amendment_are_not_shuffled(spark):
    returns = spark.range(2000).select(*[
        (F.lit(2020) if c == "year" else F.concat(F.lit(c), "id") if c in ROW_KEY else F.col("id")).alias(c) for c in MERGED_COLUMNS])
    winners = returns.where("totalvotes < 20").withColumn("action", F.lit("UPSERT"))
    untouched, others = split_amended(returns, winners)
    assert untouched.count() + others.count() == 2000
    assert untouched.count() > 1700
    for part in (untouched, others):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftAnti" not in plan and "strategy=broadcast" in plan


def test_rows_whose_hash_recurs_are_compared_in_full(spark):
    # (x, NULL) and (NULL, x) have one hash, but are different rows.
    texts = [c for c, t in RAW_RETURN_COLUMNS if t == "string"]
    row = lambda **own: tuple(own.get(c) for c, _ in RAW_RETURN_COLUMNS)
    rows = [row(**{texts[0]: "x"}), row(**{texts[1]: "x"}), row(year=1), row(year=1), row(year=2)]
    found = duplicate_rows(spark.createDataFrame(rows, ddl(RAW_RETURN_COLUMNS))).collect()
    assert [(r["year"], r["copies"]) for r in found] == [(1, 2)]
