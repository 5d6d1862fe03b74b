"""Reading returns by column name from CSV, catalog tables and views."""

import os

import pytest

from compare import rows_of_spark
from shiftlens.operators.staging import stage_returns
from shiftlens.operators.trends import state_trends
from shiftlens.sources.tables import read_returns_csv

HERE = os.path.dirname(__file__)
GOLDEN = os.path.join(HERE, "data", "golden_returns.csv")


def key(r):
    return tuple((x is None, str(x)) for x in r)


def test_reordered_csv_with_extra_columns_stages_the_same(spark, scratch_dir):
    lines = open(GOLDEN).read().splitlines()
    header = lines[0].split(",")
    order = list(reversed(header)) + ["office"]
    out = [",".join(order)]
    for line in lines[1:]:
        vals = dict(zip(header, line.split(",")))
        vals["office"] = "US PRESIDENT"
        out.append(",".join(vals[c] for c in order))
    path = os.path.join(scratch_dir, "reordered.csv")
    with open(path, "w") as f:
        f.write("\n".join(out) + "\n")
    a = stage_returns(read_returns_csv(spark, GOLDEN))
    b = stage_returns(read_returns_csv(spark, path))
    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)
    assert a.count() == 35


@pytest.mark.parametrize("quote", ["", '"'])
@pytest.mark.parametrize("line_breaks", [True, False])
def test_line_ends_of_any_system(spark, scratch_dir, quote, line_breaks):
    table = [line.split(",") for line in open(GOLDEN).read().splitlines()]
    rows = {}
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        path = os.path.join(scratch_dir, f"{name}.csv")
        with open(path, "w", newline="") as f:
            f.write("".join(",".join(f"{quote}{v}{quote}" if v != "NA" else v for v in line) + end for line in table))
        rows[name] = rows_of_spark(read_returns_csv(spark, path, line_breaks_in_fields=line_breaks))
    assert rows["unix"] == rows["windows"] == rows_of_spark(read_returns_csv(spark, GOLDEN))
