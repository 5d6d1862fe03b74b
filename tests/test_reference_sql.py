"""Every deterministic job against its reference SQL, on the smallest tables
and on the small copy with NULLs, repeats and repeated keys."""

import pytest

from compare import diff, duck
from conftest import data_root, sf
from shiftlens.plans import jobs, reference_sql

QUERIES = sorted(reference_sql.all_queries())
STREAMS = {"stream_amendment_upsert"}


def job(name):
    return getattr(jobs, "run_" + name)


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in STREAMS])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, where):
    data_dir = sf("0.001") if where == "sf0.001" else f"{data_root()}/odd"
    problem = diff(job(name)(spark, data_dir), duck(data_dir), reference_sql.all_queries()[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_reference_sql(spark, name):
    data_dir = sf("0.001")
    problem = diff(job(name)(spark, data_dir), duck(data_dir), reference_sql.all_queries()[name])
    assert problem is None, problem
