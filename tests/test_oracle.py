"""Each job with an SQL statement of its result matches DuckDB on the small tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from playbill import Warehouse, jobs
from playbill.plans import quality as Q
from playbill.plans.oracle import oracle_queries
from playbill.sources.schemas import SOURCES

ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_dir(request, data_dir):
    # "odd" holds the same tables with nulls, repeated rows and repeated keys.
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(source_dir):
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, duck, source_dir, name):
    try:
        got = getattr(jobs, name)(spark, source_dir)
    except Q.LoadRejected:
        # A load may only refuse sources that break a constraint.
        w = Warehouse(spark, source_dir)
        assert Q.load_violations(w).count() + Q.grain_collisions(w.expanded).count() > 0, name
        return
    want = duck.execute(ORACLES[name])
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols, name
    assert _rows(got.collect()) == _rows(want.fetchall()), name
