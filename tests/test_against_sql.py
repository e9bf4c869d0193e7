"""Every job that has an independent DuckDB statement gives the same rows on the landed tables."""

import importlib

import duckdb
import pytest

from coverlens.plans import jobs

TABLES = ["snapshots", "api_pages", "raw_records", "staff_roster", "view_requests", "unit_types"]
MODULES = ["coverlens.sql.coverage", "coverlens.sql.landing", "coverlens.sql.explore"]


def _statements():
    out = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name[:-4].lower()] = getattr(mod, name)
    return out


STATEMENTS = _statements()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    def connect(sf):
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{t}.parquet')")
        return con
    return connect


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_statement(spark, duck, data_dir, name, sf):
    got = _rows(getattr(jobs, name)(spark, f"{data_dir}/{sf}").collect())
    want = _rows(duck(sf).sql(STATEMENTS[name]).fetchall())
    assert got == want
