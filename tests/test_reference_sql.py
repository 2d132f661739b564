"""Every job against its reference SQL in DuckDB, over the same tables."""

import collections
import decimal

import duckdb
import pytest

from ledgerspan import job_sql, jobs

TABLES = ("bal_ledger", "report_requests", "ledger_files", "ledger_file_lines")
NAMES = sorted(n for n in job_sql.REFERENCE_SQL if hasattr(jobs, n))


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute(job_sql.REFERENCE_SQL[name])
    assert df.columns == [c[0] for c in res.description]
    want = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want
