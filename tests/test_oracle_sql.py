"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import decimal
import math

import duckdb
import pytest

from loadwright import entrypoints
from loadwright.oracle import ORACLE_SQL

TABLES = ["load_targets", "manifests", "load_tasks", "landing_files", "landing_lines", "target_tables", "audit_lines"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(ORACLE_SQL[name])
    want_cols = list(rel.columns)
    want_rows = rel.fetchall()
    got_df = getattr(entrypoints, name)(spark, folder)
    cols = list(got_df.columns)
    assert sorted(want_cols) == sorted(cols)
    order = [want_cols.index(c) for c in cols]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(row[i]) for i in order) for row in want_rows), key=_key)
    assert got == want
