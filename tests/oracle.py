"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import timezone

import duckdb

from wavekit.reference_sql import reference_sql


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def rows_of_duck(tables_dir: str, name: str):
    con = duck(tables_dir)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_reference(df, tables_dir: str, name: str, ordered: bool = False):
    cols, expected = rows_of_duck(tables_dir, name)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert g == e
    else:
        cg, ce = Counter(g), Counter(e)
        missing = list((ce - cg).items())[:5]
        extra = list((cg - ce).items())[:5]
        assert cg == ce, f"{name}: {len(g)} rows vs {len(e)}; missing {missing}; extra {extra}"
