"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import glob
import math
import os
from datetime import UTC, datetime

import duckdb


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def assert_same_rows(spark_df, source_dir: str, sql: str, rel_tol: float = 1e-9):
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)
