"""Comparing a Spark result with rows from DuckDB, by key, with a float tolerance."""

import datetime as dt
import math

import duckdb

TABLES = [
    "geometry_columns", "spatial_ref_sys", "road_lines", "land_polygons", "populated_places",
    "branches", "tellers", "accounts", "ledger_txns", "feature_edits", "tile_requests",
]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected, key, columns=None):
    got = [r.asDict() for r in spark_df.collect()]
    columns = columns or list(expected[0].keys() if expected else spark_df.columns)
    gk = {tuple(_norm(r[k]) for k in key): r for r in got}
    ek = {tuple(_norm(r[k]) for k in key): r for r in expected}
    assert len(gk) == len(got), "duplicate keys in result"
    assert set(gk) == set(ek), f"key sets differ: only got {list(set(gk) - set(ek))[:5]}, only expected {list(set(ek) - set(gk))[:5]}"
    for k, e in ek.items():
        g = gk[k]
        for c in columns:
            assert _close(g[c], e[c]), f"{k} column {c}: got {g[c]!r}, expected {e[c]!r}"
