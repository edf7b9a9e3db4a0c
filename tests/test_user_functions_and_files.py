"""User aggregates and scalar functions, SQLite files and the written pyramid."""

import sqlite3
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from tessera.operators import ledger as L
from tessera.operators.udfs import UserAggregate, register_tables, scalar_udf, sql_query
from tessera.plans import jobs
from tests.test_ledger_edits_io import TS, TXN_SCHEMA, ledger_tables

LONGEST = UserAggregate(init=lambda: "", step=lambda s, v: max(s, v or "", key=lambda t: (len(t), t)),
                        merge=lambda a, b: max(a, b, key=lambda t: (len(t), t)), final=lambda s, n: f"{s}/{n}", return_type=T.StringType())


@pytest.mark.parametrize("open_groups", [1, 100])
def test_user_aggregate_over_split_groups(spark, open_groups):
    rows = [(None if i % 7 == 0 else i % 7, "hot" if i % 3 else None, None if i % 5 == 0 else "x" * (i % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, v string").repartition(6)
    want = defaultdict(list)
    for a, b, v in rows:
        want[a, b].append(v or "")
    got = {(r.a, r.b): (r.result, r.n_rows) for r in LONGEST.aggregate(df, ["a", "b"], "v", open_groups).collect()}
    assert got == {k: (f"{max(v, key=len)}/{len(v)}", len(v)) for k, v in want.items()}
    whole = LONGEST.aggregate(df, [], "v", open_groups).collect()
    assert [tuple(r) for r in whole] == [("x" * 10 + "/500", 500)]
    assert LONGEST.aggregate(df.limit(0), ["a"], "v").count() == 0


def test_user_functions_in_sql(spark):
    register_tables(spark, {"made_up": spark.createDataFrame([(1, "a"), (2, None), (3, "c'd")], "id bigint, t string")})
    scalar_udf(spark, "twice", lambda t: None if t is None else t * 2, T.StringType())
    assert [r[0] for r in spark.sql("SELECT twice(t) FROM made_up ORDER BY id").collect()] == ["aa", None, "c'dc'd"]
    # Values are bound, so a quote is only a character.
    assert [r.id for r in sql_query(spark, "SELECT id FROM made_up WHERE t = :t", {"t": "c'd"}).collect()] == [3]
    scalar_udf(spark, "fails", lambda t: 1 / 0, T.DoubleType())
    with pytest.raises(Exception, match="ZeroDivisionError"):
        spark.sql("SELECT fails(t) FROM made_up").collect()


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Two small files; rowid 4 holds text in a column declared as a number."""
    folder, paths = tmp_path_factory.mktemp("sqlite"), []
    rows = [(1, "a", 1, 0.5, b"x"), (2, "B", None, 7, None), (3, "", 2**60, None, b""), (4, "Ærø", "many", 1.5, b"\xff"), (9, None, 3, -1.0, b"y")]
    for k in range(2):
        paths.append(str(folder / f"part{k}.sqlite"))
        con = sqlite3.connect(paths[-1])
        con.execute("CREATE TABLE t (name TEXT COLLATE NOCASE, n INTEGER, d REAL, b BLOB)")
        con.executemany("INSERT INTO t(rowid, name, n, d, b) VALUES (?,?,?,?,?)", rows[k::2])
        con.commit()
        con.close()
    return paths


def test_postings_with_unknown_keys(spark):
    txns, accounts, tellers, branches = ledger_tables(spark)
    txns = txns.union(spark.createDataFrame([(15, None, 1, 77, -1, TS, "")], TXN_SCHEMA))
    got = {r.txn_id: tuple(r)[1:] for r in L.txn_validation(txns, accounts, tellers, branches).collect()}
    assert got == {
        10: (2, False, False, False, False, True), 11: (1, False, True, False, False, False), 12: (1, False, False, False, True, True),
        13: (1, True, False, False, False, False), 15: (1, True, False, True, True, False),
    }
    minute = L.ledger_throughput(txns, accounts, tellers, branches).first()
    assert (minute.n_total, minute.n_failed, minute.tps) == (5, 3, 2 / 60)


def test_parts_and_attributes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    parts = jobs.explode_parts(spark, folder)
    multi = {r.fid: r.n_parts for r in jobs.promote_multi(spark, folder).filter("layer = 'land_polygons'").collect()}
    assert {r.fid: r["count"] for r in parts.groupBy("fid").count().collect()} == {k: n for k, n in multi.items() if n}
    indexed = {r.fid for r in jobs.bbox_index_filter(spark, folder).collect()}
    assert indexed == {r.fid for r in jobs.bbox_filter(spark, folder).collect()}
