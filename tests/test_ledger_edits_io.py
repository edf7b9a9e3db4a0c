"""Ledger posting, edit batches and text round trips on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.operators import ledger as L
from tessera.sources import text
from tessera.sources.store import committed_versions, read_committed

TS = dt.datetime(2026, 3, 1, 12, 0, 0)
TXN_SCHEMA = "txn_id bigint, aid bigint, tid bigint, bid bigint, delta bigint, tstime timestamp, filler string"


def ledger_tables(spark):
    # Made-up balances and postings for the test.
    accounts = spark.createDataFrame([(1, 1, 0, "f"), (2, 1, -5, "f")], "aid bigint, bid bigint, abalance bigint, filler string")
    tellers = spark.createDataFrame([(1, 1, 0, "f")], "tid bigint, bid bigint, tbalance bigint, filler string")
    branches = spark.createDataFrame([(1, 0, "f")], "bid bigint, bbalance bigint, filler string")
    txns = spark.createDataFrame(
        [
            (10, 1, 1, 1, 100, TS, ""),
            (11, 2, 99, 1, 7, TS, ""),      # unknown teller
            (12, 1, 1, 1, -3, TS, "retry"),
            (10, 1, 1, 1, 100, TS, ""),     # resubmitted copy
            (13, 404, 1, 1, 50, TS, ""),    # unknown account
        ],
        TXN_SCHEMA,
    )
    return txns, accounts, tellers, branches


def test_ledger_post_levels_and_unknown_keys(spark, tmp_path):
    txns, accounts, tellers, branches = ledger_tables(spark)
    root = str(tmp_path / "ledger")
    report = L.ledger_post(txns, accounts, tellers, branches, None, root, "b1")
    got = {(r.level, r.id): (r.old_balance, r.new_balance, r.n_posted) for r in report.collect()}
    assert got == {
        ("account", 1): (0, 97, 2),
        ("account", 2): (-5, 2, 1),
        ("teller", 1): (0, 147, 3),
        ("branch", 1): (0, 154, 4),
    }
    hist = read_committed(spark, root, "history")
    assert sorted(r.txn_id for r in hist.collect()) == [10, 11, 12, 13]
    # A rerun of the same batch publishes nothing new.
    L.ledger_post(txns, accounts, tellers, branches, None, root, "b1")
    assert committed_versions(spark, root) == ["b1"]


def test_running_balance_and_reconcile(spark):
    txns, accounts, tellers, branches = ledger_tables(spark)
    rb = {r.txn_id: r.balance_after for r in L.running_balance(accounts, txns, buckets=2).collect()}
    assert rb == {10: 100, 11: 2, 12: 97}
    rec = {r.level: (r.batch_total, r.posted_total, r.unknown_total, r.n_unknown) for r in L.ledger_reconcile(txns, accounts, tellers, branches).collect()}
    assert rec == {"account": (154, 104, 50, 1), "teller": (154, 147, 7, 1), "branch": (154, 154, 0, 0)}


EDIT_SCHEMA = "edit_id bigint, layer string, op string, fid bigint, wkt string, name string, _source string, edited_jd double"


def test_dump_round_trip_with_awkward_values(spark, tmp_path):
    # Made-up rows holding the awkward values a dump must carry.
    rows = [
        (1, None, b"\x00\x0a"),
        (2, "", None),
        (3, "NULL", b""),
        (4, "it's \"quoted\"", b"\xff"),
        (5, "two\nlines", None),
        (6, "Ærø – 東京", None),
        (7, "a'' || char(10) || ''b", None),
    ]
    df = spark.createDataFrame(rows, "fid bigint, t string, b binary")
    path = str(tmp_path / "dump")
    text.sql_dump_export(df, "t1", path, key="fid")
    lines = spark.read.text(path)
    first = lines.first().value
    assert first.startswith('CREATE TABLE "t1"')
    back = {r.fid: (r.t, None if r.b is None else bytes(r.b)) for r in text.sql_dump_import(lines, "t1", df.schema).collect()}
    assert back == {fid: (t, b) for fid, t, b in rows}


def test_dump_import_fails_on_truncated_statement(spark):
    lines = spark.createDataFrame(
        [('INSERT INTO "t1" VALUES(1,\'ok\');',), ('INSERT INTO "t1" VALUES(2,\'cut',), ('INSERT INTO "t2" VALUES(9);',)],
        "value string",
    )
    schema = spark.createDataFrame([], "fid bigint, t string").schema
    with pytest.raises(Exception):
        text.sql_dump_import(lines, "t1", schema).collect()


def test_delimited_quoting(spark):
    df = spark.createDataFrame([(1, "a|b", None, 0.1), (2, "", 'x"y', None)], "fid bigint, s string, u string, d double")
    got = {r.fid: r.line for r in df.select("fid", text.delimited_lines(df).alias("line")).collect()}
    assert got == {1: '1|"a|b"|NULL|0.1', 2: '2||"x""y"|NULL'}


def test_running_balance_with_an_outlying_id(spark):
    accounts = spark.createDataFrame([(1, 100), (2, 0)], "aid bigint, abalance bigint")
    rows = [(i, 1 + (i % 5 == 0), 1) for i in range(1, 51)] + [(1 << 61, 1, 7), (60, 3, 1)]
    txns = spark.createDataFrame(rows + rows[:3], "txn_id bigint, aid bigint, delta bigint")
    got = {r.txn_id: r.balance_after for r in L.running_balance(accounts, txns, buckets=8).collect()}
    want, balance = {}, {1: 100, 2: 0}
    for txn, aid, delta in sorted(rows):
        if aid in balance:
            want[txn] = balance[aid] = balance[aid] + delta
    assert got == want
    assert L.running_balance(accounts, txns.limit(0)).count() == 0
