"""Ledger jobs: posting a batch of transactions to account, teller and
branch balances, its history, checks and reports.

A posting names an account (``aid``), a teller (``tid``) and a branch
(``bid``) and a ``delta``.  Clients may deliver the same transaction more
than once; those copies are identical and post once.  A key unknown at one
level changes nothing there but still posts at the other levels and is
still written to history.

Hot keys (one account can take a third of all postings) are handled by
aggregating before any join: every level is a ``groupBy(key).sum(delta)``,
which Spark combines per task before the shuffle, so the balance join sees
one row per key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, stored
from tessera.sources.store import is_committed, next_version, publish, read_all_committed

# Each level: name, balance table key, balance column.
LEVELS = (("account", "aid", "abalance"), ("teller", "tid", "tbalance"), ("branch", "bid", "bbalance"))

HISTORY_COLUMNS = ["txn_id", "tid", "bid", "aid", "delta", "tstime", "filler"]


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``; resubmitted copies are identical, so any
    copy stands for the transaction."""
    return txns.dropDuplicates(["txn_id"])


def posting_history(txns: DataFrame) -> DataFrame:
    """The history rows of a batch: one per distinct transaction, unknown
    keys included, client timestamps unchanged."""
    return distinct_transactions(txns).select(*HISTORY_COLUMNS)


def append_history(txns: DataFrame, root: str) -> DataFrame:
    """Appends a batch to the history table under ``root`` and returns the rows
    added: those whose ``txn_id`` no earlier append holds."""
    spark = txns.sparkSession
    new, earlier = posting_history(txns), read_all_committed(spark, root, "history")
    if earlier is not None:
        new = new.join(earlier.select("txn_id"), "txn_id", "left_anti").select(*HISTORY_COLUMNS)
    return spark.read.schema(new.schema).parquet(publish(spark, root, next_version(spark, root), {"history": new})["history"])


def with_known_keys(postings: DataFrame, txns: DataFrame, accounts: DataFrame, tellers: DataFrame, branches: DataFrame) -> DataFrame:
    """Adds ``known_account``, ``known_teller``, ``known_branch`` flags to
    ``postings``, whose keys are those of ``txns``.

    The distinct keys of ``txns`` meet the balance tables first.  Only keys
    unknown there, as a rule few, are then joined to the postings, so these
    need not be shuffled by a key that a third of them may share.
    """
    out = postings
    for (level, key, _), table in zip(LEVELS, (accounts, tellers, branches)):
        flag = f"known_{level}"
        unknown = stored(txns.select(key).distinct().join(table, key, "left_anti"), "unknown-keys").withColumn(flag, F.lit(False))
        out = out.join(broadcast_if_small(unknown), key, "left").withColumn(
            flag, F.col(key).isNotNull() & F.coalesce(F.col(flag), F.lit(True))
        )
    return out


def post_balances(txns: DataFrame, accounts: DataFrame, tellers: DataFrame, branches: DataFrame) -> dict:
    """New balance tables and the per-key posting report.

    Returns ``{'accounts', 'tellers', 'branches'}`` with the balance tables
    (other columns unchanged) and ``'report'`` with ``level, id,
    old_balance, new_balance, n_posted`` for every key of every table.
    """
    dist = distinct_transactions(txns)
    tables = {"account": accounts, "teller": tellers, "branch": branches}
    names = {"account": "accounts", "teller": "tellers", "branch": "branches"}
    out: dict = {}
    report = None
    for level, key, bal in LEVELS:
        sums = dist.groupBy(key).agg(F.sum("delta").alias("_sum"), F.count("*").alias("_n"))
        joined = tables[level].join(sums, key, "left")
        joined = joined.withColumns(
            {"_sum": F.coalesce("_sum", F.lit(0)), "_n": F.coalesce("_n", F.lit(0))}
        )
        out[names[level]] = joined.select(
            *[(F.col(bal) + F.col("_sum")).alias(bal) if c == bal else F.col(c) for c in tables[level].columns]
        )
        part = joined.select(
            F.lit(level).alias("level"),
            F.col(key).alias("id"),
            F.col(bal).alias("old_balance"),
            (F.col(bal) + F.col("_sum")).alias("new_balance"),
            F.col("_n").cast("bigint").alias("n_posted"),
        )
        report = part if report is None else report.unionByName(part)
    out["report"] = report
    return out


def ledger_post(
    txns: DataFrame,
    accounts: DataFrame,
    tellers: DataFrame,
    branches: DataFrame,
    history: DataFrame | None = None,
    out_root: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Posts a batch and, with ``out_root``, publishes the new accounts,
    tellers, branches and history tables together under version
    ``batch_id``.  A batch already committed is not posted again, and neither
    is a transaction that ``history`` holds.  Returns the report.
    """
    if history is not None:
        txns = txns.join(history.select("txn_id"), "txn_id", "left_anti")
    res = post_balances(txns, accounts, tellers, branches)
    if out_root is not None:
        spark = txns.sparkSession
        version = batch_id or "batch"
        if not is_committed(spark, out_root, version):
            new_hist = posting_history(txns)
            if history is not None:
                new_hist = history.select(*HISTORY_COLUMNS).unionByName(new_hist)
            publish(
                spark,
                out_root,
                version,
                {
                    "accounts": res["accounts"],
                    "tellers": res["tellers"],
                    "branches": res["branches"],
                    "history": new_hist,
                },
            )
    return res["report"]


def running_balance(accounts: DataFrame, txns: DataFrame, buckets: int = 1024) -> DataFrame:
    """Balance of each account after each of its postings, in ``txn_id`` order.

    A prefix sum split in two so no single account lands in one task:
    postings are cut into ``txn_id`` ranges of about equal counts, and each
    range sums on its own.  The (small) per-account list of range totals meets
    the accounts and gives each range its opening balance, to which the running
    sum within the range is added.  Postings of unknown accounts are left out.
    """
    dist = distinct_transactions(txns)
    cuts = dist.agg(F.percentile_approx("txn_id", [k / buckets for k in range(1, buckets)])).first()[0]
    ranges = Bucketizer(splits=[-math.inf, *sorted({float(c) for c in cuts or [0]}), math.inf], inputCol="_id", outputCol="_b")
    dist = ranges.transform(dist.withColumn("_id", F.col("txn_id").cast("double")))
    totals = dist.groupBy("aid", "_b").agg(F.sum("delta").alias("_t")).join(accounts.select("aid", "abalance"), "aid")
    w_off = Window.partitionBy("aid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.select("aid", "_b", (F.col("abalance") + F.coalesce(F.sum("_t").over(w_off), F.lit(0))).alias("_open"))
    w_run = Window.partitionBy("aid", "_b").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, 0)
    run = dist.withColumn("_run", F.sum("delta").over(w_run)).join(opening, ["aid", "_b"])
    return run.select("txn_id", "aid", "delta", (F.col("_open") + F.col("_run")).cast("bigint").alias("balance_after"))


def key_lookup(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (each row once).  A key that
    ``keys`` repeats often is reduced to one row before the join."""
    return df.join(keys.select(key).distinct(), key, "left_semi")


def ledger_reconcile(txns: DataFrame, accounts: DataFrame, tellers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per level: batch total, the part that posted, the part lost to
    unknown keys and how many transactions named an unknown key.  Postings are
    summed per key before they meet the balance tables."""
    dist, out = distinct_transactions(txns), None
    for (level, key, _), table in zip(LEVELS, (accounts, tellers, branches)):
        sums = dist.groupBy(key).agg(F.sum("delta").alias("_sum"), F.count("*").alias("_n"))
        known = F.coalesce("_known", F.lit(False))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        part = sums.join(table.select(key).distinct().withColumn("_known", F.lit(True)), key, "left").agg(
            total("_sum").alias("batch_total"),
            total(F.when(known, F.col("_sum"))).alias("posted_total"),
            total(F.when(~known, F.col("_sum"))).alias("unknown_total"),
            total(F.when(~known, F.col("_n"))).alias("n_unknown"),
        ).select(F.lit(level).alias("level"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def txn_validation(txns: DataFrame, accounts: DataFrame, tellers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per ``txn_id``: copies delivered, unknown keys, negative delta, validity."""
    per_txn = txns.groupBy("txn_id").agg(
        F.count("*").alias("n_copies"),
        F.first("aid").alias("aid"),
        F.first("tid").alias("tid"),
        F.first("bid").alias("bid"),
        F.first("delta").alias("delta"),
    )
    flagged = with_known_keys(per_txn, txns, accounts, tellers, branches)
    return flagged.select(
        "txn_id",
        "n_copies",
        (~F.col("known_account")).alias("unknown_account"),
        (~F.col("known_teller")).alias("unknown_teller"),
        (~F.col("known_branch")).alias("unknown_branch"),
        (F.col("delta") < 0).alias("negative_delta"),
        (F.col("known_account") & F.col("known_teller") & F.col("known_branch")).alias("valid"),
    )


def ledger_throughput(txns: DataFrame, accounts: DataFrame, tellers: DataFrame, branches: DataFrame) -> DataFrame:
    """Postings per UTC minute of their own timestamps and the successful
    rate per second, failures being postings that name an unknown key."""
    flagged = with_known_keys(distinct_transactions(txns), txns, accounts, tellers, branches)
    failed = ~(F.col("known_account") & F.col("known_teller") & F.col("known_branch"))
    return (
        flagged.groupBy(F.date_trunc("minute", F.col("tstime").cast("timestamp")).alias("minute"))
        .agg(F.count("*").alias("n_total"), F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("n_failed"))
        .withColumn("tps", (F.col("n_total") - F.col("n_failed")) / F.lit(60.0))
    )


# Reference SQL (standard SQL over the input tables, one view per table)
# stating what each ledger report returns; the tests run it on DuckDB.

POSTING_HISTORY_SQL = """
SELECT DISTINCT txn_id, tid, bid, aid, delta, tstime, filler FROM ledger_txns
"""

KEY_LOOKUP_SQL = """
SELECT aid, bid, abalance FROM accounts WHERE aid IN (SELECT aid FROM ledger_txns)
"""

RUNNING_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT txn_id, aid, delta FROM ledger_txns)
SELECT d.txn_id, d.aid, d.delta,
       a.abalance + sum(d.delta) OVER (PARTITION BY d.aid ORDER BY d.txn_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
FROM d JOIN accounts a ON a.aid = d.aid
"""

LEDGER_POST_SQL = """
WITH d AS (SELECT DISTINCT txn_id, aid, tid, bid, delta FROM ledger_txns)
SELECT 'account' AS level, a.aid AS id, a.abalance AS old_balance,
       a.abalance + coalesce(s.t, 0) AS new_balance, coalesce(s.n, 0) AS n_posted
FROM accounts a LEFT JOIN (SELECT aid, sum(delta) AS t, count(*) AS n FROM d GROUP BY aid) s ON s.aid = a.aid
UNION ALL
SELECT 'teller', t.tid, t.tbalance, t.tbalance + coalesce(s.t, 0), coalesce(s.n, 0)
FROM tellers t LEFT JOIN (SELECT tid, sum(delta) AS t, count(*) AS n FROM d GROUP BY tid) s ON s.tid = t.tid
UNION ALL
SELECT 'branch', b.bid, b.bbalance, b.bbalance + coalesce(s.t, 0), coalesce(s.n, 0)
FROM branches b LEFT JOIN (SELECT bid, sum(delta) AS t, count(*) AS n FROM d GROUP BY bid) s ON s.bid = b.bid
"""

LEDGER_RECONCILE_SQL = """
WITH d AS (SELECT DISTINCT txn_id, aid, tid, bid, delta FROM ledger_txns),
f AS (
  SELECT delta,
         aid IN (SELECT aid FROM accounts) AS ka,
         tid IN (SELECT tid FROM tellers) AS kt,
         bid IN (SELECT bid FROM branches) AS kb
  FROM d)
SELECT 'account' AS level, sum(delta) AS batch_total, sum(CASE WHEN ka THEN delta ELSE 0 END) AS posted_total,
       sum(CASE WHEN ka THEN 0 ELSE delta END) AS unknown_total, sum(CASE WHEN ka THEN 0 ELSE 1 END) AS n_unknown FROM f
UNION ALL
SELECT 'teller', sum(delta), sum(CASE WHEN kt THEN delta ELSE 0 END),
       sum(CASE WHEN kt THEN 0 ELSE delta END), sum(CASE WHEN kt THEN 0 ELSE 1 END) FROM f
UNION ALL
SELECT 'branch', sum(delta), sum(CASE WHEN kb THEN delta ELSE 0 END),
       sum(CASE WHEN kb THEN 0 ELSE delta END), sum(CASE WHEN kb THEN 0 ELSE 1 END) FROM f
"""

TXN_VALIDATION_SQL = """
WITH g AS (SELECT txn_id, count(*) AS n_copies, min(aid) AS aid, min(tid) AS tid, min(bid) AS bid,
                  min(delta) AS delta FROM ledger_txns GROUP BY txn_id)
SELECT txn_id, n_copies,
       aid NOT IN (SELECT aid FROM accounts) AS unknown_account,
       tid NOT IN (SELECT tid FROM tellers) AS unknown_teller,
       bid NOT IN (SELECT bid FROM branches) AS unknown_branch,
       delta < 0 AS negative_delta,
       aid IN (SELECT aid FROM accounts) AND tid IN (SELECT tid FROM tellers)
         AND bid IN (SELECT bid FROM branches) AS valid
FROM g
"""

LEDGER_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT txn_id, aid, tid, bid, tstime FROM ledger_txns),
f AS (SELECT date_trunc('minute', tstime) AS minute,
             NOT (aid IN (SELECT aid FROM accounts) AND tid IN (SELECT tid FROM tellers)
                  AND bid IN (SELECT bid FROM branches)) AS failed FROM d)
SELECT minute, count(*) AS n_total, sum(CASE WHEN failed THEN 1 ELSE 0 END) AS n_failed,
       (count(*) - sum(CASE WHEN failed THEN 1 ELSE 0 END)) / 60.0 AS tps
FROM f GROUP BY minute
"""
