"""Posting a transaction feed continuously, exactly once across restarts.

The postings committed so far are the state: a micro-batch posts only ids that
they don't hold, so a resubmitted copy posts once even when it arrives in a
later micro-batch.  Nothing is kept in executors between batches.
Each micro-batch publishes its postings as version ``b<n>`` under
``postings`` (a fresh attempt folder and then a commit marker): a batch
replayed after a restart finds its commit and writes nothing, an
unfinished one is written again as a new attempt, so nothing is posted
twice, nothing is lost and nothing is deleted.  Balances
are the opening balances plus the sums of all written postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import ledger as L
from tessera.session import read_table, scratch_path
from tessera.sources.store import publish, read_all_committed
from tessera.streaming.common import run_to_end, stream_table, unseen


def start_posting(spark: SparkSession, feed: DataFrame, root: str):
    """Starts the posting stream over ``feed`` (a streaming DataFrame)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, read_all_committed(spark, f"{root}/postings", "rows"), ["txn_id"])
        publish(spark, f"{root}/postings", f"b{batch_id:012d}", {"rows": new.select(*L.HISTORY_COLUMNS)})

    return (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def posted_balances(spark: SparkSession, root: str, accounts, tellers, branches) -> DataFrame:
    """The ledger report from everything the stream has posted so far."""
    postings = read_all_committed(spark, f"{root}/postings", "rows")
    return L.post_balances(postings, accounts, tellers, branches)["report"]


def ledger_post_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streams ``ledger_txns`` into postings and returns the balances report."""
    root = root or scratch_path(spark, "ledger-stream")
    txns = read_table(spark, base, "ledger_txns")
    feed = stream_table(spark, base, "ledger_txns", txns.schema)
    run_to_end(start_posting(spark, feed, root))
    return posted_balances(
        spark, root, read_table(spark, base, "accounts"), read_table(spark, base, "tellers"),
        read_table(spark, base, "branches"),
    )
