"""Streaming jobs across restarts: the end state equals the batch job."""

import os
from tessera.streaming import ledger as LS


def test_streamed_tables_may_be_folders_of_files(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name, files in (("ledger_txns", 3), ("accounts", 2), ("tellers", 1), ("branches", 1)):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(files).write.parquet(f"{folder}/{name}.parquet")
    got, want = LS.ledger_post_stream(spark, folder), LS.ledger_post_stream(spark, sf001)
    assert got.where("n_posted > 0").count() > 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_posted_ids_are_known_from_committed_batches(spark, sf001, tmp_path):
    LS.ledger_post_stream(spark, os.path.join(os.path.dirname(sf001), "sf0.001"), str(tmp_path))
    assert os.listdir(tmp_path / "postings/_commits") and not os.path.exists(tmp_path / "_checkpoint/state")
