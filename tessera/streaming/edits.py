"""Applying road edits as they arrive, one committed layer version per
micro-batch.

Each micro-batch reads the newest committed layer version, applies its
edits in ``edit_id`` order and publishes version ``<batch_id>`` with the
tiles it made dirty.  A replayed batch whose version is already committed
is skipped, so no edit applies twice.  Insert ids continue from the
initial max fid by accepted-insert rank across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import edits as Ed
from tessera.plans import edit_jobs as EJ
from tessera.session import read_table, scratch_path
from tessera.sources.store import committed_versions, is_committed, publish, read_committed
from tessera.streaming.common import run_to_end, stream_table


def _version(batch_id: int) -> str:
    return f"v{batch_id + 1:09d}"


def start_applying(spark: SparkSession, edits: DataFrame, roads: DataFrame, root: str):
    initial_max = roads.agg(F.max("fid")).collect()[0][0] or 0
    if not committed_versions(spark, root):
        publish(
            spark, root, _version(-1),
            {"road_lines": roads, "meta": spark.createDataFrame([(initial_max,)], "next_base bigint")},
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        if is_committed(spark, root, version):
            return
        current = read_committed(spark, root, "road_lines")
        next_base = read_committed(spark, root, "meta").collect()[0][0]
        judged = Ed.judge_edits(batch, "road_lines", current, max_fid=next_base).persist()
        layer = Ed.apply_edits(current, judged, Ed.wkb_of)
        n_ins = judged.filter(F.col("new_fid").isNotNull()).count()
        dirty = EJ.dirty_tiles(batch, {"road_lines": current}, judged={"road_lines": judged})
        publish(
            spark, root, version,
            {
                "road_lines": layer,
                "dirty_tiles": dirty,
                "meta": spark.createDataFrame([(next_base + n_ins,)], "next_base bigint"),
            },
        )
        judged.unpersist()

    return (
        edits.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def edit_stream_apply(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streams ``feature_edits`` onto ``road_lines``; returns the final layer."""
    root = root or scratch_path(spark, "edit-stream")
    roads = read_table(spark, base, "road_lines")
    edits = read_table(spark, base, "feature_edits")
    feed = stream_table(spark, base, "feature_edits", edits.schema)
    run_to_end(start_applying(spark, feed, roads, root))
    return read_committed(spark, root, "road_lines")
