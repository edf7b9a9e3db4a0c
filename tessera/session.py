"""Session-level helpers: reading tables, cutting lineage, sized broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast to every task.  The
# driver holds such a side whole, as rows and as a hash table, and a job may have
# several at once.
BROADCAST_MAX_ROWS = 200_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  On a cluster, jobs that need durable
    intermediate state refuse to run without one rather than fall back to a
    machine-local folder; a local-mode session gets a fresh folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
            )
        # A single-machine session has no shared storage to name; use a
        # fresh folder of its own.
        path = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint directory and truncates its plan,
    so a lost executor recomputes from the checkpoint, not from the source.

    The rows are persisted while the checkpoint is written: a reliable
    checkpoint otherwise computes its input twice (once for the job that
    triggers it, once to write the files).
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint directory and reads it
    back: its rows are computed once, later steps read only the columns they
    need, and a lost executor costs a reread instead of a recomputation."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when ``df`` is proven to hold at most ``max_rows``.

    The count runs as its own job; beyond the bound the plain DataFrame is
    returned and the planner keeps a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
