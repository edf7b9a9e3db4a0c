"""Versioned outputs with all-or-nothing publication and no deletes.

A job writes every output of one version into a fresh attempt folder,
``<root>/<version>/<attempt>/<name>``, and only then writes the commit
marker ``<root>/_commits/<version>`` naming that attempt.  Readers follow
the markers, so a job stopped half way leaves nothing visible, a rerun of a
committed version is skipped, and a rerun of an unfinished one writes a new
attempt beside the abandoned files instead of deleting anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    return path_exists(spark, f"{root}/_commits/{version}/_SUCCESS")


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    return [v for v in list_names(spark, f"{root}/_commits") if is_committed(spark, root, v)]


def next_version(spark: SparkSession, root: str) -> str:
    """A version name that sorts after all committed ones."""
    return f"{len(committed_versions(spark, root)) + 1:08d}"


def committed_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """``version -> attempt`` for every committed version (one small read)."""
    versions = committed_versions(spark, root)
    if not versions:
        return {}
    rows = spark.read.json([f"{root}/_commits/{v}" for v in versions]).select("version", "attempt").collect()
    return {r.version: r.attempt for r in rows}


def output_path(root: str, version: str, attempt: str, name: str) -> str:
    return f"{root}/{version}/{attempt}/{name}"


Writer = Callable[[str], None]


def publish(
    spark: SparkSession, root: str, version: str, frames: dict[str, DataFrame | Writer]
) -> dict[str, str]:
    """Writes each output into a new attempt folder, then commits the version.

    A value is a DataFrame (written as Parquet) or a function that writes to
    the path it is given.  Nothing is overwritten or deleted.  Returns the
    paths of the committed outputs (those of an earlier commit if the
    version was already committed).
    """
    done = committed_attempts(spark, root)
    if version in done:
        return {name: output_path(root, version, done[version], name) for name in frames}
    attempt = uuid.uuid4().hex
    paths = {name: output_path(root, version, attempt, name) for name in frames}
    for name, out in frames.items():
        if callable(out) and not isinstance(out, DataFrame):
            out(paths[name])
        else:
            out.write.mode("errorifexists").parquet(paths[name])
    marker = spark.createDataFrame(
        [(version, attempt, ",".join(sorted(frames)))], "version string, attempt string, outputs string"
    )
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{version}")
    return paths


def read_committed(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Output ``name`` of the given (default: newest) committed version."""
    done = committed_attempts(spark, root)
    if version is None:
        if not done:
            raise FileNotFoundError(f"no committed version under {root}")
        version = sorted(done)[-1]
    elif version not in done:
        raise FileNotFoundError(f"version {version} under {root} is not committed")
    return spark.read.parquet(output_path(root, version, done[version], name))


def read_all_committed(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """Output ``name`` of every committed version, as one DataFrame."""
    done = committed_attempts(spark, root)
    if not done:
        return None
    paths = [output_path(root, v, a, name) for v, a in sorted(done.items())]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)
