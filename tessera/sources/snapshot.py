"""Copying sets of tables as one published snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.store import publish


def table_snapshot(spark: SparkSession, tables: dict[str, DataFrame], dest: str, version: str = "snapshot") -> DataFrame:
    """Copies every table whole (schema and duplicate rows included) under
    ``dest/version`` and commits them together.  Row counts come from the
    written copies, after the commit, so only complete copies are reported."""
    paths = publish(spark, dest, version, tables)
    out = None
    for name in tables:
        part = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows_copied")).select(
            F.lit(name.lower()).alias("table_name"), "rows_copied"
        )
        out = part if out is None else out.unionByName(part)
    return out
