"""User functions callable from queries, and parameterised SQL.

Scalar functions are registered as Arrow-batched pandas UDFs, so they are
called once per batch, not once per row.  User aggregates have a per-row
step, an optional merge and a final step that sees the row count; besides
SQL registration they run as a two-phase job (one state per group and task,
then merged per group) so a hot group is split across tasks.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from typing import Any, Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Makes each DataFrame queryable by name in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, sql: str, args: dict | list | None = None) -> DataFrame:
    """Runs Spark SQL with named (``:name``) or positional (``?``) parameters;
    values are bound, never pasted into the text."""
    return spark.sql(sql, args=args) if args is not None else spark.sql(sql)


def scalar_udf(spark: SparkSession, name: str, fn: Callable[..., Any], return_type: T.DataType):
    """Registers ``fn`` (applied element-wise to each argument's values) as
    SQL function ``name``.  An exception raised by ``fn`` fails the query."""

    def batch(*cols: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) for vals in zip(*cols)], dtype=object)

    udf = F.pandas_udf(batch, return_type)
    spark.udf.register(name, udf)
    return udf


@dataclass
class UserAggregate:
    """An aggregate given as ``init() -> state``, ``step(state, value) ->
    state``, ``merge(a, b) -> state`` and ``final(state, count) -> result``."""

    init: Callable[[], Any]
    step: Callable[[Any, Any], Any]
    final: Callable[[Any, int], Any]
    merge: Callable[[Any, Any], Any] | None = None
    return_type: T.DataType = T.DoubleType()

    def _fold(self, values) -> tuple[Any, int]:
        state, n = self.init(), 0
        for v in values:
            state = self.step(state, v)
            n += 1
        return state, n

    def register(self, spark: SparkSession, name: str):
        """SQL aggregate ``name(col)`` for grouped queries (each group is
        folded in one task)."""

        def agg(values: pd.Series) -> float:
            state, n = self._fold(values.tolist())
            return self.final(state, n)

        udf = F.pandas_udf(agg, self.return_type)
        spark.udf.register(name, udf)
        return udf

    def aggregate(self, df: DataFrame, keys: list[str], col: str, max_open_groups: int = 100_000) -> DataFrame:
        """``keys`` plus ``result`` and ``n_rows``, computed in two phases.

        Each task folds the rows it reads into one state per group and passes
        on the states only, which are then merged per group.  So a hot group
        stays split over all tasks, and no task holds a group's rows.  A task that
        meets more than ``max_open_groups`` groups passes on what it has and
        starts anew; the merge makes up for it.
        """
        if self.merge is None:
            raise ValueError("a two-phase aggregate needs a merge step")
        key_fields = [df.schema[k] for k in keys]
        parts_schema = T.StructType(key_fields + [T.StructField("_state", T.BinaryType()), T.StructField("_n", T.LongType())])
        out_schema = T.StructType(key_fields + [T.StructField("result", self.return_type), T.StructField("n_rows", T.LongType())])
        parts_arrow, out_arrow = to_arrow_schema(parts_schema), to_arrow_schema(out_schema)

        def states(groups: dict) -> pa.RecordBatch:
            rows = [(*key, pickle.dumps(state), n) for key, (state, n) in groups.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), parts_arrow)], schema=parts_arrow)

        def partial(batches):
            groups: dict = {}
            for batch in batches:
                *names, values = (c.to_pylist() for c in batch.columns)
                for key, value in zip(zip(*names) if names else repeat(()), values):
                    state, n = groups.get(key) or (self.init(), 0)
                    groups[key] = self.step(state, value), n + 1
                if len(groups) > max_open_groups:
                    yield states(groups)
                    groups = {}
            if groups:
                yield states(groups)

        def combine(group: pa.Table) -> pa.Table:
            state = reduce(self.merge, (pickle.loads(b) for b in group["_state"].to_pylist()))
            n = sum(group["_n"].to_pylist())
            found = [pa.array([self.final(state, n)], out_arrow.field("result").type), pa.array([n], pa.int64())]
            return pa.Table.from_arrays([group[k].slice(0, 1) for k in keys] + found, schema=out_arrow)

        parts = df.select(*keys, F.col(col).alias("_v")).mapInArrow(partial, parts_schema)
        return parts.groupBy(*keys).applyInArrow(combine, out_schema)
