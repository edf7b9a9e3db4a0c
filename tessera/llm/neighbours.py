"""Approximate nearest neighbours by a permutation index.

A vector is described by its ``NEAREST`` nearest pivots in order of nearness.
The table is dealt out to shards; each keeps an inverted file that lists, for
every pivot, the vectors that name it and the place they give it.  A query reads
the lists of its own pivots and ranks the shard's vectors by footrule distance:
the sum, over the query's pivots, of the difference in place, where a pivot that
a vector doesn't name counts as last.  The nearest ``SHARE`` of a shard, ties
included, is compared exactly.

Queries meet shards in blocks, so memory depends on neither's number.  On
vectors without any structure 0.9 of the true neighbours need about a fifth to a
third of the table; that, and not clustered data, sets the share.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, usable
from tessera.session import stored

PIVOTS = 512
NEAREST = 64
SHARE = 1 / 3
# A shard compares at least so many vectors exactly.
LEAST = 200
# The pivots are chosen from this many rows; queries that meet a shard at once.
SAMPLE = 4096
BLOCK = 50_000


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` different vectors out of ``SAMPLE`` rows, picked by a hash."""
    picked = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()
    different = np.unique(matrix(picked["embedding"]), axis=0) if picked.num_rows else np.empty((0, 0))
    return np.random.default_rng(1).permutation(different)[:count]


def with_nearest_pivots(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """Adds ``pivots``: the numbers of a vector's nearest pivots, nearest first."""
    nearest = min(nearest, len(pivots))

    def run(batches):
        for batch in batches:
            near = matrix(batch["embedding"]) @ pivots.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :nearest].astype(np.int16)
            offsets = np.arange(len(order) + 1, dtype=np.int32) * nearest
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, order.ravel())],
                                             names=[*batch.schema.names, "pivots"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}, pivots array<smallint>")


class InvertedFile:
    """For each pivot, the vectors that name it and the place they give it."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.nearest = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.members, self.places = np.divmod(by_pivot, self.nearest)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every vector to a query's order of pivots."""
        first, lengths = self.starts[order], self.starts[order + 1] - self.starts[order]
        listed = np.repeat(first - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        own = np.repeat(np.arange(self.nearest), lengths)
        missing = self.nearest - np.arange(self.nearest)
        # A listed vector's difference takes the place of that of one not listed.
        change = np.abs(own - self.places[listed]) - missing[own]
        return missing.sum() + np.bincount(self.members[listed], change, self.size)


def search(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``vectors`` needs vec_id and embedding; ``is_query`` is a condition on its
    rows.  Returns query_id, rank (from 1; ties go to the smaller vec_id), vec_id
    and score.  Rows without an id and vectors that are null, zero, of a rare
    length or hold null or non-finite entries take no part.  A query finds no
    row with its own id.  Tables of few rows are compared exactly.
    """
    sound = usable(vectors.where(F.col("vec_id").isNotNull())).where(F.exists("embedding", lambda x: x != 0))
    sound = sound.withColumn("asks", F.coalesce(is_query, F.lit(False))).select("vec_id", "embedding", "asks")
    pivots = choose_pivots(sound)
    index = stored(with_nearest_pivots(sound, pivots), "permutations")
    n, asked = index.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(math.sqrt(n) / 8)), max(1, math.ceil(asked / BLOCK))

    lot = F.xxhash64("vec_id")
    columns = ["vec_id", "embedding", "pivots"]
    # Both sides' keys need one type: Spark deals out an int and an equal bigint differently.
    shard, block = F.pmod(lot, F.lit(shards)).cast("int"), F.pmod(F.shiftright(lot, 20), F.lit(blocks)).cast("int")
    held = index.select(*columns, shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = index.where("asks").select(
        *columns, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block"))

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_ids": [], "scores": []}
        if held.num_rows and asking.num_rows:
            ids, entries = held["vec_id"].to_numpy(), matrix(held["embedding"])
            lists = InvertedFile(matrix(held["pivots"]).astype(np.int64), len(pivots))
            most = min(len(ids), max(LEAST, math.ceil(SHARE * len(ids)))) - 1
            for query, vector, order in zip(asking["vec_id"].to_numpy(), matrix(asking["embedding"]),
                                            matrix(asking["pivots"]).astype(np.int64)):
                far = lists.footrule(order)
                near = np.flatnonzero((far <= np.partition(far, most)[most]) & (ids != query))
                scores = entries[near] @ vector
                if len(near) > k:
                    best = scores >= np.partition(scores, len(near) - k)[len(near) - k]
                    near, scores = near[best], scores[best]
                top = np.lexsort((ids[near], -scores))[:k]
                found["query_id"].append(query)
                found["vec_ids"].append(ids[near[top]])
                found["scores"].append(scores[top])
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]))

    found = held.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(
        compare, "query_id bigint, vec_ids array<bigint>, scores array<double>")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
