"""Whitening embeddings by an exact, bit-sliced scatter matrix.

Entries become whole steps of 1/``STEPS``.  Within a task, each dimension's
steps are shifted to start at zero and cut into bit planes, and a plane's bits
over all rows are packed into words.  The sum of products of two dimensions is
then the sum, over pairs of planes, of 2^(a+b) times the number of bits set in
both, so no product is ever rounded.  Tasks send sums of whole numbers; centring
is done on them before anything becomes a double.  What reaches the driver has
one number per pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.vectors import matrix, usable
from tessera.session import stored

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 32
# Rows packed at once, and the smallest eigenvalue, against the largest, that
# counts as variance rather than rounding.
ROWS = 8192
LEAST = 1e-12


def steps(vectors: np.ndarray) -> np.ndarray:
    """Each entry in whole steps, without the common origin.  Entries beyond
    2^53 steps have no exact number and make an error."""
    x = np.floor(vectors * STEPS)
    if len(x) and np.abs(x).max() > 2.0**53:
        raise OverflowError("an embedding's entry is too large for whole steps")
    return x.astype(np.int64)


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column of ``x``, and of the products of each two
    columns, as Python integers."""
    n, d = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    planes = max(1, int(shifted.max()).bit_length())
    bits = np.zeros((d * planes, -(-n // 64) * 64), np.uint8)
    for b in range(planes):
        bits[b::planes, :n] = ((shifted >> np.uint64(b)) & np.uint64(1)).T
    words = np.packbits(bits, axis=1).view(np.uint64)
    both = np.zeros((d * planes, d * planes), np.int64)
    for k, plane in enumerate(words):
        both[k, k:] = np.bitwise_count(words[k:] & plane).sum(axis=1)
    both = np.maximum(both, both.T).reshape(d, planes, d, planes)
    weights = np.array([1 << b for b in range(planes)], object)
    products = sum((both[:, a, :, b].astype(object) * (weights[a] * weights[b])
                    for a in range(planes) for b in range(planes)), np.zeros((d, d), object))
    ones = np.diagonal(np.diagonal(both, axis1=0, axis2=2), axis1=0, axis2=1)  # a plane's own bits
    sums, low = ones.astype(object) @ weights, low.astype(object)
    return sums + n * low, products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _totals(parts: DataFrame) -> list:
    """The sums, place by place, of the arrays that tasks have sent."""
    rows = parts.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("part")).collect()
    return [r.part for r in sorted(rows, key=lambda r: r.at)]


@dataclass
class Whitening:
    """``n`` vectors, per-dimension sums of steps (without the origin), a unit
    column per component, and the components' eigenvalues and shares."""

    n: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits the whitening to all usable vectors of ``vectors`` (embedding);
    None if there are none.  Components without variance are left out."""

    def run(batches):
        n, sums, products = 0, 0, 0
        for batch in batches:
            x = steps(matrix(batch["embedding"]))
            for at in range(0, len(x), ROWS):
                s, p = scatter(x[at : at + ROWS])
                n, sums, products = n + len(x[at : at + ROWS]), sums + s, products + p
        if n:
            out = [n, *sums, *products[np.triu_indices(len(sums))]]
            yield pa.record_batch({"sums": pa.array([[Decimal(int(v)) for v in out]], pa.list_(pa.decimal128(38, 0)))})

    totals = _totals(vectors.select("embedding").mapInArrow(run, "sums array<decimal(38,0)>"))
    if not totals:
        return None
    n, *rest = map(int, totals)
    d = int((np.sqrt(8 * len(rest) + 9) - 3) / 2 + 0.5)
    sums, upper = rest[:d], np.triu_indices(d)
    v = np.zeros((d, d))
    for i, j, p in zip(*upper, rest[d:]):
        v[i, j] = v[j, i] = (n * p - sums[i] * sums[j]) / (n * n)
    values, axes = np.linalg.eigh(v)
    values, axes = values[::-1], axes[:, ::-1]
    held = np.flatnonzero(values > max(LEAST * values[0], 0.0))[:components]
    return Whitening(n, sums, axes[:, held], values[held], values[held] / np.trace(v) if len(held) else values[held])


def transform(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Adds ``deviation`` (the sum over dimensions of the squared distance from
    the mean in steps, times n squared; null where it needs more than 64 bits)
    and ``whitened`` (an entry per component) to usable vectors."""
    schema = T.StructType([*vectors.schema, T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    n, sums, scale = model.n, np.array(model.sums, object), model.axes / np.sqrt(model.values)

    def run(batches):
        for batch in batches:
            x = steps(matrix(batch["embedding"]))
            far = n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
            kind = np.int64 if far * far * len(sums) < 1 << 63 else object
            centred = x.astype(kind) * n - sums.astype(kind)
            squares = [int(s) for s in (centred * centred).sum(axis=1)]
            white = (centred.astype(np.float64) / n) @ scale
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s if s < 1 << 63 else None for s in squares], pa.int64()),
                 pa.ListArray.from_arrays(offsets, white.ravel())], names=schema.names)

    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the
    identity, measured on the rows themselves: first their mean, then products
    of centred entries."""
    def summed(of):
        def run(batches):
            total = 0
            for batch in batches:
                if batch.num_rows:
                    total = total + of(matrix(batch["whitened"]))
            if np.ndim(total):
                yield pa.record_batch({"sums": pa.array([total], pa.list_(pa.float64()))})

        return np.array(_totals(whitened.select("whitened").mapInArrow(run, "sums array<double>")))

    n, *sums = summed(lambda w: np.r_[len(w), w.sum(axis=0)])
    mean = np.array(sums) / n
    products = summed(lambda w: ((w - mean).T @ (w - mean)).ravel()) / n
    return float(np.abs(products.reshape(len(mean), -1) - np.eye(len(mean))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row per usable vector (vec_id, embedding) and component.

    Returns vec_id, component (from 1, by falling variance), n, deviation,
    whitened, explained (the component's share of all variance) and
    identity_error.  Vectors that are null, empty, of a rare length or hold null
    or non-finite entries are left out; repeated rows count as often as they
    occur.  Without usable vectors, or if all are equal, there are no rows.
    """
    sound = usable(vectors).select("vec_id", "embedding")
    model = fit(sound, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    rows = stored(transform(sound, model).drop("embedding"), "whitened")
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(rows)).alias("identity_error"))
