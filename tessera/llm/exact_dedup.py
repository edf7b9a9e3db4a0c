"""Exact deduplication against an index of texts seen before.

Two texts are equal when they are identical after every run of white space
(space, tab to carriage return) is replaced by one space; null counts as empty.

The distinct digests of earlier documents are kept in an index: a minimal
perfect hash per bucket maps each known digest to a slot of its own, and the
slot holds the full digest and the place of the row that stays.  A lookup reads
one slot and compares all 32 bytes, so a digest that was never indexed is
recognised as new.  New digests are grouped among themselves.

Only digests are shuffled, and they are counted per digest before each
shuffle, so a text that makes up a third of all rows costs one row per task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

# Expected digests per index bucket; a bucket is built and probed in one task.
BUCKET_DIGESTS = 50_000

_INDEX_SCHEMA = "bucket int, sizes binary, bits binary, digests binary, winners binary"


def normalised(text) -> F.Column:
    """Null as empty, and each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def digest(text) -> F.Column:
    return F.unhex(F.sha2(normalised(text), 256))


def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls in a level of ``size`` places."""
    odd = np.uint64(2 * (level // 4) + 1)
    return ((words[:, level % 4] * odd + words[:, (level + 1) % 4] * (odd - np.uint64(1))) % np.uint64(size)).astype(np.int64)


def build_hash(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct digests: the size of each level, its
    occupied places as packed bits, and the slot (0 to n-1) of each digest.

    A digest alone at its place keeps it; the others try the next level.
    """
    slots = np.empty(len(words), np.int64)
    left, base, sizes, bits = np.arange(len(words)), 0, [], []
    while len(left):
        size = len(left) + len(left) // 2
        at = _place(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = base + np.cumsum(alone)[at[placed]] - 1
        base += int(placed.sum())
        sizes.append(size)
        bits.append(np.packbits(alone))
        left = left[~placed]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.empty(0, np.uint8), slots


def find_slots(sizes: np.ndarray, bits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The slot each digest would have; -1 where every level rules it out."""
    slots = np.full(len(words), -1, np.int64)
    left, base, start = np.arange(len(words)), 0, 0
    for level, size in enumerate(sizes):
        end = start + (int(size) + 7) // 8
        taken = np.unpackbits(bits[start:end], count=int(size)).astype(bool)
        at = _place(words[left], level, int(size))
        hit = taken[at]
        slots[left[hit]] = base + np.cumsum(taken)[at[hit]] - 1
        base += int(taken.sum())
        start, left = end, left[~hit]
    return slots


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _build_bucket(rows: pa.Table) -> pa.Table:
    words = _words(rows["digest"])
    sizes, bits, slots = build_hash(words)
    digests, winners = np.empty_like(words), np.empty((len(words), 3), np.int64)
    digests[slots] = words
    winners[slots] = np.column_stack([rows[c].to_numpy() for c in ("id", "row", "copies")])
    return pa.table({"bucket": pa.array([rows["bucket"][0].as_py()], pa.int32()),
                     **{k: pa.array([v.tobytes()], pa.binary())
                        for k, v in {"sizes": sizes, "bits": bits, "digests": digests, "winners": winners}.items()}})


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of an index over distinct digests.

    ``groups`` has digest, id and row (the place of the row that stays) and
    copies.  The result is an ordinary table that can be saved and reused.
    """
    rows = groups.select(F.pmod(F.hash("digest"), F.lit(buckets)).alias("bucket"), "digest", "id", "row", "copies")
    return rows.groupBy("bucket").applyInArrow(_build_bucket, _INDEX_SCHEMA)


def _probe_bucket(asked: pa.Table, index: pa.Table) -> pa.Table:
    known = np.zeros(len(asked), bool)
    winners = np.column_stack([asked["id"].to_numpy(), asked["row"].to_numpy(), np.zeros(len(asked))]).astype(np.int64).reshape(-1, 3)
    if len(asked) and len(index):
        part = {c: np.frombuffer(index[c][0].as_py(), t) for c, t in
                {"sizes": np.int64, "bits": np.uint8, "digests": np.uint64, "winners": np.int64}.items()}
        words, held = _words(asked["digest"]), part["digests"].reshape(-1, 4)
        slots = find_slots(part["sizes"], part["bits"], words)
        known = (slots >= 0) & (held[slots] == words).all(axis=1)
        winners[known] = part["winners"].reshape(-1, 3)[slots[known]]
    return pa.table({"digest": asked["digest"].cast(pa.binary()), "id": winners[:, 0], "row": winners[:, 1],
                     "copies": asked["copies"], "earlier": winners[:, 2], "known": known})


def probe(index: DataFrame, groups: DataFrame, buckets: int) -> DataFrame:
    """``groups`` with the place of the indexed row and its number of copies
    (``earlier``) where the digest is known, and unchanged where it is new."""
    asked = groups.select(F.pmod(F.hash("digest"), F.lit(buckets)).alias("bucket"), "digest", "id", "row", "copies")
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        _probe_bucket, "digest binary, id long, row long, copies long, earlier long, known boolean")


def _per_digest(rows: DataFrame) -> DataFrame:
    """Distinct digests with the first row (smallest id, then row) and a count."""
    return (rows.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("digest", "first.id", "first.row", "copies"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Groups of equal texts over ``docs`` (doc_id, text).

    The documents up to the median doc_id are indexed as history, the later
    ones are looked up in it.  Returns one row per input row: doc_id, keep_id
    (smallest doc_id with the same text), group_size, kept, text_sha256.

    A row without doc_id ranks after all others.  If rows repeat a doc_id and
    its text, one of them is kept.  An empty table gives an empty result.
    """
    last = (1 << 63) - 1
    rows = stored(docs.select("doc_id", F.coalesce("doc_id", F.lit(last)).alias("id"),
                              F.monotonically_increasing_id().alias("row"), digest(F.col("text")).alias("digest")), "digests")
    n, middle = rows.agg(F.count(F.lit(1)), F.percentile_approx("id", 0.5)).first()
    buckets = max(1, math.ceil(n / BUCKET_DIGESTS))
    old = stored(_per_digest(rows.where(F.col("id") <= F.lit(middle))), "history")
    new = _per_digest(rows.where(F.col("id") > F.lit(middle)))
    found = stored(probe(build_index(old, buckets), new, buckets), "found")
    # Later documents take their group from what the lookup found.  Earlier ones
    # only learn how many copies came later.
    later = found.where("known").select("digest", F.col("copies").alias("later"))
    groups = old.join(later, "digest", "left").select(
        "digest", F.lit(False).alias("is_new"), F.struct("id", "row").alias("first"),
        (F.col("copies") + F.coalesce("later", F.lit(0))).alias("group_size"),
    ).unionByName(found.select("digest", F.lit(True).alias("is_new"), F.struct("id", "row").alias("first"),
                               (F.col("copies") + F.col("earlier")).alias("group_size")))
    return rows.withColumn("is_new", F.col("id") > F.lit(middle)).join(groups, ["digest", "is_new"]).select(
        "doc_id", F.when(F.col("first.id") < last, F.col("first.id")).alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier doc_id already has; all
    columns stay.  Rows are matched by doc_id and text, so a doc_id shared by
    different texts loses none of them."""
    winners = exact_groups(docs).where("kept").select(F.unhex("text_sha256").alias("digest"), F.col("doc_id").alias("id"))
    rows = docs.select(F.struct("*").alias("doc"), digest(F.col("text")).alias("digest"), F.col("doc_id").alias("id"))
    first = Window.partitionBy("digest", "id").orderBy("digest")
    return (rows.join(winners.withColumnRenamed("digest", "d").withColumnRenamed("id", "i"),
                      (F.col("digest") == F.col("d")) & F.col("id").eqNullSafe(F.col("i")), "left_semi")
            .withColumn("nth", F.row_number().over(first)).where("nth = 1").select("doc.*"))
