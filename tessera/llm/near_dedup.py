"""Near-duplicate documents: MinHash bands and sequential Bayesian verification.

A document is the set of its distinct five-word shingles; two documents are
linked when the Jaccard similarity of their sets reaches a threshold.

1. One pass over the texts gives each document a digest of its set and 32 band
   keys of five minimum hashes.  Documents with equal sets become one set.
2. Sets that share a band key form a bucket.  Buckets with the same members
   are kept once.  A pair at the default threshold shares no bucket with a
   probability of 3 in a million.
3. Within a bucket, pairs are compared by batches of minimum hashes.  After
   each batch a pair is dropped when the posterior probability that it reaches
   the threshold is below ``MISS``.  The survivors are verified on the full
   sets.  Only links that join two groups are returned, so a bucket yields
   fewer links than it has members, however similar they are.
4. Connected components of the links are found by rounds of joins.

A large bucket is cut into blocks, and each pair of blocks is a task of its
own, so no task holds more than two blocks and no pair is left out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import digest
from tessera.llm.words import mixed, shingle_hashes, shingle_sets, slices, text_buffers, word_hashes
from tessera.session import stored

BANDS, ROWS = 32, 5
PERCENT = 80
MISS = 1e-6
BATCH = 32
# A block holds about so many sets and so many shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20

_TURNS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum hashes of consecutive non-empty sets: one row per set."""
    out = np.empty((len(starts), len(_TURNS)), np.uint32)
    for k, turn in enumerate(_TURNS if len(starts) else ()):
        out[:, k] = np.minimum.reduceat(hashes * turn, starts) >> np.uint64(32)
    return out


def _describe(batches):
    """doc_id, digest, n_shingles, set_id (null without words) and band keys per text."""
    for batch in slices(batches, "text", 1 << 20):
        hashes, offsets = shingle_hashes(*word_hashes(*text_buffers(batch["text"])))
        sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        minima = signatures(hashes, offsets[:-1][full]).astype(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.full((len(full), BANDS), 1, np.uint64) * np.arange(BANDS, dtype=np.uint64)
        for r in range(ROWS):
            keys = mixed(keys ^ minima[:, :, r]) + np.uint64(r)
        ends = np.r_[0, np.cumsum(np.where(sizes > 0, BANDS, 0))]
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "digest": batch["digest"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64))),
        })


def _read_sets(batches):
    """The shingles of each set; rows that repeat a doc_id and its text give one."""
    seen: set[bytes] = set()
    for batch in slices(batches, "text", 1 << 20):
        new = []
        for i, set_id in enumerate(batch["set_id"].to_pylist()):
            if set_id not in seen:
                seen.add(set_id)
                new.append(i)
        if len(new) < batch.num_rows:
            batch = batch.take(pa.array(new, pa.int64()))
        yield pa.record_batch({"set_id": batch["set_id"],
                               "shingles": pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())})


def fewest_matches(percent: int, miss: float = MISS) -> np.ndarray:
    """For each number of compared hashes, the fewest matches with which the
    similarity still reaches ``percent`` with a posterior probability of at
    least ``miss``.  The prior is uniform, so the posterior after m of n matches
    exceeds t as often as n + 1 trials at rate t give m successes or fewer."""
    t, total, out = percent / 100, BANDS * ROWS, []
    for n in range(total + 1):
        below = np.cumsum([math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        out.append(int(np.searchsorted(below, miss)))
    return np.array(out)


def links_within(sets: list[np.ndarray], sides: np.ndarray, percent: int, fewest: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a bucket (or of two of its blocks,
    where only pairs from different sides are compared)."""
    sizes = np.array([len(s) for s in sets])
    minima = signatures(np.concatenate(sets), np.r_[0, np.cumsum(sizes)[:-1]])
    group, found, both = np.arange(len(sets)), [], len(set(sides.tolist())) > 1
    for a in range(len(sets) - 1):
        near = np.arange(a + 1, len(sets))
        ok = (group[near] != group[a]) & (100 * np.minimum(sizes[near], sizes[a]) >= percent * np.maximum(sizes[near], sizes[a]))
        if both:
            ok &= sides[near] != sides[a]
        near = near[ok]
        matches = np.zeros(len(near), np.int64)
        for s in range(0, minima.shape[1], BATCH):
            if not len(near):
                break
            matches += (minima[near, s : s + BATCH] == minima[a, s : s + BATCH]).sum(axis=1)
            alive = matches >= fewest[min(s + BATCH, minima.shape[1])]
            near, matches = near[alive], matches[alive]
        near = near[np.argsort(-matches, kind="stable")]
        while len(near):
            now, near = near[:16], near[16:]
            other = np.concatenate([sets[j] for j in now])
            at = np.searchsorted(sets[a], other)
            hit = sets[a][np.minimum(at, sizes[a] - 1)] == other
            shared = np.add.reduceat(hit.astype(np.int64), np.r_[0, np.cumsum(sizes[now])[:-1]])
            for j in now[100 * shared >= percent * (sizes[a] + sizes[now] - shared)]:
                if group[j] != group[a]:
                    found.append((a, int(j)))
                    group[group == group[j]] = group[a]
            near = near[group[near] != group[a]]
    return found


def _link(percent: int):
    fewest = fewest_matches(percent)

    def run(batches):
        held, known, current = [], set(), None

        def finish():
            found = links_within([np.frombuffer(r[2], np.uint64) for r in held], np.array([r[0] for r in held]), percent, fewest)
            return pa.record_batch({"a": pa.array([held[i][1] for i, _ in found], pa.binary()),
                                    "b": pa.array([held[j][1] for _, j in found], pa.binary())})

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("key", "left", "right", "side", "set_id", "shingles")]
            for key, left, right, *row in zip(*columns):
                if (key, left, right) != current:
                    if len(held) > 1:
                        yield finish()
                    held, known, current = [], set(), (key, left, right)
                if row[1] not in known:  # several tasks may have read the same set
                    known.add(row[1])
                    held.append(row)
        if len(held) > 1:
            yield finish()

    return run


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, root) per node,
    root being the component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  The
    number of rounds grows with the logarithm of the component's size.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = stored(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicates over ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (doc_id is that one).  A
    text without words (or null) is linked with nothing.  Rows without doc_id
    take part, but never name a component; where no row of a component has a
    doc_id, component_id is null and all of them are kept.  A doc_id may stand
    for several texts: each set is read from one text, found by both.
    """
    return _judged(docs, percent).drop("digest")


def _judged(docs: DataFrame, percent: int) -> DataFrame:
    """The rows of ``near_duplicates`` with the digests of their texts."""
    texts = docs.select("doc_id", digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    described = stored(texts.mapInArrow(_describe, "doc_id long, digest binary, n_shingles long, set_id binary, keys array<long>"), "sets")
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first"), F.any_value("n_shingles").alias("n"), F.any_value("keys").alias("keys"))
    sets = stored(sets.select("set_id", F.col("first.doc_id").alias("id"), F.col("first.digest").alias("source"), "n", "keys"), "distinct-sets")

    members = sets.select("set_id", "n", F.posexplode("keys").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"),
        F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y")).where("size > 1")
    # Buckets with the same members: the first band's is enough.
    buckets = buckets.groupBy("size", "shingles", "x", "y").agg(F.min(F.struct("band", "key")).alias("first")).select(
        "first.*", F.greatest(F.ceil(F.col("size") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = stored(members.join(buckets, ["band", "key"]).withColumn("own", own).select(
        "set_id", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "set_id", F.col("key"), F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
        (F.col("own") > F.col("other")).cast("int").alias("side")), "buckets")

    wanted = dealt.select("set_id").distinct().join(sets.select("set_id", "id", "source"), "set_id")
    chosen = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("source"))).select("set_id", "text")
              .mapInArrow(_read_sets, "set_id binary, shingles binary"))
    tasks = dealt.join(chosen, "set_id").repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
    grouped = components(tasks.mapInArrow(_link(percent), "a binary, b binary"))

    named = grouped.join(sets.select(F.col("set_id").alias("node"), "id"), "node")
    roots = named.groupBy("root").agg(F.min("id").alias("component_id"))
    of_set = grouped.join(roots, "root").select(F.col("node").alias("set_id"), "component_id")
    of_set = sets.select("set_id", "id").join(of_set, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "id").alias("component_id"))
    joined = described.select("doc_id", "digest", "n_shingles", "set_id").join(of_set, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "digest", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates (the one with
    the smallest doc_id); all columns stay.  Rows are matched by doc_id and
    text, so a row leaves others without doc_id, or with the same one, alone."""
    gone = _judged(docs, percent).where("NOT kept").select(F.col("doc_id").alias("i"), F.col("digest").alias("d")).distinct()
    return (docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), digest(F.col("text")).alias("digest"))
            .join(gone, F.col("id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d")), "left_anti").select("doc.*"))
