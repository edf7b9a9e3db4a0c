"""Document quality by a factorisation machine.

A document's features are its hashed words (by share), structure statistics
and its stored length, the last two as bins.  The score is a logistic function
of a bias, linear weights and low-rank interactions between all pairs of
features.  The pairs are summed in linear time: per factor, half of the square
of the sum minus the sum of the squares.

The model has a fixed size.  It is trained on at most ``TRAIN_ROWS`` labelled
documents and then scores every document where it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import slices, text_buffers, word_hashes

TRAIN_ROWS = 10_000
WORD_BINS = 1 << 13
FACTORS = 8
BINS = 16
# Bytes counted per document: what makes up prose, and what gives away markup,
# tables, shouting and filler.
_CLASSES = [np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"#$%&*+=@^~", b"|<>{}[]\\/_", b"'\"()-")]
_STATISTICS = len(_CLASSES) + 5
FEATURES = WORD_BINS + _STATISTICS * BINS


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and n+1 offsets of the texts."""
    data, offsets = text_buffers(batch["text"])
    words, first = word_hashes(data, offsets)
    n, sizes, bytes_ = len(offsets) - 1, np.diff(first), np.maximum(np.diff(offsets), 1)
    pairs, counts = np.unique(np.repeat(np.arange(n), sizes) * WORD_BINS + (words % np.uint64(WORD_BINS)).astype(np.int64),
                              return_counts=True)
    doc = pairs // WORD_BINS
    ends = np.searchsorted(doc, np.arange(n + 1))
    some = np.maximum(sizes, 1)
    most = np.zeros(n)
    np.maximum.at(most, doc, counts)
    shares = [np.diff(np.r_[0, np.cumsum(c[data])][offsets]) / bytes_ for c in _CLASSES]
    shares += [np.diff(ends) / some, most / some]
    levels = [np.sqrt(s) * BINS for s in shares]
    levels += [np.log2(1 + sizes), np.diff(offsets) / some]
    stored = batch["n_chars"].to_numpy(zero_copy_only=False).astype(float)
    levels.append(np.where(np.isnan(stored), 0, 1 + np.log2(1 + np.maximum(np.nan_to_num(stored), 0)) * 0.7))
    bins = np.clip(np.array(levels), 0, BINS - 1).astype(np.int64) + np.arange(_STATISTICS)[:, None] * BINS + WORD_BINS
    index = np.insert(pairs % WORD_BINS, np.repeat(ends[1:], _STATISTICS), bins.T.ravel())
    value = np.insert(counts / np.sqrt(some * most.clip(1))[doc], np.repeat(ends[1:], _STATISTICS), 0.3)
    return index, value, ends + np.arange(n + 1) * _STATISTICS


def margins(model: dict, index: np.ndarray, value: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output before the logistic function, and the factor sums."""
    at = offsets[:-1]
    weighted = model["factors"][index] * value[:, None]
    sums = np.add.reduceat(weighted, at)
    squares = np.add.reduceat((weighted * weighted).sum(axis=1), at)
    linear = np.add.reduceat(model["weights"][index] * value, at)
    return model["bias"] + linear + ((sums * sums).sum(axis=1) - squares) / 2, sums


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 0.1, decay: float = 1e-5) -> dict:
    """Fits the machine to (label, feature numbers, values) by adaptive gradient steps."""
    rng = np.random.default_rng(5)
    labels = np.array([r[0] for r in rows], float)
    share = np.clip(labels.mean() if len(rows) else 0.5, 0.01, 0.99)
    model = {"bias": float(np.log(share / (1 - share))), "weights": np.zeros(FEATURES),
             "factors": rng.normal(0, 0.05, (FEATURES, FACTORS))}
    seen_w, seen_v = np.full(FEATURES, 1e-4), np.full((FEATURES, FACTORS), 1e-4)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), 64):
            part = order[start : start + 64]
            index, value = (np.concatenate([rows[i][k] for i in part]) for k in (1, 2))
            sizes = np.array([len(rows[i][1]) for i in part])
            out, sums = margins(model, index, value, np.r_[0, np.cumsum(sizes)])
            error = np.repeat((_logistic(out) - labels[part]) / len(part), sizes)
            used, place = np.unique(index, return_inverse=True)
            step_w = np.bincount(place, error * value) + decay * model["weights"][used]
            each = (error * value)[:, None] * (np.repeat(sums, sizes, axis=0) - model["factors"][index] * value[:, None])
            step_v = np.stack([np.bincount(place, each[:, f]) for f in range(FACTORS)], axis=1) + decay * model["factors"][used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            model["weights"][used] -= rate * step_w / np.sqrt(seen_w[used])
            model["factors"][used] -= rate / 2 * step_v / np.sqrt(seen_v[used])
    return model


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("n_chars").cast("long").alias("n_chars"))


def _labelled(batches):
    for batch in slices(batches, "text", 1 << 20):
        index, value, offsets = features(batch)
        spans = list(zip(offsets[:-1], offsets[1:]))
        yield pa.record_batch({"quality": batch["quality"], "doc_id": batch["doc_id"],
                               "index": pa.array([index[a:b].astype(np.uint16).tobytes() for a, b in spans], pa.binary()),
                               "value": pa.array([value[a:b].astype(np.float32).tobytes() for a, b in spans], pa.binary())})


def held_out(doc_id) -> F.Column:
    """A fifth of all documents, by their id alone, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """A model trained on labelled documents that are not held out: all of
    them, or ``TRAIN_ROWS`` chosen by a hash.  Without any labels the model
    gives every document the same score of one half."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    rows = _inputs(docs).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _labelled, "quality int, doc_id long, index binary, value binary").collect()
    return train([(r.quality, np.frombuffer(r["index"], np.uint16).astype(np.int64), np.frombuffer(r["value"], np.float32).astype(float))
                  for r in sorted(rows, key=lambda r: r.doc_id)])


def _single(model: dict) -> dict:
    return {k: np.asarray(v, np.float32) for k, v in model.items()}


def _scores(model: dict, batch: pa.RecordBatch) -> np.ndarray:
    index, value, offsets = features(batch)
    return _logistic(margins(model, index, value.astype(np.float32), offsets)[0].astype(float))


def _score(shared):
    def run(batches):
        model = _single(shared.value)
        for batch in slices(batches, "text", 1 << 20):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(_scores(model, batch))})
    return run


def score(docs: DataFrame, model: dict, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from
    ``threshold`` on), one row per input row.  Null and empty texts are scored
    by their structure like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _inputs(docs).mapInArrow(_score(shared), "doc_id long, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: dict, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``threshold``; all columns stay,
    and the rows are filtered where they lie."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        weights = _single(shared.value)
        for batch in batches:
            filled = pa.record_batch({"text": batch["text"].fill_null(""), "n_chars": batch["n_chars"].cast(pa.int64())})
            scores = [_scores(weights, part) for part in slices([filled], "text", 1 << 20)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(run, docs.schema)
