"""Runs of repeating words, found by catching squares in dyadic blocks.

A run is a stretch of words with a period that its neighbours don't continue.
Once a block of 2^k words is complete, a catcher is set on it: as words are
appended, the last 2^k words are compared with the block, until the distance p
between the two reaches the block's length.  A match at distance p is a square,
p words twice in a row.  Blocks of one size start half a size apart, so a run of
four periods p holds a whole block of the one size between p and 2p and its
repetition, and the block's catcher meets nothing before distance p.  So a
block's first match suffices, each size compares every word once, and squares
of one period that touch merge into one run.

A task keeps a hash of the last 2^k words at each place and doubles k, so the
catchers of all blocks of one size advance together, over many texts at once.
Hashes only propose: a run's ends are found by comparing words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mixed, slices

# A run has at least so many periods and words.
PERIODS = 4
WORDS = 6

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common at their start."""
    at, step, most = 0, 16, min(len(left), len(right))
    while at < most:
        differ = left[at : min(at + step, most)] != right[at : min(at + step, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return most


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of each run of ``words``, sorted by start
    and period.  No text is longer than ``longest`` words; texts are parted by
    numbers that occur once, one of them at either end."""
    runs: dict[tuple[int, int], int] = {}
    hashes, size = mixed(words.astype(np.uint64)), 1
    while 4 * size <= longest:
        half, size = size, 2 * size
        hashes = mixed(hashes[:-half] * _FACTOR + hashes[half:])
        halves = np.r_[hashes, np.zeros(-len(hashes) % half, np.uint64)].reshape(-1, half)
        matches = halves[1:] == halves[:-1, :1]  # a block, and windows half a size to a size further on
        caught = np.flatnonzero(matches.any(axis=1))
        merged: dict[int, int] = {}  # by period, where its last run stops repeating
        for block, p in zip((caught * half).tolist(), (matches[caught].argmax(axis=1) + half).tolist()):
            if merged.get(p, -1) > block:
                continue
            ahead = equal_words(words[block:], words[block + p :])
            behind = equal_words(words[:block][::-1], words[: block + p][::-1])
            merged[p] = block + ahead
            if behind + ahead + p >= max(WORDS, PERIODS * p):
                # A multiple of the period has the same ends and comes later.
                runs.setdefault((block - behind, behind + ahead + p), p)
    return sorted((start, length, p) for (start, length), p in runs.items())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeating words of every text, and the text without repeats.

    ``docs`` needs doc_id and text.  Words are parted by ASCII white space and
    numbered from 0.  Returns a row per input row: doc_id; ``runs``, an array of
    (start, length, period) by start and period, of at least ``PERIODS`` periods
    and ``WORDS`` words; ``collapsed``, the words joined by one space, without
    those that repeat an earlier period of a run.  A null text counts as empty;
    repeated rows are judged each on its own.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches):
        for piece in slices(batches, "text", limit=2 << 20):
            texts = [t.as_py().split() for t in piece["text"].cast(pa.large_binary())]
            codes = {w: i for i, w in enumerate(set().union(*texts))}
            sizes = np.array([len(t) for t in texts])
            first = np.r_[0, np.cumsum(sizes + 1)] + 1  # a parting number stands before each text and at the end
            words = np.arange(len(codes), len(codes) + first[-1], dtype=np.int64)
            for at, text in zip(first.tolist(), texts):
                words[at : at + len(text)] = list(map(codes.__getitem__, text))
            found, kept = find_runs(words, int(sizes.max(initial=0))), np.ones(len(words), bool)
            for start, length, p in found:
                kept[start + p : start + length] = False
            starts = np.array([r[0] for r in found], np.int64)
            ends = np.searchsorted(starts, first).astype(np.int32)
            owner = np.searchsorted(first, starts, "right") - 1
            columns = [starts - first[owner], *(np.array([r[k] for r in found], np.int64) for k in (1, 2))]
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(run_type)))
            collapsed = [b" ".join(t if a == b else [w for w, k in zip(t, kept[at : at + len(t)]) if k])
                         for t, at, a, b in zip(texts, first.tolist(), ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], runs, pa.array(collapsed, pa.binary()).view(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``: how many runs it has, its longest one (ties: the
    first, then the shortest period; nulls without runs), and digests of all
    runs, a line each, and of the text without repeats."""
    best = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"), F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.shorter") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
