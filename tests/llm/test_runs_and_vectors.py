"""Runs of repeating words, neighbour search and whitening against plain versions.

Texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm import neighbours, periodic_runs, whitening


def plain_runs(words):
    """Every maximal stretch with smallest period q, at least 4 q and 6 words long."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def repeating_texts():
    rng = random.Random(3)
    yield from [None, "", " \t\n", "a", "a a a a a", "a a a a a a", " ".join("ab" * 3), " ".join("ab" * 4), " ".join("aab" * 9), "a " * 3000]
    yield " ".join(["long", "é", "x\x0by"] * 400 + ["stop"] + ["x"] * 7)
    for _ in range(300):
        words = []
        while len(words) < rng.choice([5, 30, 200]):
            part = [rng.choice("abcA") for _ in range(rng.randint(1, 12))]
            words += (part * 9)[: rng.randint(1, len(part) * rng.choice([1, 5, 8]))]
        yield rng.choice([" ", "  \n"]).join(words)


@pytest.fixture(scope="module")
def repeating(spark):
    texts = dict(enumerate(repeating_texts()))
    rows = [(i, t, "s", 1) for i, t in texts.items()] + [(None, "b " * 8, "s", 1)] * 2
    return texts, spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)


def test_runs_of_repeating_words(repeating):
    texts, frame = repeating
    rows = periodic_runs.periodic_runs(frame).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = ("b " * 8 if r.doc_id is None else texts[r.doc_id] or "").encode().split()
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want, (r.doc_id, words)
        gone = {i for s, length, q in want for i in range(s + q, s + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_longest_run(repeating):
    texts, frame = repeating
    for r in periodic_runs.run_report(frame.where("doc_id is not null")).collect():
        want = plain_runs((texts[r.doc_id] or "").encode().split())
        s, length, q = min(want, key=lambda x: (-x[1], x[0], x[2])) if want else (None,) * 3
        assert (r.n_runs, r.start, r.length, r.period) == (len(want), s, length, q)
        assert r.exponent_milli == (1000 * length // q if want else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in want).encode()).hexdigest()


VECTORS = "vec_id long, embedding array<float>, rank int"


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert neighbours.search(none, none.vec_id % 20 == 0).count() == whitening.whiten(none).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1)], VECTORS)
    assert neighbours.search(alone, alone.vec_id % 20 == 0).count() == whitening.whiten(alone).count() == 0
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_report(texts).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    entries = rng.normal(size=(6000, 40))
    entries[::3] = entries[0] + 0.05 * rng.normal(size=(2000, 40))  # a third of all rows lies in one place
    entries[100:140] = entries[100]
    entries = (entries / np.linalg.norm(entries, axis=1)[:, None]).astype(np.float32)
    bad = [None, [], [0.0] * 40, [1.0] * 7, [float("nan")] + [1.0] * 39, [float("-inf")] + [1.0] * 39, [None] + [1.0] * 39]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(entries)] + [(20 * (400 + i), v, 1) for i, v in enumerate(bad)]
    return entries.astype(np.float64), spark.createDataFrame(rows, VECTORS).repartition(5)


@pytest.fixture
def many_partitions(spark):
    """As on a cluster, where each shard may be a partition of its own."""
    changed = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_neighbours_match_a_full_comparison(vectors, many_partitions):
    entries, frame = vectors
    found = {}
    for r in neighbours.search(frame, frame.vec_id % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 6000, 20))
    hits = 0
    for q, ranked in found.items():
        scores = entries @ entries[q]
        got = [ranked[k] for k in range(1, 21)]
        assert all(v != q and math.isclose(s, scores[v], rel_tol=1e-12) for v, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and len({v for v, _ in got}) == 20
        scores[q] = -9
        hits += sum(s >= np.sort(scores)[-20] - 1e-12 for _, s in got)
    assert hits >= 0.9 * 20 * len(found)


def test_few_vectors_are_compared_exactly(vectors):
    entries, frame = vectors
    few = frame.where("vec_id < 150")
    for r in neighbours.search(few, few.vec_id == 100, k=500).collect():
        order = sorted((v for v in range(150) if v != 100), key=lambda v: (-round(float(entries[v] @ entries[100]), 12), v))
        assert order[r.rank - 1] == r.vec_id


def test_footrule_counts_missing_pivots_as_last():
    orders = np.array([[0, 1, 2], [2, 1, 0], [3, 4, 5], [1, 0, 6]])
    assert neighbours.InvertedFile(orders, 7).footrule(np.array([0, 1, 2])).tolist() == [0, 4, 6, 3]


@pytest.mark.parametrize("size", [1, 3000, 10**12])
def test_bit_planes_give_exact_products(size):
    x = np.random.default_rng(size).integers(-size, size + 1, (130, 5))
    sums, products = whitening.scatter(x)
    whole = x.astype(object)
    assert (sums == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def test_whitening_against_exact_fractions(vectors):
    entries, frame = vectors
    rows = whitening.whiten(frame.union(frame.where("vec_id = 2"))).collect()
    # A row that occurs twice, and the zero vector, which has a place like any other.
    x = np.floor(np.vstack([entries, entries[2:3], np.zeros((1, 40))]) * 64).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    v = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(v)
    assert len(rows) == 32 * n
    for r in random.Random(1).sample(rows, 2000):
        own = x[r.vec_id if r.vec_id < 6000 else -1]
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums)))
        assert r.explained == pytest.approx(values[-r.component] / np.trace(v), rel=1e-9)
        want = (own - sums / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), rel=1e-5, abs=1e-6)
        assert 0 <= r.identity_error < 1e-9


def test_equal_vectors_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], 1) for i in range(5)], VECTORS)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], 1) for i in range(5)], VECTORS)).collect()
    assert {r.component for r in line} == {1} and sum(Fraction(r.whitened) ** 2 for r in line) == pytest.approx(5)
