"""Tile reports checked against explicit enumeration on built envelopes."""

from pyspark.sql import functions as F
from tessera.operators import tiles as O
from tessera.plans import tile_steps as TS
from tests.test_tiles import make_envelopes


def test_cover_counts_are_exact(spark):
    df, _ = make_envelopes(spark, n=80, seed=11)
    zooms = [0, 2, 5, 7]
    got = {r.z: (r.n_tiles, r.n_candidates) for r in TS.cover_counts(df, zooms).collect()}
    pairs = O.tile_cover(df, zooms)
    exp = {
        r.z: (r.n_tiles, r.n_candidates)
        for r in pairs.groupBy("z").agg(
            F.countDistinct("x", "y").alias("n_tiles"), F.count("*").alias("n_candidates")
        ).collect()
    }
    assert got == exp


def test_adaptive_quadtree_matches_enumeration(spark):
    df, _ = make_envelopes(spark, n=120, seed=4)
    limit, max_z = 6, 7
    got = {(r.z, r.x, r.y): (r.n_candidates, r.is_full) for r in TS.adaptive_quadtree(df, limit, max_z).collect()}
    counts = {}
    for z in range(max_z + 1):
        for r in O.tile_cover(df, [z]).groupBy("x", "y").count().collect():
            counts[(z, r.x, r.y)] = r["count"]
    exp = {}
    frontier = [(0, 0, 0)]
    while frontier:
        nxt = []
        for t in frontier:
            n = counts.get(t, 0)
            if n == 0:
                continue
            if n > limit and t[0] < max_z:
                z, x, y = t
                nxt += [(z + 1, 2 * x + dx, 2 * y + dy) for dy in (0, 1) for dx in (0, 1)]
            else:
                exp[t] = (n, n > limit)
        frontier = nxt
    assert got == exp


def test_runs_count_the_ranges_over_each_tile_once_per_edit(spark):
    df, _ = make_envelopes(spark, n=90, seed=5)
    df = df.filter("xmin is not null").withColumn("edit", F.col("fid") % 30)  # three boxes, which may overlap, for each edit
    runs = O.tile_runs(O.tile_runs(O.tile_ranges(df, [0, 3, 6]), ["edit"]), [])
    got = {(r.z, x, r.y0): r.n for r in runs.collect() for x in range(r.x0, r.x1 + 1)}
    assert sum(r.x1 - r.x0 + 1 for r in runs.collect()) == len(got)
    pairs = O.tile_cover(df, [0, 3, 6]).groupBy("z", "x", "y").agg(F.countDistinct("edit").alias("n"))
    assert got == {(r.z, r.x, r.y): r.n for r in pairs.collect()}


def test_runs_of_wide_ranges_are_not_written_tile_by_tile(spark):
    world = spark.range(200).selectExpr("-2.1e7 xmin", "-2.1e7 ymin", "2.1e7 xmax", "2.1e7 ymax")
    runs = O.tile_runs(O.tile_ranges(world, [12]), [])
    assert [tuple(r) for r in runs.groupBy("n").agg(F.count("*"), F.sum(F.col("x1") - F.col("x0") + 1)).collect()] == [(200, 4096, 4**12)]
