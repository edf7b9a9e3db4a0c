"""Tile covers, caps and the tile query on small hand-built rows."""

import random

from pyspark.sql import functions as F

from tessera.functions.geometry import MERCATOR_EXTENT as E
from tessera.operators import tiles as O


def tile_box(z, x, y):
    w = 2 * E / (1 << z)
    xmin = -E + x * w
    ymax = E - y * w
    return xmin, ymax - w, xmin + w, ymax


def meets(env, box):
    return env[0] <= box[2] and env[2] >= box[0] and env[1] <= box[3] and env[3] >= box[1]


def make_envelopes(spark, n=60, seed=3):
    rnd = random.Random(seed)
    rows = []
    for fid in range(1, n + 1):
        size = rnd.choice([0.0, 10.0, 5e4, 2e6, 3e7])
        x = rnd.uniform(-E, E)
        y = rnd.uniform(-E, E)
        rows.append(("l", fid, x, y, x + size, y + size * rnd.random()))
    w = 2 * E / 8
    # Odd rows: a point exactly on tile corners, a box on a tile edge, one outside the square.
    rows += [("l", 1001, 0.0, 0.0, 0.0, 0.0), ("l", 1002, -E + w, 0.0, -E + w, 10.0),
             ("l", 1003, E + 5, E + 5, E + 10, E + 10), ("l", 1004, -E, -E, E, E)]
    return spark.createDataFrame(rows, "layer string, fid bigint, xmin double, ymin double, xmax double, ymax double"), rows


def test_tile_cover_matches_brute_force(spark):
    df, rows = make_envelopes(spark)
    got = {(r.fid, r.z, r.x, r.y) for r in O.tile_cover(df, [0, 1, 3, 5]).collect()}
    exp = {
        (fid, z, x, y)
        for z in (0, 1, 3, 5)
        for x in range(1 << z)
        for y in range(1 << z)
        for (_, fid, *env) in rows
        if meets(env, tile_box(z, x, y))
    }
    assert got == exp
    assert (1001, 1, 0, 0) in got and (1001, 1, 1, 1) in got


def test_tile_cover_for_listed_tiles_matches_brute_force(spark):
    df, rows = make_envelopes(spark)
    rnd = random.Random(5)
    tiles = set()
    for z in [0, 2, 4, 7, 9, 12, 16, 22]:
        for _ in range(25):
            tiles.add((z, rnd.randrange(1 << z), rnd.randrange(1 << z)))
    tiles |= {(3, 1, 3), (3, 0, 4), (1, 0, 0), (1, 1, 1)}
    # Tiles touching the origin corner at every zoom (edge rounding).
    for z in range(1, 23):
        h = 1 << (z - 1)
        tiles |= {(z, h - 1, h - 1), (z, h, h), (z, h - 1, h), (z, h, h - 1)}
    tdf = spark.createDataFrame(sorted(tiles), "z int, x int, y int")
    got = {(r.fid, r.z, r.x, r.y) for r in O.tile_cover_for(df, tdf).collect()}
    exp = {(fid, *t) for t in tiles for (_, fid, *env) in rows if meets(env, tile_box(*t))}
    assert got == exp


def test_full_tiles_meet_no_further_features(spark, monkeypatch):
    one, _ = make_envelopes(spark, n=60)
    features = one.withColumn("layer", F.lit("a")).unionByName(one.withColumns({"layer": F.lit("b"), "fid": F.col("fid") * 7}))
    tiles = spark.createDataFrame([(0, 0, 0), (1, 0, 0), (1, 1, 1), (2, 1, 1), (3, 4, 4), (9, 1, 500)], "z int, x int, y int")
    key = ["layer", "fid", "z", "x", "y", "rank"]
    cover, met = O.tile_cover_for, []

    def counted(*args):
        pairs = cover(*args)
        met.append(pairs.count())
        return pairs

    every = cover(features, tiles)
    monkeypatch.setattr(O, "tile_cover_for", counted)
    got, want = O.capped_cover(features, tiles, 4, first=12).select(key), O.tile_cap(every, 4).select(key)
    assert want.count() > 12 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert len(met) == 3 and sum(met) < every.count() / 2


def test_tile_cap_keeps_lowest_ids(spark):
    rows = [("l", fid, 2, 1, 1) for fid in range(1, 502)] + [("m", 7, 2, 1, 1)]
    df = spark.createDataFrame(rows, "layer string, fid bigint, z int, x int, y int")
    out = O.tile_cap(df, 500).collect()
    kept = sorted(r.fid for r in out if r.layer == "l")
    assert kept == list(range(1, 501))
    assert [r.rank for r in out if r.layer == "m"] == [1]


def test_request_validation_drops_bad_tiles(spark):
    rows = [(1, 0, 0, 0), (2, None, 0, 0), (3, 25, 0, 0), (4, 2, 4, 0), (5, 2, -1, 1), (6, 2, 3, 3), (7, 2, 3, 3)]
    df = spark.createDataFrame(rows, "request_id bigint, z int, x int, y int")
    assert sorted(tuple(r) for r in O.requested_tiles(df).collect()) == [(0, 0, 0), (2, 3, 3)]
    reasons = {r.request_id: r.reason for r in O.invalid_requests(df).collect()}
    assert set(reasons) == {2, 3, 4, 5} and all(reasons.values())


def test_box_filter_is_pushed_to_scan(spark, tmp_path):
    path = str(tmp_path / "env")
    spark.range(100).select(
        F.col("id").alias("fid"), F.col("id").cast("double").alias("xmin"), F.col("id").cast("double").alias("ymin"),
        (F.col("id") + 1).cast("double").alias("xmax"), (F.col("id") + 1).cast("double").alias("ymax"),
    ).write.parquet(path)
    df = O.bbox_filter(spark.read.parquet(path), (10.0, 10.0, 20.0, 20.0))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(xmin), IsNotNull(xmax), IsNotNull(ymin), IsNotNull(ymax), LessThanOrEqual(xmin,20.0)" in plan
    assert sorted(r.fid for r in df.collect()) == list(range(9, 21))


def test_spatial_cluster_lets_box_filters_skip_files(spark, sf001, tmp_path):
    from tessera.operators import features as Fe
    from tessera.plans.jobs import REPORT_BOX
    from tessera.sources.export import spatial_cluster

    roads = Fe.feature_envelope(spark.read.parquet(f"{sf001}/road_lines.parquet"))
    out = spatial_cluster(roads, str(tmp_path / "clustered"), files=16)
    assert sorted(map(tuple, out.select("fid", "xmin", "ymax").collect())) == sorted(
        map(tuple, roads.select("fid", "xmin", "ymax").collect())
    )
    hits = O.bbox_filter(out, REPORT_BOX)
    files = hits.select(F.input_file_name()).distinct().count()
    total = out.select(F.input_file_name()).distinct().count()
    assert hits.count() > 0 and files <= total // 2
    assert "PushedFilters: [IsNotNull(xmin)" in hits._jdf.queryExecution().executedPlan().toString()


def test_blocks_cover_a_tile_range_once_and_are_as_large_as_possible():
    from tessera.plans.tile_steps import _decompose

    z, side = 3, range(8)
    for x0, x1, y0, y1 in ((a, b, c, d) for a in side for b in side[a:] for c in side for d in side[c:]):
        blocks: list = []
        _decompose(z, x0, x1, y0, y1, blocks)
        inside = lambda l, bx, by: [(x, y) for x in range(bx << z - l, bx + 1 << z - l) for y in range(by << z - l, by + 1 << z - l)]
        want = {(x, y) for x in range(x0, x1 + 1) for y in range(y0, y1 + 1)}
        cells = [c for b in blocks for c in inside(*b)]
        assert len(cells) == len(want) and set(cells) == want
        assert not any(l and want.issuperset(inside(l - 1, bx >> 1, by >> 1)) for l, bx, by in blocks)


def test_the_tiles_of_a_deep_pyramid_are_not_broadcast(spark):
    from tessera.session import broadcast_if_small

    is_hinted = lambda rows: "ResolvedHint" in broadcast_if_small(spark.range(rows))._jdf.queryExecution().analyzed().toString()
    assert is_hinted(1000) and not is_hinted(sum(4**z for z in range(11)))
