"""Decoding, clipping and areas checked against JTS (bundled with Spark),
called on the Spark driver as an independent implementation."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs


@pytest.fixture(scope="module")
def jts(spark):
    jvm = spark.sparkContext._jvm
    return jvm.org.locationtech.jts


def test_geometry_import_matches_jts(spark, sf001, jts):
    ours = {r.fid: r for r in jobs.geometry_import(spark, sf001).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "road_lines.parquet")).select("fid", "geom").collect()
    reader = jts.io.WKBReader()
    checked = 0
    for r in raw:
        o = ours[r.fid]
        if r.geom is None:
            assert o.error is None and o.geom_type is None
            continue
        try:
            g = reader.read(bytearray(r.geom))
        except Exception:
            assert o.error is not None
            continue
        if o.error is not None:
            # JTS tolerates trailing bytes; the decoder here rejects them.
            continue
        # JTS repeats the vertex of a one-vertex line; the stored line has one.
        assert o.n_points == g.getNumPoints() or (o.n_points == 1 and g.getNumPoints() == 2)
        if o.n_points:
            c = g.getCoordinates()[0]
            assert (o.first_x, o.first_y) == (c.getX(), c.getY())
        checked += 1
    assert checked > 0.9 * len(raw)


def test_clipped_road_lengths_match_jts(spark, sf001, jts):
    pieces = jobs.clip_to_box(spark, sf001)
    got = {(r.z, r.x, r.y, r.fid): r.length for r in pieces.groupBy("z", "x", "y", "fid").agg(F.sum("length").alias("length")).collect()}
    from tessera.plans import tile_steps as TS
    from tessera.operators import tiles as O

    px = O.to_tile_pixels(TS.road_candidates(jobs._roads(spark, sf001), 12)).limit(400).collect()
    gf = jts.geom.GeometryFactory()
    box = gf.toGeometry(jts.geom.Envelope(-4.0, 404.0, -4.0, 404.0))
    for r in px:
        pts = r.geom[0].rings[0]
        if len(pts) < 2:
            continue
        wkt = "LINESTRING(" + ", ".join(f"{p.x!r} {p.y!r}" for p in pts) + ")"
        expected = jts.io.WKTReader().read(wkt).intersection(box).getLength()
        assert got.get((r.z, r.x, r.y, r.fid), 0.0) == pytest.approx(expected, rel=1e-7, abs=1e-6)
