"""Per-geometry routines: decoding, clipping and simplifying (no Spark)."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import _kernels as K


def arr(pts):
    return np.array(pts, dtype=float)


def test_wkb_point_and_truncated():
    assert K.parse_wkb(bytes.fromhex("0101000000000000000000F03F0000000000000040"))[0] == 1
    with pytest.raises(K.GeometryError):
        K.parse_wkb(bytes.fromhex("0101000000000000000000F03F00000000"))


def test_wkb_big_endian_line_and_trailing_bytes():
    be = struct.pack(">BII", 0, 2, 2) + struct.pack(">4d", 1, 2, 3, 4)
    code, parts = K.parse_wkb(be)
    assert code == 2 and np.array_equal(parts[0][1][0], arr([(1, 2), (3, 4)]))
    with pytest.raises(K.GeometryError):
        K.parse_wkb(be + b"\x00")
    with pytest.raises(K.GeometryError):
        K.parse_wkb(b"\x07" + be[1:])


def test_wkt_spelling_and_errors():
    assert K.parse_wkt("  point ( 1.5   -2 ) ")[1][0][1][0].tolist() == [[1.5, -2.0]]
    assert K.parse_wkt("POINT EMPTY") == (1, [])
    for bad in ["POINT(1)", "POINT(1 2 3 4 5)", "PONT(1 2)", "POINT(1 2) x", ""]:
        with pytest.raises(K.GeometryError):
            K.parse_wkt(bad)


def test_clip_cases():
    assert [p.tolist() for p in K.clip_line(arr([(-100, 200), (500, 200)]), -4, 404)] == [[[-4, 200], [404, 200]]]
    two = K.clip_line(arr([(100, 100), (500, 100), (500, 300), (100, 300)]), -4, 404)
    assert [p.tolist() for p in two] == [[[100, 100], [404, 100]], [[404, 300], [100, 300]]]
    assert K.clip_line(arr([(380, 500), (500, 380)]), -4, 404) == []
    sq = arr([(300, 300), (500, 300), (500, 500), (300, 500), (300, 300)])
    assert K.polygon_area(K.clip_polygon([sq], -4, -4, 404, 404)) == pytest.approx(10816)
    outer = arr([(-50, -50), (450, -50), (450, 450), (-50, 450), (-50, -50)])
    hole = arr([(100, 100), (100, 200), (200, 200), (200, 100), (100, 100)])
    assert K.polygon_area(K.clip_polygon([outer, hole], -4, -4, 404, 404)) == pytest.approx(156464)
    c = arr([(300, 100), (500, 100), (500, 300), (300, 300), (300, 250), (450, 250), (450, 150), (300, 150), (300, 100)])
    assert K.polygon_area(K.clip_polygon([c], -4, -4, 404, 404)) == pytest.approx(10400)
    assert K.render_part(1, [arr([(404, 10)])], -4, 404, 2) and not K.render_part(1, [arr([(405, 10)])], -4, 404, 2)


def test_simplify_cases():
    assert K.simplify_dp(arr([(0, 0), (50, 1), (100, 0)]), 2).tolist() == [[0, 0], [100, 0]]
    assert K.simplify_dp(arr([(0, 0), (50, 2), (100, 0)]), 2).tolist() == [[0, 0], [100, 0]]
    assert len(K.simplify_dp(arr([(0, 0), (50, 3), (100, 0)]), 2)) == 3
    assert K.render_part(3, [arr([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)])], -4, 404, 2) == []


def _seg_dist(p, a, b):
    ab = b - a
    ll = float(np.dot(ab, ab))
    t = 0.0 if ll == 0.0 else np.clip(np.dot(p - a, ab) / ll, 0, 1)
    return float(np.hypot(*(p - a - t * ab)))


coords = st.floats(-500, 900, allow_nan=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=2, max_size=30))
def test_simplify_keeps_removed_vertices_within_tolerance(pts):
    line = arr(pts)
    kept = K.simplify_dp(line, 2.0)
    assert np.array_equal(kept[0], line[0]) and np.array_equal(kept[-1], line[-1])
    for p in line:
        assert min(_seg_dist(p, kept[i], kept[i + 1]) for i in range(len(kept) - 1)) <= 2.0 + 1e-9 or len(kept) == 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=2, max_size=20))
def test_clipped_length_equals_length_inside(pts):
    line = arr(pts)
    pieces = K.clip_line(line, -4, 404)
    got = sum(float(np.hypot(*np.diff(p, axis=0).T).sum()) for p in pieces)
    # Brute force: sample each segment finely and sum the parts inside.
    exp = 0.0
    for a, b in zip(line[:-1], line[1:]):
        t = np.linspace(0, 1, 4001)
        mid = a + ((t[:-1] + t[1:]) / 2)[:, None] * (b - a)
        inside = (mid >= -4).all(axis=1) & (mid <= 404).all(axis=1)
        exp += inside.sum() / 4000 * float(np.hypot(*(b - a)))
    assert got == pytest.approx(exp, rel=0.01, abs=1.0)


@settings(max_examples=40, deadline=None)
@given(st.floats(-300, 300), st.floats(-300, 300), st.floats(1, 600), st.floats(1, 600))
def test_unbuffered_tile_areas_add_up(x0, y0, w, h):
    # A rectangle split over a 2x2 grid of 200-unit tiles keeps its area.
    ring = arr([(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h), (x0, y0)])
    total = 0.0
    for tx in range(-2, 5):
        for ty in range(-2, 5):
            c = K.clip_polygon([ring], tx * 200, ty * 200, tx * 200 + 200, ty * 200 + 200)
            total += K.polygon_area(c) if c else 0.0
    assert total == pytest.approx(w * h, rel=1e-9)


def test_wkb_wkt_round_trip():
    parts = [(3, [arr([(0, 0), (4, 0), (4, 4), (0, 0)]), arr([(1, 1), (2, 1), (1, 2), (1, 1)])]), (3, [arr([(9, 9), (10, 9), (9, 10), (9, 9)])])]
    wkb = K.encode_wkb(6, parts)
    code, back = K.parse_wkb(wkb)
    assert code == 6 and K.encode_wkb(code, back) == wkb
    wkt = K.encode_wkt(6, parts)
    assert wkt.startswith("MULTIPOLYGON(((0 0, 4 0")
    assert K.encode_wkb(*K.parse_wkt(wkt)) == wkb
    assert K.encode_wkt(6, []) == "MULTIPOLYGON EMPTY"


def _sl_blob(cls, body, end="<", mbr=(0.0, 0.0, 1.0, 1.0), srid=3857):
    # A made-up SpatiaLite blob built from the published layout.
    head = bytes([0x00, 1 if end == "<" else 0]) + struct.pack(end + "i4d", srid, *mbr) + bytes([0x7C])
    return head + struct.pack(end + "I", cls) + body + bytes([0xFE])


def test_spatialite_blobs():
    for end in "<>":
        pt = _sl_blob(1, struct.pack(end + "2d", 3.5, -1.0), end)
        assert K.parse_spatialite(pt)[1][0][1][0].tolist() == [[3.5, -1.0]]
        line = _sl_blob(2, struct.pack(end + "I6d", 3, 0, 0, 1, 1, 2, 0), end)
        code, parts = K.parse_spatialite(line)
        assert code == 2 and parts[0][1][0].tolist() == [[0, 0], [1, 1], [2, 0]]
        # LINESTRING Z: the third ordinate is dropped.
        linez = _sl_blob(1002, struct.pack(end + "I6d", 2, 0, 0, 9, 1, 1, 9), end)
        assert K.parse_spatialite(linez)[1][0][1][0].tolist() == [[0, 0], [1, 1]]
        # Compressed line: first and last as doubles, inner vertex as float32 deltas.
        comp = _sl_blob(1000002, struct.pack(end + "I2d2f2d", 3, 10, 10, 0.5, -0.25, 12, 12), end)
        assert K.parse_spatialite(comp)[1][0][1][0].tolist() == [[10, 10], [10.5, 9.75], [12, 12]]
        ring = struct.pack(end + "II10d", 1, 5, 0, 0, 4, 0, 4, 4, 0, 4, 0, 0)
        mpoly = _sl_blob(6, struct.pack(end + "I", 2) + b"\x69" + struct.pack(end + "I", 3) + ring
                         + b"\x69" + struct.pack(end + "I", 3) + ring, end)
        code, parts = K.parse_spatialite(mpoly)
        assert code == 6 and len(parts) == 2 and K.polygon_area(parts[0][1]) == 16
    with pytest.raises(K.GeometryError):
        K.parse_spatialite(_sl_blob(2, struct.pack("<I4d", 3, 0, 0, 1, 1)))
    with pytest.raises(K.GeometryError):
        K.parse_spatialite(b"\x01\x02\x03")


def test_spatialite_collections_nest_to_any_depth():
    body = struct.pack("<I2d", 1, 3.0, 4.0)
    for _ in range(2000):
        body = struct.pack("<II", 7, 1) + b"\x69" + body
    code, parts = K.parse_spatialite(_sl_blob(7, body[4:]))
    assert code == 7 and parts[0][1][0].tolist() == [[3.0, 4.0]]


def test_hex_wkb_export(spark):
    from tessera.operators import features as Fe
    from tessera.sources.layers import parse_layer

    df = spark.createDataFrame([(1, bytes.fromhex("0101000000000000000000F03F0000000000000040"))], "fid bigint, geom binary")
    out = Fe.geometry_export(parse_layer(df, "wkb"), ("hexwkb", "wkt")).first()
    assert out.hexwkb == "0101000000000000000000F03F0000000000000040" and out.wkt == "POINT(1 2)"
    assert "wkb" not in out.asDict()


def test_collections_nest_to_any_depth():
    point = struct.pack("<BIdd", 1, 1, 3.0, 4.0)
    end = struct.pack("<BIdd", 1, 1, 5.0, 6.0)
    nested = point
    for _ in range(2000):
        nested = struct.pack("<BII", 1, 7, 2) + nested + end
    text = "GEOMETRYCOLLECTION(" * 2000 + "POINT(3 4)" + ",POINT(5 6))" * 2000
    for code, parts in (K.parse_wkb(nested), K.parse_wkt(text)):
        assert code == 7 and len(parts) == 2001
        assert parts[0][1][0].tolist() == [[3.0, 4.0]] and parts[-1][1][0].tolist() == [[5.0, 6.0]]
    empty = struct.pack("<BII", 1, 7, 0)
    assert K.parse_wkb(struct.pack("<BII", 1, 7, 2) + empty + point)[1][0][0] == 1
    for bad in (nested[:-1], struct.pack("<BII", 1, 4, 1) + empty):
        with pytest.raises(K.GeometryError):
            K.parse_wkb(bad)
    for bad in (text[:-1], text + ")", "GEOMETRYCOLLECTION()", "GEOMETRYCOLLECTION(POINT(1 2),)"):
        with pytest.raises(K.GeometryError):
            K.parse_wkt(bad)


def test_a_line_is_clipped_only_where_it_comes_near_a_tile(monkeypatch):
    from tessera.functions import geometry as G

    width, size, z = 1000.0, 400, 40
    rng = np.random.default_rng(3)
    tiles = np.array([(x, y) for x in range(z) for y in range(z)])
    corner = lambda x, y: np.array([-G.MERCATOR_EXTENT + x * width, G.MERCATOR_EXTENT - (y + 1) * width])
    for compared in (1_000_000, 5_000):  # all tiles at once, and in several steps
        monkeypatch.setattr(G, "COMPARED", compared)
        for n in (2, 5, 40):
            line = corner(0, z - 1) + np.cumsum(rng.uniform(-1, 3, (n, 2)) * z * width / n / 2, axis=0)
            near = G._line_by_tile(line, tiles, width, 20.0)
            assert 0 < len(near) < len(tiles) / 4
            for t in map(tuple, tiles.tolist()):
                whole = K.clip_line((line - corner(*t)) * size / width, -4.0, 404.0)
                part = [p for r in near.get(t, []) for p in K.clip_line((r - corner(*t)) * size / width, -4.0, 404.0)]
                assert len(whole) == len(part) and all(np.array_equal(a, b) for a, b in zip(whole, part))


def test_many_tiles_are_drawn_in_several_batches():
    import pyarrow as pa
    from pyspark.sql import types as T
    from tessera.functions import geometry as G

    class Frame:
        schema = T.StructType([T.StructField("fid", T.LongType())])

        def mapInArrow(self, run, schema):
            return run

    n, side = 400, 32
    builder = K.GeomBuilder()
    width = 2 * G.MERCATOR_EXTENT / 2**10
    corner = np.array([-G.MERCATOR_EXTENT, G.MERCATOR_EXTENT])
    for _ in range(n):  # a line across all tiles of the block
        builder.append([(2, [corner + np.array([[0.1, -0.1], [side - 0.1, 0.1 - side]]) * width])])
    tiles = [{"x": x, "y": y} for x in range(side) for y in range(side)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n)), pa.array([10] * n), builder.finish(), pa.array([tiles] * n, pa.list_(pa.struct([("x", pa.int32()), ("y", pa.int32())])))],
        names=["fid", "z", "geom", "tiles"])
    drawn = list(G.render_tiles(Frame(), -4.0, 404.0, 2.0, 400, ["fid"])([batch]))
    assert len(drawn) > 1
    found = {(r["fid"], r["x"], r["y"]) for b in drawn for r in b.to_pylist()}
    assert {(f, i, i) for f in range(n) for i in range(side)} <= found
