"""Edits over all catalog layers, loading degree layers and rebuilding tiles."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import _kernels as K
from tessera.functions import geometry as G
from tessera.plans import jobs
from tessera.sources.store import committed_versions, read_committed

TABLES = ("road_lines", "land_polygons", "populated_places")
SRIDS = {"road_lines": 3857, "land_polygons": 3857, "populated_places": 4326}


@pytest.fixture(scope="module")
def given(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    return {n: read(n) for n in TABLES}, read("feature_edits"), jobs._catalog(spark, f"{data_root}/sf0.001")


def in_order(rows, edits, layer, points):
    """The layer's names by fid after one edit at a time, and what changed."""
    names, change = {r.fid: r.asDict().get("name") for r in rows}, {r.fid: "unchanged" for r in rows}
    new = max(names)
    for e in sorted((e for e in edits if e.layer == layer), key=lambda e: e.edit_id):
        if e.op != "delete":
            try:
                code, parts = K.parse_wkt(e.wkt or "")
            except K.GeometryError:
                continue
            if not parts or points and code != 1:
                continue
        if e.op == "insert":
            new += 1
            names[new], change[new] = e.name, "inserted"
        elif e.fid in names:
            if e.op == "delete":
                del names[e.fid]
            else:
                names[e.fid], change[e.fid] = e.name, "inserted" if change[e.fid] == "inserted" else "updated"
    return {f: (change[f], n) for f, n in names.items()}


def test_edits_of_all_layers(spark, data_root, given, tmp_path):
    tables, edits, _ = given
    got = jobs.catalog_edit_apply(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    for name in TABLES:
        want = in_order(tables[name].collect(), edits.collect(), name, name == "populated_places")
        of_layer = [r for r in got if r.layer == f"{name}.geom"]
        assert {r.fid: r.change for r in of_layer} == {f: c for f, (c, _) in want.items()} and len(of_layer) == len(want)
        if name != "land_polygons":
            assert {r.fid: r.attributes.get("name") for r in of_layer} == {f: n for f, (_, n) in want.items()}
        assert all(v is not None for r in of_layer for v in r.attributes.values())
    places = [r for r in got if r.layer == "populated_places.geom" and r.change != "unchanged"]
    assert places and all(abs(r.xmin) <= 180 and r.xmin == r.xmax for r in places)
    assert len(committed_versions(spark, str(tmp_path))) == 1
    assert read_committed(spark, str(tmp_path), "road_lines").columns == tables["road_lines"].columns
    assert read_committed(spark, str(tmp_path), "new_ids").count() == sum(r.change == "inserted" for r in got)


def elements(df):
    area = G.polygon_area(F.array(F.struct("kind", "rings")))
    rows = df.select("z", "x", "y", "layer", "fid", "part", "kind", F.to_json("tags").alias("tags"), area.alias("area")).collect()
    out = {tuple(r)[:6]: (r.kind, r.tags, r.area) for r in rows}
    assert len(out) == len(rows)
    return out


def test_large_polygons_look_the_same_in_every_tile(spark):
    angles = np.linspace(0, 2 * math.pi, 3001)
    ring = np.column_stack([np.cos(angles), np.sin(angles)]) * (1 + 0.05 * np.sin(40 * angles))[:, None] * 6e6
    ring[-1] = ring[0]
    rings = [ring, ring[::-1] / 3]
    tiles = [(x, y) for x in range(20, 45) for y in range(20, 45)]
    width = 2 * G.MERCATOR_EXTENT / 64
    shown = G._polygon_by_tile(rings, tiles, width, 8 * width / 400)
    for x, y in tiles:
        x0, y0 = -G.MERCATOR_EXTENT + x * width, G.MERCATOR_EXTENT - (y + 1) * width
        direct = K.clip_polygon(rings, x0, y0, x0 + width, y0 + width)
        piece = K.clip_polygon(shown[x, y], x0, y0, x0 + width, y0 + width) if (x, y) in shown else None
        assert K.polygon_area(piece) == pytest.approx(K.polygon_area(direct), abs=1)
    assert max(sum(map(len, r)) for r in shown.values()) < 300
