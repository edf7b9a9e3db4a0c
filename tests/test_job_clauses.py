"""What jobs promise beyond their rows: counts, appends, second loads, errors."""

import numpy as np
import pytest
from pyspark.sql import types as T

from tessera.functions import _kernels as K
from tessera.functions import geometry as G
from tessera.operators import features
from tessera.operators import ledger as L
from tessera.operators.aggregates import popular_tiles
from tessera.plans import jobs
from tessera.sources import text
from tessera.sources.layers import feature_keys, feature_layer, parse_layer
from tessera.sources.store import committed_versions, read_committed
from tests.test_ledger_edits_io import TS, TXN_SCHEMA, ledger_tables


def test_degree_lines_and_polygons_become_features(spark):
    rows = spark.createDataFrame(
        [(1, "LINESTRING(0 0, 10 10)"), (2, "POLYGON((0 0, 5 0, 5 5, 0 0))"), (3, "POINT(1 1)"), (4, "POINT(1 86)"),
         (5, "LINESTRING(0 80, 0 90)"), (6, "POLYGON((-180 -90, 180 -90, 180 -60, -180 -60, -180 -90))"),
         (7, "LINESTRING(0 86, 5 90)")], "fid bigint, geom string")
    feats = feature_layer(rows, "made_up", "wkt", 4326, None)
    keys = {r.fid: r for r in feature_keys(rows, "made_up", "wkt", 4326).collect()}
    got = {r.fid: r for r in feats.collect()}
    assert set(got) == set(keys) == {1, 2, 3, 5, 6}
    # What touches a pole is cut at lat 85.5.
    edge = 6378137 * np.log(np.tan(np.pi / 4 + np.radians(85.5) / 2))
    for row in (got, keys):
        assert row[5].ymax == pytest.approx(edge) and row[6].ymin == pytest.approx(-edge)
    assert got[1].xmax == pytest.approx(10 * 111319.49079327358) == pytest.approx(keys[1].xmax)


def test_a_second_load_replaces_the_layer(spark, sf001, tmp_path):
    root = str(tmp_path / "places")
    first = jobs.layer_ingest(spark, sf001, root).count()
    assert jobs.layer_ingest(spark, sf001, root).count() == first
    assert len(committed_versions(spark, root)) == 2
    assert read_committed(spark, root, "registry").first().srid == 3857
    assert read_committed(spark, root, "quarantine").where("reason IS NULL").count() == 0


def test_changes_are_counted_next_to_the_table(spark, sf001, tmp_path):
    root = str(tmp_path / "srs")
    jobs.upsert_rows(spark, sf001, root)
    assert read_committed(spark, root, "changes").first().asDict() == {"replaced": 1, "inserted": 0}
    root = str(tmp_path / "land")
    rows = jobs.update_features(spark, sf001, root)
    assert read_committed(spark, root, "changes").first().updated == rows.where("updated").count() > 0


def test_history_gains_each_transaction_once(spark, tmp_path):
    txns, accounts, tellers, branches = ledger_tables(spark)
    root = str(tmp_path / "history")
    assert L.append_history(txns, root).count() == 4
    later = txns.union(spark.createDataFrame([(14, 1, 1, 1, 5, TS, "")], TXN_SCHEMA))
    assert [r.txn_id for r in L.append_history(later, root).collect()] == [14]
    # A transaction that history holds is not posted again.
    report = L.ledger_post(later, accounts, tellers, branches, L.posting_history(txns))
    assert {(r.level, r.new_balance) for r in report.where("n_posted > 0").collect()} == {("account", 5), ("teller", 5), ("branch", 5)}


def test_dump_lines_cut_anywhere_fail(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    whole = "INSERT INTO \"t\" VALUES(1,'a');"
    read = lambda lines: text.sql_dump_import(spark.createDataFrame([(x,) for x in lines], "value string"), "t", schema).collect()
    assert [tuple(r) for r in read([whole, "CREATE TABLE t(id);", ""])] == [(1, "a")]
    for end in (5, 14, 20, len(whole) - 1):
        with pytest.raises(Exception, match="truncated or malformed"):
            read([whole, whole[:end]])


def test_dump_values_may_hold_carriage_returns(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a\rb"), (2, None)], "id bigint, name string")
    text.sql_dump_export(rows, "t", str(tmp_path / "dump"), key="id")
    back = text.sql_dump_import(text.read_dump(spark, [str(tmp_path / "dump")]), "t", rows.schema)
    assert sorted(map(tuple, back.collect())) == [(1, "a\rb"), (2, None)]


def test_numbers_in_wkt_need_a_separator():
    for bad in ("POINT(1-2)", "POINT(1.2.3)"):
        with pytest.raises(K.GeometryError):
            K.parse_wkt(bad)


def test_simplify_breaks_ties_at_the_lowest_index_for_any_length():
    # Two vertices equally far from the anchor segment, in short and long lines.
    for extra in (0, 100):
        flat = [(20.0 + k / 100, 0.0) for k in range(extra)]
        line = np.array([(0.0, 0.0), (5.0, 3.0), (10.0, 3.0), (15.0, 0.0), *flat, (30.0, 0.0)])
        assert K.simplify_dp(line, 2.9).tolist()[:2] == [[0.0, 0.0], [5.0, 3.0]]


def test_merged_extents_equal_the_layers(spark, sf001, tmp_path):
    root = str(tmp_path / "extents")
    got = {r.layer: tuple(r)[1:] for r in jobs.layer_extent_merge(spark, sf001, root).collect()}
    lonlat = jobs.geometry_import_wkt(spark, sf001).where("lon IS NOT NULL").collect()
    lon, lat = [r.lon for r in lonlat], [r.lat for r in lonlat]
    assert got["populated_places"] == (len(lon), min(lon), min(lat), max(lon), max(lat))
    assert set(got) == {"road_lines", "land_polygons", "populated_places"}
    assert read_committed(spark, root, "pieces").count() >= 3


def test_clipped_shapes_have_no_spikes(spark):
    # A hook around the window's corner: cutting leaves stretches along the border.
    hook = "POLYGON((1 1, 9 1, 9 12, -5 12, -5 -5, 20 -5, 20 6, 12 6, 12 3, 14 3, 14 -2, -2 -2, -2 10, 1 10, 1 1))"
    rows = spark.createDataFrame([(1, hook)], "fid bigint, geom string")
    clipped = parse_layer(rows, "wkt").withColumn("geom", G.clip_to_box("geom", 0.0, 0.0, 10.0, 5.0))
    box = clipped.select(*[v.alias(k) for k, v in G.envelope("geom").items()], G.polygon_area("geom").alias("area")).first()
    assert tuple(box) == (1.0, 1.0, 9.0, 5.0, 32.0)


def test_an_updated_layer_keeps_its_columns(spark, sf001, tmp_path):
    jobs.update_features(spark, sf001, str(tmp_path / "land"))
    written = read_committed(spark, str(tmp_path / "land"), "land_polygons")
    assert written.columns == spark.read.parquet(f"{sf001}/land_polygons.parquet").columns


def test_an_empty_line_is_promoted_to_one_part(spark):
    rows = spark.createDataFrame([(1, "LINESTRING EMPTY"), (2, "MULTILINESTRING EMPTY"), (3, "LINESTRING(0 0, 1 1)")], "fid bigint, geom string")
    got = {r.fid: (r.geom_type_out, r.n_parts) for r in features.promote_multi(parse_layer(rows, "wkt"), "x").collect()}
    assert got == {1: (5, 1), 2: (5, 0), 3: (5, 1)}


def test_popular_tiles_within_their_bounds(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/tile_requests.parquet")
    true = {(r.z, r.x, r.y): r.n_requests for r in jobs.tile_request_validation(spark, sf001).collect()}
    n = sum(true.values())
    got = {(r.z, r.x, r.y): r.est_requests for r in popular_tiles(requests).collect()}
    assert {t for t, k in true.items() if k >= n / 100} <= set(got) <= {t for t, k in true.items() if k >= n / 200}
    assert got and all(abs(true[t] - k) <= n / 1000 for t, k in got.items())
