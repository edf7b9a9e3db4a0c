"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input tables
(``<base>/<table>.parquet``) and returns its result DataFrame.  Jobs that
also write outputs (new layer versions, quarantines, history) write under
``out_root``, by default a fresh folder inside the session's checkpoint
directory, which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import codes as C
from tessera.functions import geometry as G
from tessera.functions import tiles as TL
from tessera.operators import aggregates as A
from tessera.operators import catalog as Cat
from tessera.operators import edits as Ed
from tessera.operators import features as Fe
from tessera.operators import ledger as L
from tessera.operators import shape_joins as SJ
from tessera.operators import tiles as O
from tessera.plans import edit_jobs as EJ
from tessera.plans import ingest as I
from tessera.plans import layer_edits as LE
from tessera.plans import tile_query as TQ
from tessera.plans import tile_steps as TS
from tessera.session import read_table, scratch_path, stored
from tessera.sources.store import next_version, publish
from tessera.sources.layers import feature_keys, feature_layer, layer_scan as _layer_scan, parse_layer, point_lonlat, readable

# Query box used by the box-filter reports, in EPSG:3857 metres (x1, y1, x2, y2).
REPORT_BOX = (3040000.0, 5330000.0, 3070000.0, 5360000.0)
# The single tile of the per-call tile query (in the busiest area).
SINGLE_TILE = (12, 2359, 1501)


def _out(spark: SparkSession, out_root: str | None, label: str) -> str:
    return out_root or scratch_path(spark, label)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _roads(spark, base) -> DataFrame:
    """Readable roads in EPSG:3857 with envelopes (id, geometry, tags)."""
    return feature_layer(_t(spark, base, "road_lines"), "road_lines", "wkb", 3857, "name")


def _road_envelopes(spark, base) -> DataFrame:
    """``fid`` and envelope of the same roads, without their geometry."""
    return feature_keys(_t(spark, base, "road_lines"), "road_lines")


def _land(spark, base) -> DataFrame:
    return feature_layer(_t(spark, base, "land_polygons"), "land_polygons", "wkb", 3857, None)


def _catalog(spark, base) -> DataFrame:
    return Cat.registry_catalog(_t(spark, base, "geometry_columns"), _t(spark, base, "spatial_ref_sys"))


def _ledger(spark, base):
    return (
        _t(spark, base, "ledger_txns"),
        _t(spark, base, "accounts"),
        _t(spark, base, "tellers"),
        _t(spark, base, "branches"),
    )


def _layers(spark, base) -> dict[str, DataFrame]:
    return {name: _t(spark, base, name) for name in EJ.EDITABLE_LAYERS}


# ------------------------------------------------------------- tile jobs


def tile_query(spark: SparkSession, base: str) -> DataFrame:
    """Elements of every validly requested tile over the three layers."""
    return TQ.requested_tile_query(spark, base)


def tile_query_single(spark: SparkSession, base: str) -> DataFrame:
    """Elements of one tile, as the per-call tile source answers it."""
    return TQ.single_tile_query(spark, base, *SINGLE_TILE)


def places_tile_pixels(spark: SparkSession, base: str) -> DataFrame:
    """Places in each zoom-2 tile and their pixel, 500 per tile."""
    return TQ.places_tile_pixels(_t(spark, base, "populated_places"), 2)


def tile_pyramid(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Every non-empty tile of zooms 0-6, written by zoom and clustered by
    tile; each zoom is its own committed write, so a rerun redoes only the
    zooms that did not finish."""
    from tessera.sources.export import write_pyramid

    return write_pyramid(TQ.map_layers(spark, base), 0, 6, _out(spark, out_root, "pyramid"))


def tile_export(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Zoom-4 elements written as files grouped by tile and split by zoom;
    returns what was written, read back."""
    from tessera.sources.export import write_pyramid

    return write_pyramid(TQ.map_layers(spark, base), 4, 4, _out(spark, out_root, "tiles"))


def tile_render_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per requested tile: elements, vertices and layers it renders to, and
    the element count of its busiest layer, to find tiles that are slow to
    draw or too large to ship."""
    el = TQ.requested_tile_query(spark, base)
    per_layer = el.groupBy("z", "x", "y", "layer").agg(
        F.count("*").alias("n"), F.sum(F.size(F.flatten("rings"))).alias("v")
    )
    return per_layer.groupBy("z", "x", "y").agg(
        F.sum("n").alias("n_elements"),
        F.sum("v").cast("bigint").alias("n_vertices"),
        F.count("*").alias("n_layers"),
        F.max("n").alias("max_layer_elements"),
    )


def tile_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Box in metres and degrees and metres per pixel of each requested tile."""
    tiles = O.requested_tiles(_t(spark, base, "tile_requests"))
    return O.tile_bounds(tiles)


def tile_join(spark: SparkSession, base: str) -> DataFrame:
    """Every (road, zoom-10 tile) pair whose boxes meet."""
    roads = Fe.feature_envelope(_t(spark, base, "road_lines"))
    return O.tile_cover(roads.select("fid", "xmin", "ymin", "xmax", "ymax"), [10]).select(
        "fid", F.col("z").cast("int").alias("z"), "x", "y"
    )


def tile_cap(spark: SparkSession, base: str) -> DataFrame:
    """The 500 lowest-id road candidates of each zoom-12 tile, ranked."""
    roads = Fe.feature_envelope(_t(spark, base, "road_lines")).select("fid", "xmin", "ymin", "xmax", "ymax")
    capped = O.tile_cap(O.tile_cover(roads, [12]), TL.TILE_FEATURE_LIMIT, by=())
    return capped.select(F.col("z").cast("int"), "x", "y", "fid", F.col("rank").cast("int"))


def to_tile_pixels(spark: SparkSession, base: str) -> DataFrame:
    """Capped zoom-12 road candidates in their tile's pixels (first and last vertex)."""
    return TS.pixel_summary(TS.road_candidates(_roads(spark, base), 12, envelopes=_road_envelopes(spark, base)))


def clip_to_box(spark: SparkSession, base: str) -> DataFrame:
    """Capped zoom-12 road candidates clipped to the tile plus margin."""
    return TS.clip_pieces(TS.road_tiles(_road_envelopes(spark, base), 12), _roads(spark, base))


def simplify(spark: SparkSession, base: str) -> DataFrame:
    """Land polygons in zoom-8 tile pixels, each ring simplified by 2 px."""
    return TS.simplified_rings(_land(spark, base), 8)


def tile_feature_counts(spark: SparkSession, base: str) -> DataFrame:
    """Candidates per layer and zoom-10 tile, and how many the cap drops."""
    return A.tile_feature_counts(TQ.map_layers(spark, base).keys(), 10)


def tile_land_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each zoom-6 tile covered by land polygons."""
    return TS.land_coverage(_land(spark, base), 6)


def adaptive_quadtree(spark: SparkSession, base: str) -> DataFrame:
    """Tiles split from zoom 0 until each holds at most 500 roads (or zoom 16)."""
    return TS.adaptive_quadtree(_road_envelopes(spark, base))


def pyramid_size_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Tiles and candidate pairs per zoom 0-14, counted before any build."""
    return TS.cover_counts(TQ.map_layers(spark, base).keys(), list(range(0, 15)))


def tile_request_validation(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Distinct valid requested tiles with their demand; invalid requests
    are written to a quarantine."""
    req = _t(spark, base, "tile_requests")
    O.invalid_requests(req).write.mode("errorifexists").parquet(
        f"{_out(spark, out_root, 'requests')}/quarantine/tile_requests"
    )
    return A.tile_request_demand(req)


def popular_tiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Tiles with at least about 1% of all valid requests."""
    return A.popular_tiles(_t(spark, base, "tile_requests"))


# --------------------------------------------------------- layers and catalog


def registry_catalog(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Layer catalog after registering the current EPSG:3857 definition;
    the catalog is also written as a table."""
    cat = _catalog(spark, base)
    cat.write.mode("errorifexists").parquet(f"{_out(spark, out_root, 'catalog')}/layer_catalog")
    return cat


def upsert_rows(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Reference systems with the current EPSG:3857 row in place of any old
    one, written as a new version next to the replaced and inserted counts."""
    srs = _t(spark, base, "spatial_ref_sys")
    out, counts = Cat.upsert_rows(srs, Cat.epsg3857_batch(spark), "srid")
    return _with_changes(spark, _out(spark, out_root, "reference-systems"), "spatial_ref_sys", out, counts)


def _with_changes(spark: SparkSession, root: str, table: str, rows: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Publishes a table and its change counts together; returns the table."""
    changes = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} bigint" for k in counts))
    return spark.read.parquet(publish(spark, root, next_version(spark, root), {table: rows, "changes": changes})[table])


def geometry_type_name(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows with the name of their geometry type code."""
    gc = _t(spark, base, "geometry_columns")
    return gc.select(
        "f_table_name", "f_geometry_column", "geometry_type", C.geometry_type_name("geometry_type").alias("type_name")
    )


def attribute_select(spark: SparkSession, base: str) -> DataFrame:
    """Attribute columns carried to tiles per delivered catalog layer."""
    return Cat.attribute_select(_catalog(spark, base), _layers(spark, base))


def catalog_extent(spark: SparkSession, base: str) -> DataFrame:
    """Delivered catalog layers with true extent and feature count."""
    layers = {f"{n}.geom": (df, EJ.EDITABLE_LAYERS[n]) for n, df in _layers(spark, base).items()}
    return Cat.catalog_extent(_catalog(spark, base), layers)


def layer_extent_merge(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Extent and feature count of each layer (own SRID), merged from those of
    its partitions, which are written too.  Fails if the whole layer's differ."""
    boxes = None
    for name, df in _layers(spark, base).items():
        env = G.envelope_frame(df.select("fid", "geom"), "geom", EJ.EDITABLE_LAYERS[name])
        full = F.col("n_points") > 0
        env = env.select(F.lit(name).alias("layer"), F.spark_partition_id().alias("piece"),
                         *[F.when(full, F.col(c)).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
        boxes = env if boxes is None else boxes.unionByName(env)
    root = _out(spark, out_root, "extents")
    version = next_version(spark, root)
    pieces = spark.read.parquet(publish(spark, root, version, {"pieces": A.layer_extent(boxes, ("layer", "piece"))})["pieces"])
    merged = A.merge_extents(pieces, ("layer",))
    different = merged.exceptAll(A.layer_extent(boxes, ("layer",))).take(1)
    if different:
        raise ValueError(f"merged extent differs from the layer's: {different[0]}")
    return merged


def layer_scan(spark: SparkSession, base: str) -> DataFrame:
    """Road ids, stored geometry and two chosen attributes."""
    return _layer_scan(_t(spark, base, "road_lines"), ["name", "road_class"])


def layer_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Places loaded into an EPSG:3857 point layer, with quarantine and registry row."""
    layer, quarantine = I.place_layer(_t(spark, base, "populated_places"))
    root = _out(spark, out_root, "places")
    return I.write_layer(layer, quarantine, I.registry_row(spark, "populated_places", "geom", 1, 3857), root, "populated_places")


def land_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Land polygons clipped to the loading window, promoted to multi."""
    layer, quarantine = I.land_layer(_t(spark, base, "land_polygons"))
    root = _out(spark, out_root, "land")
    return I.write_layer(layer, quarantine, I.registry_row(spark, "land_polygons", "geom", 6, 3857), root, "land_polygons").drop("geom")


def geometry_import(spark: SparkSession, base: str) -> DataFrame:
    """Road WKB decoded, with a per-row summary or error."""
    out = Fe.geometry_import(_t(spark, base, "road_lines").select("fid", "geom"))
    return out.select("fid", "geom_type", "n_parts", "n_points", "first_x", "first_y", "error", "geom")


def geometry_import_wkt(spark: SparkSession, base: str) -> DataFrame:
    """Place WKT parsed to coordinates, with an error for bad text."""
    out = Fe.geometry_import_wkt(_t(spark, base, "populated_places").select("fid", "geom"))
    return out.select("fid", "geom_type", "lon", "lat", "is_empty", "error")


def geometry_export(spark: SparkSession, base: str) -> DataFrame:
    """Readable land polygons as little-endian WKB and WKT."""
    parsed = parse_layer(_t(spark, base, "land_polygons").select("fid", "geom"), "wkb")
    parsed = parsed.filter(F.col("geom").isNotNull())
    return Fe.geometry_export(parsed).select("fid", "wkb", "wkt")


def feature_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Each road's bounding box in its own coordinates."""
    return Fe.feature_envelope(_t(spark, base, "road_lines")).select("fid", "xmin", "ymin", "xmax", "ymax")


def reproject(spark: SparkSession, base: str) -> DataFrame:
    """Places converted to EPSG:3857 and back."""
    return Fe.reproject_points(_t(spark, base, "populated_places")).select("fid", "x", "y", "lon2", "lat2")


def bbox_filter(spark: SparkSession, base: str) -> DataFrame:
    """Roads whose box meets the report box."""
    roads = Fe.feature_envelope(_t(spark, base, "road_lines")).select("fid", "xmin", "ymin", "xmax", "ymax")
    return O.bbox_filter(roads.filter(F.col("xmin").isNotNull()), REPORT_BOX)


def bbox_index_filter(spark: SparkSession, base: str) -> DataFrame:
    """Roads found through their envelope side table for the report box."""
    roads = _t(spark, base, "road_lines")
    index = O.envelope_index(Fe.feature_envelope(roads))
    return O.bbox_index_filter(roads.select("fid", "name", "road_class"), index, REPORT_BOX)


def feature_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tag maps of every feature of the three layers."""
    out = None
    for name, df in _layers(spark, base).items():
        part = Fe.feature_tags(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def drop_empty(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Roads with a readable, non-empty geometry; dropped rows are counted
    by reason into a small report table."""
    parsed = parse_layer(_t(spark, base, "road_lines").select("fid", "geom", "name"), "wkb")
    kept, dropped = Fe.drop_empty(parsed)
    dropped.write.mode("errorifexists").parquet(f"{_out(spark, out_root, 'drops')}/dropped_by_reason")
    return kept.select("fid", "name")


def explode_parts(spark: SparkSession, base: str) -> DataFrame:
    """One row per part of each land polygon, with its tags."""
    parsed = parse_layer(_t(spark, base, "land_polygons").select("fid", "geom"), "wkb")
    return Fe.explode_parts(parsed, False)


def promote_multi(spark: SparkSession, base: str) -> DataFrame:
    """Roads and land as multi-geometries (type codes before and after)."""
    out = None
    for name in ("road_lines", "land_polygons"):
        parsed = parse_layer(_t(spark, base, name).select("fid", "geom"), "wkb")
        part = Fe.promote_multi(parsed, name)
        out = part if out is None else out.unionByName(part)
    return out


def layer_union(spark: SparkSession, base: str) -> DataFrame:
    """The three layers in one table tagged by layer (UNION ALL)."""
    return Fe.layer_union(list(_layers(spark, base).items()))


def layer_extent(spark: SparkSession, base: str) -> DataFrame:
    """Road extent per administrative code."""
    roads = Fe.feature_envelope(_t(spark, base, "road_lines"))
    return A.layer_extent(roads, ("admin_code",))


def place_extent_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Degree box, count and population of valid places per country code."""
    pts = point_lonlat(parse_layer(_t(spark, base, "populated_places"), "wkt"))
    return A.place_extent_by_country(pts)


def place_land_join(spark: SparkSession, base: str) -> DataFrame:
    """The land features each place stands on, by their true shape."""
    places, _ = I.place_layer(_t(spark, base, "populated_places"))
    land = readable(parse_layer(_t(spark, base, "land_polygons").select("fid", "featurecla", "geom"), "wkb"))
    return SJ.points_in_polygons(places.withColumnRenamed("fid", "place_fid"), land.withColumnRenamed("fid", "land_fid"),
                                 ["place_fid", "name"], ["land_fid", "featurecla"]).select("place_fid", "land_fid", "name", "featurecla")


def place_nearest_road(spark: SparkSession, base: str) -> DataFrame:
    """The nearest road to each place and its distance in EPSG:3857 metres."""
    places = stored(I.place_layer(_t(spark, base, "populated_places"))[0].select("fid", "x", "y"), "places")
    roads = _t(spark, base, "road_lines")
    near = SJ.nearest_lines(places, readable(parse_layer(roads.select("fid", "geom"), "wkb"))).withColumnRenamed("fid", "road_fid")
    named = near.join(roads.select(F.col("fid").alias("road_fid"), F.col("name").alias("road_name")), "road_fid")
    return places.join(named, ["x", "y"], "left").select("fid", "road_fid", "distance", "road_name")


def sorted_limit(spark: SparkSession, base: str) -> DataFrame:
    """The 1000 most populous places (population desc, name, id)."""
    places = _t(spark, base, "populated_places")
    order = [F.col("pop_max").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("fid").asc()]
    out = A.sorted_limit(places, order, 1000)
    return out.select(F.col("pos").cast("int"), "fid", "name", "pop_max")


def layer_validation(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Per layer and status, how many features; non-ok rows are written to
    a quarantine table with their status."""
    out = None
    for name, fmt in EJ.EDITABLE_LAYERS.items():
        parsed = parse_layer(_t(spark, base, name).select("fid", "geom"), fmt)
        part = Fe.layer_validation(parsed, name, fmt == "wkt").select("layer", "fid", "status")
        out = part if out is None else out.unionByName(part)
    root = _out(spark, out_root, "validation")
    out.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{root}/quarantine")
    return out.groupBy("layer", "status").agg(F.count("*").alias("n_features"))


def julian_convert(spark: SparkSession, base: str) -> DataFrame:
    """Edit times from Julian days to epoch milliseconds, timestamps and back."""
    e = _t(spark, base, "feature_edits")
    ms = C.julian_to_epoch_ms("edited_jd")
    return e.select("edit_id", ms.alias("epoch_ms")).select(
        "edit_id",
        "epoch_ms",
        F.timestamp_millis("epoch_ms").alias("edited_at"),
        C.epoch_ms_to_julian("epoch_ms").alias("jd_back"),
    )


# --------------------------------------------------------------- edits


def feature_edit_apply(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The road layer after the edit batch, written as a new version with
    change counts, rejected edits and new insert ids beside it."""
    roads = _t(spark, base, "road_lines")
    new_layer, judged = EJ.apply_road_edits(roads, _t(spark, base, "feature_edits"))
    root = _out(spark, out_root, "roads")
    from tessera.sources.store import next_version, publish

    publish(
        spark,
        root,
        "v1",
        {
            "road_lines": new_layer,
            "change_counts": Ed.change_counts(judged),
            "rejected": judged.filter(F.col("status") == "rejected").drop("parsed"),
            "new_ids": judged.filter(F.col("new_fid").isNotNull()).select("edit_id", F.col("new_fid").alias("fid")),
        },
    )
    from tessera.sources.store import read_committed

    return read_committed(spark, root, "road_lines", "v1")


def catalog_edit_apply(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Every catalog layer after the edit batch; all new versions are published
    together with the rejected edits and the ids of inserts."""
    return LE.apply_to_catalog(spark, _catalog(spark, base), _layers(spark, base), _t(spark, base, "feature_edits"),
                               _out(spark, out_root, "layers"))


def edit_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per layer and operation: edits changed, rejected or without effect."""
    return Ed.change_counts(EJ.judged_all(_t(spark, base, "feature_edits"), _layers(spark, base)))


def dirty_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Zoom 10-14 tiles whose content the edit batch changes."""
    return EJ.dirty_tiles(_t(spark, base, "feature_edits"), _layers(spark, base))


def delete_features(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Road layer without the features delete edits name, written as a new
    version next to its deleted-row count."""
    roads = _t(spark, base, "road_lines")
    e = _t(spark, base, "feature_edits")
    ids = e.filter((F.col("layer") == "road_lines") & (F.col("op") == "delete") & F.col("fid").isNotNull())
    out = Ed.delete_features(roads, ids)
    root = _out(spark, out_root, "roads-deleted")
    deleted = {"deleted": roads.join(ids.select("fid").distinct(), "fid", "left_semi").count()}
    return _with_changes(spark, root, "road_lines", out, deleted)


def insert_features(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """New places from the edit batch, in degrees, with their new ids; the
    layer gains them as a new version and rejected inserts are kept aside."""
    places = _t(spark, base, "populated_places")
    e = _t(spark, base, "feature_edits")
    written = stored(Ed.insert_points(places, e), "inserted")
    rows = written.select(
        "fid",
        F.format_string("POINT(%s %s)", F.col("lon").cast("string"), F.col("lat").cast("string")).alias("geom"),
        "name",
        *[F.lit(None).cast(t).alias(c) for c, t in places.dtypes if c not in ("fid", "geom", "name")],
    )
    root = _out(spark, out_root, "places-inserted")
    publish(spark, root, next_version(spark, root), {
        "populated_places": places.unionByName(rows), "inserted": written, "rejected": Ed.rejected_point_inserts(e)})
    return written


def update_features(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Land polygons after their update edits, with new envelopes; written
    as a new version next to the number of changed rows."""
    land = _t(spark, base, "land_polygons")
    out = stored(Ed.update_polygons(land, _t(spark, base, "feature_edits")), "updated")
    changed = {"updated": out.filter("updated").count()}
    _with_changes(spark, _out(spark, out_root, "land-updated"), "land_polygons", out.select(land.columns), changed)
    return out.select(
        "fid", "updated", "xmin", "ymin", "xmax", "ymax", "featurecla", "scalerank", "min_zoom"
    )


# --------------------------------------------------------------- ledger


def ledger_post(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Posts the batch and publishes accounts, tellers, branches and
    history together; returns the per-key report."""
    txns, accounts, tellers, branches = _ledger(spark, base)
    return L.ledger_post(
        txns, accounts, tellers, branches, None, _out(spark, out_root, "ledger"), "batch-0001"
    )


def posting_history(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Appends the batch to the history table; returns the rows it added."""
    return L.append_history(_t(spark, base, "ledger_txns"), _out(spark, out_root, "history"))


def running_balance(spark: SparkSession, base: str) -> DataFrame:
    """Account balance after each posting, in posting order."""
    return L.running_balance(_t(spark, base, "accounts"), _t(spark, base, "ledger_txns"))


def key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Accounts named by the batch."""
    acc = _t(spark, base, "accounts").select("aid", "bid", "abalance")
    return L.key_lookup(acc, _t(spark, base, "ledger_txns"), "aid")


def row_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Ledger table sizes against the expected proportions."""
    txns, accounts, tellers, branches = _ledger(spark, base)
    return A.ledger_row_check(branches, tellers, accounts, txns)


def ledger_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Batch totals per level and the part lost to unknown keys."""
    return L.ledger_reconcile(*_ledger(spark, base))


def txn_validation(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Per transaction: copies, unknown keys, validity; invalid ones are
    written to a quarantine table."""
    out = L.txn_validation(*_ledger(spark, base))
    out.filter(~F.col("valid")).write.mode("errorifexists").parquet(
        f"{_out(spark, out_root, 'txns')}/quarantine/ledger_txns"
    )
    return out


def ledger_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Postings per minute and successful postings per second."""
    return L.ledger_throughput(*_ledger(spark, base))


# -------------------------------------------------------- files and SQL


def delimited_export(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Roads without geometry as pipe-delimited text; returns ``fid, line``."""
    from tessera.sources.text import delimited_export as _write, delimited_lines

    roads = _t(spark, base, "road_lines").select("fid", "name", "road_class", "admin_code", "lanes", "max_speed")
    _write(roads, f"{_out(spark, out_root, 'delimited')}/road_lines")
    return roads.select("fid", delimited_lines(roads).alias("line"))


def sql_dump_export(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Places as an SQL dump (DDL, then one INSERT per row); returns ``fid, line``."""
    from tessera.sources.text import sql_dump_export as _dump

    places = _t(spark, base, "populated_places")
    return _dump(places, "populated_places", f"{_out(spark, out_root, 'dump')}/populated_places", key="fid")


def table_snapshot(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Copies the layer and ledger balance tables and reports copied rows."""
    from tessera.sources.snapshot import table_snapshot as _snap

    names = ["road_lines", "land_polygons", "populated_places", "accounts", "tellers", "branches"]
    return _snap(spark, {n: _t(spark, base, n) for n in names}, _out(spark, out_root, "snapshot"))


def spatial_cluster(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Roads with envelopes written in Z-order so box queries skip files."""
    from tessera.sources.export import spatial_cluster as _cluster

    roads = Fe.feature_envelope(_t(spark, base, "road_lines"))
    return _cluster(roads, f"{_out(spark, out_root, 'cluster')}/road_lines")


def sql_query(spark: SparkSession, base: str) -> DataFrame:
    """An example of parameterised SQL over the registered tables: per road
    class, roads at or above a speed and their share of lanes."""
    from tessera.operators.udfs import register_tables, sql_query as _sql

    names = ["road_lines", "land_polygons", "populated_places", "accounts", "tellers", "branches", "ledger_txns"]
    register_tables(spark, {n: _t(spark, base, n) for n in names})
    return _sql(
        spark,
        "SELECT road_class, count(*) AS n_roads, sum(lanes) AS lanes FROM road_lines "
        "WHERE max_speed >= :min_speed OR admin_code = :code GROUP BY road_class",
        {"min_speed": 50.0, "code": "KV-17"},
    )


def scalar_udf(spark: SparkSession, base: str) -> DataFrame:
    """User scalar functions called from SQL over the road layer, one per
    return kind: text (a display label), integer (name length in code
    points), double (speed in metres per second) and bytes (UTF-8 name).
    A function that raises fails the query."""
    from tessera.operators.udfs import register_tables, scalar_udf as _reg

    def label(name, road_class):
        if road_class is None:
            raise ValueError("road_class is never null")
        return f"{(name or '').strip()} [{road_class}]"

    _reg(spark, "road_label", label, T.StringType())
    _reg(spark, "name_length", lambda n: None if n is None else len(n), T.LongType())
    _reg(spark, "speed_ms", lambda v: None if v is None or v != v else v / 3.6, T.DoubleType())
    _reg(spark, "name_bytes", lambda n: None if n is None else n.encode("utf-8"), T.BinaryType())
    register_tables(spark, {"road_lines": _t(spark, base, "road_lines")})
    return spark.sql(
        "SELECT fid, road_label(name, road_class) AS label, name_length(name) AS name_length, "
        "speed_ms(max_speed) AS speed_ms, name_bytes(name) AS name_bytes FROM road_lines"
    )


def _mean_aggregate():
    from tessera.operators.udfs import UserAggregate

    return UserAggregate(
        init=lambda: 0.0,
        step=lambda s, v: s if v is None or v != v else s + float(v),
        merge=lambda a, b: a + b,
        final=lambda s, n: s / n if n else None,
    )


def aggregate_udf(spark: SparkSession, base: str) -> DataFrame:
    """A user aggregate (sum of lanes per road over all rows of the group,
    its final step dividing by the row count) per road class, run as a
    two-phase job so the hot class is split across tasks."""
    return _mean_aggregate().aggregate(_t(spark, base, "road_lines"), ["road_class"], "lanes")


def aggregate_udf_sql(spark: SparkSession, base: str) -> DataFrame:
    """The same user aggregate registered for SQL grouped queries."""
    from tessera.operators.udfs import register_tables

    _mean_aggregate().register(spark, "lanes_per_road")
    register_tables(spark, {"road_lines": _t(spark, base, "road_lines")})
    return spark.sql(
        "SELECT road_class, lanes_per_road(lanes) AS result, count(*) AS n_rows FROM road_lines GROUP BY road_class"
    )
