"""Per-feature operators over whole layers: decoding, envelopes, tags,
parts, type promotion, validation and layer unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.codes import fill_colour, fill_hash
from tessera.sources.layers import LAT_LIMIT, LON_LIMIT, parse_layer, point_lonlat, tag_map


def geometry_import(df: DataFrame, fmt: str = "wkb", col: str = "geom") -> DataFrame:
    """Decodes a WKB (or hex WKB / WKT) column into the nested form with a
    summary: ``geom_type, n_parts, n_points, first_x, first_y, error``.

    Bad rows get null geometry columns and an error; null input gives nulls.
    """
    parsed = parse_layer(df, fmt, col)
    first = F.get(F.get(F.get(F.col("geom"), 0)["rings"], 0), 0)
    return parsed.withColumns(
        {
            "n_parts": F.when(F.col("geom").isNotNull(), F.size("geom")),
            "n_points": G.n_points("geom"),
            "first_x": first["x"],
            "first_y": first["y"],
            "error": F.col("geom_error"),
        }
    )


def geometry_import_wkt(df: DataFrame, col: str = "geom") -> DataFrame:
    """Parses WKT points into ``geom_type, lon, lat, is_empty, error``.

    Any text that is not a 2D POINT (or ``POINT EMPTY``) is an error here.
    """
    parsed = point_lonlat(parse_layer(df, "wkt", col))
    ok = F.col("geom").isNotNull() & (F.col("geom_type") == 1)
    bad_kind = F.col("geom").isNotNull() & ~ok
    return parsed.select(
        "*",
        F.when(ok, F.col("geom_type")).alias("_t"),
        F.when(ok, F.size("geom") == 0).alias("is_empty"),
        F.when(bad_kind, F.lit("not a 2D POINT")).otherwise(F.col("geom_error")).alias("error"),
    ).withColumn("geom_type", F.col("_t")).drop("_t")


def geometry_export(df: DataFrame, formats: tuple[str, ...] = ("wkb", "wkt")) -> DataFrame:
    """Adds the requested encodings of a parsed layer (``geom_type`` and
    ``geom``): ``wkb`` (little-endian 2D), ``hexwkb`` (the same bytes as
    upper-case hex) and ``wkt`` (upper case)."""
    cols = {}
    if "wkb" in formats or "hexwkb" in formats:
        cols["wkb"] = G.to_wkb("geom_type", "geom")
    if "wkt" in formats:
        cols["wkt"] = G.to_wkt("geom_type", "geom")
    out = df.withColumns(cols)
    if "hexwkb" in formats:
        out = out.withColumn("hexwkb", F.upper(F.hex("wkb")))
    if "wkb" not in formats and "wkb" in cols:
        out = out.drop("wkb")
    return out


def feature_envelope(df: DataFrame, fmt: str = "wkb") -> DataFrame:
    """Adds ``xmin, ymin, xmax, ymax`` of each stored geometry (own SRID),
    keeping every row and the stored geometry unchanged; null, empty or
    unreadable geometry gives four nulls."""
    out = G.envelope_frame(df.withColumn("_g", F.col("geom")), "_g", fmt)
    return out.drop("geom_type", "n_points", "geom_error")


def reproject_points(df: DataFrame, max_abs_lat: float = 89.999) -> DataFrame:
    """Forward and back conversion of a point layer stored as WKT degrees:
    ``x, y`` in EPSG:3857 and ``lon2, lat2`` converted back."""
    pts = point_lonlat(parse_layer(df, "wkt")).filter(
        F.col("lon").isNotNull() & (F.abs("lat") < max_abs_lat)
    )
    pts = pts.withColumns({"x": G.mercator_x("lon"), "y": G.mercator_y("lat")})
    return pts.withColumns({"lon2": G.lon_from_x("x"), "lat2": G.lat_from_y("y")})


def feature_tags(df: DataFrame, layer: str) -> DataFrame:
    """``layer, fid, tags``: id always, name when the layer has a non-null name."""
    name_col = "name" if "name" in df.columns else None
    return df.select(F.lit(layer).alias("layer"), "fid", tag_map("fid", name_col).alias("tags"))


def drop_empty(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits a parsed layer into features with at least one vertex and a
    count of the dropped rows by reason (null, unreadable, empty)."""
    n = G.n_points("geom")
    reason = (
        F.when(F.col("geom_error").isNotNull(), F.lit("unreadable"))
        .when(F.col("geom").isNull(), F.lit("null"))
        .when(n == 0, F.lit("empty"))
    )
    tagged = parsed.withColumn("_drop", reason)
    kept = tagged.filter(F.col("_drop").isNull()).drop("_drop")
    dropped = tagged.filter(F.col("_drop").isNotNull()).groupBy(F.col("_drop").alias("reason")).count()
    return kept, dropped


def explode_parts(parsed: DataFrame, layer_has_name: bool = False) -> DataFrame:
    """One row per part of each parsed geometry, numbered from 0, with its
    ring and vertex counts and its feature's tags."""
    tags = tag_map("fid", "name" if layer_has_name else None)
    out = parsed.filter(F.col("geom").isNotNull()).select(
        "fid", tags.alias("tags"), F.posexplode("geom").alias("part", "p")
    )
    return out.select(
        "fid",
        F.col("part").cast("int"),
        F.size("p.rings").alias("n_rings"),
        F.size(F.flatten("p.rings")).alias("n_points"),
        "tags",
    )


def promote_multi(parsed: DataFrame, layer: str) -> DataFrame:
    """Single types become one-part multi types (1->4, 2->5, 3->6); an empty
    single geometry becomes one empty part."""
    return parsed.filter(F.col("geom").isNotNull()).select(
        F.lit(layer).alias("layer"),
        "fid",
        F.col("geom_type").alias("geom_type_in"),
        G.promote_type("geom_type").alias("geom_type_out"),
        F.when(F.col("geom_type").between(1, 3), 1).otherwise(F.size("geom")).alias("n_parts"),
    )


def layer_union(layers: list[tuple[str, DataFrame]]) -> DataFrame:
    """All layers in one table with a ``layer`` column (UNION ALL).

    Each input is ``(name, df)`` with ``fid``, ``geom`` (WKB bytes or WKT
    text) and optionally ``name``; WKB lands in ``geom_wkb``, WKT in
    ``geom_wkt``.
    """
    out = None
    for layer, df in layers:
        is_text = dict(df.dtypes)["geom"] == "string"
        part = df.select(
            F.lit(layer).alias("layer"),
            "fid",
            (F.col("name") if "name" in df.columns else F.lit(None).cast("string")).alias("name"),
            (F.lit(None).cast("binary") if is_text else F.col("geom")).alias("geom_wkb"),
            (F.col("geom") if is_text else F.lit(None).cast("string")).alias("geom_wkt"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def feature_style(elements: DataFrame) -> DataFrame:
    """Debug style columns from ``kind`` and ``fid``: label size and colour
    for points, colour, width and level for lines, outline and id-hashed
    fill for polygons.  Columns that do not apply to a kind are null."""
    k = F.col("kind")
    h = fill_hash("fid")
    return elements.select(
        "layer",
        "fid",
        k.cast("tinyint").alias("kind"),
        F.when(k == 1, "FF000000").when(k == 2, "FFFF0000").when(k == 3, "FF0000FF").alias("colour"),
        F.when(k == 2, 1).when(k == 3, 2).cast("int").alias("width"),
        F.when(k == 2, 1000).when(k == 3, 999).cast("int").alias("level"),
        F.when(k == 1, 22).cast("int").alias("size"),
        F.when(k == 3, h).cast("int").alias("hash"),
        F.when(k == 3, fill_colour(h)).alias("fill"),
    )


def layer_validation(parsed: DataFrame, layer: str, is_points: bool = False) -> DataFrame:
    """Gives each feature one status, the first that applies: null,
    unreadable, empty, degenerate (a one-vertex line or a ring under four
    points), out_of_range (points outside lon ±180 / lat ±85.5), else ok."""
    g = F.col("geom")
    degenerate = F.exists(
        g,
        lambda p: ((p["kind"] == 2) & (F.size(F.get(p["rings"], 0)) < 2))
        | ((p["kind"] == 3) & F.exists(p["rings"], lambda r: F.size(r) < 4)),
    )
    status = (
        F.when(F.col("geom_error").isNotNull(), F.lit("unreadable"))
        .when(g.isNull(), F.lit("null"))
        .when((F.size(g) == 0) | (G.n_points(g) == 0), F.lit("empty"))
        .when(degenerate, F.lit("degenerate"))
    )
    if is_points:
        pts = point_lonlat(parsed)
        outside = ~(F.col("lon").between(-LON_LIMIT, LON_LIMIT) & F.col("lat").between(-LAT_LIMIT, LAT_LIMIT))
        status = status.when(outside, F.lit("out_of_range"))
        parsed = pts
    return parsed.withColumns(
        {"layer": F.lit(layer), "status": status.otherwise(F.lit("ok"))}
    )


# Reference SQL: the three layers in one table, duplicates kept.
LAYER_UNION_SQL = """
SELECT 'road_lines' AS layer, fid, name, geom AS geom_wkb, CAST(NULL AS VARCHAR) AS geom_wkt FROM road_lines
UNION ALL
SELECT 'land_polygons', fid, CAST(NULL AS VARCHAR), geom, CAST(NULL AS VARCHAR) FROM land_polygons
UNION ALL
SELECT 'populated_places', fid, name, CAST(NULL AS BLOB), geom FROM populated_places
"""

# Reference SQL: each feature's tag map (id always, name when not null).
FEATURE_TAGS_SQL = """
SELECT 'road_lines' AS layer, fid,
       CASE WHEN name IS NULL THEN MAP {'id': CAST(fid AS VARCHAR)}
            ELSE MAP {'id': CAST(fid AS VARCHAR), 'name': name} END AS tags
FROM road_lines
UNION ALL
SELECT 'land_polygons', fid, MAP {'id': CAST(fid AS VARCHAR)} FROM land_polygons
UNION ALL
SELECT 'populated_places', fid,
       CASE WHEN name IS NULL THEN MAP {'id': CAST(fid AS VARCHAR)}
            ELSE MAP {'id': CAST(fid AS VARCHAR), 'name': name} END
FROM populated_places
"""

# Reference SQL: places converted to EPSG:3857 and back (points parsed from WKT).
REPROJECT_SQL = """
WITH p AS (
  SELECT fid, regexp_extract(geom, '^\\s*[Pp][Oo][Ii][Nn][Tt]\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', ['lon', 'lat']) AS m
  FROM populated_places),
q AS (SELECT fid, TRY_CAST(m.lon AS DOUBLE) AS lon, TRY_CAST(m.lat AS DOUBLE) AS lat FROM p),
r AS (SELECT fid, 6378137 * radians(lon) AS x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
      FROM q WHERE lon IS NOT NULL AND lat IS NOT NULL AND abs(lat) < 89.999)
SELECT fid, x, y, degrees(x / 6378137) AS lon2, degrees(2 * atan(exp(y / 6378137)) - pi() / 2) AS lat2 FROM r
"""
