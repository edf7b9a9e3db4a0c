"""Reading map layers and turning their stored geometry into features.

A layer is a table with a unique ``fid``, one geometry column and
attributes.  ``parse_layer`` decodes the stored geometry (WKB bytes or WKT
text) into the nested ``geom`` column on the executors; ``feature_layer``
goes on to the form the tile jobs use: EPSG:3857 geometry, flat envelope
columns and the tag map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G

# Longitude and latitude window a degree layer must fall in to be loaded.
LON_LIMIT = 180.0
LAT_LIMIT = 85.5


def layer_scan(df: DataFrame, columns: list[str], geom: str = "geom") -> DataFrame:
    """A layer's id, its geometry exactly as stored and the chosen attributes."""
    return df.select("fid", geom, *columns)


def parse_layer(df: DataFrame, fmt: str = "wkb", geom: str = "geom") -> DataFrame:
    """Replaces the stored geometry column with ``geom_type``, ``geom`` (nested)
    and ``geom_error``.  ``fmt`` is ``wkb``, ``hexwkb``, ``wkt`` or
    ``spatialite`` (SpatiaLite's own blob).  Unreadable rows keep a null
    ``geom`` and an error.

    The decode is one Arrow pass (``mapInArrow``) that filters placed after
    it cannot be pushed through, so it runs once per row.
    """
    if fmt == "hexwkb":
        df = df.withColumn(geom, F.unhex(geom))
        fmt = "wkb"
    out = G.parse_frame(df, geom, fmt)
    return out if geom == "geom" else out


def readable(df: DataFrame) -> DataFrame:
    """Rows whose geometry parsed and has at least one vertex."""
    return df.filter(F.col("geom").isNotNull() & (F.size("geom") > 0))


def point_lonlat(df: DataFrame) -> DataFrame:
    """Adds ``lon``/``lat`` of a single-point geometry (nulls otherwise)."""
    first = F.get(F.get(F.get(F.col("geom"), 0)["rings"], 0), 0)
    single = (F.col("geom_type") == 1) & (F.size("geom") == 1)
    return df.withColumns(
        {"lon": F.when(single, first["x"]), "lat": F.when(single, first["y"])}
    )


def tag_map(fid_col: str = "fid", name_col: str | None = "name"):
    """``{'id': fid}`` plus ``'name'`` when the layer has a non-null name."""
    id_entry = F.create_map(F.lit("id"), F.col(fid_col).cast("string"))
    if name_col is None:
        return id_entry
    both = F.create_map(
        F.lit("id"), F.col(fid_col).cast("string"), F.lit("name"), F.col(name_col)
    )
    return F.when(F.col(name_col).isNull(), id_entry).otherwise(both)


def feature_layer(
    df: DataFrame,
    layer: str,
    fmt: str = "wkb",
    srid: int = 3857,
    name_col: str | None = "name",
) -> DataFrame:
    """Readable features of one layer in EPSG:3857 with envelopes and tags.

    Degree layers (SRID 4326) keep points inside lon ±180, lat ±85.5, as the
    loader does, and every other geometry; one that touches a pole, where Web
    Mercator has no coordinates, is cut at lat ±85.5.  Columns: ``layer, fid,
    geom, xmin, ymin, xmax, ymax, tags``.
    """
    if name_col is not None and name_col not in df.columns:
        name_col = None
    cols = ["fid", "geom"] + ([name_col] if name_col else [])
    parsed = readable(parse_layer(df.select(*cols), fmt))
    if srid == 4326:
        parsed = point_lonlat(parsed).withColumns(G.envelope("geom"))
        polar = (F.col("ymin") <= -90) | (F.col("ymax") >= 90)
        cut = G.clip_to_box("geom", float("-inf"), -LAT_LIMIT, float("inf"), LAT_LIMIT)
        parsed = parsed.filter(_projectable(F.col("lon").isNotNull())).withColumn("geom", F.when(polar, cut).otherwise(F.col("geom")))
        parsed = readable(parsed.drop("lon", "lat", "xmin", "ymin", "xmax", "ymax"))
    elif srid != 3857:
        raise ValueError(f"layer {layer}: SRID {srid} is not supported")
    feats = parsed.withColumn("geom", G.reproject("geom", srid, 3857))
    feats = feats.withColumns(G.envelope("geom"))
    return feats.select(
        F.lit(layer).alias("layer"),
        "fid",
        "geom",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        tag_map("fid", name_col).alias("tags"),
    )


def _projectable(is_point):
    """Whether a degree geometry with the row's envelope becomes a feature."""
    inside = F.col("xmin").between(-LON_LIMIT, LON_LIMIT) & F.col("ymin").between(-LAT_LIMIT, LAT_LIMIT)
    only_polar = (F.col("ymin") >= LAT_LIMIT) & (F.col("ymax") >= 90) | (F.col("ymax") <= -LAT_LIMIT) & (F.col("ymin") <= -90)
    return F.when(is_point, inside).otherwise(~only_polar)


def in_window(df: DataFrame) -> DataFrame:
    """Keeps parsed points with -180 <= lon <= 180 and -85.5 <= lat <= 85.5."""
    return df.filter(
        F.col("lon").between(-LON_LIMIT, LON_LIMIT) & F.col("lat").between(-LAT_LIMIT, LAT_LIMIT)
    )


def feature_keys(
    df: DataFrame, layer: str, fmt: str = "wkb", srid: int = 3857
) -> DataFrame:
    """``layer, fid, xmin..ymax`` (EPSG:3857) of the same features
    ``feature_layer`` keeps, decoded to envelopes only.

    Web Mercator is monotonic in each axis, so the envelope of a degree
    geometry maps exactly onto the envelope of its reprojection.  At a pole the
    envelope ends at lat ±85.5 like the geometry; as that is cut, its real
    envelope may be narrower, and a tile beyond it gets no element.
    """
    env = G.envelope_frame(df.select("fid", "geom"), "geom", fmt).filter(F.col("n_points") > 0)
    if srid == 4326:
        env = env.filter(_projectable(F.col("geom_type") == 1))
        polar = (F.col("ymin") <= -90) | (F.col("ymax") >= 90)
        held = lambda c: G.mercator_y(F.when(polar, F.greatest(F.least(c, F.lit(LAT_LIMIT)), F.lit(-LAT_LIMIT))).otherwise(F.col(c)))
        env = env.select(
            "fid",
            G.mercator_x("xmin").alias("xmin"),
            held("ymin").alias("ymin"),
            G.mercator_x("xmax").alias("xmax"),
            held("ymax").alias("ymax"),
        )
    elif srid != 3857:
        raise ValueError(f"layer {layer}: SRID {srid} is not supported")
    return env.select(F.lit(layer).alias("layer"), "fid", "xmin", "ymin", "xmax", "ymax")


# Reference SQL: the road layer's id, stored geometry and two attributes.
ROAD_SCAN_SQL = """
SELECT fid, geom, name, road_class FROM road_lines
"""
