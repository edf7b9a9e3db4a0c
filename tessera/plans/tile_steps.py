"""The tile pipeline's steps as jobs of their own, for inspection and
reports: candidate pairs, caps, pixels, clipping, simplification, land
coverage, the adaptive quadtree and tiles touched by an edit batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import tiles as T
from tessera.operators import tiles as O
from tessera.plans.tile_query import by_block
from tessera.session import broadcast_if_small, cut_lineage, stored


def road_tiles(envelopes: DataFrame, z: int, limit: int | None = T.TILE_FEATURE_LIMIT) -> DataFrame:
    """Pairs of a road's ``fid`` and a tile ``(z, x, y)`` that its envelope meets;
    with a ``limit`` only the lowest ids per tile are kept."""
    pairs = O.tile_cover(envelopes.select("fid", "xmin", "ymin", "xmax", "ymax"), [z])
    return pairs if limit is None else O.tile_cap(pairs, limit, by=())


def road_candidates(
    roads: DataFrame, z: int, limit: int | None = T.TILE_FEATURE_LIMIT, envelopes: DataFrame | None = None
) -> DataFrame:
    """``road_tiles`` with each road's ``geom``.  Only ids and envelopes go through
    the cover and the cap; geometry is joined back after.  With ``envelopes``
    given, ``roads`` are decoded for their geometry only."""
    return road_tiles(roads if envelopes is None else envelopes, z, limit).join(roads.select("fid", "geom"), "fid")


def pixel_summary(pairs: DataFrame) -> DataFrame:
    """First and last vertex in tile pixels and the vertex count per pair."""
    px = O.to_tile_pixels(pairs)
    pts = G.all_points("geom")
    return px.select(
        "z", "x", "y", "fid",
        F.size(pts).alias("n_points"),
        F.get(pts, 0)["x"].alias("first_px"),
        F.get(pts, 0)["y"].alias("first_py"),
        F.get(pts, F.size(pts) - 1)["x"].alias("last_px"),
        F.get(pts, F.size(pts) - 1)["y"].alias("last_py"),
    )


def clip_pieces(tiles: DataFrame, roads: DataFrame, lo: float = T.CLIP_LO, hi: float = T.CLIP_HI) -> DataFrame:
    """Each road of ``tiles`` (``fid, z, x, y``) in tile pixels clipped to
    ``[lo, hi]^2``: one row per piece along the line with its vertices and length."""
    rows = by_block(tiles, roads.select("fid", "geom"), ["fid"])
    out = G.render_tiles(rows, lo, hi, None, T.TILE_SIZE, ["fid"])
    pts = F.get(F.col("rings"), 0)
    return out.select(
        "z", "x", "y", "fid", "part",
        F.size(pts).alias("n_points"),
        G.line_length(pts).alias("length"),
        pts.alias("points"),
    )


def simplified_rings(features: DataFrame, z: int, tol: float = T.SIMPLIFY_TOLERANCE) -> DataFrame:
    """Polygons placed in every zoom-``z`` tile their envelope meets (no cap,
    no clip), in tile pixels, each ring simplified on its own.  Rings under
    four points drop; a dropped shell drops its part.  Part and ring keep
    their stored numbers."""
    pairs = O.tile_cover(features.select("fid", "geom", "xmin", "ymin", "xmax", "ymax"), [z])
    px = O.to_tile_pixels(pairs)
    parts = px.select("z", "x", "y", "fid", F.posexplode("geom").alias("part", "p"))
    rings = parts.select("z", "x", "y", "fid", "part", F.posexplode("p.rings").alias("ring", "r"))
    rings = rings.withColumn("r", G.simplify_line("r", tol)).filter(F.size("r") >= 4)
    shells = rings.filter(F.col("ring") == 0).select("z", "x", "y", "fid", "part")
    kept = rings.join(shells, ["z", "x", "y", "fid", "part"], "left_semi")
    return kept.select(
        F.col("z").cast("int"), "x", "y", "fid",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.size("r").alias("n_points"),
        F.col("r").alias("points"),
    )


def land_coverage(features: DataFrame, z: int) -> DataFrame:
    """Per zoom-``z`` tile: polygons overlapping it, the summed area of their
    intersections with the tile (no union) and the share of the tile."""
    pairs = O.tile_cover(features.select("fid", "geom", "xmin", "ymin", "xmax", "ymax"), [z])
    pairs = O.with_tile_box(pairs)
    pairs = pairs.withColumn("_a", G.clipped_area("geom", "t_xmin", "t_ymin", "t_xmax", "t_ymax"))
    # Polygons without area in the tile go after the sum: a filter on the area would clip twice.
    return pairs.groupBy("z", "x", "y").agg(
        F.count_if(F.col("_a") > 0).alias("n_polygons"),
        F.sum("_a").alias("clipped_area"),
        F.first("t_w").alias("_w"),
    ).filter("n_polygons > 0").withColumn("coverage", F.col("clipped_area") / (F.col("_w") * F.col("_w"))).drop("_w")


def _children():
    return F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (1, 0), (0, 1), (1, 1))]
    )


def adaptive_quadtree(features: DataFrame, limit: int = T.TILE_FEATURE_LIMIT, max_z: int = 16) -> DataFrame:
    """Splits tiles from zoom 0 until none holds more than ``limit``
    candidates or ``max_z`` is reached.

    Each round works only on the pairs of tiles that split: a pair moves to
    the (at most four) children its envelope may meet.  Pairs are carried
    with a slightly widened box (a child's box can reach one rounding step
    past its parent's) and counted with the exact box.  Pairs are
    checkpointed every round, so the lineage stays one round deep.
    """
    env = features.select("fid", "xmin", "ymin", "xmax", "ymax").filter(F.col("xmin").isNotNull())
    cols = {k: F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")}
    pairs = env.select("*", F.lit(0).alias("z"), F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("y"))
    finals = []
    for z in range(0, max_z + 1):
        box = T.tile_box("z", "x", "y")
        slack = T.tile_width("z") * F.lit(1e-9)
        pairs = cut_lineage(
            pairs.filter(T.box_meets_widened(cols, box, slack)).withColumn("_exact", T.box_meets(cols, box))
        )
        # Counts are one row per tile of this round: small, kept in memory.
        counts = (
            pairs.groupBy("z", "x", "y")
            .agg(F.sum(F.col("_exact").cast("bigint")).alias("n_candidates"))
            .filter(F.col("n_candidates") > 0)
            .persist()
        )
        if z == max_z:
            finals.append(counts)
            break
        finals.append(counts.filter(F.col("n_candidates") <= limit))
        split = counts.filter(F.col("n_candidates") > limit).select("z", "x", "y")
        if not split.take(1):
            break
        split = broadcast_if_small(split)
        nxt = pairs.join(split, ["z", "x", "y"], "left_semi").withColumn("_c", F.explode(_children()))
        pairs = nxt.select(
            "fid", "xmin", "ymin", "xmax", "ymax",
            (F.col("z") + 1).alias("z"),
            (F.col("x") * 2 + F.col("_c.dx")).alias("x"),
            (F.col("y") * 2 + F.col("_c.dy")).alias("y"),
        )
    out = finals[0]
    for f in finals[1:]:
        out = out.unionByName(f)
    return out.select(
        F.col("z").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"),
        "n_candidates", (F.col("n_candidates") > limit).alias("is_full"),
    )


def cover_counts(features: DataFrame, zooms: list[int]) -> DataFrame:
    """Per zoom: distinct tiles met by any envelope and the number of
    (layer, tile, fid) pairs, both exact.

    Pairs are counted from each envelope's tile range and tiles from the runs
    that the ranges form along each row; neither is ever exploded.
    """
    ranges = O.tile_ranges(features.select("xmin", "ymin", "xmax", "ymax"), zooms).select("z", "x0", "x1", "y0", "y1")
    # Features in the same tiles form one range; small ones mostly do.
    ranges = stored(ranges.groupBy("z", "x0", "x1", "y0", "y1").agg(F.count(F.lit(1)).alias("n")), "tile-ranges")
    width = F.col("x1") - F.col("x0") + 1
    pairs = ranges.groupBy("z").agg(F.sum(F.col("n") * width * (F.col("y1") - F.col("y0") + 1)).alias("n_candidates"))
    tiles = O.tile_runs(ranges, []).groupBy("z").agg(F.sum(width).alias("n_tiles"))
    return tiles.join(pairs, "z").select(F.col("z").cast("int"), "n_tiles", "n_candidates")


def _decompose(z: int, x0: int, x1: int, y0: int, y1: int, out: list) -> None:
    """Largest aligned quadtree blocks that exactly cover the cell range at zoom z.

    From the cells upwards: outer columns and rows that only fill half of their
    parents are blocks themselves; the rest is a range of whole parents.
    """
    level = z
    while x0 <= x1 and y0 <= y1:
        columns = ([x0] if x0 & 1 else []) + ([x1] if not x1 & 1 else [])
        out += [(level, x, y) for x in columns for y in range(y0, y1 + 1)]
        x0, x1 = x0 + (x0 & 1), x1 - (~x1 & 1)
        rows = ([y0] if y0 & 1 else []) + ([y1] if not y1 & 1 else [])
        out += [(level, x, y) for y in rows for x in range(x0, x1 + 1)]
        y0, y1 = y0 + (y0 & 1), y1 - (~y1 & 1)
        x0, x1, y0, y1, level = x0 >> 1, x1 >> 1, y0 >> 1, y1 >> 1, level - 1
