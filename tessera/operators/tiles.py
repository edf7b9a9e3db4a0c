"""Tile operators: boxes, request validation, tile covers, caps and pixels.

The core problem is a range join (feature envelopes against tile
boxes).  Spark would run that as a nested loop, so every operator here turns
it into equi-joins on tile keys: a feature's envelope is expanded into the
few tile addresses it can meet, and the exact closed-box test is applied
after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import tiles as T
from tessera.session import broadcast_if_small, stored


def bbox_filter(df: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Features whose envelope meets ``box = (x1, y1, x2, y2)``; touching counts.

    Written on plain envelope columns so the four comparisons are pushed to
    the Parquet scan and skip row groups by their min/max statistics.
    """
    x1, y1, x2, y2 = box
    return df.filter(
        (F.col("xmin") <= x2) & (F.col("xmax") >= x1) & (F.col("ymin") <= y2) & (F.col("ymax") >= y1)
    )


def envelope_index(df: DataFrame) -> DataFrame:
    """Envelope side table ``(pkid, xmin, ymin, xmax, ymax)`` of a layer that
    already carries envelope columns; rows without an envelope are absent."""
    return df.select(F.col("fid").alias("pkid"), "xmin", "ymin", "xmax", "ymax").filter(
        F.col("xmin").isNotNull()
    )


def bbox_index_filter(df: DataFrame, index: DataFrame, box) -> DataFrame:
    """Semi-join of a layer to the ids its envelope table returns for ``box``."""
    hits = bbox_filter(index, box).select(F.col("pkid").alias("fid"))
    return df.join(hits, "fid", "left_semi")


def tile_bounds(tiles: DataFrame, buffer_px: float = 0.0) -> DataFrame:
    """Adds each tile's box in metres (grown by ``buffer_px`` pixels), its box
    in degrees and its metres per pixel."""
    box = T.tile_box("z", "x", "y")
    w = T.tile_width("z")
    grow = w * F.lit(float(buffer_px) / T.TILE_SIZE)
    out = tiles.withColumns(
        {
            "xmin": box["xmin"] - grow,
            "ymin": box["ymin"] - grow,
            "xmax": box["xmax"] + grow,
            "ymax": box["ymax"] + grow,
        }
    )
    out = out.withColumns(T.tile_degrees("z", "x", "y"))
    return out.withColumn("m_per_px", w / F.lit(float(T.TILE_SIZE)))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests naming a tile inside the grid (zoom 0..22, no nulls)."""
    return requests.filter(T.valid_tile("z", "x", "y"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests that name no tile, with the reason."""
    return requests.filter(~T.valid_tile("z", "x", "y")).withColumn(
        "reason", T.tile_request_reason("z", "x", "y")
    )


def requested_tiles(requests: DataFrame) -> DataFrame:
    """Distinct valid ``(z, x, y)`` of a request log (partial aggregation
    happens before the shuffle, so repeated hot tiles cost one row per task)."""
    return valid_requests(requests).select("z", "x", "y").distinct()


def _explode_cover(df: DataFrame, zcol: str, exact: bool = True) -> DataFrame:
    """Explodes an envelope into the tiles of zoom ``zcol`` it may meet and
    keeps those passing the exact closed-box test (or, with ``exact=False``,
    every cell of the slightly widened range, for a later exact test)."""
    rng = T.cover_range(F.col(zcol), "xmin", "ymin", "xmax", "ymax")
    out = df.withColumns(rng).filter((F.col("x0") <= F.col("x1")) & (F.col("y0") <= F.col("y1")))
    out = out.withColumn("cx", F.explode(F.sequence("x0", "x1"))).withColumn(
        "cy", F.explode(F.sequence("y0", "y1"))
    )
    out = out.drop("x0", "x1", "y0", "y1")
    if not exact:
        return out
    box = T.tile_box(F.col(zcol), F.col("cx"), F.col("cy"))
    env = {k: F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")}
    return out.filter(T.box_meets(env, box))


def tile_cover(features: DataFrame, zooms: list[int]) -> DataFrame:
    """Every ``(feature, tile)`` pair of the given zooms whose boxes meet.

    ``features`` needs ``xmin..ymax`` (rows with a null envelope are
    dropped).  Returns the feature columns plus ``z, x, y``.  No nested
    loop: each envelope is expanded into its own tile range per zoom.
    """
    zs = sorted(set(int(z) for z in zooms))
    out = features.filter(F.col("xmin").isNotNull()).withColumn(
        "z", F.explode(F.array(*[F.lit(z) for z in zs]))
    )
    out = _explode_cover(out, "z")
    return out.withColumnRenamed("cx", "x").withColumnRenamed("cy", "y").withColumn(
        "x", F.col("x").cast("int")
    ).withColumn("y", F.col("y").cast("int"))


def tile_ranges(features: DataFrame, zooms: list[int]) -> DataFrame:
    """The columns ``x0..x1`` and rows ``y0..y1`` of the tiles of each zoom whose
    boxes an envelope meets (touching counts); one row per feature and zoom."""
    zs = sorted(set(int(z) for z in zooms))
    out = features.filter(F.col("xmin").isNotNull()).withColumn("z", F.explode(F.array(*[F.lit(z) for z in zs])))
    some = (F.col("x0") <= F.col("x1")) & (F.col("y0") <= F.col("y1"))
    out = out.withColumns(T.cover_range(F.col("z"), "xmin", "ymin", "xmax", "ymax")).filter(some)
    # The range is slightly wide: its first and last column and row may fail the exact test.
    first, last = (T.tile_box("z", x, y) for x, y in (("x0", "y0"), ("x1", "y1")))
    return out.withColumns({
        "x0": F.col("x0") + (first["xmax"] < F.col("xmin")).cast("int"),
        "x1": F.col("x1") - (last["xmin"] > F.col("xmax")).cast("int"),
        "y0": F.col("y0") + (first["ymin"] > F.col("ymax")).cast("int"),
        "y1": F.col("y1") - (last["ymax"] < F.col("ymin")).cast("int"),
    }).filter(some)


def tile_runs(ranges: DataFrame, by: list[str]) -> DataFrame:
    """Which tiles any of the ``ranges`` hold, and how many of them do.

    Takes ranges ``z, x0, x1, y0, y1`` and returns, per ``by``, runs of tiles along
    a row that equally many ranges (``n``) hold, as ranges with ``y0 = y1``.  Runs
    don't overlap.  A range is written as its two ends in each of its rows, never
    as its tiles, so work grows with the height of the ranges, not their area.
    """
    row = [*by, "z", "y"]
    ends = ranges.select(*by, "z", "x0", "x1", F.explode(F.sequence("y0", "y1")).alias("y")).select(*row, F.explode(F.array(
        F.struct(F.col("x0").alias("x"), F.lit(1).alias("change")),
        F.struct((F.col("x1") + 1).alias("x"), F.lit(-1).alias("change")))).alias("end"))
    ends = ends.groupBy(*row, F.col("end.x").alias("x0")).agg(F.sum("end.change").alias("change")).filter("change != 0")
    along = Window.partitionBy(*row).orderBy("x0")
    runs = ends.withColumns({"n": F.sum("change").over(along), "x1": F.lead("x0").over(along) - 1}).filter("n > 0")
    return runs.select(*by, "z", "x0", "x1", F.col("y").alias("y0"), F.col("y").alias("y1"), "n")


def tile_cover_for(features: DataFrame, tiles: DataFrame) -> DataFrame:
    """Pairs of features and listed tiles whose boxes meet (touching counts).

    Each feature gets a home level: the deepest listed zoom whose tiles are
    at least as large as its envelope, so it meets at most three tiles per
    axis there.  A pair is found through exactly one join key:

    * ``direct``: for a tile zoom below the feature's home level, the
      feature expands into its (few) tiles at that zoom and meets the tile
      itself;
    * ``home``: for a tile at or deeper than the home level, the
      tile expands into its ancestor at each level and meets the features
      whose home cell that ancestor is.

    Both expansions are bounded (a few cells per level, one ancestor per
    level), so this is a plain equi-join with no nested loop and no key
    that every row shares; the tile side is broadcast only after its size
    is checked.  Tiles may be listed per ``layer``; then they meet only the
    features of that layer.
    """
    by = ["layer"] if "layer" in tiles.columns else []
    zooms = sorted(r[0] for r in tiles.select("z").distinct().collect())
    if not zooms:
        return features.limit(0).withColumns({"z": F.lit(0), "x": F.lit(0), "y": F.lit(0)})
    top = zooms[-1]
    feats = features.filter(F.col("xmin").isNotNull()).withColumn(
        "_home", T.home_level("xmin", "ymin", "xmax", "ymax", top)
    )
    # Cells are kept loosely here: a tile box at a deep zoom can reach one
    # rounding step past its ancestor's box, so only the final test against
    # the tile itself decides.
    below = F.filter(F.array(*[F.lit(z) for z in zooms]), lambda z: z < F.col("_home"))
    direct = _explode_cover(feats.withColumn("_k", F.explode(below)), "_k", exact=False)
    home = _explode_cover(feats.withColumn("_k", F.col("_home")), "_k", exact=False)

    t = tiles.select(*by, "z", "x", "y")
    up = F.col("z") - F.col("_k")
    ancestors = t.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("z")))).withColumns(
        {c: F.call_function("shiftright", F.col(axis).cast("bigint"), up) for c, axis in (("cx", "x"), ("cy", "y"))})
    itself = t.withColumns({"_k": F.col("z"), "cx": F.col("x").cast("bigint"), "cy": F.col("y").cast("bigint")})
    # Joined apart: features have many cells below their home level, tiles many ancestors.
    cell = [*by, "_k", "cx", "cy"]
    pairs = direct.join(broadcast_if_small(itself), cell).unionByName(home.join(broadcast_if_small(ancestors), cell))
    box = T.tile_box("z", "x", "y")
    env = {k: F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")}
    pairs = pairs.filter(T.box_meets(env, box))
    return pairs.drop("_k", "cx", "cy", "_home")


def tile_cap(pairs: DataFrame, limit: int = T.TILE_FEATURE_LIMIT, by=("layer",)) -> DataFrame:
    """Keeps the ``limit`` lowest-``fid`` candidates per tile (and per ``by``).

    Filtering directly on ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so a hot tile sends at most ``limit``
    rows per task across the network.  Adds ``rank`` (1 = lowest fid).
    """
    keys = [*by, "z", "x", "y"]
    w = Window.partitionBy(*keys).orderBy("fid")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


# Features that the first round of ``capped_cover`` looks at; each further round
# looks at four times as many as all before it hold.
FIRST_ROUND = 500_000


def capped_cover(features: DataFrame, tiles: DataFrame, limit: int = T.TILE_FEATURE_LIMIT, first: int = FIRST_ROUND) -> DataFrame:
    """``tile_cap`` of ``tile_cover_for``, without meeting every pair.

    Where features and listed tiles both crowd, their pairs grow with the product
    of the two.  So features are taken by rising ``fid`` in a few rounds, and a
    tile that has its ``limit`` of a layer takes no part in later rounds: all
    that could still come has higher ids.  A tile that is still open has met fewer
    than ``limit`` features so far, which bounds what the next round can add.
    Needs ``layer`` and ``fid``; a layer's ids are cut at approximate quantiles.
    """
    features = stored(features, "envelopes")
    total = features.count()
    shares = []
    while first * 5 ** len(shares) < total:
        shares.append(first * 5 ** len(shares) / total)
    if not shares:
        return tile_cap(tile_cover_for(features, tiles), limit)
    cuts = stored(features.groupBy("layer").agg(F.percentile_approx("fid", shares).alias("_cuts")), "id-cuts")
    features = features.join(F.broadcast(cuts), "layer").withColumn(  # a row per layer
        "_round", F.size(F.filter("_cuts", lambda cut: cut < F.col("fid")))).drop("_cuts")
    open_tiles, found = tiles.select("z", "x", "y"), None
    for n in range(len(shares) + 1):
        pairs = tile_cover_for(features.filter(F.col("_round") == n).drop("_round"), open_tiles)
        pairs = stored(tile_cap(pairs, limit).drop("rank"), "capped-pairs")
        found = pairs if found is None else found.unionByName(pairs)
        if n < len(shares):
            full = found.groupBy("layer", "z", "x", "y").count().filter(F.col("count") >= limit)
            if n == 0:
                open_tiles = open_tiles.crossJoin(F.broadcast(cuts.select("layer")))
            open_tiles = stored(open_tiles.join(full, ["layer", "z", "x", "y"], "left_anti"), "open-tiles")
    return tile_cap(found, limit)


def with_tile_box(df: DataFrame, prefix: str = "t_") -> DataFrame:
    box = T.tile_box("z", "x", "y")
    return df.withColumns({prefix + k: v for k, v in box.items()}).withColumn(
        prefix + "w", T.tile_width("z")
    )


def to_tile_pixels(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Moves ``geom`` (metres) into the pixels of tile ``(z, x, y)``, y up."""
    out = with_tile_box(df)
    out = out.withColumn(geom, G.geom_to_pixels(geom, "t_xmin", "t_ymin", "t_w", T.TILE_SIZE))
    return out.drop("t_xmin", "t_ymin", "t_xmax", "t_ymax", "t_w")


# Reference SQL: the box of each distinct valid requested tile.
TILE_BOUNDS_SQL = """
WITH t AS (
  SELECT DISTINCT z, x, y FROM tile_requests
  WHERE z IS NOT NULL AND z BETWEEN 0 AND 22 AND x BETWEEN 0 AND (1 << z) - 1 AND y BETWEEN 0 AND (1 << z) - 1),
w AS (SELECT z, x, y, 2 * 20037508.342789244 / (1 << z) AS w, CAST(1 << z AS DOUBLE) AS n FROM t)
SELECT z, x, y, -20037508.342789244 + x * w AS xmin, 20037508.342789244 - y * w - w AS ymin,
       -20037508.342789244 + x * w + w AS xmax, 20037508.342789244 - y * w AS ymax,
       360.0 * x / n - 180 AS west,
       degrees(atan((exp(pi() * (1 - 2.0 * (y + 1) / n)) - exp(-pi() * (1 - 2.0 * (y + 1) / n))) / 2)) AS south,
       360.0 * (x + 1) / n - 180 AS east,
       degrees(atan((exp(pi() * (1 - 2.0 * y / n)) - exp(-pi() * (1 - 2.0 * y / n))) / 2)) AS north,
       w / 400 AS m_per_px
FROM w
"""
