"""Column expressions for the Web Mercator tile grid.

A tile is ``(z, x, y)`` with ``n = 2^z`` columns and rows; row 0 is the
northernmost.  Every formula is plain column arithmetic, so it stays inside
whole-stage codegen and folds to constants when ``z`` is a literal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.geometry import MERCATOR_EXTENT

E = MERCATOR_EXTENT
# Tile edge in pixels; the tile clip box is [-4, TILE_SIZE + 4] squared.
TILE_SIZE = 400
CLIP_LO = -4.0
CLIP_HI = TILE_SIZE + 4.0
SIMPLIFY_TOLERANCE = 2.0
# Features kept per layer and tile.
TILE_FEATURE_LIMIT = 500
# Highest zoom a tile request may name.
MAX_ZOOM = 22
# Slack, in tile units, when computing a tile range; the exact box test decides.
_COVER_EPS = 1e-9


def _c(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def tiles_per_side(z) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _c(z))


def tile_width(z) -> Column:
    """Tile width in metres, ``2E / 2^z``."""
    return F.lit(2 * E) / tiles_per_side(z).cast("double")


def tile_box(z, x, y) -> dict[str, Column]:
    """Tile box in EPSG:3857 metres: ``xmin = -E + x*w``, ``ymax = E - y*w``."""
    w = tile_width(z)
    xmin = F.lit(-E) + _c(x) * w
    ymax = F.lit(E) - _c(y) * w
    return {"xmin": xmin, "ymin": ymax - w, "xmax": xmin + w, "ymax": ymax}


def _lat_of_row(row, n) -> Column:
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * row / n))))


def tile_degrees(z, x, y) -> dict[str, Column]:
    """Tile box in degrees: west, south, east, north."""
    n = tiles_per_side(z).cast("double")
    return {
        "west": F.lit(360.0) * _c(x) / n - F.lit(180.0),
        "south": _lat_of_row(_c(y) + 1, n),
        "east": F.lit(360.0) * (_c(x) + 1) / n - F.lit(180.0),
        "north": _lat_of_row(_c(y), n),
    }


def valid_tile(z, x, y, max_zoom: int = MAX_ZOOM) -> Column:
    """True for a tile address inside the grid of its zoom (nulls are invalid)."""
    zc, xc, yc = _c(z), _c(x), _c(y)
    ok_z = zc.isNotNull() & zc.between(0, max_zoom)
    n = F.when(ok_z, tiles_per_side(zc))
    return F.coalesce(
        ok_z & xc.isNotNull() & yc.isNotNull() & xc.between(0, n - 1) & yc.between(0, n - 1),
        F.lit(False),
    )


def tile_request_reason(z, x, y, max_zoom: int = MAX_ZOOM) -> Column:
    """Why a tile address is invalid, or null when it is valid."""
    zc, xc, yc = _c(z), _c(x), _c(y)
    n = F.when(zc.between(0, max_zoom), tiles_per_side(zc))
    return (
        F.when(zc.isNull(), F.lit("null zoom"))
        .when(~zc.between(0, max_zoom), F.lit("zoom out of range"))
        .when(xc.isNull() | yc.isNull(), F.lit("null column or row"))
        .when(~xc.between(0, n - 1), F.lit("column out of range"))
        .when(~yc.between(0, n - 1), F.lit("row out of range"))
    )


def cover_range(z, xmin, ymin, xmax, ymax) -> dict[str, Column]:
    """Column and row ranges of the zoom-``z`` tiles an envelope may meet.

    With ``u = (X + E)/w`` and ``v = (E - Y)/w`` an envelope meets columns
    ``ceil(u_min) - 1 .. floor(u_max)`` and rows ``ceil(v_min) - 1 ..
    floor(v_max)``, so a box on a tile edge lands in both tiles.  The range is
    widened a little and cut to the grid; callers keep only pairs that pass
    the exact box test.
    """
    w = tile_width(z)
    n1 = tiles_per_side(z) - 1
    u0 = (_c(xmin) + F.lit(E)) / w
    u1 = (_c(xmax) + F.lit(E)) / w
    v0 = (F.lit(E) - _c(ymax)) / w
    v1 = (F.lit(E) - _c(ymin)) / w

    def lo(u):
        return F.greatest(F.ceil(u - F.lit(_COVER_EPS)) - 1, F.lit(0).cast("bigint"))

    def hi(u):
        return F.least(F.floor(u + F.lit(_COVER_EPS)), n1)

    return {"x0": lo(u0), "x1": hi(u1), "y0": lo(v0), "y1": hi(v1)}


def box_meets(a: dict, b: dict) -> Column:
    """Closed-box intersection: touching counts."""
    return (
        (a["xmin"] <= b["xmax"])
        & (a["xmax"] >= b["xmin"])
        & (a["ymin"] <= b["ymax"])
        & (a["ymax"] >= b["ymin"])
    )


def home_level(xmin, ymin, xmax, ymax, max_level: int) -> Column:
    """Deepest zoom (up to ``max_level``) whose tile is at least as wide as the
    envelope, so the envelope meets at most three tiles per axis there."""
    size = F.greatest(_c(xmax) - _c(xmin), _c(ymax) - _c(ymin))
    lvl = F.floor(F.log2(F.lit(2 * E) / size))
    return F.when(size <= 0, F.lit(max_level)).otherwise(
        F.least(F.greatest(lvl, F.lit(0)), F.lit(max_level))
    ).cast("int")


def box_meets_widened(a: dict, b: dict, slack) -> Column:
    """``box_meets`` with ``b`` grown by ``slack`` on every side."""
    return (
        (a["xmin"] <= b["xmax"] + slack)
        & (a["xmax"] >= b["xmin"] - slack)
        & (a["ymin"] <= b["ymax"] + slack)
        & (a["ymax"] >= b["ymin"] - slack)
    )
