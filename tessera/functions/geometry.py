"""Column functions over geometries.

Geometries live in DataFrames as a plain nested column (see ``GEOM_DDL``): a
list of parts, each with a ``kind`` (1 point, 2 line, 3 polygon) and its
rings of ``{x, y}`` vertices.  Everything that is arithmetic on vertices
(envelopes, reprojection, moving into tile pixels) is written with Spark's
higher-order functions, so it runs inside the JVM with whole-stage codegen.
Only decoding and encoding bytes/text and clipping/simplifying run in Python,
as Arrow-batched UDFs over whole column batches on the executors.
Where a filter follows a decode (or rows are exploded from a Python
result), the frame-level ``mapInArrow`` forms are used instead: Catalyst
does not push filters through them, so the Python pass runs once per row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import _kernels as K

# Semi-major axis of the spherical Web Mercator datum, in metres.
EARTH_RADIUS = 6378137.0
# Half the width of the Web Mercator square: pi * EARTH_RADIUS.
MERCATOR_EXTENT = 20037508.342789244

POINT_DDL = "struct<x:double,y:double>"
RINGS_DDL = f"array<array<{POINT_DDL}>>"
GEOM_DDL = f"array<struct<kind:tinyint,rings:{RINGS_DDL}>>"

POINT_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS_SCHEMA = T.ArrayType(T.ArrayType(POINT_SCHEMA))
GEOM_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("kind", T.ByteType()), T.StructField("rings", RINGS_SCHEMA)])
)
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("geom_type", T.IntegerType()),
        T.StructField("geom", GEOM_SCHEMA),
        T.StructField("error", T.StringType()),
    ]
)

_PARSED_ARROW = pa.struct(
    [("geom_type", pa.int32()), ("geom", K.GEOM_TYPE), ("error", pa.string())]
)


# ------------------------------------------------------------------ decoding


def _parse_batch(values: pa.Array, parser) -> pa.Array:
    builder = K.GeomBuilder()
    codes: list = []
    errors: list = []
    valid: list = []
    for v in values.to_pylist():
        if v is None:
            builder.append(None)
            codes.append(None)
            errors.append(None)
            valid.append(True)
            continue
        try:
            code, parts = parser(v)
        except (K.GeometryError, ValueError, OverflowError) as exc:
            builder.append(None)
            codes.append(None)
            errors.append(str(exc) or type(exc).__name__)
        else:
            builder.append(parts)
            codes.append(int(code) % 1000)
            errors.append(None)
        valid.append(True)
    return pa.StructArray.from_arrays(
        [pa.array(codes, pa.int32()), builder.finish(), pa.array(errors, pa.string())],
        fields=list(_PARSED_ARROW),
    )


@F.arrow_udf(PARSED_SCHEMA)
def _wkb_udf(values: pa.Array) -> pa.Array:
    return _parse_batch(values, K.parse_wkb)


@F.arrow_udf(PARSED_SCHEMA)
def _wkt_udf(values: pa.Array) -> pa.Array:
    return _parse_batch(values, K.parse_wkt)


def parse_wkb(col) -> Column:
    """WKB bytes (either byte order) -> ``struct<geom_type, geom, error>``.

    Null input gives all nulls; bytes that cannot be read give a null
    geometry and a non-null ``error``.  ``geom_type`` is the OGC base code
    (1-7) without dimension flags.
    """
    return _wkb_udf(_col(col))


def parse_wkt(col) -> Column:
    """WKT text (any keyword case, free spacing) -> ``struct<geom_type, geom, error>``."""
    return _wkt_udf(_col(col))


@F.arrow_udf(T.BinaryType())
def _to_wkb_udf(codes: pa.Array, geoms: pa.Array) -> pa.Array:
    out = []
    for code, parts in zip(codes.to_pylist(), K.iter_geoms(geoms)):
        out.append(None if code is None or parts is None else K.encode_wkb(code, parts))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.StringType())
def _to_wkt_udf(codes: pa.Array, geoms: pa.Array) -> pa.Array:
    out = []
    for code, parts in zip(codes.to_pylist(), K.iter_geoms(geoms)):
        out.append(None if code is None or parts is None else K.encode_wkt(code, parts))
    return pa.array(out, pa.string())


def to_wkb(geom_type, geom) -> Column:
    """Little-endian 2D WKB of a geometry with the given OGC type code."""
    return _to_wkb_udf(_col(geom_type), _col(geom))


def to_wkt(geom_type, geom) -> Column:
    """Upper-case 2D WKT, coordinates in their shortest round-trip form."""
    return _to_wkt_udf(_col(geom_type), _col(geom))


# ------------------------------------------------------- vertex expressions


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_points(geom) -> Column:
    """Every vertex of every part and ring, in stored order."""
    return F.flatten(F.flatten(F.transform(_col(geom), lambda p: p["rings"])))


def n_points(geom) -> Column:
    g = _col(geom)
    return F.when(g.isNotNull(), F.size(all_points(g)))


def envelope(geom) -> dict[str, Column]:
    """``xmin, ymin, xmax, ymax`` of all vertices; nulls for null or empty."""
    pts = all_points(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def map_vertices(geom, fn) -> Column:
    """Applies ``fn(point) -> struct(x, y)`` to every vertex, keeping structure."""
    return F.transform(
        _col(geom),
        lambda p: F.struct(
            p["kind"].alias("kind"),
            F.transform(p["rings"], lambda r: F.transform(r, fn)).alias("rings"),
        ),
    )


def mercator_x(lon) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(_col(lon))


def mercator_y(lat) -> Column:
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))


def lon_from_x(x) -> Column:
    return F.degrees(_col(x) / F.lit(EARTH_RADIUS))


def lat_from_y(y) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_col(y) / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def geom_to_mercator(geom) -> Column:
    """EPSG:4326 degrees -> EPSG:3857 metres, vertex by vertex."""
    return map_vertices(
        geom, lambda q: F.struct(mercator_x(q["x"]).alias("x"), mercator_y(q["y"]).alias("y"))
    )


def geom_to_degrees(geom) -> Column:
    """EPSG:3857 metres -> EPSG:4326 degrees, vertex by vertex."""
    return map_vertices(
        geom, lambda q: F.struct(lon_from_x(q["x"]).alias("x"), lat_from_y(q["y"]).alias("y"))
    )


def reproject(geom, src_srid: int, dst_srid: int) -> Column:
    """Converts between EPSG:4326 and EPSG:3857; identity when they are equal."""
    if src_srid == dst_srid:
        return _col(geom)
    if (src_srid, dst_srid) == (4326, 3857):
        return geom_to_mercator(geom)
    if (src_srid, dst_srid) == (3857, 4326):
        return geom_to_degrees(geom)
    raise ValueError(f"unsupported reprojection {src_srid} -> {dst_srid}")


def geom_to_pixels(geom, xmin, ymin, width, size: int = 400) -> Column:
    """Shifts by a tile's lower-left corner and scales to ``size`` pixels (y up)."""
    s, w = F.lit(float(size)), _col(width)
    return map_vertices(
        geom,
        lambda q: F.struct(
            ((q["x"] - _col(xmin)) * s / w).alias("x"),
            ((q["y"] - _col(ymin)) * s / w).alias("y"),
        ),
    )


def promote_type(geom_type) -> Column:
    """Single types become their multi form (1->4, 2->5, 3->6); others unchanged."""
    t = _col(geom_type)
    return F.when(t.between(1, 3), t + 3).otherwise(t)


# ------------------------------------------------- clipping and simplifying


def _geom_out(rows) -> pa.Array:
    builder = K.GeomBuilder()
    for parts in rows:
        builder.append(parts)
    return builder.finish()


def clipped_area(geom, xmin, ymin, xmax, ymax) -> Column:
    """Area of the polygon parts of ``geom`` inside a box (holes subtracted).

    The box comes from columns, so each row can use its own tile.
    """

    @F.arrow_udf(T.DoubleType())
    def _area(geoms: pa.Array, x0: pa.Array, y0: pa.Array, x1: pa.Array, y1: pa.Array) -> pa.Array:
        bx = np.column_stack(
            [a.to_numpy(zero_copy_only=False) for a in (x0, y0, x1, y1)]
        ) if len(geoms) else np.empty((0, 4))
        out = []
        for i, parts in enumerate(K.iter_geoms(geoms)):
            if parts is None:
                out.append(None)
                continue
            total = 0.0
            for kind, rings in parts:
                if kind != 3:
                    continue
                clipped = K.clip_polygon(rings, *bx[i])
                if clipped is not None:
                    total += K.polygon_area(clipped)
            out.append(total)
        return pa.array(out, pa.float64())

    return _area(_col(geom), _col(xmin), _col(ymin), _col(xmax), _col(ymax))


def polygon_area(geom) -> Column:
    """Planar area of the polygon parts (shell minus holes)."""

    @F.arrow_udf(T.DoubleType())
    def _area(geoms: pa.Array) -> pa.Array:
        out = []
        for parts in K.iter_geoms(geoms):
            if parts is None:
                out.append(None)
                continue
            out.append(sum(K.polygon_area(r) for k, r in parts if k == 3))
        return pa.array(out, pa.float64())

    return _area(_col(geom))


def line_length(points) -> Column:
    """Length of a vertex array, summed over its segments (JVM-side)."""
    pts = _col(points)
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(pts) - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(
            i < F.size(pts),
            F.hypot(
                F.get(pts, i)["x"] - F.get(pts, i - 1)["x"],
                F.get(pts, i)["y"] - F.get(pts, i - 1)["y"],
            ),
        ).otherwise(F.lit(0.0)),
    )


def clip_to_box(geom, xlo: float, ylo: float, xhi: float, yhi: float) -> Column:
    """Intersects every part with a fixed box.  A line may fall into several
    parts; lines without length and polygon parts without area are dropped."""

    def clipped(kind, rings):
        if kind == 1:
            (x, y), = rings[0]
            return [(1, rings)] if xlo <= x <= xhi and ylo <= y <= yhi else []
        if kind == 2:
            return [(2, [piece]) for piece in K.clip_line_to_box(rings[0], xlo, ylo, xhi, yhi)]
        cut = K.clip_polygon(rings, xlo, ylo, xhi, yhi)
        if cut is None:
            return []
        whole = {id(r) for r in rings}  # rings inside the box come back as they are
        cut = [r if id(r) in whole else K.without_spikes(r, xlo, ylo, xhi, yhi) for r in cut]
        return [(3, [r for r in cut if len(r)])] if len(cut[0]) else []

    @F.arrow_udf(GEOM_SCHEMA)
    def _clip(geoms: pa.Array) -> pa.Array:
        return _geom_out(None if parts is None else [c for kind, rings in parts for c in clipped(kind, rings)]
                         for parts in K.iter_geoms(geoms))

    return _clip(_col(geom))


def simplify_line(points, tol: float = 2.0) -> Column:
    """Douglas-Peucker of one vertex array (a line or a closed ring)."""

    @F.arrow_udf(T.ArrayType(POINT_SCHEMA))
    def _dp(arrs: pa.Array) -> pa.Array:
        if isinstance(arrs, pa.ChunkedArray):
            arrs = arrs.combine_chunks()
        offs = arrs.offsets.to_numpy()
        xs = arrs.values.field("x").to_numpy(zero_copy_only=False)
        ys = arrs.values.field("y").to_numpy(zero_copy_only=False)
        nulls = arrs.is_null().to_numpy(zero_copy_only=False)
        out_x, out_y, out_off, mask = [], [], [0], []
        for i in range(len(arrs)):
            mask.append(bool(nulls[i]))
            if nulls[i]:
                out_off.append(out_off[-1])
                continue
            a, b = offs[i], offs[i + 1]
            s = K.simplify_dp(np.column_stack((xs[a:b], ys[a:b])), tol)
            out_x.append(s[:, 0])
            out_y.append(s[:, 1])
            out_off.append(out_off[-1] + len(s))
        xv = np.concatenate(out_x) if out_x else np.empty(0)
        yv = np.concatenate(out_y) if out_y else np.empty(0)
        pts = pa.StructArray.from_arrays([pa.array(xv), pa.array(yv)], fields=list(K.POINT_TYPE))
        return pa.ListArray.from_arrays(pa.array(out_off, pa.int32()), pts, mask=pa.array(mask))

    return _dp(_col(points))


# ------------------------------------------------------ frame-level passes


# Bytes of input that a pass turns into Python objects before it hands on rows.
PASS_BYTES = 1_000_000


def small_batches(batches, most: int = PASS_BYTES):
    """Cuts Arrow batches into slices of about ``most`` bytes.  A batch is bounded in
    rows only, and a row may hold a long outline or many tiles to draw it on."""
    for b in batches:
        rows = max(1, b.num_rows * most // max(b.nbytes, 1))
        for start in range(0, b.num_rows, rows):
            yield b.slice(start, rows)


def _geom_fields():
    return [
        T.StructField("geom_type", T.IntegerType()),
        T.StructField("geom", GEOM_SCHEMA),
        T.StructField("geom_error", T.StringType()),
    ]


def parse_frame(df, col: str = "geom", fmt: str = "wkb"):
    """Replaces the stored geometry column ``col`` of ``df`` with
    ``geom_type``, ``geom`` (nested) and ``geom_error`` in one Arrow pass.

    Every other column passes through unchanged.  Unreadable rows keep a
    null ``geom`` and an error; null input gives nulls and no error.
    """
    parser = {"wkb": K.parse_wkb, "wkt": K.parse_wkt, "spatialite": K.parse_spatialite}[fmt]
    keep = [f for f in df.schema.fields if f.name != col]
    out_schema = T.StructType(keep + _geom_fields())
    names = [f.name for f in keep]

    def run(batches):
        for b in small_batches(batches):
            parsed = _parse_batch(b.column(col), parser)
            cols = [b.column(n) for n in names] + [parsed.field(0), parsed.field(1), parsed.field(2)]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["geom_type", "geom", "geom_error"])

    return df.mapInArrow(run, out_schema)


def _clip_only(kind, rings, lo, hi):
    if kind == 1:
        p = rings[0][0]
        return [(1, rings)] if lo <= p[0] <= hi and lo <= p[1] <= hi else []
    if kind == 2:
        return [(2, [piece]) for piece in K.clip_line(rings[0], lo, hi)]
    clipped = K.clip_polygon(rings, lo, lo, hi, hi)
    return [] if clipped is None else [(3, clipped)]


# Polygons up to this many vertices are clipped anew for each tile.
SMALL_SHAPE = 64


def _polygon_by_tile(rings, tiles, width: float, margin: float) -> dict:
    """The part of a polygon that each of the ``tiles`` (x, y) needs.

    The tiles are halved by column and row down the tile tree.  Each step clips
    what the step before has left, so a tile's piece costs as much as the outline
    near it, not as the whole shape.  ``margin`` is what a tile shows beyond its
    edges.  Tiles that the shell doesn't reach are left out.
    """
    out, open_ = {}, [(rings, tiles)]
    while open_:
        rings, tiles = open_.pop()
        if len(tiles) == 1 or sum(map(len, rings)) <= SMALL_SHAPE:
            out.update(dict.fromkeys(tiles, rings))
            continue
        columns, rows = [t[0] for t in tiles], [t[1] for t in tiles]
        axis = int(max(rows) - min(rows) > max(columns) - min(columns))
        middle = (min(rows) + max(rows) if axis else min(columns) + max(columns)) // 2
        for some in ([t for t in tiles if t[axis] <= middle], [t for t in tiles if t[axis] > middle]):
            left, right = min(t[0] for t in some), max(t[0] for t in some) + 1
            top, bottom = min(t[1] for t in some), max(t[1] for t in some) + 1
            cut = [K.clip_ring(r, -MERCATOR_EXTENT + left * width - margin, MERCATOR_EXTENT - bottom * width - margin,
                               -MERCATOR_EXTENT + right * width + margin, MERCATOR_EXTENT - top * width + margin) for r in rings]
            if len(cut[0]):
                open_.append(([cut[0], *(r for r in cut[1:] if len(r))], some))
    return out


# Segments times tiles that are compared at once.
COMPARED = 1_000_000


def _line_by_tile(line: np.ndarray, tiles: np.ndarray, width: float, margin: float) -> dict:
    """The stretch of a line that each of the ``tiles`` (rows x, y) needs: from the first
    to the last segment whose box meets the tile's, grown by ``margin``.

    A slanting line's envelope meets many tiles that the line itself never comes
    near; those are left out.
    """
    if len(tiles) > 1 and len(tiles) * len(line) > COMPARED:
        half = len(tiles) // 2
        return _line_by_tile(line, tiles[:half], width, margin) | _line_by_tile(line, tiles[half:], width, margin)
    x, y = tiles.T[:, :, None]
    left, top = -MERCATOR_EXTENT + x * width, MERCATOR_EXTENT - y * width
    low, high = np.minimum(line[:-1], line[1:]), np.maximum(line[:-1], line[1:])
    near = ((low[:, 0] <= left + width + margin) & (high[:, 0] >= left - margin)
            & (low[:, 1] <= top + margin) & (high[:, 1] >= top - width - margin))
    seen = np.flatnonzero(near.any(axis=1))
    near = near[seen]
    if not len(seen):
        return {}
    first, after = near.argmax(axis=1), len(low) - near[:, ::-1].argmax(axis=1)
    return {tuple(t): [line[a:b + 1]] for t, a, b in zip(tiles[seen].tolist(), first.tolist(), after.tolist())}


def render_tiles(df, lo: float, hi: float, tol: float | None, size: int, keep: list[str]):
    """Draws each row's ``geom`` (metres) on its ``tiles``, an array of (x, y) at
    zoom ``z``: moved into the tile's pixels (y up), clipped to ``[lo, hi]^2`` and
    simplified, unless ``tol`` is None.  Emits one row per tile and kept part: ``z,
    x, y``, the ``keep`` columns, ``part`` (numbered in the tile, along a line that
    is cut into pieces), ``kind`` and ``rings``."""
    fields = [T.StructField("z", T.IntegerType()), T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
              *(df.schema[n] for n in keep),
              T.StructField("part", T.IntegerType()), T.StructField("kind", T.ByteType()), T.StructField("rings", RINGS_SCHEMA)]

    def run(batches):
        for b in small_batches(batches):
            take, out, builder = [], [], _RingsBuilder()
            ends, flat = b["tiles"].offsets.to_numpy(), b["tiles"].flatten()
            ends = ends - ends[0]
            flat = np.column_stack([flat.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y")])
            for i, (parts, z) in enumerate(zip(K.iter_geoms(b["geom"]), b["z"].to_pylist())):
                width, counts = 2 * MERCATOR_EXTENT / (1 << z), {}
                margin = 2 * (hi - size) * width / size
                tiles = flat[ends[i]:ends[i + 1]]
                for kind, rings in parts or ():
                    if kind == 3:
                        by_tile = _polygon_by_tile(rings, list(map(tuple, tiles.tolist())), width, margin)
                    elif kind == 2 and len(tiles) > 1 and len(rings[0]) > 1:
                        by_tile = _line_by_tile(rings[0], tiles, width, margin)
                    else:
                        by_tile = dict.fromkeys(map(tuple, tiles.tolist()), rings)
                    for (x, y), own in by_tile.items():
                        corner = np.array([-MERCATOR_EXTENT + x * width, MERCATOR_EXTENT - y * width - width])
                        own = [(r - corner) * size / width for r in own]
                        for kept in _clip_only(kind, own, lo, hi) if tol is None else K.render_part(kind, own, lo, hi, tol):
                            n = counts.get((x, y), 0)
                            counts[x, y] = n + 1
                            take.append(i)
                            out.append((z, x, y, n, kept[0]))
                            builder.append(kept[1])
            z, x, y, part, kind = (pa.array(c, t) for c, t in zip(
                zip(*out) if out else [()] * 5, (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int8())))
            idx = pa.array(take, pa.int64())
            yield pa.RecordBatch.from_arrays([z, x, y, *(b[c].take(idx) for c in keep), part, kind, builder.finish()],
                                             names=[f.name for f in fields])

    return df.mapInArrow(run, T.StructType(fields))


class _RingsBuilder:
    """Collects ring lists and emits one ``list<list<struct<x, y>>>`` array."""

    def __init__(self):
        self.xs, self.ys = [], []
        self.pt_off, self.ring_off = [0], [0]
        self._n = 0

    def append(self, rings) -> None:
        for r in rings:
            self.xs.append(r[:, 0])
            self.ys.append(r[:, 1])
            self._n += len(r)
            self.pt_off.append(self._n)
        self.ring_off.append(len(self.pt_off) - 1)

    def finish(self) -> pa.Array:
        xs = np.concatenate(self.xs) if self.xs else np.empty(0)
        ys = np.concatenate(self.ys) if self.ys else np.empty(0)
        pts = pa.StructArray.from_arrays([pa.array(xs), pa.array(ys)], fields=list(K.POINT_TYPE))
        rings = pa.ListArray.from_arrays(pa.array(self.pt_off, pa.int32()), pts)
        return pa.ListArray.from_arrays(pa.array(self.ring_off, pa.int32()), rings)


def envelope_frame(df, col: str = "geom", fmt: str = "wkb"):
    """Replaces ``col`` with its envelope only: ``geom_type, n_points, xmin,
    ymin, xmax, ymax, geom_error``, without building the nested geometry.

    Used where a job needs boxes for every feature but vertices only for a
    few (the tile jobs decode full geometry after the per-tile cap).
    """
    parser = {"wkb": K.parse_wkb, "wkt": K.parse_wkt, "spatialite": K.parse_spatialite}[fmt]
    keep = [f for f in df.schema.fields if f.name != col]
    names = [f.name for f in keep]
    extra = [
        T.StructField("geom_type", T.IntegerType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("geom_error", T.StringType()),
    ]

    def run(batches):
        for b in small_batches(batches):
            codes, npts, errs = [], [], []
            box = [[], [], [], []]
            for v in b.column(col).to_pylist():
                code = n = err = None
                env = (None, None, None, None)
                if v is not None:
                    try:
                        c, parts = parser(v)
                    except (K.GeometryError, ValueError, OverflowError) as exc:
                        err = str(exc) or type(exc).__name__
                    else:
                        code = int(c) % 1000
                        rings = [r for _, rs in parts for r in rs]
                        n = sum(len(r) for r in rings)
                        if n:
                            allp = np.concatenate(rings) if len(rings) > 1 else rings[0]
                            mn, mx = allp.min(axis=0), allp.max(axis=0)
                            env = (float(mn[0]), float(mn[1]), float(mx[0]), float(mx[1]))
                codes.append(code)
                npts.append(n)
                errs.append(err)
                for i in range(4):
                    box[i].append(env[i])
            cols = [b.column(n_) for n_ in names] + [
                pa.array(codes, pa.int32()),
                pa.array(npts, pa.int32()),
                *[pa.array(x, pa.float64()) for x in box],
                pa.array(errs, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names + [f.name for f in extra])

    return df.mapInArrow(run, T.StructType(keep + extra))
