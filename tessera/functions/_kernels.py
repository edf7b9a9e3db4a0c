"""Per-row geometry routines used inside Arrow batches on the executors.

Everything here works on one geometry at a time with NumPy; the Spark side
(``tessera.functions.geometry``) feeds whole Arrow batches through these
helpers and never collects data to the driver.

A parsed geometry is ``(geom_type, parts)`` where ``parts`` is a list of
``(kind, rings)``; ``kind`` is 1 (point), 2 (line) or 3 (polygon) and every
ring is an ``(n, 2)`` float64 array.  Polygons keep the shell first and then
their holes; nested collections are flattened.
"""

from __future__ import annotations

import math
import re
import struct

import numpy as np
import pyarrow as pa

# OGC simple-feature base type codes and the names used in WKT.
TYPE_NAMES = {
    1: "POINT",
    2: "LINESTRING",
    3: "POLYGON",
    4: "MULTIPOINT",
    5: "MULTILINESTRING",
    6: "MULTIPOLYGON",
    7: "GEOMETRYCOLLECTION",
}
TYPE_CODES = {v: k for k, v in TYPE_NAMES.items()}
# The element kind of each base type (collections hold mixed kinds).
KIND_OF = {1: 1, 2: 2, 3: 3, 4: 1, 5: 2, 6: 3}

POINT_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
RINGS_TYPE = pa.list_(pa.list_(POINT_TYPE))
PART_TYPE = pa.struct([("kind", pa.int8()), ("rings", RINGS_TYPE)])
GEOM_TYPE = pa.list_(PART_TYPE)


class GeometryError(ValueError):
    """Raised for bytes or text that do not describe a geometry."""


# ---------------------------------------------------------------- WKB reading


def parse_wkb(buf: bytes):
    """Parse WKB (either byte order, ISO or EWKB dimension flags) to 2D parts."""
    view = memoryview(buf)
    parts: list = []
    code, pos = _read_wkb(view, parts)
    if pos != len(view):
        raise GeometryError(f"{len(view) - pos} trailing bytes")
    return code, parts


def _need(view, pos, n):
    if pos + n > len(view):
        raise GeometryError("geometry is cut short")


def _read_wkb(view, parts):
    """Type code of the geometry at the start of ``view``, and where it ends.
    Open collections are kept in a list, so they may nest to any depth."""
    pos, outer, open_ = 0, None, []  # open_: [type, members left]

    def coords(n):
        nonlocal pos
        _need(view, pos, 8 * ndim * n)
        arr = np.frombuffer(view, dtype=dtype, count=n * ndim, offset=pos)
        pos += 8 * ndim * n
        return arr.reshape(n, ndim)[:, :2].astype(np.float64)

    def count():
        nonlocal pos
        _need(view, pos, 4)
        (n,) = struct.unpack_from(end + "I", view, pos)
        pos += 4
        return n

    while outer is None or open_:
        _need(view, pos, 5)
        order = view[pos]
        if order == 1:
            end = "<"
        elif order == 0:
            end = ">"
        else:
            raise GeometryError(f"unknown byte order flag {order}")
        (raw,) = struct.unpack_from(end + "I", view, pos + 1)
        pos += 5
        has_z = bool(raw & 0x80000000)
        has_m = bool(raw & 0x40000000)
        if raw & 0x20000000:
            _need(view, pos, 4)
            pos += 4
        code = raw & 0x0FFFFFFF
        dim, base = divmod(code, 1000)
        if base not in TYPE_NAMES or dim > 3:
            raise GeometryError(f"unknown geometry type {raw}")
        ndim = 2 + (has_z or dim in (1, 3)) + (has_m or dim in (2, 3))
        dtype = np.dtype(end + "f8")
        if outer is None:
            outer = code
        else:
            holder = open_[-1]
            if holder[0] != 7 and base != holder[0] - 3:
                raise GeometryError(f"type {code} inside type {holder[0]}")
            holder[1] -= 1

        if base == 1:
            pt = coords(1)
            if not np.isnan(pt).all():
                parts.append((1, [pt]))
        elif base == 2:
            ring = coords(count())
            if len(ring):
                parts.append((2, [ring]))
        elif base == 3:
            rings = [coords(count()) for _ in range(count())]
            rings = [r for r in rings if len(r)]
            if rings:
                parts.append((3, rings))
        else:
            open_.append([base, count()])
        while open_ and not open_[-1][1]:
            open_.pop()
    return outer, pos


# --------------------------------------------------------- SpatiaLite blobs

# Marker bytes of the SpatiaLite geometry blob: start, end of the MBR,
# start of a collection entity, end of the blob.
SL_START, SL_MBR_END, SL_ENTITY, SL_END = 0x00, 0x7C, 0x69, 0xFE


def parse_spatialite(buf: bytes):
    """Parse a SpatiaLite geometry blob to 2D parts.

    Layout: start byte, byte-order byte, SRID, MBR (four doubles), MBR end
    marker, class code, the geometry body, end marker.  Class codes are the
    OGC ones plus 1000/2000/3000 for Z/M/ZM; 1000000 more marks compressed
    lines and rings, whose inner vertices are float32 offsets from the
    previous vertex.  Collection members start with an entity marker.
    """
    view = memoryview(buf)
    if len(view) < 44 or view[0] != SL_START or view[38] != SL_MBR_END or view[-1] != SL_END:
        raise GeometryError("not a SpatiaLite geometry blob")
    if view[1] == 1:
        end = "<"
    elif view[1] == 0:
        end = ">"
    else:
        raise GeometryError(f"unknown byte order flag {view[1]}")
    parts: list = []
    code, pos, open_ = None, 39, []  # open_: [type, members left]
    while code is None or open_:
        if open_:
            _need(view, pos, 1)
            if view[pos] != SL_ENTITY:
                raise GeometryError("missing collection entity marker")
            pos += 1
        cls, members, pos = _read_sl(view, pos, end, parts)
        if code is None:
            code = cls
        else:
            holder = open_[-1]
            if holder[0] != 7 and cls % 1000 != holder[0] - 3:
                raise GeometryError(f"class {cls} inside class {holder[0]}")
            holder[1] -= 1
        if members is not None:
            open_.append([cls % 1000, members])
        while open_ and not open_[-1][1]:
            open_.pop()
    if pos != len(view) - 1:
        raise GeometryError(f"{len(view) - 1 - pos} trailing bytes")
    return code % 1000, parts


def _read_sl(view, pos, end, parts):
    """Reads one geometry, but of a collection only its start.  Returns its
    class, the collection's number of members (else None) and where it ends."""
    _need(view, pos, 4)
    (cls,) = struct.unpack_from(end + "I", view, pos)
    pos += 4
    compressed = cls >= 1000000
    code = cls - 1000000 if compressed else cls
    dim, base = divmod(code, 1000)
    if base not in TYPE_NAMES or dim > 3:
        raise GeometryError(f"unknown SpatiaLite class {cls}")
    ndim = 2 + (dim in (1, 3)) + (dim in (2, 3))

    def count():
        nonlocal pos
        _need(view, pos, 4)
        (n,) = struct.unpack_from(end + "I", view, pos)
        pos += 4
        return n

    def plain(n):
        nonlocal pos
        _need(view, pos, 8 * ndim * n)
        arr = np.frombuffer(view, dtype=np.dtype(end + "f8"), count=n * ndim, offset=pos)
        pos += 8 * ndim * n
        return arr.reshape(n, ndim)[:, :2].astype(np.float64)

    def packed(n):
        # First and last vertices are doubles; the others are float32 deltas
        # (in x and y; a z or m delta is skipped).
        nonlocal pos
        if n <= 2:
            return plain(n)
        out = np.empty((n, 2))
        _need(view, pos, 8 * ndim * 2 + 4 * ndim * (n - 2))
        first = np.frombuffer(view, dtype=np.dtype(end + "f8"), count=ndim, offset=pos)
        pos += 8 * ndim
        out[0] = first[:2]
        deltas = np.frombuffer(view, dtype=np.dtype(end + "f4"), count=(n - 2) * ndim, offset=pos)
        pos += 4 * ndim * (n - 2)
        d = deltas.reshape(n - 2, ndim)[:, :2].astype(np.float64)
        out[1:-1] = out[0] + np.cumsum(d, axis=0)
        last = np.frombuffer(view, dtype=np.dtype(end + "f8"), count=ndim, offset=pos)
        pos += 8 * ndim
        out[-1] = last[:2]
        return out

    read = packed if compressed else plain
    if base == 1:
        pt = plain(1)
        if not np.isnan(pt).all():
            parts.append((1, [pt]))
    elif base == 2:
        ring = read(count())
        if len(ring):
            parts.append((2, [ring]))
    elif base == 3:
        rings = [read(count()) for _ in range(count())]
        rings = [r for r in rings if len(r)]
        if rings:
            parts.append((3, rings))
    else:
        members = count()
        return code, members, pos
    return code, None, pos


# ---------------------------------------------------------------- WKT reading

_TOKEN = re.compile(
    r"\s*(?:(?P<word>[A-Za-z]+)|(?P<num>[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|(?P<sym>[(),]))"
)


def _tokenize(text: str):
    tokens = []
    pos = 0
    n = len(text)
    while pos < n:
        m = _TOKEN.match(text, pos)
        if m is not None and m.group("num") is not None and tokens and tokens[-1][0] == "n" and m.start("num") == pos:
            raise GeometryError(f"numbers run together at {pos}")
        if m is None or m.end() == pos:
            if text[pos:].strip() == "":
                break
            raise GeometryError(f"unexpected text at {pos}")
        pos = m.end()
        if m.group("word") is not None:
            tokens.append(("w", m.group("word").upper()))
        elif m.group("num") is not None:
            tokens.append(("n", float(m.group("num"))))
        else:
            tokens.append(("s", m.group("sym")))
    return tokens


class _WktReader:
    def __init__(self, text):
        self.toks = _tokenize(text)
        self.i = 0

    def peek(self):
        return self.toks[self.i] if self.i < len(self.toks) else (None, None)

    def take(self, kind, value=None):
        tok = self.peek()
        if tok[0] != kind or (value is not None and tok[1] != value):
            raise GeometryError(f"expected {value or kind}, found {tok[1]!r}")
        self.i += 1
        return tok[1]

    def is_sym(self, s):
        return self.peek() == ("s", s)

    def is_empty(self):
        if self.peek() == ("w", "EMPTY"):
            self.i += 1
            return True
        return False

    def coord(self, ndim):
        vals = [self.take("n") for _ in range(ndim)]
        if self.peek()[0] == "n":
            raise GeometryError("too many coordinates")
        return vals[:2]

    def coord_list(self, ndim):
        self.take("s", "(")
        pts = [self.coord(ndim)]
        while self.is_sym(","):
            self.i += 1
            pts.append(self.coord(ndim))
        self.take("s", ")")
        return np.asarray(pts, dtype=np.float64)

    def ring_list(self, ndim):
        self.take("s", "(")
        rings = [self.coord_list(ndim)]
        while self.is_sym(","):
            self.i += 1
            rings.append(self.coord_list(ndim))
        self.take("s", ")")
        return rings

    def geometry(self, parts):
        """Type code of the next geometry.  Collections may nest to any depth."""
        outer, opened = self.item(parts)
        depth = int(opened)
        while depth:
            if opened or self.is_sym(","):
                self.i += not opened
                _, opened = self.item(parts)
                depth += opened
            else:
                self.take("s", ")")
                depth -= 1
        return outer

    def item(self, parts):
        """Reads one geometry, but of a collection only its start; says whether
        a collection was opened."""
        word = self.take("w")
        ndim = 2
        for suffix, extra in (("ZM", 2), ("Z", 1), ("M", 1)):
            if word.endswith(suffix) and word[: -len(suffix)] in TYPE_CODES:
                word, ndim = word[: -len(suffix)], 2 + extra
                break
        if word not in TYPE_CODES:
            raise GeometryError(f"unknown geometry keyword {word}")
        base = TYPE_CODES[word]
        tok = self.peek()
        if tok[0] == "w" and tok[1] in ("Z", "M", "ZM"):
            self.i += 1
            ndim = 2 + len(tok[1])
        if base == 1 and ndim != 2:
            raise GeometryError("a point has two coordinates")
        if self.is_empty():
            return base, False
        if base == 1:
            self.take("s", "(")
            parts.append((1, [np.asarray([self.coord(ndim)], dtype=np.float64)]))
            self.take("s", ")")
        elif base == 2:
            parts.append((2, [self.coord_list(ndim)]))
        elif base == 3:
            parts.append((3, self.ring_list(ndim)))
        elif base == 7:
            self.take("s", "(")
            return base, True
        else:
            self.take("s", "(")
            while True:
                if self.is_empty():
                    pass
                elif base == 4:
                    bare = not self.is_sym("(")
                    if not bare:
                        self.take("s", "(")
                    parts.append((1, [np.asarray([self.coord(ndim)], dtype=np.float64)]))
                    if not bare:
                        self.take("s", ")")
                elif base == 5:
                    parts.append((2, [self.coord_list(ndim)]))
                else:
                    parts.append((3, self.ring_list(ndim)))
                if not self.is_sym(","):
                    break
                self.i += 1
            self.take("s", ")")
        return base, False


def parse_wkt(text: str):
    """Parse WKT text (any keyword case, free spacing) to 2D parts."""
    reader = _WktReader(text)
    if not reader.toks:
        raise GeometryError("no geometry text")
    parts: list = []
    code = reader.geometry(parts)
    if reader.i != len(reader.toks):
        raise GeometryError("trailing text after geometry")
    return code, parts


# ---------------------------------------------------------------- writing


def _fmt(v: float) -> str:
    """Shortest decimal text that reads back to the same double."""
    return np.format_float_positional(v, unique=True, trim="-")


def encode_wkt(code: int, parts) -> str:
    base = code % 1000
    name = TYPE_NAMES[base]

    def ring_text(r):
        return "(" + ", ".join(_fmt(x) + " " + _fmt(y) for x, y in r) + ")"

    def part_text(kind, rings):
        if kind == 1:
            return "(" + _fmt(rings[0][0, 0]) + " " + _fmt(rings[0][0, 1]) + ")"
        if kind == 2:
            return ring_text(rings[0])
        return "(" + ", ".join(ring_text(r) for r in rings) + ")"

    if not parts:
        return name + " EMPTY"
    if base in (1, 2, 3):
        return name + part_text(*parts[0])
    if base == 7:
        kids = ", ".join(TYPE_NAMES[k] + part_text(k, r) for k, r in parts)
        return name + "(" + kids + ")"
    return name + "(" + ", ".join(part_text(k, r) for k, r in parts) + ")"


def _wkb_part(out: list, kind: int, rings) -> None:
    if kind == 1:
        out.append(struct.pack("<BI", 1, 1))
        out.append(np.ascontiguousarray(rings[0][0], dtype="<f8").tobytes())
    elif kind == 2:
        out.append(struct.pack("<BII", 1, 2, len(rings[0])))
        out.append(np.ascontiguousarray(rings[0], dtype="<f8").tobytes())
    else:
        out.append(struct.pack("<BII", 1, 3, len(rings)))
        for r in rings:
            out.append(struct.pack("<I", len(r)))
            out.append(np.ascontiguousarray(r, dtype="<f8").tobytes())


def encode_wkb(code: int, parts) -> bytes:
    """Little-endian 2D WKB with the given base type code."""
    base = code % 1000
    out: list = []
    if base in (1, 2, 3):
        if parts:
            _wkb_part(out, *parts[0])
        elif base == 1:
            out.append(struct.pack("<BIdd", 1, 1, float("nan"), float("nan")))
        else:
            out.append(struct.pack("<BII", 1, base, 0))
    else:
        out.append(struct.pack("<BII", 1, base, len(parts)))
        for kind, rings in parts:
            _wkb_part(out, kind, rings)
    return b"".join(out)


# ---------------------------------------------------------------- Arrow glue


class GeomBuilder:
    """Accumulates parsed geometries and emits one nested Arrow array."""

    def __init__(self):
        self.xs: list = []
        self.ys: list = []
        self.pt_off = [0]
        self.ring_off = [0]
        self.part_off = [0]
        self.kinds: list = []
        self.valid: list = []
        self._npts = 0

    def append(self, parts) -> None:
        if parts is None:
            self.valid.append(False)
            self.part_off.append(self.part_off[-1])
            return
        self.valid.append(True)
        for kind, rings in parts:
            self.kinds.append(kind)
            for r in rings:
                self.xs.append(r[:, 0])
                self.ys.append(r[:, 1])
                self._npts += len(r)
                self.pt_off.append(self._npts)
            self.ring_off.append(len(self.pt_off) - 1)
        self.part_off.append(len(self.kinds))

    def finish(self) -> pa.Array:
        xs = np.concatenate(self.xs) if self.xs else np.empty(0)
        ys = np.concatenate(self.ys) if self.ys else np.empty(0)
        pts = pa.StructArray.from_arrays([pa.array(xs), pa.array(ys)], fields=list(POINT_TYPE))
        rings = pa.ListArray.from_arrays(pa.array(self.pt_off, pa.int32()), pts)
        ring_lists = pa.ListArray.from_arrays(pa.array(self.ring_off, pa.int32()), rings)
        part = pa.StructArray.from_arrays(
            [pa.array(self.kinds, pa.int8()), ring_lists], fields=list(PART_TYPE)
        )
        mask = pa.array([not v for v in self.valid], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(self.part_off, pa.int32()), part, mask=mask)


def iter_geoms(arr):
    """Yield ``parts`` (or None) for each row of a nested geometry array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return
    po = arr.offsets.to_numpy()
    parts = arr.values
    kinds = parts.field("kind").to_numpy(zero_copy_only=False)
    rings = parts.field("rings")
    ro = rings.offsets.to_numpy()
    ringv = rings.values
    pto = ringv.offsets.to_numpy()
    pts = ringv.values
    xs = pts.field("x").to_numpy(zero_copy_only=False)
    ys = pts.field("y").to_numpy(zero_copy_only=False)
    nulls = arr.is_null().to_numpy(zero_copy_only=False)
    for i in range(len(arr)):
        if nulls[i]:
            yield None
            continue
        out = []
        for j in range(po[i], po[i + 1]):
            rs = []
            for r in range(ro[j], ro[j + 1]):
                a, b = pto[r], pto[r + 1]
                rs.append(np.column_stack((xs[a:b], ys[a:b])))
            out.append((int(kinds[j]), rs))
        yield out


# ---------------------------------------------------------------- clipping


def _clip_line_small(xs: list, ys: list, xlo: float, ylo: float, xhi: float, yhi: float) -> list:
    """Liang-Barsky with plain Python floats; same pieces as ``clip_line``."""
    pieces = []
    cur = None
    last_i, last_t1 = -2, 0.0
    for i in range(len(xs) - 1):
        x0, y0 = xs[i], ys[i]
        dx, dy = xs[i + 1] - x0, ys[i + 1] - y0
        t0, t1, ok = 0.0, 1.0, True
        for p, q in ((-dx, x0 - xlo), (dx, xhi - x0), (-dy, y0 - ylo), (dy, yhi - y0)):
            if p == 0:
                if q < 0:
                    ok = False
            else:
                r = q / p
                if p < 0:
                    if r > t0:
                        t0 = r
                elif r < t1:
                    t1 = r
        if not ok or t0 > t1:
            continue
        a = (x0 + t0 * dx, y0 + t0 * dy) if t0 > 0 else (x0, y0)
        b = (x0 + t1 * dx, y0 + t1 * dy) if t1 < 1 else (xs[i + 1], ys[i + 1])
        if cur is not None and t0 == 0 and last_i == i - 1 and last_t1 == 1:
            cur.append(b)
        else:
            if cur is not None:
                pieces.append(cur)
            cur = [a, b]
        last_i, last_t1 = i, t1
    if cur is not None:
        pieces.append(cur)
    out = []
    for piece in pieces:
        kept = []
        for x, y in piece:
            x = xlo if x < xlo else (xhi if x > xhi else x)
            y = ylo if y < ylo else (yhi if y > yhi else y)
            if not kept or kept[-1] != (x, y):
                kept.append((x, y))
        if len(kept) >= 2:
            out.append(np.array(kept, dtype=np.float64))
    return out


# Lines and rings up to this many vertices are clipped with plain Python
# floats, which is faster there; both forms do the same arithmetic.
_SMALL = 48


def clip_line(pts: np.ndarray, lo: float, hi: float) -> list:
    """``clip_line_to_box`` for the closed square [lo, hi]^2."""
    return clip_line_to_box(pts, lo, lo, hi, hi)


def clip_line_to_box(pts: np.ndarray, xlo: float, ylo: float, xhi: float, yhi: float) -> list:
    """Liang-Barsky clip of a polyline to a closed box.

    Returns the pieces in order along the line; pieces of zero length (a
    line that only touches the box) are dropped.
    """
    n = len(pts)
    if n <= 1:
        return []
    xs, ys = pts[:, 0], pts[:, 1]
    if xs.min() >= xlo and xs.max() <= xhi and ys.min() >= ylo and ys.max() <= yhi:
        keep = np.ones(n, dtype=bool)
        keep[1:] = np.any(pts[1:] != pts[:-1], axis=1)
        inside = pts[keep]
        return [inside] if len(inside) >= 2 else []
    if n <= _SMALL:
        return _clip_line_small(xs.tolist(), ys.tolist(), xlo, ylo, xhi, yhi)
    p0 = pts[:-1]
    d = pts[1:] - p0
    t0 = np.zeros(n - 1)
    t1 = np.ones(n - 1)
    ok = np.ones(n - 1, dtype=bool)
    with np.errstate(divide="ignore", invalid="ignore"):
        for axis, lo, hi in ((0, xlo, xhi), (1, ylo, yhi)):
            dv = d[:, axis]
            for p, q in ((-dv, p0[:, axis] - lo), (dv, hi - p0[:, axis])):
                zero = p == 0
                ok &= ~(zero & (q < 0))
                r = np.where(zero, 0.0, q / np.where(zero, 1.0, p))
                t0 = np.where(~zero & (p < 0), np.maximum(t0, r), t0)
                t1 = np.where(~zero & (p > 0), np.minimum(t1, r), t1)
    ok &= t0 <= t1
    pieces: list = []
    cur: list | None = None
    last_i, last_t1 = -2, 0.0
    for i in np.flatnonzero(ok):
        a = p0[i] + t0[i] * d[i] if t0[i] > 0 else p0[i]
        b = p0[i] + t1[i] * d[i] if t1[i] < 1 else pts[i + 1]
        if cur is not None and t0[i] == 0 and last_i == i - 1 and last_t1 == 1:
            cur.append(b)
        else:
            if cur is not None:
                pieces.append(cur)
            cur = [a, b]
        last_i, last_t1 = i, t1[i]
    if cur is not None:
        pieces.append(cur)
    out = []
    for piece in pieces:
        arr = np.clip(np.asarray(piece, dtype=np.float64), (xlo, ylo), (xhi, yhi))
        keep = np.ones(len(arr), dtype=bool)
        keep[1:] = np.any(arr[1:] != arr[:-1], axis=1)
        arr = arr[keep]
        if len(arr) >= 2:
            out.append(arr)
    return out


def _clip_edge(ring: np.ndarray, axis: int, bound: float, keep_ge: bool) -> np.ndarray:
    if len(ring) == 0:
        return ring
    v = ring[:, axis]
    inside = v >= bound if keep_ge else v <= bound
    if inside.all():
        return ring
    if not inside.any():
        return ring[:0]
    nxt = np.roll(ring, -1, axis=0)
    in_next = np.roll(inside, -1)
    cross = inside != in_next
    dv = nxt[:, axis] - v
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(cross, (bound - v) / np.where(dv == 0, 1.0, dv), 0.0)
    inter = ring + t[:, None] * (nxt - ring)
    inter[:, axis] = bound
    counts = cross.astype(np.int64) + in_next.astype(np.int64)
    start = np.cumsum(counts) - counts
    out = np.empty((int(counts.sum()), 2))
    out[start[cross]] = inter[cross]
    out[(start + cross)[in_next]] = nxt[in_next]
    return out


def _clip_edge_small(pts: list, axis: int, bound: float, keep_ge: bool) -> list:
    """One Sutherland-Hodgman pass with plain floats; same as ``_clip_edge``."""
    n = len(pts)
    if n == 0:
        return pts
    inside = [(p[axis] >= bound) if keep_ge else (p[axis] <= bound) for p in pts]
    if all(inside):
        return pts
    if not any(inside):
        return []
    out = []
    for i in range(n):
        a = pts[i]
        j = i + 1 if i + 1 < n else 0
        b = pts[j]
        if inside[i] != inside[j]:
            t = (bound - a[axis]) / (b[axis] - a[axis])
            ix = a[0] + t * (b[0] - a[0])
            iy = a[1] + t * (b[1] - a[1])
            out.append((bound, iy) if axis == 0 else (ix, bound))
        if inside[j]:
            out.append(b)
    return out


def clip_ring(ring: np.ndarray, xlo: float, ylo: float, xhi: float, yhi: float) -> np.ndarray:
    """Sutherland-Hodgman clip of a closed ring to a box; returns a closed ring."""
    r = ring[:-1] if len(ring) > 1 and np.array_equal(ring[0], ring[-1]) else ring
    xs, ys = r[:, 0], r[:, 1]
    if len(r) and xs.min() >= xlo and xs.max() <= xhi and ys.min() >= ylo and ys.max() <= yhi:
        return ring
    if len(r) <= _SMALL:
        pts = [(float(x), float(y)) for x, y in r.tolist()]
        for axis, bound, keep_ge in ((0, xlo, True), (0, xhi, False), (1, ylo, True), (1, yhi, False)):
            pts = _clip_edge_small(pts, axis, bound, keep_ge)
        r = np.array(pts, dtype=np.float64).reshape(-1, 2)
    else:
        r = _clip_edge(r, 0, xlo, True)
        r = _clip_edge(r, 0, xhi, False)
        r = _clip_edge(r, 1, ylo, True)
        r = _clip_edge(r, 1, yhi, False)
    if len(r) == 0:
        return r
    keep = np.ones(len(r), dtype=bool)
    keep[1:] = np.any(r[1:] != r[:-1], axis=1)
    r = r[keep]
    if len(r) > 1 and np.array_equal(r[0], r[-1]):
        r = r[:-1]
    if len(r) < 3:
        return r[:0]
    return np.vstack([r, r[:1]])


def without_spikes(ring: np.ndarray, xlo: float, ylo: float, xhi: float, yhi: float) -> np.ndarray:
    """A clipped ring without the stretches that run along the box's border and
    straight back.  They hold no area but would widen the ring's envelope."""
    def turns_back(a, b, c):
        return any(a[k] == b[k] == c[k] in sides and (b[1 - k] - a[1 - k]) * (c[1 - k] - b[1 - k]) <= 0
                   for k, sides in ((0, (xlo, xhi)), (1, (ylo, yhi))))

    points = [tuple(p) for p in ring[:-1].tolist()]
    # A spike may hold the first vertex: look again from another start until none is left.
    while True:
        kept: list = []
        for p in points:
            while len(kept) > 1 and turns_back(kept[-2], kept[-1], p):
                kept.pop()
            if not kept or kept[-1] != p:
                kept.append(p)
        again = kept[len(kept) // 2 :] + kept[: len(kept) // 2]
        if len(kept) == len(points) and not turns_back(kept[-2], kept[-1], kept[0]) and not turns_back(kept[-1], kept[0], kept[1]):
            return np.array([*kept, kept[0]])
        if len(kept) < 3:
            return np.empty((0, 2))
        points = again


def ring_area(ring: np.ndarray) -> float:
    """Signed shoelace area (anticlockwise positive) of a closed ring."""
    if len(ring) < 4:
        return 0.0
    # Shift to the first vertex so large coordinates do not cancel.
    x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def polygon_area(rings) -> float:
    """Area of a polygon part: shell minus holes."""
    if not rings:
        return 0.0
    return abs(ring_area(rings[0])) - sum(abs(ring_area(h)) for h in rings[1:])


def clip_polygon(rings, xlo, ylo, xhi, yhi):
    """Clip a polygon part; returns its rings or None if the shell vanishes."""
    s0 = rings[0]
    if len(s0) == 0:
        return None
    mn, mx = s0.min(axis=0), s0.max(axis=0)
    if mx[0] < xlo or mn[0] > xhi or mx[1] < ylo or mn[1] > yhi:
        return None
    shell = clip_ring(rings[0], xlo, ylo, xhi, yhi)
    if len(shell) < 4 or ring_area(shell) == 0.0:
        return None
    holes = [clip_ring(h, xlo, ylo, xhi, yhi) for h in rings[1:]]
    return [shell] + [h for h in holes if len(h) >= 4 and ring_area(h) != 0.0]


# ---------------------------------------------------------------- simplifying


def simplify_dp(pts: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker: keep a vertex only if farther than ``tol`` from the
    anchor segment (ties go to the lowest index); endpoints always stay."""
    n = len(pts)
    if n <= 2:
        return pts
    xs, ys = pts[:, 0].tolist(), pts[:, 1].tolist()
    keep = [False] * n
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        ax, ay = xs[i], ys[i]
        dx, dy = xs[j] - ax, ys[j] - ay
        ll = dx * dx + dy * dy
        best, bk = tol * tol, -1
        for k in range(i + 1, j):
            px, py = xs[k] - ax, ys[k] - ay
            if ll:
                t = (px * dx + py * dy) / ll
                t = 0.0 if t < 0.0 else (1.0 if t > 1.0 else t)
                px -= t * dx
                py -= t * dy
            d = px * px + py * py
            if d > best:
                best, bk = d, k
        if bk >= 0:
            keep[bk] = True
            stack.append((bk, j))
            stack.append((i, bk))
    return pts[keep]


def render_part(kind: int, rings, lo: float, hi: float, tol: float) -> list:
    """Clip one part to [lo, hi]^2 and simplify it; returns kept parts."""
    if kind == 1:
        p = rings[0][0]
        if lo <= p[0] <= hi and lo <= p[1] <= hi:
            return [(1, rings)]
        return []
    if kind == 2:
        out = []
        for piece in clip_line(rings[0], lo, hi):
            s = simplify_dp(piece, tol)
            if len(s) >= 2:
                out.append((2, [s]))
        return out
    clipped = clip_polygon(rings, lo, lo, hi, hi)
    if clipped is None:
        return []
    kept = []
    for r in clipped:
        s = simplify_dp(r, tol)
        if len(s) >= 4:
            kept.append(s)
        elif not kept:
            return []
    return [(3, kept)]
