"""Removal of byte strings that an earlier document already has.

A byte goes when it is covered by a string of ``SPAN`` bytes that also starts
in a document with a smaller doc_id.  Equal strings are found by sorting
suffixes with the difference-cover algorithm: suffixes at two of every three
places are sorted by triples, whose names form a shorter text that is sorted
the same way; the remaining suffixes follow from them and are merged in.  Then
equal prefixes stand next to each other.

The work is spread over tasks by anchors.  Of all runs of ``GRAM`` bytes within
a string of SPAN bytes, the one with the smallest hash is its anchor, so equal
strings have equal anchors at equal places.  Only anchors that occur in several
documents matter, and only the bytes around them are sorted, anchor by anchor.

Documents are dealt into groups of a few megabytes and anchors into buckets.  A
group tells each bucket its distinct anchors and gets back one bit for each:
whether another document has it.  Surroundings that several documents of a group
have in common are settled there and sent on once, so a passage that every third
document repeats does not gather in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mixed, slices, text_buffers

SPAN, GRAM = 50, 24
STARTS = SPAN - GRAM + 1  # strings that can share an anchor, and places an anchor can have in one
AROUND = SPAN + STARTS - 1  # the bytes of all strings around an anchor
# Bytes sorted together: whole anchors up to about this many.
SORTED_BYTES = 1 << 20
# Bytes of text in a group of documents, and those whose anchors are found at once.
GROUP_BYTES, SLICE_BYTES = 1 << 22, 1 << 20

_VALUE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, best) -> np.ndarray:
    """The smallest or largest of each value and the STARTS - 1 after it."""
    out, reach = values.copy(), 1
    while reach < STARTS:
        step = min(reach, STARTS - reach)
        out[:-step] = best(out[:-step], out[step:])
        reach += step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of every anchor, the number of the text it lies in, and for
    every place the hash of the anchor of the string that starts there (0: none)."""
    if len(data) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(data), np.uint64)
    # The hash of a run grows by doubling: 8 bytes, then three times 8.
    eight = _VALUE[data]
    for step in (1, 2, 4):
        eight = mixed(eight[:-step] * _TURN + eight[step:])
    grams = mixed((eight[:-16] * _TURN + eight[8:-8]) * _TURN + eight[16:]) | np.uint64(1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[: len(data) - SPAN + 1] == text[SPAN - 1 :])
    least = _sliding(grams, np.minimum)
    # A run is an anchor when one of the strings around it has no smaller hash:
    # when the largest of their smallest hashes is its own.
    most = np.zeros(len(grams), np.uint64)
    most[starts] = least[starts]
    found = (_sliding(most[::-1], np.maximum)[::-1] == grams)
    places = np.flatnonzero(found)
    return places, grams[places], text[places], most


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``text`` (integers from 1 on)."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.r_[text.astype(np.int64), 0, 0, 0]
    n += n % 3 == 1  # the sample needs a suffix after the last triple
    sample = np.r_[np.arange(1, n, 3), np.arange(2, n, 3)]
    top = int(padded.max()) + 1
    first, pair = np.unique(padded[sample] * top + padded[sample + 1], return_inverse=True)
    names, name = np.unique(pair * top + padded[sample + 2], return_inverse=True)
    order = np.argsort(name) if len(names) == len(sample) else suffix_order(name + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < len(text)]
    rest = np.arange(0, len(text), 3)
    big = n + 3
    rest = rest[np.argsort(padded[rest] * big + rank[rest + 1], kind="stable")]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    low = np.searchsorted(padded[ones] * big + rank[ones + 1], padded[rest] * big + rank[rest + 1])
    two = lambda i: (padded[i] * top + padded[i + 1]) * big + rank[i + 2]
    low = low + np.searchsorted(two(twos), two(rest))
    out = np.empty(len(text), np.int64)
    at = np.arange(len(rest)) + low
    free = np.ones(len(text), bool)
    free[at] = False
    out[at], out[free] = rest, sample
    return out


def repeated_starts(pieces: np.ndarray, docs: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """For rows of AROUND bytes and their doc_ids: which of the STARTS strings of
    each row also starts in a row with a smaller doc_id.  ``valid`` marks the
    strings that lie within their text."""
    width = pieces.shape[1] + 1
    text = np.zeros((len(pieces), width), np.int64)  # a zero ends each row
    text[:, :-1] = pieces.astype(np.int64) + 1
    order = suffix_order(text.ravel() + 1)
    order = order[order % width < STARTS]
    row, start = order // width, order % width
    row, start = row[valid[row, start]], start[valid[row, start]]
    strings, at = np.lib.stride_tricks.sliding_window_view(np.ascontiguousarray(pieces).ravel(), SPAN), row * AROUND + start
    same = np.zeros(len(row), bool)
    for a in range(1, len(row), 1 << 14):
        here = strings[at[a - 1 : a + (1 << 14)]]
        same[a : a + (1 << 14)] = (here[1:] == here[:-1]).all(axis=1)
    group = np.cumsum(~same) - 1
    lowest = np.minimum.reduceat(docs[row], np.flatnonzero(~same)) if len(row) else docs
    out = np.zeros((len(pieces), STARTS), bool)
    out[row, start] = docs[row] > lowest[group]
    return out


def _codes(grams: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket above 32 bits of the hash.  Hashes that fall together only mean
    that some surroundings are compared in vain."""
    return ((grams >> np.uint64(40)) % np.uint64(buckets) << np.uint64(32)) | (grams >> np.uint64(1) & np.uint64(0xFFFFFFFF))


def _distinct(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, the number of each code's own, and the buckets' borders."""
    distinct, number = np.unique(codes, return_inverse=True)
    return distinct, number, np.searchsorted(distinct >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))


def _share(buckets: int):
    """The distinct anchors of a group of texts, to their buckets, each with a bit
    that says whether several texts of the group have it."""
    def run(rows: pa.Table) -> pa.Table:
        codes, texts, seen = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for batch in slices(rows.to_batches(), "text", SLICE_BYTES):
            _, grams, text, _ = anchors(*text_buffers(batch["text"]))
            codes.append(_codes(grams, buckets))
            texts.append(text + seen)
            seen += batch.num_rows
        text = np.concatenate(texts)
        distinct, number, ends = _distinct(np.concatenate(codes), buckets)
        last = np.zeros(len(distinct), np.int64)
        last[number] = text  # texts come in order, so the last one stays
        several = np.zeros(len(distinct), bool)
        several[number[text != last[number]]] = True
        used = np.flatnonzero(np.diff(ends))
        parts = [slice(ends[b], ends[b + 1]) for b in used]
        return pa.table({
            "bucket": pa.array(used, pa.int32()), "group": pa.array([rows["group"][0].as_py()] * len(used), pa.int32()),
            "codes": pa.array([distinct[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
            "several": pa.array([np.packbits(several[p]).tobytes() for p in parts], pa.binary())})
    return run


def _answer(rows: pa.Table) -> pa.Table:
    """For each group's anchors in a bucket: which of them several texts have."""
    codes = [np.frombuffer(c, np.uint32) for c in rows["codes"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(c)) for s, c in zip(rows["several"].to_pylist(), codes)]
    _, number, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[number[np.concatenate(several) > 0]] = True
    answers = np.split(shared[number], np.cumsum([len(c) for c in codes])[:-1])
    return pa.table({"group": rows["group"], "bucket": rows["bucket"], "shared": pa.array([np.packbits(a).tobytes() for a in answers], pa.binary())})


def _numbers(rows: pa.Table) -> np.ndarray:
    """A number for each text of a group, the same however its rows arrive."""
    return np.unique(rows["key"].to_numpy(), return_inverse=True)[1]


_SPAN = np.dtype([("text", "<i8"), ("start", "<i4"), ("end", "<i4")])


def _spans(texts, starts, ends) -> np.ndarray:
    """Spans per text, with those that touch or overlap joined."""
    order = np.lexsort((starts, texts))
    texts, starts, ends = texts[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    if not len(texts):
        return np.empty(0, _SPAN)
    # Per text, the furthest end so far; texts are kept apart by an offset.
    apart = np.cumsum(np.r_[0, texts[1:] != texts[:-1]]) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + apart)
    first = np.flatnonzero(np.r_[True, starts[1:] + apart[1:] > reach[:-1]])
    out = np.empty(len(first), _SPAN)
    out["text"], out["start"], out["end"] = texts[first], starts[first], np.maximum.reduceat(ends, first)
    return out


# The bytes around an anchor.  ``text`` has the group above 32 bits, the text's number below.
_PART = np.dtype([("code", "<u8"), ("low", "u1"), ("high", "u1"), ("id", "<i8"), ("text", "<i8"), ("begin", "<i4"), ("piece", "u1", (AROUND,))])


def _surroundings(buckets: int):
    """The bytes around a group's shared anchors, to the anchors' buckets.  Of equal
    surroundings only the smallest doc_id's are sent; the others are repeats, and
    their spans are sent instead, by way of any bucket."""
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names = ("bucket", "group", "parts", "spans")
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        out = []
        if len(rows) and len(answers):
            group = rows["group"][0].as_py()
            texts, ids, seen, held = _numbers(rows), rows["id"].to_numpy(), 0, []
            for batch in slices(rows.to_batches(), "text", SLICE_BYTES):
                data, offsets = text_buffers(batch["text"])
                held.append((seen, data, offsets, *anchors(data, offsets)))
                seen += batch.num_rows
            distinct, number, ends = _distinct(np.concatenate([_codes(h[4], buckets) for h in held]), buckets)
            shared = np.zeros(len(distinct), bool)
            for b, bits in zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist()):
                shared[ends[b] : ends[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=ends[b + 1] - ends[b])
            found, at = [], 0
            for seen, data, offsets, places, grams, text, strings in held:
                mine = number[at : at + len(places)]
                at += len(places)
                keep = shared[mine]
                found.append(_parts(data, offsets, places[keep], grams[keep], text[keep], strings))
                found[-1]["code"] = distinct[mine[keep]]
                found[-1]["id"], found[-1]["text"] = ids[text[keep] + seen], texts[text[keep] + seen] | group << 32
            parts, spans = _settle(np.concatenate(found))
            if len(spans):
                out.append((group % buckets, group, None, spans.tobytes()))
            ends = np.searchsorted(parts["code"] >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            out += [(int(b), group, _pack(parts[ends[b] : ends[b + 1]]), None) for b in np.flatnonzero(np.diff(ends))]
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names)
    return run


def _parts(data, offsets, places, grams, text, strings) -> np.ndarray:
    """The surroundings of anchors, zero outside the strings whose anchor each is."""
    around = places[:, None] + np.arange(-(STARTS - 1), SPAN)
    parts = np.empty(len(places), _PART)
    if len(places):
        own = (strings[np.clip(around[:, :STARTS], 0, len(strings) - 1)] == grams[:, None]) & (around[:, :STARTS] >= 0)
        low, high = own.argmax(axis=1), STARTS - own[:, ::-1].argmax(axis=1)
        inside = (np.arange(AROUND) >= low[:, None]) & (np.arange(AROUND) < high[:, None] + SPAN - 1)
        parts["piece"] = np.where(inside, data[np.clip(around, 0, len(data) - 1)], 0)
        parts["low"], parts["high"] = low, high
        parts["begin"] = places - (STARTS - 1) - offsets[text]
    return parts


_PACKING = pa.Codec("zstd")
_COLUMNS = [["code"], ["low", "high", "begin"], ["id", "text"], ["piece"]]


def _pack(parts: np.ndarray) -> bytes:
    """The parts column by column, compressed, after their number."""
    raw = b"".join(np.ascontiguousarray(parts[c]).astype([(n, _PART[n]) for n in c]).tobytes() for c in _COLUMNS)
    return len(parts).to_bytes(8, "little") + _PACKING.compress(raw, asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    parts, raw, at = np.empty(n, _PART), _PACKING.decompress(packed[8:], n * _PART.itemsize, asbytes=True), 0
    for names in _COLUMNS:
        kind = np.dtype([(c, _PART[c]) for c in names])
        column = np.frombuffer(raw, kind, n, at)
        for c in names:
            parts[c] = column[c]
        at += n * kind.itemsize
    return parts


def _hashed(code: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """A hash of each code with its row of bytes."""
    total = mixed(code)
    for k in range(0, pieces.shape[1], 8):
        word = np.zeros((len(pieces), 8), np.uint8)
        word[:, : pieces.shape[1] - k] = pieces[:, k : k + 8]
        total = mixed(total * _TURN + word.view(np.uint64)[:, 0])
    return total


def _settle(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts parts by anchor.  Of equal surroundings those with the smallest doc_id
    stay; the spans of the others are repeats.  Returns the parts that stay and
    the spans."""
    # Equal surroundings have equal hashes; bytes decide.
    parts = parts[np.lexsort((parts["id"], _hashed(parts["code"], parts["piece"]), parts["code"]))]
    equal = np.zeros(len(parts), bool)
    equal[1:] = (parts["piece"][1:] == parts["piece"][:-1]).all(axis=1)
    for c in ("code", "low", "high"):
        equal[1:] &= parts[c][1:] == parts[c][:-1]
    leader = np.maximum.accumulate(np.where(equal, 0, np.arange(len(parts))))
    repeat = equal & (parts["id"] > parts["id"][leader])
    cuts = parts[repeat]
    return parts[~repeat], _spans(cuts["text"], cuts["begin"] + cuts["low"], cuts["begin"] + cuts["high"] - 1 + SPAN)


def _may_repeat(parts: np.ndarray) -> np.ndarray:
    """Which parts can have a string in common with another.  A string around an
    anchor holds the anchor with half of what it lacks before it, or after it."""
    half = (STARTS - 1) // 2
    out = np.zeros(len(parts), bool)
    for start in (half, STARTS - 1):
        _, number, counts = np.unique(_hashed(parts["code"], parts["piece"][:, start : start + GRAM + half]), return_inverse=True, return_counts=True)
        out |= counts[number] > 1
    return out


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """Spans of a bucket's strings that a smaller doc_id has too, by group."""
    parts, repeats = _settle(np.concatenate([np.empty(0, _PART), *(_unpack(p) for p in rows["parts"].to_pylist() if p)]))
    parts = parts[_may_repeat(parts)]
    borders = np.flatnonzero(np.r_[True, parts["code"][1:] != parts["code"][:-1], True])
    found, start = [repeats] + [np.frombuffer(s, _SPAN) for s in rows["spans"].to_pylist() if s], 0
    for border, after in zip(borders[1:], np.r_[borders[2:], borders[-1]]):
        if border > start and (border == len(parts) or (after - start) * AROUND > SORTED_BYTES):
            now = parts[start:border]
            at = np.arange(STARTS)
            valid = (at >= now["low"][:, None]) & (at < now["high"][:, None])
            row, offset = np.nonzero(repeated_starts(now["piece"], now["id"], valid))
            begin = now["begin"][row] + offset
            found.append(_spans(now["text"][row], begin, begin + SPAN))
            start = border
    spans = np.concatenate(found)
    spans = _spans(spans["text"], spans["start"], spans["end"])
    groups, starts = np.unique(spans["text"] >> 32, return_index=True)
    return pa.table({"group": pa.array(groups, pa.int32()),
                     "spans": pa.array([s.tobytes() for s in np.split(spans, starts[1:])] if len(groups) else [], pa.binary())})


def _remove(with_text: bool):
    def run(rows: pa.Table, held: pa.Table) -> pa.Table:
        spans = np.frombuffer(b"".join(held["spans"].to_pylist()), _SPAN)
        spans = _spans(spans["text"] & 0xFFFFFFFF, spans["start"], spans["end"])
        texts, out = _numbers(rows), []
        firsts, lasts = (np.searchsorted(spans["text"], texts, side) for side in ("left", "right"))
        for text, first, last in zip(rows["text"].cast(pa.binary()).to_pylist(), firsts, lasts):
            own = spans[first:last]
            kept = b"".join(text[a:b] for a, b in zip([0, *own["end"].tolist()], [*own["start"].tolist(), len(text)]))
            out.append((len(text), len(text) - len(kept), len(own), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        columns = list(zip(*out)) or [()] * 5
        names = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")[: 5 if with_text else 4]
        return pa.table({"doc_id": rows["doc_id"], **{k: pa.array(c, t) for k, c, t in zip(
            names, columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))}})
    return run


def remove_repeats(docs: DataFrame, buckets: int | None = None, with_text: bool = True) -> DataFrame:
    """Removes from every text the strings that an earlier document has.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes), kept_sha256 and, unless ``with_text`` is off, kept (the
    remaining bytes).  Null counts as empty.  Rows without doc_id come after all
    others; rows that share a doc_id take nothing from each other.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = buckets or max(8, size >> 23)
    key = F.xxhash64("doc_id", text)
    # All three steps take the same rows by the same group, so Spark shuffles the texts once.
    rows = docs.select(F.pmod(key, F.lit(max(8, size // GROUP_BYTES))).cast("int").alias("group"), key.alias("key"),
                       F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    texts = rows.groupBy("group")
    answers = (texts.applyInArrow(_share(buckets), "bucket int, group int, codes binary, several binary")
               .groupBy("bucket").applyInArrow(_answer, "group int, bucket int, shared binary"))
    spans = (texts.cogroup(answers.groupBy("group")).applyInArrow(_surroundings(buckets), "bucket int, group int, parts binary, spans binary")
             .groupBy("bucket").applyInArrow(_sort_bucket, "group int, spans binary"))
    return texts.cogroup(spans.groupBy("group")).applyInArrow(
        _remove(with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
