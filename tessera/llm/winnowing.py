"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of every ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost one on a tie, with its position.
Two texts that share ``GRAM + WINDOW - 1`` consecutive characters therefore
share a fingerprint entry, and the positions say where.  Characters serve short
texts and languages written without spaces as well as long ones.  A run of
white space counts as one space, and none at either end of a text.

An entry is one long: 32 bits of hash above 31 bits that count positions
backwards, so the plain minimum of a window prefers the rightmost of equal
hashes.  All steps are DataFrame functions.

Texts put together from parts of other texts take over those entries whose
windows lie in one part; only the characters around a seam are hashed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import normalised

# Characters in a gram, and grams in a window (a power of two).
GRAM = 8
WINDOW = 8
_PLACES = 1 << 31
# Characters under a window, and those that hold all windows choosing one entry.
SPAN = GRAM + WINDOW - 1
SEAM = SPAN + WINDOW - 1

# Documents are cut into id ranges of about this many rows to find neighbours,
# and into at most so many ranges (their borders travel with the plan).
RANGE_ROWS = 1000
MAX_RANGES = 50_000


def clean(text) -> F.Column:
    """The text with one space for each run of white space and none at its ends."""
    return F.trim(normalised(text))


def entries(text) -> F.Column:
    """The fingerprint entries of a clean text in order (empty for a text without
    words).  A text of fewer than GRAM characters counts as one gram."""
    # Four bytes a character, so that a gram is cut out without a search for its start.
    codes = F.encode(text, "UTF-32")

    def grams(x):
        last = F.greatest(F.floor(F.octet_length(x) / 4).cast("int") - GRAM, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
            F.hash(F.substring(x, i * 4 + 1, F.lit(4 * GRAM))).cast("long") + F.lit(_PLACES), 31) + (F.lit(_PLACES - 1) - i))

    def spanned(step):
        """The lesser of each element and the one ``step`` places on; at the end
        there is none, and null takes its place."""
        return lambda x: F.zip_with(x, F.slice(x, step + 1, F.size(x)), lambda a, b: F.least(a, b))

    def least(x):
        for k in range(WINDOW.bit_length() - 1):
            x = _with(x, spanned(1 << k))
        return _with(x, lambda y: F.slice(y, 1, F.greatest(F.size(y) - (WINDOW - 1), F.lit(1))))

    none = F.array().cast("array<bigint>")
    return F.array_distinct(_with(codes, lambda x: F.when(F.octet_length(x) > 0, least(grams(x))).otherwise(none)))


def _with(value, body) -> F.Column:
    """``body`` applied to ``value``, which is computed once however often the
    body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def joined_entries(head, marks, rest, next_marks, gap) -> F.Column:
    """The entries of ``head`` + ``gap`` (a space or nothing) + ``rest``.

    ``head`` and ``rest`` are clean beginnings of the texts that have the entries
    ``marks`` and ``next_marks``.  A window spans SPAN characters, and an entry is
    chosen by windows that start up to WINDOW - 1 before it; so an entry stays if
    SPAN characters from it on are left, and SEAM characters give all others.
    """
    place = lambda e: F.lit(_PLACES - 1) - e.bitwiseAND(F.lit(_PLACES - 1))
    moved = lambda marks, by: F.transform(marks, lambda e: e - by)

    def merged(n):
        own = F.filter(marks, lambda e: place(e) <= n["head"] - SPAN)
        taken = moved(F.filter(next_marks, lambda e: place(e) <= n["rest"] - SPAN), n["start"])
        seam = moved(entries(F.concat(F.right(head, F.lit(SEAM)), gap, F.left(rest, F.lit(SEAM)))), F.greatest(n["head"] - SEAM, F.lit(0)))
        end = F.when(n["rest"] >= SEAM, moved(entries(F.right(rest, F.lit(SEAM))), n["start"] + n["rest"] - SEAM))
        # Sorted by place: the same number with its two halves exchanged, and back.
        return F.array_sort(F.transform(F.array_distinct(F.concat(own, seam, taken, F.coalesce(end, F.array().cast("array<bigint>")))),
                                        lambda e: F.shiftleft(place(e), 32) + F.shiftright(e, 31)))

    # The lengths are bound once; inside a function over an array they would be counted anew for each entry.
    a, b = F.char_length(head), F.char_length(rest)
    lengths = F.struct(a.alias("head"), b.alias("rest"), (a + F.char_length(gap)).alias("start"))
    return F.transform(_with(lengths, merged), lambda e: F.shiftleft(e.bitwiseAND(F.lit((1 << 32) - 1)), 31) + F.lit(_PLACES - 1) - F.shiftright(e, 32))


def likeness(left, right) -> F.Column:
    """Jaccard similarity of two fingerprints' hashes; 1 when both are empty."""
    a, b = (F.transform(c, lambda e: F.shiftright(e, 31)) for c in (left, right))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))


def as_text(fingerprint) -> F.Column:
    """The entries in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda e: F.hex(e)), " ")


def with_next(rows: DataFrame, id_col: str, order_col: str, *carried: str, **made: F.Column) -> DataFrame:
    """Adds ``next_<column>`` for each carried column: its value in the row that
    follows by descending id; the first row follows the last.

    Equal ids are ordered by ``order_col``; null ids come last.  Ranges of ids
    are windows of their own.  The lowest row of a range is also sent to the
    range below, where it stands first and meets its neighbour; the lowest of
    all goes to the topmost range.  So rows are shuffled once, and no task
    orders the whole table.  The columns ``made`` are computed after the
    shuffle, once a row, and carried too.
    """
    key = F.coalesce(F.col(id_col), F.lit(-(1 << 63)))
    n = rows.count()
    ranges = min(MAX_RANGES, max(1, math.ceil(n / RANGE_ROWS)))
    shares = [k / ranges for k in range(ranges)]
    lows = rows.agg(F.percentile_approx(key, shares, max(10_000, 10 * ranges))).first()[0] if n else [0]
    lows = np.array(sorted(set(lows)), np.int64)
    borders, count = F.lit(lows), len(lows)

    # Binary search: the last border at or below the id.
    steps = [1 << b for b in reversed(range(count.bit_length()))]
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                        lambda at, step: F.when(F.get(borders, at + step) <= F.col("_key"), at + step).otherwise(at))
    placed = rows.withColumn("_key", key).withColumn("_range", found).withColumn(
        "_lowest", F.get(borders, F.col("_range")) == F.col("_key"))
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("head"))
    below = F.struct(((F.col("_range") + (count - 1)) % count).alias("range"), F.lit(1).alias("head"))
    sent = placed.withColumn("_to", F.explode(F.when(F.col("_lowest"), F.array(own, below)).otherwise(F.array(own))))
    sent = sent.withColumns({"_part": F.col("_to.range"), "_head": F.col("_to.head")}).drop("_to", "_range")
    order = [F.desc("_head"), F.desc("_key"), F.asc(order_col)]
    dealt = sent.repartition("_part").sortWithinPartitions("_part", *order).withColumns(made)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(Window.partitionBy("_part").orderBy(*order)) for c in (*carried, *made)})
            .where((F.col("_head") == 1) | ~F.col("_lowest")).drop("_key", "_lowest", "_part", "_head"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version of it.

    The edit replaces the last third of the text (rounded down, in code
    points) by the start of the next document by descending doc_id.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the text's fingerprint to the edited text's (near_edited) and
    to the next document's (near_next).  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("lot"))
    n, cut = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    head, rest = F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut)
    space = F.col("head").rlike(r"[ \t-\r]\z") | F.col("rest").rlike(r"\A[ \t-\r]")
    apart = space & (F.col("clean_head") != "") & (F.col("clean_rest") != "")
    return (
        with_next(rows, "doc_id", "lot", "text", marks=entries(clean(F.col("text"))))
        .withColumn("n_chars", n.cast("long")).withColumns({"head": head, "rest": rest})
        .withColumns({"edited": F.concat("head", "rest"), "clean_head": clean(F.col("head")), "clean_rest": clean(F.col("rest"))})
        .withColumn("gap", F.when(apart, " ").otherwise(""))
        .withColumn("edited_marks", joined_entries(F.col("clean_head"), F.col("marks"), F.col("clean_rest"), F.col("next_marks"), F.col("gap")))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                as_text("marks").alias("fingerprint"), as_text("edited_marks").alias("edited_fingerprint"),
                likeness("marks", "edited_marks").alias("near_edited"), likeness("marks", "next_marks").alias("near_next"))
    )
