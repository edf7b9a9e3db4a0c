"""Mixing sources to target weights along a curriculum.

Each source gets a share of all words by its weight.  A source is repeated at
most ``MAX_EPOCHS`` times; what it cannot supply is shared among the others by
weight.  A source's weight changes over the run: it is a straight line in
training time t (0 to 1) whose mean is the source's weight.  Its integral says
how many of the source's words are due by time t, and inverting that integral
turns a document's place in its source into a position in the run.

Everything is DataFrame operations.  Running sums over a source are taken per
slice of a hash and then offset by the slices before, so a source with a third
of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, stored

# Weights and tilts are dealt to the sources in code point order, repeating.
# A tilt of 0.5 starts a source at 1.5 times its weight and ends it at half.
WEIGHTS = (5.0, 2.0, 1.0)
TILTS = (-0.5, 0.0, 0.5)
MAX_EPOCHS = 3
SLICES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, tilts=TILTS) -> DataFrame:
    """Words to take per source, from ``sizes`` (source, source_size).

    With the sources in order of supply per unit of weight, the level of words
    per unit of weight that remains after capping the first ones rises until
    the last capped source and falls afterwards; its maximum is the level at
    which no source is above its cap.  The table has one row per source.
    """
    def dealt(values):
        return F.element_at(F.array(*map(F.lit, values)), (F.col("nth") % len(values) + 1).cast("int"))

    cap = F.col("source_size") * MAX_EPOCHS
    order = Window.orderBy(cap / F.col("weight"), "nth")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (
        sizes.withColumn("nth", F.row_number().over(Window.orderBy("source")) - 1)
        .withColumn("weight", dealt(weights)).withColumn("tilt", dealt(tilts))
        .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                    / F.sum("weight").over(after))
        .withColumn("target", F.least(cap.cast("double"), F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "target", "tilt")
    )


def due_time(share, tilt) -> F.Column:
    """The time t at which a source has delivered ``share`` of its words, when
    its weight runs as 1 + tilt * (1 - 2t): the inverse of (1 + tilt) t - tilt t^2."""
    slope = 1 + tilt
    root = F.sqrt(F.greatest(slope * slope - 4 * tilt * share, F.lit(0.0)))
    return F.when(F.abs(tilt) < 1e-9, share).otherwise(2 * share / (slope + root))


def n_words(text) -> F.Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def mix_plan(docs: DataFrame, weights=WEIGHTS, tilts=TILTS) -> DataFrame:
    """How often and when the mix takes each document.

    ``docs`` needs doc_id, text and source.  Returns one row per input row: row (a
    key of its own), doc (its columns), size (words; null text: 0), source_size,
    target (words the source should give), copies, taken (copies times size) and
    positions (one per copy, 0 to 1).  Sources may be null; they come last.  Every document is
    taken the whole number of times its source's target allows; a part of them
    is taken once more.  Documents above their source's mean size are taken in the
    order of a hash, slice by slice, as long as this comes nearer to their share;
    the smaller ones fill up what is then missing.  So a source misses its target
    by about a small document, or by half a large one if it has too few small
    ones.  A document without words has size 0 and takes part like the others.
    """
    # A name that is never null and sorts by code point, null last.
    named = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    rows = docs.select(
        F.struct("*").alias("doc"), named.alias("source"), F.xxhash64("doc_id", "text").alias("lot"),
        n_words("text").alias("size"),
    ).withColumn("draw", F.shiftrightunsigned("lot", 11) / float(1 << 53)).withColumn(
        "slice", F.floor(F.col("draw") * SLICES).cast("int"))

    slices = stored(rows.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")), "slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n"))
    targets = (source_targets(sizes.drop("n"), weights, tilts)
               .join(sizes.select("source", (F.col("source_size") / F.col("n")).alias("mean")), "source")
               .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
               .withColumn("epochs", F.floor("rate")).withColumn("part", F.col("rate") - F.col("epochs")))

    large = F.col("size") > F.col("mean")
    rated = rows.select("source", "slice", "size").join(broadcast_if_small(targets.select("source", "mean"), 100_000), "source")
    totals = rated.groupBy("source", "slice").agg(
        F.sum("size").alias("words"), F.sum(F.when(large, F.col("size")).otherwise(0)).alias("large"))
    source, by_slice = Window.partitionBy("source"), Window.partitionBy("source").orderBy("slice")
    before = lambda c: F.coalesce(F.sum(c).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nearer = before("large") + F.col("large") / 2 <= F.col("part") * F.sum("large").over(source)
    offsets = (
        totals.join(targets, "source").withColumn("again_if_large", nearer)
        .withColumns({"words_before": before("words"), "small_before": before(F.col("words") - F.col("large"))})
        .withColumn("missing", F.col("part") * F.col("source_size") - F.sum(F.when(F.col("again_if_large"), F.col("large")).otherwise(0)).over(source)))

    by_lot = Window.partitionBy("source", "slice").orderBy("lot")
    inside = by_lot.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.join(offsets.drop("words", "large"), ["source", "slice"])
        .withColumn("row", F.struct("source", "slice", F.row_number().over(by_lot).alias("nth")))
        .withColumn("start", F.col("words_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .withColumn("small_start", F.col("small_before") + F.coalesce(
            F.sum(F.when(~large, F.col("size")).otherwise(0)).over(inside), F.lit(0)))
    )
    again = F.when(large, F.col("again_if_large")).otherwise(F.col("small_start") + F.col("size") / 2 <= F.col("missing"))
    copies = F.least(F.col("epochs") + F.when(again, 1).otherwise(0), F.lit(MAX_EPOCHS)).cast("int")
    # The middle of the document's words in the source's first epoch, counted in
    # epochs; each further copy comes one epoch later.
    place = F.coalesce(F.try_divide(F.col("start") + F.col("size") / 2, "source_size"), F.col("draw"))
    times = F.transform(F.sequence(F.lit(1), "copies"), lambda k: due_time(
        F.least(F.try_divide(k - 1 + place, F.col("rate")), F.lit(1.0)), F.col("tilt")))
    return placed.withColumn("copies", copies).select(
        "row", "doc", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>")).alias("positions"))


def mix(docs: DataFrame, weights=WEIGHTS, tilts=TILTS) -> DataFrame:
    """The documents of the mix in training order: repeated as often as the
    plan says and range-sorted by position.  Columns are those of ``docs``."""
    plan = mix_plan(docs, weights, tilts)
    return plan.select("doc", F.explode("positions").alias("position")).orderBy("position").select("doc.*")


def mixed_words(docs: DataFrame, weights=WEIGHTS, tilts=TILTS) -> DataFrame:
    """Mixes the documents and counts what the mix holds of each.

    The mix is put together as in ``mix``; the documents that it leaves out come
    before it, without a position.  Returns one row per input row: doc_id, size,
    source_size, target, taken (words found in the mix, repeats counted) and
    positions (where in the run, rising).
    """
    kept = ["row", "doc_id", "size", "source_size", "target"]
    copies = mix_plan(docs, weights, tilts).select("*", "doc.doc_id", F.explode_outer("positions").alias("position"))
    # Left-out documents are spread below 0 without their texts, so that no task gets them all.
    mixed = copies.select(*kept, "position", F.when(F.col("position").isNotNull(), F.col("doc.text")).alias("text")).orderBy(
        F.coalesce("position", F.hash("row") / float(1 << 32) - 1))
    return mixed.groupBy(*kept).agg(
        F.sum(n_words("text")).alias("taken"), F.sort_array(F.collect_list("position")).alias("positions")).drop("row")
