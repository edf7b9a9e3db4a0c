"""Grouped reports over layers and request logs: extents, counts, demand."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import tiles as T
from tessera.operators import tiles as O


# Tiles that the frequent-items sketch follows in each task.
_SKETCH_ITEMS = 20_000


def layer_extent(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Bounding box of features (envelope columns) per ``by`` group.

    The true extent: groups whose envelopes are all null give null boxes
    and ``n_features`` 0.  Applied to a table of envelopes it merges them.
    Partial aggregation runs before the shuffle, so a hot group costs one
    row per task.
    """
    return df.groupBy(*by).agg(
        F.count("xmin").alias("n_features"),
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
    )


def merge_extents(pieces: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The extents and counts of pieces merged per ``by`` group.  Pieces without
    features have a null extent and change nothing, and merging merged extents
    gives the same."""
    return pieces.groupBy(*by).agg(
        F.sum("n_features").alias("n_features"),
        *[F.min(c).alias(c) for c in ("xmin", "ymin")],
        *[F.max(c).alias(c) for c in ("xmax", "ymax")],
    )


def place_extent_by_country(points: DataFrame) -> DataFrame:
    """Degree box, count and summed population of parsed points per country."""
    return points.filter(F.col("lon").isNotNull()).groupBy("adm0_code").agg(
        F.count("*").alias("n_places"),
        F.min("lon").alias("min_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"),
        F.max("lat").alias("max_lat"),
        F.sum("pop_max").alias("total_pop"),
    )


def row_count_check(tables: dict[str, DataFrame], expected: dict[str, int | None]) -> DataFrame:
    """Row count of each table against its expected size (null: no expectation)."""
    out = None
    for name, df in tables.items():
        exp = expected.get(name)
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            "n_rows",
            F.lit(exp).cast("bigint").alias("expected"),
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("complete", F.col("n_rows") == F.col("expected"))


def ledger_row_check(branches: DataFrame, tellers: DataFrame, accounts: DataFrame, txns: DataFrame,
                     tellers_per_branch: int = 10, accounts_per_branch: int = 50000) -> DataFrame:
    """Ledger load check: tellers and accounts are expected in fixed
    proportion to the number of branches; postings have no expectation."""
    nb = branches.count()
    return row_count_check(
        {"branches": branches, "tellers": tellers, "accounts": accounts, "ledger_txns": txns},
        {
            "branches": nb,
            "tellers": nb * tellers_per_branch,
            "accounts": nb * accounts_per_branch,
            "ledger_txns": None,
        },
    )


def tile_feature_counts(features: DataFrame, z: int, limit: int = T.TILE_FEATURE_LIMIT) -> DataFrame:
    """Per layer and zoom-``z`` tile: candidates and how many a cap would drop."""
    keys = features.select("layer", "fid", "xmin", "ymin", "xmax", "ymax")
    pairs = O.tile_cover(keys, [z])
    return pairs.groupBy("layer", "z", "x", "y").agg(F.count("*").alias("n_candidates")).withColumn(
        "n_dropped", F.greatest(F.col("n_candidates") - limit, F.lit(0)).cast("bigint")
    ).withColumn("z", F.col("z").cast("int"))


def tile_request_demand(requests: DataFrame) -> DataFrame:
    """Distinct valid requested tiles with request count, first and last
    request time and number of distinct clients."""
    return O.valid_requests(requests).groupBy("z", "x", "y").agg(
        F.count("*").alias("n_requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.countDistinct("client").alias("n_clients"),
    )


def popular_tiles(requests: DataFrame, share: float = 0.0075) -> DataFrame:
    """Tiles holding at least about ``share`` of all valid requests.

    One pass over the log: each task keeps a frequent-items sketch of bounded
    size and a count, and only these are merged.  With ``_SKETCH_ITEMS`` tiles
    tracked, an estimate is off by less than 0.1% of all requests.
    """
    tile = F.call_function("shiftleft", F.col("z").cast("bigint"), F.lit(44)) + F.call_function("shiftleft", F.col("x").cast("bigint"), F.lit(22)) + F.col("y")
    top = F.call_function("approx_top_k", F.col("tile"), F.lit(math.ceil(2 / share)), F.lit(_SKETCH_ITEMS))
    found = O.valid_requests(requests).select(tile.alias("tile")).agg(top.alias("top"), F.count("*").alias("n"))
    part = lambda shift: F.call_function("shiftright", F.col("t.item"), F.lit(shift)).bitwiseAND(F.lit((1 << 22) - 1).cast("bigint")).cast("int")
    return found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("n")).select(
        part(44).alias("z"), part(22).alias("x"), part(0).alias("y"), F.col("t.count").alias("est_requests"))


def sorted_limit(df: DataFrame, order: list, maxrows: int) -> DataFrame:
    """Rows in ``order`` with their position ``pos``; ``maxrows <= 0`` keeps all.

    With a cap, Spark plans a per-task top-k and merges only ``maxrows``
    rows per task (TakeOrderedAndProject), never the whole table; without
    one, positions come from a range-partitioned sort numbered in place.
    """
    if maxrows > 0:
        top = df.orderBy(*order).limit(maxrows)
        return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    from tessera.operators.edits import global_rank

    return global_rank(df, order, "pos")


# Reference SQL for the reports above (one view per input table).

ROW_COUNT_CHECK_SQL = """
WITH b AS (SELECT count(*) AS nb FROM branches)
SELECT 'branches' AS table_name, (SELECT count(*) FROM branches) AS n_rows, nb AS expected,
       (SELECT count(*) FROM branches) = nb AS complete FROM b
UNION ALL SELECT 'tellers', (SELECT count(*) FROM tellers), nb * 10, (SELECT count(*) FROM tellers) = nb * 10 FROM b
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), nb * 50000,
                 (SELECT count(*) FROM accounts) = nb * 50000 FROM b
UNION ALL SELECT 'ledger_txns', (SELECT count(*) FROM ledger_txns), NULL, NULL
"""

TILE_REQUEST_DEMAND_SQL = """
SELECT z, x, y, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(DISTINCT client) AS n_clients
FROM tile_requests
WHERE z IS NOT NULL AND z BETWEEN 0 AND 22 AND x BETWEEN 0 AND (1 << z) - 1 AND y BETWEEN 0 AND (1 << z) - 1
GROUP BY z, x, y
"""

PLACE_EXTENT_BY_COUNTRY_SQL = """
WITH p AS (
  SELECT adm0_code, pop_max,
         regexp_extract(geom, '^\\s*[Pp][Oo][Ii][Nn][Tt]\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', ['lon', 'lat']) AS m
  FROM populated_places)
SELECT adm0_code, count(*) AS n_places, min(TRY_CAST(m.lon AS DOUBLE)) AS min_lon,
       min(TRY_CAST(m.lat AS DOUBLE)) AS min_lat, max(TRY_CAST(m.lon AS DOUBLE)) AS max_lon,
       max(TRY_CAST(m.lat AS DOUBLE)) AS max_lat, sum(pop_max) AS total_pop
FROM p WHERE TRY_CAST(m.lon AS DOUBLE) IS NOT NULL AND TRY_CAST(m.lat AS DOUBLE) IS NOT NULL
GROUP BY adm0_code
"""

SORTED_LIMIT_SQL = """
SELECT row_number() OVER (ORDER BY pop_max DESC NULLS LAST, name ASC NULLS LAST, fid) AS pos, fid, name, pop_max
FROM populated_places ORDER BY pos LIMIT 1000
"""
