"""Writing tiles and laying out layers on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tiles import TILE_FEATURE_LIMIT
from tessera.operators.tiles import tile_cap, tile_cover
from tessera.plans.tile_query import ELEMENT_COLUMNS, MapLayers, render_elements, with_features
from tessera.session import stored
from tessera.sources.store import committed_attempts, output_path, publish


def write_tiles(elements: DataFrame, path: str) -> None:
    """Writes elements with each tile's rows together in one file.

    Rows are range-partitioned on the tile address and sorted within each
    task, so one tile never spans two files and a reader of one tile opens
    one file.  The target folder must be new.
    """
    (
        elements.repartitionByRange("z", "x", "y")
        .sortWithinPartitions("z", "x", "y", "layer", "fid", "part")
        .write.mode("errorifexists")
        .parquet(path)
    )


def write_pyramid(layers: MapLayers, min_z: int, max_z: int, root: str) -> DataFrame:
    """Builds and writes every non-empty tile of zooms ``min_z..max_z``, each zoom
    its own folder and its own commit (version ``z=<z>`` under ``root``).

    Envelopes alone decide which features the tiles keep; the geometry of those
    is decoded once for all zooms.  A rerun after a stop skips committed zooms and
    writes an unfinished one into a fresh attempt folder, so no element is
    duplicated and nothing is deleted.  Returns the committed elements of the
    range, read back.
    """
    spark = layers.spark
    version = "z={:02d}".format
    done = committed_attempts(spark, root)
    paths = {z: output_path(root, version(z), done[version(z)], "tiles") for z in range(min_z, max_z + 1) if version(z) in done}
    missing = [z for z in range(min_z, max_z + 1) if z not in paths]
    if missing:
        capped, features = with_features(tile_cap(tile_cover(layers.keys(), missing), TILE_FEATURE_LIMIT), layers)
        if len(missing) > 1:
            features = stored(features, "pyramid-features")
        for z in missing:
            elements = render_elements(capped.filter(F.col("z") == z), features)
            paths[z] = publish(spark, root, version(z), {"tiles": lambda p: write_tiles(elements, p)})["tiles"]
    return spark.read.parquet(*paths.values()).select(*ELEMENT_COLUMNS)


def morton_key(xmin, ymin, xmax, ymax, bits: int = 16):
    """Z-order key of an envelope's centre on a 2^bits grid over the Web
    Mercator square; features close together get close keys."""
    from tessera.functions.geometry import MERCATOR_EXTENT as E

    n = (1 << bits) - 1
    cx = F.least(F.greatest(((F.col(xmin) + F.col(xmax)) / 2 + E) / (2 * E), F.lit(0.0)), F.lit(1.0))
    cy = F.least(F.greatest(((F.col(ymin) + F.col(ymax)) / 2 + E) / (2 * E), F.lit(0.0)), F.lit(1.0))
    ix = (cx * n).cast("bigint")
    iy = (cy * n).cast("bigint")
    key = F.lit(0).cast("bigint")
    for b in range(bits):
        bit_x = F.call_function("shiftright", ix, F.lit(b)).bitwiseAND(F.lit(1).cast("bigint"))
        bit_y = F.call_function("shiftright", iy, F.lit(b)).bitwiseAND(F.lit(1).cast("bigint"))
        bx = F.call_function("shiftleft", bit_x, F.lit(2 * b))
        by = F.call_function("shiftleft", bit_y, F.lit(2 * b + 1))
        key = key.bitwiseOR(bx).bitwiseOR(by)
    return key


def spatial_cluster(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Writes a layer with envelope columns so nearby features share files.

    Rows are range-partitioned and sorted on the Morton key of their
    envelope centre (rows without an envelope sort last), so each file and
    row group covers a compact area and its min/max statistics let a box
    filter on ``xmin..ymax`` skip the rest.  Rows are not changed.
    """
    key = F.coalesce(morton_key("xmin", "ymin", "xmax", "ymax"), F.lit(-1).cast("bigint"))
    keyed = df.withColumn("_zkey", key)
    parts = [files] if files else []
    (
        keyed.repartitionByRange(*parts, "_zkey")
        .sortWithinPartitions("_zkey")
        .drop("_zkey")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)
