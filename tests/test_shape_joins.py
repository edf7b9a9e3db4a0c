"""Point-in-polygon and nearest-line joins against full comparisons."""

import math
import random

import numpy as np
import pytest
from tessera.plans import jobs


def holds(rings, x, y):
    def odd(r):
        crossed = False
        for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                crossed = not crossed
        return crossed
    return odd(rings[0]) and not any(map(odd, rings[1:]))


def distance(line, x, y):
    best = math.hypot(line[0][0] - x, line[0][1] - y)
    for (x1, y1), (x2, y2) in zip(line[:-1], line[1:]):
        dx, dy = x2 - x1, y2 - y1
        t = ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy) if dx or dy else 0
        t = min(1, max(0, t))
        best = min(best, math.hypot(x1 + t * dx - x, y1 + t * dy - y))
    return best


def star(rng, x, y, size, n, twisted=False):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    if twisted:
        rng.shuffle(angles)  # a ring that crosses itself
    ring = [(x + size * rng.uniform(0.3, 1) * math.cos(a), y + size * rng.uniform(0.3, 1) * math.sin(a)) for a in angles]
    return ring + ring[:1]


def test_places_without_any_road(spark, tmp_path):
    spark.createDataFrame([(1, "POINT(1 2)", "made up", "QZ", 1, 1)], "fid long, geom string, name string, adm0_code string, pop_max long, scalerank long"
                          ).write.parquet(f"{tmp_path}/populated_places.parquet")
    spark.createDataFrame([(1, None, "x")], "fid long, geom binary, name string").write.parquet(f"{tmp_path}/road_lines.parquet")
    assert [tuple(r) for r in jobs.place_nearest_road(spark, str(tmp_path)).collect()] == [(1, None, None, None)]
