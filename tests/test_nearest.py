"""Gaps filled from the nearest row, against a comparison with every row."""

import math
import random

import pytest

from tabprep.operators.nearest import _first_guesses, fill_from_nearest

SCHEMA = "id bigint, lat double, lon double, zip int, area string, x string, best int"


def filled_by_brute_force(rows):
    placed = [r for r in rows if all(v is not None and math.isfinite(v) for v in r[1:3])]

    def near(row, column):
        if row[column] is not None or row not in placed:
            return row[column]
        known = [((r[1] - row[1]) ** 2 + (r[2] - row[2]) ** 2, r[0], r[column]) for r in placed if r[column] is not None]
        return min(known)[2] if known else None

    return [(*r[:3], near(r, 3), near(r, 4), *r[5:]) for r in rows]


def clusters(rng, n):
    """Made-up rows: dense towns far apart, places on a coarse grid (ties) and repeated places."""
    rows = []
    for i in range(n):
        town = rng.choice([0.0, 5e4, 9e6])
        lat, lon = town + rng.randint(0, 12), -town + rng.randint(0, 12) + rng.choice([0.0, 0.0, rng.random()])
        rows.append((i, lat, lon, rng.choice([None, None, i % 7]), rng.choice([None, f"a{i}"]), "kept", i))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_with_every_row(spark, seed):
    rng = random.Random(seed)
    rows = clusters(rng, 500)
    rows += [(1000, None, 3.0, None, "b", "x", 1), (1001, math.nan, 3.0, 4, None, "x", 1), (1002, math.inf, 0.0, None, None, None, None)]
    rng.shuffle(rows)
    got = fill_from_nearest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["zip", "area"], "id", "lat", "lon")
    assert got.columns == ["id", "lat", "lon", "zip", "area", "x", "best"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, filled_by_brute_force(rows)))


def test_circle_around_a_gap_takes_the_smallest_key(spark):
    ring = [(5, 3.0, 4.0), (4, 4.0, 3.0), (7, -5.0, 0.0), (2, 0.0, -5.0), (9, -3.0, 4.0)]
    rows = [(key, lat, lon, key, None, None, None) for key, lat, lon in ring] + [(1, 0.0, 0.0, None, None, None, None)]
    got = fill_from_nearest(spark.createDataFrame(rows, SCHEMA), ["zip", "area"], "id", "lat", "lon")
    assert got.filter("id = 1").first().zip == 2
    assert got.filter("area is not null").isEmpty()


def test_no_rows_and_no_places(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fill_from_nearest(none, ["zip"], "id", "lat", "lon").isEmpty()
    unplaced = spark.createDataFrame([(1, None, 2.0, None, "a", None, 3)], SCHEMA)
    assert fill_from_nearest(unplaced, ["zip"], "id", "lat", "lon").collect() == unplaced.collect()


def test_search_starts_from_a_place_close_by(spark):
    known = spark.range(4096).selectExpr("0 as kind", "id % 64 * 1D as x", "id div 64 * 1D as y", "id", "'a' as code", "id % 64 as cell_x", "id div 64 as cell_y")
    missing = spark.createDataFrame([(0, 40.5, 20.5, 40, 20), (0, 3.5, 60.5, 3, 60)], "kind int, x double, y double, cell_x bigint, cell_y bigint")
    guesses = _first_guesses(known, missing, 0).collect()
    assert len(guesses) == 2 and all(r.best.far <= 2 * 4**2 for r in guesses)
