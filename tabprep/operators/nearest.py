"""Missing codes taken from the nearest row where they are known.

The search is exact, and its cost follows the number of places rather than its square.  Known
places are summed up in a grid of cells inside cells.  Every place with a gap goes down from
the largest cell and leaves out the cells that lie further away than a place it has met,
at first one from its own neighbourhood.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import stored

GRID_BITS = 24
LEVEL_BITS = 3


def _squared(x: str, y: str) -> str:
    return f"({x}) * ({x}) + ({y}) * ({y})"


def _known_and_missing(places: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Places that know a code and places that look for one, one row per place and column."""
    entries = ", ".join(f"struct({i} as kind, known_{i} as known, gap_{i} as gap)" for i in range(len(columns)))
    each = places.selectExpr("x", "y", f"inline(array({entries}))")
    low_x, high_x, low_y, high_y = places.selectExpr("min(x) / 2", "max(x) / 2", "min(y) / 2", "max(y) / 2").first()
    unit = max(high_x - low_x, high_y - low_y) / (1 << GRID_BITS) or 1.0
    grid = [f"cast(floor(({c} / 2 - {low!r}D) / {unit!r}D) as bigint) as cell_{c}" for c, low in (("x", low_x), ("y", low_y))]
    known = each.filter("known is not null").selectExpr("kind", "x", "y", "known.id", "known.code", *grid)
    return stored(known, "known-places"), each.filter("known is null and gap").selectExpr("kind", "x", "y", *grid)


def _cells(known: DataFrame, bits: int) -> DataFrame:
    """Cells of ``2 ** bits`` grid steps: the box around their places, and one of the places."""
    cells = known.groupBy("kind", F.shiftright("cell_x", bits).alias("cell_x"), F.shiftright("cell_y", bits).alias("cell_y")).agg(
        F.min("x").alias("west"), F.max("x").alias("east"), F.min("y").alias("south"), F.max("y").alias("north"),
        F.min(F.struct("id", "code", "x", "y")).alias("one"),
    )
    outer = [f"shiftright(cell_{c}, {LEVEL_BITS}) as outer_{c}" for c in "xy"]
    return cells.selectExpr("*", *outer, "west < east or south < north as several")


def _points(known: DataFrame) -> DataFrame:
    """The known places themselves, as the last cells."""
    return known.selectExpr(
        "kind", "cell_x as outer_x", "cell_y as outer_y", "cell_x", "cell_y", "x as west", "x as east", "y as south", "y as north",
        "struct(id, code, x, y) as one", "false as several",
    )


def _first_guesses(known: DataFrame, missing: DataFrame, fine: int) -> DataFrame:
    """The missing places with ``best``: a known place from the same small cell, or null.

    A good guess leaves few cells to look into.  Cells have ``2 ** fine`` grid steps, and
    larger ones serve where these are empty.
    """
    guessed = missing.withColumn("best", F.expr("cast(null as struct<far:double,id:bigint,code:string>)"))
    for bits in (fine, fine + 2):
        cell = [F.shiftright(f"cell_{c}", bits).alias(f"near_{c}") for c in "xy"]
        cells = known.groupBy("kind", *cell).agg(F.min("id").alias("id"), F.min_by(F.struct("x", "y", "code"), "id").alias("one"))
        own = f"if(id is null, null, struct({_squared('one.x - x', 'one.y - y')} as far, id, one.code as code))"
        guessed = guessed.select("*", *cell).join(cells, ["kind", "near_x", "near_y"], "left")
        guessed = guessed.selectExpr("kind", "x", "y", "cell_x", "cell_y", f"least(best, {own}) as best")
    return guessed


def _nearest(known: DataFrame, missing: DataFrame) -> DataFrame:
    """``code`` of the nearest known place for each missing one (``kind``, ``x``, ``y``)."""
    # Cells of this size hold about one known place each, if these are spread evenly.
    fine = max(GRID_BITS - int(math.log2(max(known.count(), 1)) / 2), 0)
    open_cells = _first_guesses(known, missing, fine).selectExpr("kind", "x", "y", "0L as outer_x", "0L as outer_y", "best")
    found = []
    for bits in [*range(GRID_BITS, -1, -LEVEL_BITS), None]:
        cells = _points(known) if bits is None else _cells(known, bits)
        if bits is not None and GRID_BITS - bits <= 6:
            cells = F.broadcast(cells)  # at most 65 x 65 cells for each column
        aside = "greatest(west - x, x - east, 0D)", "greatest(south - y, y - north, 0D)"
        reached = open_cells.join(cells, ["kind", "outer_x", "outer_y"]).withColumn("away", F.expr(_squared(*aside)))
        reached = reached.filter("best is null or away <= best.far").withColumn(
            "own", F.expr(f"struct({_squared('one.x - x', 'one.y - y')} as far, one.id as id, one.code as code)")
        )
        best = F.min(F.least("best", "own")).over(Window.partitionBy("kind", "x", "y"))
        reached = reached.withColumn("best", best).withColumn("open", F.expr("several and away <= best.far"))
        level = stored(reached.filter("open or own = best").select("kind", "x", "y", "cell_x", "cell_y", "best", "open"), "nearest-places")
        found.append(level)
        open_cells = level.filter("open").selectExpr("kind", "x", "y", "cell_x as outer_x", "cell_y as outer_y", "best")
        if open_cells.isEmpty():
            break
        if bits is not None and bits <= fine:
            # Few cells are still crowded; the places in all others are done with.
            cell = [F.shiftright(f"cell_{c}", bits) == F.col(f"outer_{c}") for c in "xy"]
            crowded = open_cells.select(F.col("kind").alias("_kind"), "outer_x", "outer_y").distinct()
            known = stored(known.join(crowded, [F.col("kind") == F.col("_kind"), *cell], "left_semi"), "known-places")
    return reduce(DataFrame.union, found).groupBy("kind", "x", "y").agg(F.min("best").alias("best")).select("kind", "x", "y", "best.code")


def fill_from_nearest(rows: DataFrame, columns: Sequence[str], key: str, x: str, y: str) -> DataFrame:
    """``rows`` with each gap in ``columns`` filled from the nearest row that knows the column.

    Nearest is the smallest squared distance of ``x`` and ``y`` in their own units, however
    far away.  Of equally near rows, the one with the smallest ``key`` (a whole number) counts.
    Only codes known in ``rows`` are passed on.  Rows whose ``x`` or ``y`` is null, NaN or
    infinite keep their gaps and fill no other row.  A column that no row knows stays as it is.
    """
    place = [F.col(c).cast("double") for c in (x, y)]
    narrow = rows.select(place[0].alias("x"), place[1].alias("y"), F.col(key).cast("bigint").alias("id"), *(F.col(c).alias(f"code_{i}") for i, c in enumerate(columns)))
    finite = " and ".join(f"{c} > double('-Infinity') and {c} < double('Infinity')" for c in "xy")
    known = [F.expr(f"min(if(code_{i} is null, null, struct(id, cast(code_{i} as string) as code))) as known_{i}") for i in range(len(columns))]
    gaps = [F.expr(f"bool_or(code_{i} is null) as gap_{i}") for i in range(len(columns))]
    places = stored(narrow.filter(finite).groupBy("x", "y").agg(*known, *gaps), "places")
    if places.isEmpty():
        return rows
    filled = _nearest(*_known_and_missing(places, columns)).groupBy("x", "y").agg(
        *(F.expr(f"max(if(kind = {i}, code, null)) as near_{i}") for i in range(len(columns)))
    )
    codes = places.filter(" or ".join(f"gap_{i}" for i in range(len(columns)))).join(filled, ["x", "y"], "left").select(
        F.struct("x", "y").alias("_place"), F.struct(*(F.expr(f"coalesce(known_{i}.code, near_{i}) as code_{i}") for i in range(len(columns)))).alias("_near")
    )
    joined = rows.join(codes, (place[0] == F.col("_place.x")) & (place[1] == F.col("_place.y")), "left")
    types = dict(rows.dtypes)
    fills = {c: F.coalesce(F.col(c), F.col(f"_near.code_{i}").cast(types[c])).alias(c) for i, c in enumerate(columns)}
    return joined.select(*(fills.get(c, F.col(f"`{c}`")) for c in rows.columns))
