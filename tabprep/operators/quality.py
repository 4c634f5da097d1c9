"""Checks on incoming sale rows: repeated deliveries, late dates and orphans.

Sale rows have no unique key, so repeated deliveries are found by grouping on the
whole row; partial aggregation collapses copies before the shuffle, so even a row
repeated millions of times costs one small group.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import checkpoint_root


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row occurring at least twice, with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)


def days_outside(date_col: str, start: dt.date, end: dt.date) -> F.Column:
    """Days from the date to the nearest bound of [start, end]; 0 inside."""
    d = F.col(date_col)
    s, e = F.lit(start), F.lit(end)
    return F.when(d < s, F.datediff(s, d)).when(d > e, F.datediff(d, e)).otherwise(F.lit(0))


def late_rows(df: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated outside [start, end], with ``days_outside`` to the nearest bound."""
    d = F.col(date_col)
    return df.where((d < F.lit(start)) | (d > F.lit(end))).withColumn(
        "days_outside", days_outside(date_col, start, end).cast("int")
    )


def orphan_rows(df: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` matches no row of ``entities`` (a left anti join)."""
    return df.join(entities.select(key), on=key, how="left_anti")


def validation_status(
    sales: DataFrame,
    entity_keys: DataFrame,
    key: str,
    date_col: str,
    period_col: str,
    periods: dict[int, tuple[dt.date, dt.date]],
) -> DataFrame:
    """Give every sale row exactly one status, first match wins.

    'duplicate' for each copy of a repeated row beyond the first within its period,
    'orphan' if its key has no entity in that period, 'late' if dated outside the
    period, else 'ok'.  ``entity_keys`` holds (period, key) pairs; it is unique per
    pair, so the left join never multiplies sale rows.
    """
    cols = sales.columns
    counted = sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    expanded = counted.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_copy"))
    marks = entity_keys.select(period_col, key, F.lit(True).alias("_has_entity")).dropDuplicates([period_col, key])
    joined = expanded.join(marks, on=[period_col, key], how="left")
    start = F.lit(None).cast("date")
    end = F.lit(None).cast("date")
    for p, (s, e) in periods.items():
        start = F.when(F.col(period_col) == p, F.lit(s)).otherwise(start)
        end = F.when(F.col(period_col) == p, F.lit(e)).otherwise(end)
    d = F.col(date_col)
    status = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(F.col("_has_entity").isNull(), "orphan")
        .when((d < start) | (d > end), "late")
        .otherwise("ok")
    )
    return joined.select(*cols, status.alias("status"))


@dataclass
class Routed:
    """Labelled rows (materialised once) and their counts per period and status."""

    rows: DataFrame
    counts: DataFrame


def route_by_status(
    checked: DataFrame, clean_path: str, quarantine_path: str, period_col: str, mode: str = "errorifexists"
) -> Routed:
    """Write 'ok' rows to a clean table and the rest to a quarantine table, both by period.

    The labelled rows are checkpointed to the shared checkpoint folder once, so the
    two writes, the counts and later readers do not recompute the checks.
    """
    checkpoint_root(checked.sparkSession)
    stable = checked.checkpoint(eager=True)
    clean = stable.where(F.col("status") == "ok").drop("status")
    clean.write.mode(mode).partitionBy(period_col).parquet(clean_path)
    stable.where(F.col("status") != "ok").write.mode(mode).partitionBy(period_col).parquet(quarantine_path)
    counts = stable.groupBy(period_col, "status").agg(F.count(F.lit(1)).alias("rows"))
    return Routed(stable, counts)
