"""Comparisons and merges of two yearly snapshots of a keyed entity table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.profiling import column_means, null_profile

def null_drift(old: DataFrame, new: DataFrame, old_name: str = "null_old", new_name: str = "null_new") -> DataFrame:
    """NULL fraction of every column in each snapshot and its change (new - old).

    Each side is one aggregation pass; the per-column results are tiny and joined on
    the column name (a column missing from one side has a NULL fraction there).
    """
    a = null_profile(old).select("column_name", F.col("null_fraction").alias(old_name))
    b = null_profile(new).select("column_name", F.col("null_fraction").alias(new_name))
    return a.join(b, on="column_name", how="full_outer").withColumn("change", F.col(new_name) - F.col(old_name))


def mean_drift(old: DataFrame, new: DataFrame, columns: list[str], old_name: str, new_name: str) -> DataFrame:
    """Mean of each column per snapshot and the relative change (new - old) / |old|."""
    a = column_means(old, columns).withColumnRenamed("mean", old_name)
    b = column_means(new, columns).withColumnRenamed("mean", new_name)
    rel = F.when(
        F.col(old_name).isNotNull() & (F.col(old_name) != 0),
        (F.col(new_name) - F.col(old_name)) / F.abs(F.col(old_name)),
    )
    return a.join(b, on="column_name", how="full_outer").withColumn("relative_change", rel)


def value_change(old: DataFrame, new: DataFrame, key: str, column: str, old_name: str, new_name: str) -> DataFrame:
    """Per key present in both snapshots with a value (not NULL, not NaN) in both: both values,
    their difference and ratio (NULL when the old value is 0)."""

    def side(df: DataFrame, name: str) -> DataFrame:
        v = F.col(column)
        return df.where(v.isNotNull() & ~F.isnan(v)).select(key, v.alias(name))

    joined = side(old, old_name).join(side(new, new_name), on=key, how="inner")
    return joined.select(
        key,
        old_name,
        new_name,
        (F.col(new_name) - F.col(old_name)).alias("change"),
        F.when(F.col(old_name) != 0, F.col(new_name) / F.col(old_name)).alias("change_ratio"),
    )


def added_removed(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys in exactly one snapshot: 'added' when only in ``new``, 'removed' when only in ``old``.

    One full outer join of the key columns alone (both sides are pruned to the key).
    """
    a = old.select(F.col(key).alias("_old")).where(F.col("_old").isNotNull())
    b = new.select(F.col(key).alias("_new")).where(F.col("_new").isNotNull())
    joined = a.join(b, on=F.col("_old") == F.col("_new"), how="full_outer")
    return joined.where(F.col("_old").isNull() | F.col("_new").isNull()).select(
        F.coalesce("_new", "_old").alias(key),
        F.when(F.col("_old").isNull(), "added").otherwise("removed").alias("status"),
    )


def latest_records(snapshots: dict[int, DataFrame], key: str) -> DataFrame:
    """The newest whole row per key over several snapshots, with ``snapshot``, the year it is from.

    A newer row replaces the older one with its NULLs; nothing is merged column by column.
    """
    rows = None
    for year, df in snapshots.items():
        tagged = df.withColumn("snapshot", F.lit(year))
        rows = tagged if rows is None else rows.unionByName(tagged)
    return newest_rows(rows, key, [F.col("snapshot")])


def newest_rows(df: DataFrame, key: str, order: list) -> DataFrame:
    """The row per key with the largest ``order``; one shuffle after partial aggregation."""
    newest = df.groupBy(key).agg(F.max_by(F.struct(*[c for c in df.columns if c != key]), F.struct(*order)).alias("_row"))
    return newest.select(*[F.col(c) if c == key else F.col("_row").getField(c).alias(c) for c in df.columns])


class SnapshotTable:
    """Yearly snapshots of a keyed table in one Parquet folder, read as the latest record per key.

    ``merge`` only adds files.  Merged again, a snapshot replaces itself, so repeating a merge
    changes nothing that ``read`` returns, and a merge that fails leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def merge(self, records: DataFrame, year: int) -> None:
        tagged = records.withColumn("snapshot", F.lit(year)).withColumn("merged_at", F.lit(time.time_ns()))
        tagged.write.mode("append").partitionBy("snapshot", "merged_at").parquet(self.path)

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.path)
        newest = newest_rows(stored, self.key, [F.col("snapshot"), F.col("merged_at")])
        return newest.drop("merged_at").withColumn("snapshot", F.col("snapshot").cast("int"))


def unseen_levels(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows_new) for values of ``new`` never seen in that column of ``old``.

    Both sides are unpivoted into (column, value) and aggregated before the anti
    join, so the shuffle carries distinct levels rather than rows.
    """

    def levels(df: DataFrame) -> DataFrame:
        long = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
        )
        return long.where(F.col("value").isNotNull())

    seen = levels(old).distinct()
    counts = levels(new).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows_new"))
    return counts.join(seen, on=["column_name", "value"], how="left_anti")
