"""Projections, filters, joins and previews.

These are thin, declarative DataFrame operations so that Catalyst can push filters
and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import present
from tabprep.session import stored


def project_columns(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Keep the named columns, in the given order, renaming with a mapping old -> new."""
    if isinstance(columns, dict):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns; names absent from ``df`` are ignored."""
    return df.drop(*present(df, names))


def select_by_rule(columns: list[str], rule: Callable[[str], bool]) -> list[tuple[str, int]]:
    """Names satisfying ``rule`` with their 1-based positions, in schema order."""
    return [(name, pos) for pos, name in enumerate(columns, start=1) if rule(name)]


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``column`` is NULL, rows where it is known)."""
    return df.where(F.col(column).isNull()), df.where(F.col(column).isNotNull())


def flag_known(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Tag every row with whether ``column`` is known: the two sides of the split in one pass."""
    return df.withColumn(flag, F.col(column).isNotNull())


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating-point column, in any column of ``subset``."""
    return df.na.drop(how="any", subset=subset)


def join_labels(entities: DataFrame, outcomes: DataFrame, key: str = "parcelid") -> DataFrame:
    """Inner equi-join of entities and outcomes on ``key``.

    The key comes once and first, then the entity columns, then the outcome columns.
    Repeated outcome rows fan out; unmatched and NULL keys drop out.  Spark chooses
    the strategy: a broadcast when one side is small, else a sort-merge join on the
    key; adaptive execution splits a skewed key's partitions.
    """
    return entities.join(outcomes, on=key, how="inner")


def attach_by_key(df: DataFrame, derived: DataFrame, key: str | list[str], column: str) -> DataFrame:
    """Replace ``column`` of ``df`` by the column of ``derived`` matched on a row key.

    A key that comes twice in ``derived`` would multiply rows, so it is an error.  Column
    order is kept.
    """
    keys = [key] if isinstance(key, str) else key
    once = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("repeated row key in the derived table")))
    renamed = derived.groupBy(*keys).agg(F.coalesce(once.cast(derived.schema[column].dataType), F.first(column)).alias("_derived"))
    joined = df.join(renamed, on=keys, how="left")
    return joined.select(*[F.col("_derived").alias(c) if c == column else F.col(c) for c in df.columns])


def attach_by_row_id(df: DataFrame, derive: Callable[[DataFrame], DataFrame], column: str) -> DataFrame:
    """Replace ``column`` by what ``derive`` makes of it, for tables whose rows have no key.

    Rows get an id that is stored before anything reads it, so both sides of the join see the
    same one however they are partitioned or recomputed.  ``derive`` gets the table with that
    id in ``_row_id`` and returns at most one row per id.  Equal rows keep their own values.
    """
    numbered = stored(df.withColumn("_row_id", F.monotonically_increasing_id()), "numbered-rows")
    return attach_by_key(numbered, derive(numbered), "_row_id", column).drop("_row_id")


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the answer is stable (a top-k, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)

