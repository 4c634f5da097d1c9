"""Column expressions shared by the operators.

All helpers build JVM-side Catalyst expressions; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRACTIONAL = (T.DoubleType, T.FloatType)


def data_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(data_type(df, name), FRACTIONAL)


def present(df: DataFrame, names: list[str]) -> list[str]:
    """Keep the names that exist in ``df``, in the given order."""
    have = set(df.columns)
    return [n for n in names if n in have]


def value_or_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    c = F.col(name)
    if is_fractional(df, name):
        return F.nanvl(c, F.lit(None).cast(data_type(df, name)))
    return c
