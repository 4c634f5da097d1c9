"""Regression error metrics and residuals, each in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def residuals(df: DataFrame, label: str, prediction: str, output: str = "diferror") -> DataFrame:
    """Add ``label - prediction`` as a double column."""
    return df.withColumn(output, (F.col(label) - F.col(prediction)).cast("double"))


def metric_columns(label: str = "logerror", prediction: str = "prediction") -> list:
    """Aggregate expressions for n, rmse, mae, explained_variance, mse and r2.

    With e = prediction - label: mse = mean e^2, rmse = sqrt(mse), mae = mean |e|,
    explained_variance = mean((prediction - mean label)^2), which equals
    var_pop(prediction) + (mean prediction - mean label)^2 and so needs no second
    pass, and r2 = 1 - mse / var_pop(label).  Undefined values are NULL.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    e = p - y
    mse = F.avg(e * e)
    var_y = F.var_pop(y)
    ev = F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        ev.alias("explained_variance"),
        mse.alias("mse"),
        F.when(var_y > 0, F.lit(1.0) - F.try_divide(mse, var_y)).alias("r2"),
    ]


def regression_metrics(df: DataFrame, label: str = "logerror", prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse, mae, explained_variance, mse, r2."""
    return df.agg(*metric_columns(label, prediction))


def grouped_error(df: DataFrame, group_col: str, label: str = "logerror", prediction: str = "prediction") -> DataFrame:
    """Per group: n, rmse, mae and mean error (prediction - label)."""
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("mean_error"),
    )
