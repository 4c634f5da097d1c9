"""Restaurant revenue jobs: hold-out regression with optional categorical features,
a type classifier and group summaries.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import features, models
from tabprep.operators.level_effects import LevelModel, fit_level_effects
from tabprep.operators.models import LinearModel
from tabprep.operators.moments import fit_least_squares, linear_model
from tabprep.operators.sampling import assign_split, train_test_split
from tabprep.sources import tables

log = logging.getLogger(__name__)

KEY = "id"
LABEL = "revenue"
CATEGORIES = ["type", "city_group"]
SPLIT_SEED = 12345


def score_columns(df: DataFrame) -> list[str]:
    """The numeric score columns: ``p`` followed by a number, in numeric order."""
    chosen = [c for c in df.columns if c.startswith("p") and c[1:].isdigit()]
    return sorted(chosen, key=lambda c: int(c[1:]))


def fit_mixed_regression(
    df: DataFrame, label: str, numeric: list[str], categorical: list[str]
) -> LinearModel | LevelModel:
    """Unregularised least squares with intercept on numeric columns and one term per category level.

    Levels are exact text, and one category may have any number of them.  A level unseen in
    training counts as the column's least frequent training level.  Both kinds of model score
    tables with ``transform`` and can be stored.
    """
    fitted = fit_level_effects(df, numeric, categorical, label, absent="rarest") if categorical else None
    return fitted or linear_model(*fit_least_squares(df, numeric, label))


@dataclass
class Holdout:
    predictions: DataFrame
    rmse: dict[str, float | None]


def holdout_comparison(
    df: DataFrame,
    label: str,
    numeric: list[str],
    categorical: list[str],
    key: str = KEY,
    seed: int = SPLIT_SEED,
    test_weight: float = 0.1,
) -> Holdout:
    """Split once, fit numeric-only and numeric-plus-categorical models, compare their test RMSE.

    Returns the test rows with both predictions and the RMSE of each fit (also logged).
    """
    train, test = train_test_split(df, [key], 1.0 - test_weight, test_weight, seed)
    numeric_fit = fit_mixed_regression(train, label, numeric, [])
    mixed_fit = fit_mixed_regression(train, label, numeric, categorical)
    scored = mixed_fit.transform(numeric_fit.transform(test, "prediction_numeric"), "prediction_mixed")
    out = scored.select(key, F.col(label).cast("double").alias(label), "prediction_numeric", "prediction_mixed")
    rmse_row = out.agg(
        *[F.sqrt(F.avg(F.pow(F.col(p) - F.col(label), 2))).alias(p) for p in ("prediction_numeric", "prediction_mixed")]
    ).first()
    rmse = {"numeric": rmse_row["prediction_numeric"], "mixed": rmse_row["prediction_mixed"]}
    log.info("hold-out RMSE numeric-only %s, with categories %s", rmse["numeric"], rmse["mixed"])
    return Holdout(out, rmse)


def holdout_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.restaurants(spark, base_dir)
    return holdout_comparison(df, LABEL, score_columns(df), CATEGORIES).predictions


def holdout_rmse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the score-only and the score-plus-category fits, as one row."""
    df = tables.restaurants(spark, base_dir)
    predictions = holdout_comparison(df, LABEL, score_columns(df), CATEGORIES).predictions
    r = F.col(LABEL)
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction_numeric") - r, 2))).alias("rmse_numeric"),
        F.sqrt(F.avg(F.pow(F.col("prediction_mixed") - r, 2))).alias("rmse_mixed"),
    )


def train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.restaurants(spark, base_dir)
    return assign_split(df, [0.9, 0.1], SPLIT_SEED, [KEY], ["train", "test"]).select(KEY, "side")


def linear_regression_mixed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.restaurants(spark, base_dir)
    fit = fit_mixed_regression(df, LABEL, score_columns(df), CATEGORIES)
    return fit.transform(df).select(KEY, "prediction")


def tree_classifier(df: DataFrame, target: str, inputs: list[str], max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """Train a Gini tree for ``target`` from ``inputs`` and add ``predicted_<target>`` as text."""
    indexer = StringIndexer(inputCol=target, outputCol="_label", stringOrderType="frequencyDesc").fit(df)
    assembled = features.assemble_features(indexer.transform(df), inputs, "_features")
    tree = models.fit_tree_classifier(assembled, "_features", "_label", max_depth, max_bins)
    predicted = tree.transform(assembled)
    decoded = IndexToString(inputCol="_predicted_index", outputCol=f"predicted_{target}", labels=indexer.labels).transform(predicted)
    return decoded.select(*df.columns, f"predicted_{target}")


def tree_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.restaurants(spark, base_dir)
    return tree_classifier(df, "type", score_columns(df)).select(KEY, "type", "predicted_type")


def one_hot_strings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.restaurants(spark, base_dir).select(KEY, "type")
    encoded = features.one_hot_strings(df, "type")
    size, active = features.flatten_one_hot("type_enc")
    return encoded.select(
        KEY, "type", F.col("type_idx").cast("double"), size.cast("int").alias("vector_size"), active.cast("int").alias("active_index")
    )


def revenue_by_city_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.restaurants(spark, base_dir)
    r = F.col(LABEL)
    return df.groupBy("city_group", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(r).alias("mean_revenue"),
        F.when(F.count(r) >= 2, F.stddev_samp(r)).alias("stddev_revenue"),
        F.min(r).alias("min_revenue"),
        F.max(r).alias("max_revenue"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the job above returns; the tests compare the job with it.

REVENUE_BY_CITY_GROUP_AND_TYPE = """
SELECT city_group, type, count(*) AS n, avg(revenue) AS mean_revenue,
       CASE WHEN count(*) >= 2 THEN stddev_samp(revenue) END AS stddev_revenue,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM restaurants GROUP BY city_group, type
"""

RESTAURANT_TYPE_ONE_HOT = """
WITH c AS (SELECT type, count(*) AS n FROM restaurants GROUP BY type),
     r AS (SELECT type, row_number() OVER (ORDER BY n DESC, type) - 1 AS idx FROM c),
     k AS (SELECT count(*) AS levels FROM c)
SELECT x.id, x.type, CAST(r.idx AS DOUBLE) AS type_idx, CAST(k.levels - 1 AS INTEGER) AS vector_size,
       CAST(CASE WHEN r.idx < k.levels - 1 THEN r.idx END AS INTEGER) AS active_index
FROM restaurants x JOIN r ON x.type = r.type CROSS JOIN k
"""
