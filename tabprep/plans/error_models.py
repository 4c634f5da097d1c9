"""What drives the error label, how it changes over time, and predictions for every parcel.

Every job works on recorded sales joined to the house records of their own year.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.operators import metrics, snapshots
from tabprep.operators.impute import fit_mean_fill
from tabprep.operators.level_effects import LevelModel, fit_level_effects
from tabprep.operators.models import LinearModel
from tabprep.operators.moments import Moments, moments_by_group
from tabprep.plans.housing import fit_logerror_model, housing_defaults, joined_period
from tabprep.session import scratch_path, stored
from tabprep.sources import tables

CODES = ["propertylandusetypeid", "heatingorsystemtypeid", "buildingqualitytypeid", "regionidzip"]
PENALTIES = [0.0, 0.001, 0.01, 0.1, 1.0, 10.0]


def sales_with_defaults(spark: SparkSession, base_dir: str, *years: int) -> DataFrame:
    """Joined sales of the given years with the fixed defaults and the ``year`` of their tables."""
    periods = [housing_defaults(joined_period(spark, base_dir, y)).withColumn("year", F.lit(y)) for y in years]
    pooled = periods[0]
    for period in periods[1:]:
        pooled = pooled.unionByName(period)
    return pooled


def zip_error_effects(sales: DataFrame, code: str = "regionidzip") -> DataFrame:
    """(code, n, effect): how far estimates are off per level beyond what the house attributes explain."""
    model = fit_level_effects(sales, P.REGRESSION_FEATURES, [code], P.LABEL)
    kind = sales.schema[code].dataType
    if model is None:
        return sales.sparkSession.createDataFrame([], f"{code} {kind.simpleString()}, n bigint, effect double")
    return model.terms.select(F.col("level").cast(kind).alias(code), "n", "effect")


def zip_error_effects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error effect of every zip code over both years' sales."""
    return zip_error_effects(sales_with_defaults(spark, base_dir, 2016, 2017))


def monthly_backtest(sales: DataFrame, year: int, date_col: str = P.SALE_DATE) -> DataFrame:
    """Test error per month of ``year``: a model retrained each month beside one frozen before the year.

    One pass over the sales gives the sums of every month.  A month's model uses the added sums
    of all months before it, so its missing inputs take the means of exactly those rows.
    """
    month = sales.withColumn("_month", F.trunc(date_col, "month"))
    scale, months = moments_by_group(month, P.REGRESSION_FEATURES, P.LABEL, "_month")
    before, frozen, rows = Moments.none(scale), None, []
    for start in sorted(m for m in months if m is not None):
        if start >= dt.date(year, 1, 1) and frozen is None:
            frozen = before
        if start.year == year:
            fits = [before.fit(), frozen.fit()]
            test = months[start]
            errors = [fit and math.sqrt(test.squared_error(fit) / test.rows) for fit in fits]
            rows.append((start, before.rows, test.rows, *errors))
        before = before + months[start]
    return sales.sparkSession.createDataFrame(
        rows, "month date, n_train bigint, n_test bigint, rmse_retrained double, rmse_frozen double"
    )


def monthly_retraining_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether retraining every month predicts the sales of 2017 better than one model."""
    return monthly_backtest(sales_with_defaults(spark, base_dir, 2016, 2017), 2017)


def past_mean(df: DataFrame, group: str, date_col: str, value: str, count_col: str, mean_col: str) -> DataFrame:
    """Add the count and mean of ``value`` over rows of the same group with an earlier date.

    The running total runs over one row per group and day and is joined back by both, so a
    group with many rows costs a task no more than its days.  Rows of the same day never
    count.  A NULL group or date has count 0 and no mean.
    """
    days = df.groupBy(group, date_col).agg(F.count(value).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = days.where(F.col(group).isNotNull() & F.col(date_col).isNotNull()).select(
        group, date_col, F.sum("_n").over(earlier).alias(count_col), F.sum("_sum").over(earlier).alias("_sum")
    )
    return df.join(totals, on=[group, date_col], how="left").select(
        *df.columns,
        F.coalesce(count_col, F.lit(0)).cast("long").alias(count_col),
        F.try_divide(F.col("_sum"), F.col(count_col)).alias(mean_col),
    )


def past_error_by_zip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale of both years with the mean error of earlier sales in its zip code."""
    columns = [P.PARCEL_KEY, P.SALE_DATE, P.LABEL, "regionidzip"]
    sales = joined_period(spark, base_dir, 2016).select(columns)
    sales = stored(sales.unionByName(joined_period(spark, base_dir, 2017).select(columns)), "zip-sales")
    return past_mean(sales, "regionidzip", P.SALE_DATE, P.LABEL, "n_past", "past_error")


def feature_importance(sales: DataFrame, group: str = "year") -> DataFrame:
    """Coefficients per group and feature, as they are and in standard deviations.

    The standardised ones do not depend on the units of the features.  A constant or unknown
    feature has 0 in both columns; with a constant label the standardised ones are NULL.
    """
    scale, groups = moments_by_group(sales, P.REGRESSION_FEATURES, P.LABEL, group)
    rows = []
    for value, sums in groups.items():
        fit = sums.fit()
        for i, feature in enumerate(scale.features):
            weight = float(fit.weights[i])
            standard = weight * float(fit.deviations[i]) / fit.label_deviation if fit.label_deviation else None
            rows.append((value, feature, weight * scale.spreads[0] / scale.spreads[i + 1], standard))
    kind = sales.schema[group].dataType.simpleString()
    return sales.sparkSession.createDataFrame(
        rows, f"{group} {kind}, feature string, coefficient double, standardised double"
    )


def cross_period_feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which house attributes drive the error label in each year."""
    return feature_importance(sales_with_defaults(spark, base_dir, 2016, 2017))


def penalty_search(sales: DataFrame, penalties: list[float], folds: int = 5, key: str = P.PARCEL_KEY) -> DataFrame:
    """Cross-validated error for each strength of shrinkage, all from one pass over the sales.

    A row's fold is its key modulo ``folds``, so the sales of one parcel stay together.
    """
    dealt = sales.withColumn("_fold", F.pmod(F.col(key), F.lit(folds)))
    scale, sums = moments_by_group(dealt, P.REGRESSION_FEATURES, P.LABEL, "_fold")
    n = sum(s.rows for s in sums.values())
    training = {f: sum((s for g, s in sums.items() if g != f), Moments.none(scale)) for f in sums}
    rows = []
    for penalty in penalties:
        fits = {f: training[f].fit(penalty) for f in sums}
        known = n > 0 and all(fits.values())
        error = math.sqrt(sum(sums[f].squared_error(fit) for f, fit in fits.items()) / n) if known else None
        rows.append((float(penalty), n, error))
    return sales.sparkSession.createDataFrame(rows, "penalty double, n bigint, rmse double")


def penalty_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the logerror model on parcels it was not trained on, per penalty."""
    return penalty_search(sales_with_defaults(spark, base_dir, 2016, 2017), PENALTIES)


def fill_statistics_comparison(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test error with the test rows' gaps filled from their own means and from the training means.

    The fitted means are apart from the table they are applied to: only the first choice
    learns anything from the test rows.
    """
    model = fit_logerror_model(train)
    test = stored(test.select(P.LABEL, *P.REGRESSION_FEATURES), "test-input")
    own = fit_mean_fill(test, P.MEAN_FILL_COLUMNS).transform(test)
    scored = model.transform(own).select(F.lit("own").alias("statistics"), P.LABEL, "prediction").unionByName(
        model.transform(test).select(F.lit("training").alias("statistics"), P.LABEL, "prediction")
    )
    found = scored.groupBy("statistics").agg(*metrics.metric_columns(P.LABEL, "prediction"))
    choices = test.sparkSession.createDataFrame([("own",), ("training",)], "statistics string")
    return choices.join(found, on="statistics", how="left").select(
        "statistics", F.coalesce("n", F.lit(0)).cast("long").alias("n_test"), "rmse", "mae", "explained_variance", "mse", "r2"
    )


def fill_statistics_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2017 model on 2016 sales: gaps filled as in a closed year and as in live scoring."""
    return fill_statistics_comparison(
        sales_with_defaults(spark, base_dir, 2017), sales_with_defaults(spark, base_dir, 2016)
    )


def predict_parcels(spark: SparkSession, records: DataFrame, model_path: str) -> DataFrame:
    """Score house records with a stored model; nothing is trained."""
    model = LinearModel.load(spark, model_path)
    return model.transform(housing_defaults(records)).select(P.PARCEL_KEY, "snapshot", "prediction")


def predict_current_parcels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A prediction for the latest record of every parcel, by a model of all recorded sales.

    The model is stored with its fill values and loaded again for scoring, as a later session
    would do.
    """
    path = scratch_path(spark, "logerror-model")
    fit_logerror_model(sales_with_defaults(spark, base_dir, 2016, 2017)).save(spark, path)
    columns = [P.PARCEL_KEY, *P.REGRESSION_FEATURES]
    records = {year: tables.properties(spark, base_dir, year).select(columns) for year in (2016, 2017)}
    return predict_parcels(spark, snapshots.latest_records(records, P.PARCEL_KEY), path)


def category_codes_comparison(train: DataFrame, test: DataFrame, codes: list[str]) -> DataFrame:
    """Test error of the numeric model and of one that also has a term per level of ``codes``.

    Both models are stored and loaded again before they score.
    """
    spark = train.sparkSession
    columns = [P.LABEL, *dict.fromkeys(P.REGRESSION_FEATURES + codes)]
    train, test = stored(train.select(columns), "train-input"), stored(test.select(columns), "test-input")
    fits = {
        "numeric": (fit_logerror_model(train), LinearModel),
        "with_codes": (fit_level_effects(train, P.REGRESSION_FEATURES, codes, P.LABEL), LevelModel),
    }
    results = []
    for name, (fit, kind) in fits.items():
        scored, trained = test.withColumn("prediction", F.lit(None).cast("double")), 0
        if fit is not None and fit.rows:
            path = scratch_path(spark, f"{name}-model")
            fit.save(spark, path)
            scored, trained = kind.load(spark, path).transform(test), fit.rows
        results.append(
            metrics.regression_metrics(scored, P.LABEL, "prediction").select(
                F.lit(name).alias("features"), F.lit(trained).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "mae"
            )
        )
    return results[0].unionByName(results[1])


def category_codes_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether land use, heating, building quality and zip codes lower the cross-period error."""
    return category_codes_comparison(
        sales_with_defaults(spark, base_dir, 2017), sales_with_defaults(spark, base_dir, 2016), CODES
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# past_error_by_zip_job returns; the tests compare the job with it.
MEAN_EARLIER_ERROR_PER_ZIP = """
WITH sales AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT t.parcelid, t.transactiondate, t.logerror, p.regionidzip
    FROM transactions_2016 t JOIN properties_2016 p ON p.parcelid = t.parcelid
    UNION ALL
    SELECT t.parcelid, t.transactiondate, t.logerror, p.regionidzip
    FROM transactions_2017 t JOIN properties_2017 p ON p.parcelid = t.parcelid
  )
)
SELECT any_value(s.parcelid), any_value(s.transactiondate), any_value(s.logerror), any_value(s.regionidzip),
       count(e.logerror) AS n_past, avg(e.logerror) AS past_error
FROM sales s LEFT JOIN sales e ON e.regionidzip = s.regionidzip AND e.transactiondate < s.transactiondate
GROUP BY s.id
"""
