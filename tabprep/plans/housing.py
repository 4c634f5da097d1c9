"""End-to-end housing workflows: prepare sales for modelling, fit, score and evaluate.

Each workflow takes DataFrames (house records and sale outcomes) and returns
DataFrames; the ``*_job`` functions read the named tables from a data folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.functions.random import number_copies
from tabprep.operators import impute, metrics, models
from tabprep.operators.tables import attach_by_row_id, drop_columns, drop_incomplete_rows, join_labels
from tabprep.session import stored
from tabprep.sources import tables


def housing_defaults(df: DataFrame) -> DataFrame:
    """The fixed defaults of the housing preset: flags false, counts 0, unit count 1."""
    return impute.fill_defaults(df, P.BOOLEAN_DEFAULTS, P.ZERO_DEFAULT_COLUMNS, P.ONE_DEFAULT_COLUMNS)


def code_columns(df: DataFrame) -> list[str]:
    """Category-code columns by the name rule (contain ``id``, not the parcel key)."""
    return [c for c in df.columns if P.code_column_rule(c)]


def prepare_dataset(
    house: DataFrame, sales: DataFrame, seed: int = 42
) -> DataFrame:
    """A model-ready table: join, defaults, frequency-weighted code fill, mean fill.

    The steps run in that order, each learning its statistics from this period's
    joined rows.  Draws are keyed on the sale row, so sales of one house are filled
    independently of each other.  The joined table is stored once, so the later passes (value
    counts, fill, means) do not repeat the join's shuffle and read only their columns.
    """
    codes = code_columns(house)
    joined = stored(housing_defaults(join_labels(house, number_copies(sales), P.PARCEL_KEY)), "joined-sales")
    drawn = impute.impute_weighted(joined, codes, [*sales.columns, "_copy"], seed).drop("_copy")
    return impute.impute_mean(drawn, P.MEAN_FILL_COLUMNS)


def fit_logerror_model(train: DataFrame, features: list[str] | None = None) -> models.LinearModel:
    """Least squares of logerror on the regression features, missing inputs at training means."""
    return models.fit_linear_regression(train, features or P.REGRESSION_FEATURES, P.LABEL)


@dataclass
class Evaluation:
    metrics: DataFrame
    scored: DataFrame
    model: models.LinearModel


def evaluate(model: models.LinearModel, test: DataFrame) -> Evaluation:
    """Score ``test`` and return (n_train, n_test, rmse, mae, explained_variance, mse, r2).

    ``n_train`` is the training row count recorded by the fit's statistics pass.
    """
    scored = model.transform(test)
    n_train = model.rows
    m = metrics.regression_metrics(scored, P.LABEL, "prediction")
    out = m.select(
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        "rmse",
        "mae",
        "explained_variance",
        "mse",
        "r2",
    )
    return Evaluation(out, scored, model)


def cross_period_regression(
    train_house: DataFrame, train_sales: DataFrame, test_house: DataFrame, test_sales: DataFrame, seed: int = 42
) -> Evaluation:
    """Prepare each period with its own statistics, train on the first, evaluate on the second.

    Features still missing after preparation take the training means, in both periods.
    The test rows keep the county as recorded before any filling in ``recorded_county``.
    """
    train = prepare_dataset(train_house, train_sales, seed)
    test_house = test_house.withColumn("recorded_county", F.col("regionidcounty"))
    test = prepare_dataset(test_house, test_sales, seed)
    model = fit_logerror_model(train)
    return evaluate(model, test)


def cross_period_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the 2017 sales, test on the 2016 sales (the documented argument order)."""
    ev = cross_period_regression(
        tables.properties(spark, base_dir, 2017),
        tables.transactions(spark, base_dir, 2017),
        tables.properties(spark, base_dir, 2016),
        tables.transactions(spark, base_dir, 2016),
    )
    return ev.metrics


def cross_period_error_by_county_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cross-period model's test error per county as recorded before filling."""
    ev = cross_period_regression(
        tables.properties(spark, base_dir, 2017),
        tables.transactions(spark, base_dir, 2017),
        tables.properties(spark, base_dir, 2016),
        tables.transactions(spark, base_dir, 2016),
    )
    return metrics.grouped_error(ev.scored, "recorded_county", P.LABEL, "prediction").withColumnRenamed(
        "recorded_county", "regionidcounty"
    )


def prepared_regression(spark: SparkSession, train_path: str, test_path: str) -> Evaluation:
    """Train and evaluate on two prepared tables read from headered CSV folders."""
    from tabprep.sources.csv import read_csv_inferred

    text = P.UNUSABLE_COLUMNS + ["taxdelinquencyflag"]
    train = read_csv_inferred(spark, train_path, text_columns=text)
    test = read_csv_inferred(spark, test_path, text_columns=text)
    model = fit_logerror_model(train)
    return evaluate(model, test)


def joined_period(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    return join_labels(tables.properties(spark, base_dir, year), tables.transactions(spark, base_dir, year))


def date_split_regression(
    pooled: DataFrame, split: dt.date, features: list[str], date_col: str = P.SALE_DATE
) -> Evaluation:
    """Train on rows dated before ``split``, test on the rest; each side mean-filled by its own means."""
    before = pooled.where(F.col(date_col) < F.lit(split))
    after = pooled.where(F.col(date_col) >= F.lit(split))
    train = impute.impute_mean(before, features)
    test = impute.impute_mean(after, features)
    model = models.fit_linear_regression(train, features, P.LABEL)
    return evaluate(model, test)


def date_split_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of both periods pooled, split at 2017-01-01, on living area and bedroom count."""
    pooled = joined_period(spark, base_dir, 2016).unionByName(joined_period(spark, base_dir, 2017))
    return date_split_regression(
        pooled, dt.date(2017, 1, 1), ["calculatedfinishedsquarefeet", "bedroomcnt"]
    ).metrics


@dataclass
class CompleteCase:
    statistics: DataFrame
    residuals: DataFrame


def complete_case_report(
    train_house: DataFrame, train_sales: DataFrame, test_house: DataFrame, test_sales: DataFrame
) -> CompleteCase:
    """Train on mean-filled rows, then score complete rows only.

    Both periods get the defaults and lose the sparse columns.  The model is fitted
    on all training rows (missing inputs at training means); complete rows are those
    with no NULL or NaN left in any column.  Reports the test RMSE and a summary of
    logerror and of the residual on the complete training rows.
    """

    def clean(house: DataFrame, sales: DataFrame) -> DataFrame:
        return drop_columns(housing_defaults(join_labels(house, sales)), P.SPARSE_COLUMNS)

    train = stored(clean(train_house, train_sales), "complete-case-input")
    test = clean(test_house, test_sales)
    model = fit_logerror_model(train)
    train_scored = metrics.residuals(model.transform(drop_incomplete_rows(train)), P.LABEL, "prediction", "diferror")
    test_scored = model.transform(drop_incomplete_rows(test))
    e = F.col("prediction") - F.col(P.LABEL)
    test_rmse = test_scored.agg(F.sqrt(F.avg(e * e)).alias("v"))

    def summary(col: str) -> list:
        c = F.col(col)
        return [
            F.count(c).cast("double").alias(f"{col}_count"),
            F.avg(c).alias(f"{col}_mean"),
            F.when(F.count(c) >= 2, F.stddev_samp(c)).alias(f"{col}_stddev"),
            F.min(c).cast("double").alias(f"{col}_min"),
            F.max(c).cast("double").alias(f"{col}_max"),
        ]

    stats = train_scored.agg(*summary(P.LABEL), *summary("diferror"))
    names = [f"{c}_{s}" for c in (P.LABEL, "diferror") for s in ("count", "mean", "stddev", "min", "max")]
    train_rows = stats.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("statistic"), F.col(n).alias("value")) for n in names]))
    )
    test_rows = test_rmse.select(F.lit("test_rmse").alias("statistic"), F.col("v").alias("value"))
    residual_rows = train_scored.select(P.PARCEL_KEY, P.SALE_DATE, P.LABEL, "prediction", "diferror")
    return CompleteCase(test_rows.unionByName(train_rows), residual_rows)


def complete_case_job(spark: SparkSession, base_dir: str) -> CompleteCase:
    return complete_case_report(
        tables.properties(spark, base_dir, 2016),
        tables.transactions(spark, base_dir, 2016),
        tables.properties(spark, base_dir, 2017),
        tables.transactions(spark, base_dir, 2017),
    )


def complete_case_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE on 2017 and residual summary on 2016 for the complete-case model."""
    return complete_case_job(spark, base_dir).statistics


def residual_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals of the complete 2016 rows under the complete-case model."""
    return complete_case_job(spark, base_dir).residuals


def linear_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted values of the logerror model on the joined 2016 sales."""
    train = joined_period(spark, base_dir, 2016).select(P.PARCEL_KEY, P.SALE_DATE, P.LABEL, *P.REGRESSION_FEATURES)
    train = stored(train, "joined-sales")
    model = fit_logerror_model(train)
    return model.transform(train).select(P.PARCEL_KEY, P.SALE_DATE, P.LABEL, "prediction")


def score_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2016 model applied to the joined 2017 sales."""
    model = fit_logerror_model(joined_period(spark, base_dir, 2016))
    test = joined_period(spark, base_dir, 2017)
    return model.transform(test).select(P.PARCEL_KEY, P.SALE_DATE, P.LABEL, "prediction")


def regression_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five error metrics of the 2016 model on the joined 2017 sales."""
    return metrics.regression_metrics(score_rows_job(spark, base_dir), P.LABEL, "prediction")


def per_county_regression(train: DataFrame, test: DataFrame, county_col: str = "regionidcounty") -> DataFrame:
    """One least-squares model per county on ``train``, evaluated on that county's ``test`` rows.

    Rows without a county are left out.  Missing inputs take the county's training
    means.  Returns (county, n_train, n_test, rmse, r2); n_test is 0 and the metrics
    NULL for a county without test rows.
    """
    from tabprep.operators.grouped import fit_grouped_least_squares, score_grouped

    train = train.where(F.col(county_col).isNotNull())
    test = test.where(F.col(county_col).isNotNull())
    model, feats = fit_grouped_least_squares(train, county_col, P.REGRESSION_FEATURES, P.LABEL)
    scored = score_grouped(test, model, county_col, feats)
    e = F.col("prediction") - F.col(P.LABEL)
    per_county = scored.groupBy(county_col).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.col(P.LABEL)).alias("_var"),
    )
    return model.select(county_col, "n_train").join(per_county, on=county_col, how="left").select(
        county_col,
        "n_train",
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        "rmse",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def per_county_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    train = housing_defaults(joined_period(spark, base_dir, 2016))
    test = housing_defaults(joined_period(spark, base_dir, 2017))
    return per_county_regression(train, test)


def sampled_tree_imputation(
    house: DataFrame, sales: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample sale rows with their house records, drop the outcome columns and fill
    building quality with a tree.

    Every sale row joins exactly one house record (the parcel key is unique per
    snapshot), so sampling the sale rows before the join draws the same sample of
    joined rows while the join and the copy numbering only handle the sample.
    """
    from tabprep.operators.sampling import sample_rows

    sampled = join_labels(house, sample_rows(sales, fraction, seed))
    return tree_fill(drop_columns(sampled, P.OUTCOME_COLUMNS))


def tree_fill(df: DataFrame) -> DataFrame:
    """Building quality filled by a depth-5 tree on the other five codes and the 21 numerics."""
    return impute.impute_tree(
        df,
        P.TREE_TARGET,
        [c for c in P.CATEGORY_COLUMNS if c != P.TREE_TARGET],
        P.MEAN_FILL_COLUMNS,
        sentinel=P.SENTINEL_CODE,
    )


def sampled_tree_imputation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampled_tree_imputation(tables.properties(spark, base_dir, 2016), tables.transactions(spark, base_dir, 2016))


def attach_by_row_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """2016 house records with building quality replaced by its tree-filled value.

    The tree fill runs on a narrow projection (the row id and the model's inputs), and its
    result column is attached back to the full-width records, which keep their column order.
    """
    house = tables.properties(spark, base_dir, 2016)
    inputs = [P.TREE_TARGET] + [c for c in P.CATEGORY_COLUMNS + P.MEAN_FILL_COLUMNS if c != P.TREE_TARGET]
    return attach_by_row_id(house, lambda rows: tree_fill(rows.select("_row_id", *inputs)), P.TREE_TARGET)


def tree_fill_accuracy(house: DataFrame, test_weight: float = 0.1, seed: int = 42) -> DataFrame:
    """Held-out accuracy of the building-quality tree against always guessing the commonest value.

    Rows with a known target are split by a keyed hash of the parcel; the tree is
    trained on the larger part and scored on the rest.  One row: n_train, n_test,
    accuracy and baseline_accuracy (share of test rows equal to the commonest
    training value).
    """
    from tabprep.operators.sampling import train_test_split

    known = house.where(F.col(P.TREE_TARGET).isNotNull())
    train, test = train_test_split(known, [P.PARCEL_KEY], 1.0 - test_weight, test_weight, seed)
    fill = impute.fit_tree_fill(
        train, P.TREE_TARGET, [c for c in P.CATEGORY_COLUMNS if c != P.TREE_TARGET], P.MEAN_FILL_COLUMNS,
        sentinel=P.SENTINEL_CODE,
    )
    if fill is None:
        return test.agg(
            F.lit(0).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
            F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("baseline_accuracy"),
        )
    commonest = fill.labels[0]
    predicted = fill.predict(test, "_predicted")
    target = F.col(P.TREE_TARGET)
    return predicted.agg(
        F.lit(fill.rows).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((target == F.col("_predicted")).cast("double")).alias("accuracy"),
        F.avg((target.cast("string") == F.lit(commonest)).cast("double")).alias("baseline_accuracy"),
    )


def tree_fill_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tree_fill_accuracy(tables.properties(spark, base_dir, 2016))


def impute_tree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = tree_fill(tables.properties(spark, base_dir, 2016))
    return filled.select(P.PARCEL_KEY, F.col(P.TREE_TARGET).cast("int"))



# Reference SQL (DuckDB, tables registered as views under their names): the
# date-split regression in closed form.  With two features a, b and population
# (co)variances S over the training rows, the least-squares weights are
# wa = (Say*Sbb - Sby*Sab) / (Saa*Sbb - Sab^2) and wb symmetrically.
DATE_SPLIT_TWO_FEATURE_REGRESSION = """
WITH pooled AS (
  SELECT t.logerror AS y, t.transactiondate < DATE '2017-01-01' AS is_train,
         CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS a0,
         CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS b0
  FROM transactions_2016 t JOIN properties_2016 p ON p.parcelid = t.parcelid
  UNION ALL
  SELECT t.logerror, t.transactiondate < DATE '2017-01-01',
         CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END,
         CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END
  FROM transactions_2017 t JOIN properties_2017 p ON p.parcelid = t.parcelid
),
filled AS (
  SELECT is_train, y,
         coalesce(a0, avg(a0) OVER (PARTITION BY is_train)) AS a,
         coalesce(b0, avg(b0) OVER (PARTITION BY is_train)) AS b
  FROM pooled
),
stats AS (
  SELECT count(*) AS n, avg(a) AS ma, avg(b) AS mb, avg(y) AS my,
         var_pop(a) AS saa, var_pop(b) AS sbb, covar_pop(a, b) AS sab, covar_pop(a, y) AS say, covar_pop(b, y) AS sby
  FROM filled WHERE is_train
),
coef AS (
  SELECT *, (say * sbb - sby * sab) / (saa * sbb - sab * sab) AS wa,
            (sby * saa - say * sab) / (saa * sbb - sab * sab) AS wb
  FROM stats
),
scored AS (
  SELECT f.y, c.my + c.wa * (f.a - c.ma) + c.wb * (f.b - c.mb) AS p
  FROM filled f CROSS JOIN coef c WHERE NOT f.is_train
)
SELECT (SELECT n FROM coef) AS n_train, count(*) AS n_test,
       sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
       var_pop(p) + (avg(p) - avg(y)) * (avg(p) - avg(y)) AS explained_variance,
       avg((p - y) * (p - y)) AS mse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2
FROM scored
"""
