"""Least squares, grouped least squares and metrics against closed forms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators import grouped, metrics, models


def synthetic(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    a = rng.normal(100, 20, n)
    b = rng.normal(3, 1, n)
    y = 0.5 + 0.01 * a - 0.3 * b + rng.normal(0, 0.1, n)
    g = (np.arange(n) % 3).astype(int)
    rows = [(int(i), int(g[i]), float(a[i]), float(b[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "k long, g int, a double, b double, y double"), a, b, y, g


def lstsq_predictions(cols, y):
    x = np.column_stack([np.ones(len(y))] + cols)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x @ beta


def test_least_squares_matches_numpy(spark):
    df, a, b, y, _ = synthetic(spark)
    model = models.fit_linear_regression(df, ["a", "b", "absent"], "y")
    got = np.array([r["prediction"] for r in model.transform(df).orderBy("k").collect()])
    assert np.allclose(got, lstsq_predictions([a, b], y), atol=1e-9)


def test_constant_and_duplicated_features_keep_fitted_values(spark):
    df, a, b, y, _ = synthetic(spark)
    wide = df.withColumn("const", F.lit(2015.0)).withColumn("a2", F.col("a"))
    model = models.fit_linear_regression(wide, ["a", "b", "const", "a2"], "y")
    got = np.array([r["prediction"] for r in model.transform(wide).orderBy("k").collect()])
    assert np.allclose(got, lstsq_predictions([a, b], y), atol=1e-6)


def test_missing_test_features_take_training_means(spark):
    df, a, b, y, _ = synthetic(spark)
    model = models.fit_linear_regression(df, ["a", "b"], "y")
    probe = spark.createDataFrame([(None, None)], "a double, b double")
    pred = model.transform(probe).first()["prediction"]
    coefs = model.coefficients()
    expected = model.intercept() + coefs["a"] * a.mean() + coefs["b"] * b.mean()
    assert pred == pytest.approx(expected, rel=1e-9)


def test_grouped_least_squares_matches_per_group_numpy(spark):
    df, a, b, y, g = synthetic(spark, 600)
    model, feats = grouped.fit_grouped_least_squares(df, "g", ["a", "b"], "y")
    scored = grouped.score_grouped(df, model, "g", feats).orderBy("k").collect()
    got = np.array([r["prediction"] for r in scored])
    for grp in range(3):
        m = g == grp
        assert np.allclose(got[m], lstsq_predictions([a[m], b[m]], y[m]), atol=1e-8)


def test_metrics_on_known_pairs(spark):
    df = spark.createDataFrame([(2.5, 3.0), (0.0, -0.5), (2.0, 2.0), (8.0, 7.0)], "prediction double, logerror double")
    r = metrics.regression_metrics(df).first()
    assert r["n"] == 4
    assert r["rmse"] == pytest.approx(0.612372, abs=1e-6)
    assert r["mae"] == pytest.approx(0.5)
    assert r["explained_variance"] == pytest.approx(8.859375)
    assert r["mse"] == pytest.approx(0.375)
    assert r["r2"] == pytest.approx(0.948608, abs=1e-6)


def test_undefined_metrics_are_null(spark):
    const = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "prediction double, logerror double")
    assert metrics.regression_metrics(const).first()["r2"] is None
    empty = spark.createDataFrame([], "prediction double, logerror double")
    r = metrics.regression_metrics(empty).first()
    assert r["n"] == 0 and all(r[c] is None for c in ["rmse", "mae", "explained_variance", "mse", "r2"])


def test_house_model_matches_scaled_numpy(spark, sf001):
    """The 24-feature logerror model on real joined sales, against a scaled numpy solve."""
    from tabprep import presets as P
    from tabprep.plans import housing

    train = housing.joined_period(spark, sf001, 2016)
    test = housing.joined_period(spark, sf001, 2017)
    model = housing.fit_logerror_model(train)
    keys = ["parcelid", "transactiondate", "logerror", "prediction"]
    tr = model.transform(train).toPandas().sort_values(keys).reset_index(drop=True)
    te = model.transform(test).toPandas().sort_values(keys).reset_index(drop=True)
    feats = [c for c in P.REGRESSION_FEATURES if c in tr.columns]
    x = tr[feats].astype(float)
    means = x.mean()
    keep = [c for c in feats if not np.isnan(means[c])]
    x = x[keep].fillna(means[keep])
    mu, sd = x.mean(), x.std().replace(0, 1.0)
    design = np.column_stack([np.ones(len(x))] + [((x[c] - mu[c]) / sd[c]).values for c in keep])
    beta, *_ = np.linalg.lstsq(design, tr["logerror"].values, rcond=1e-12)
    xt = te[keep].astype(float).fillna(means[keep])
    expected = np.column_stack([np.ones(len(xt))] + [((xt[c] - mu[c]) / sd[c]).values for c in keep]) @ beta
    assert np.allclose(tr["prediction"].values, design @ beta, atol=1e-10)
    assert np.allclose(te["prediction"].values, expected, atol=1e-10)


def test_exact_lower_median(spark):
    from tabprep.operators.profiling import exact_lower_median

    # Made-up groups: even and odd sizes, repeated values, a NULL value and a NULL group.
    rows = [("a", 4.0), ("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 5.0), ("b", 5.0), ("b", 9.0), ("b", None), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_lower_median(df, ["g"], "v").collect()}
    assert got == {"a": 2.0, "b": 5.0, None: 7.0}


def test_rank_deficient_fit_is_exact(spark):
    # Made-up design with more inputs than rows and a duplicated column.
    rng = np.random.default_rng(3)
    n, d = 12, 20
    x = rng.normal(size=(n, d))
    x[:, 5] = x[:, 4] * 2.0
    y = rng.normal(size=n)
    rows = [(int(i), float(y[i]), *[float(v) for v in x[i]]) for i in range(n)]
    cols = [f"f{j}" for j in range(d)]
    df = spark.createDataFrame(rows, "k long, y double, " + ", ".join(f"{c} double" for c in cols))
    model = models.fit_linear_regression(df, cols, "y")
    assert model.exact is not None
    got = np.array([r["prediction"] for r in model.transform(df).orderBy("k").collect()])
    # Fewer rows than inputs: every least-squares solution interpolates the labels.
    assert np.allclose(got, y, atol=1e-8)


@pytest.mark.parametrize("features", [["a", "b"], ["a", "twice"], ["const"]])
def test_stored_model_predicts_the_same(spark, tmp_path, features):
    df = spark.range(40).selectExpr("id * 0.5 as a", "if(id % 7 = 0, null, id % 5) as b", "id * 1.0 as twice", "3 as const", "id * 2 + id % 3 as y")
    model = models.fit_linear_regression(df, features, "y")
    model.save(spark, f"file://{tmp_path}/model")
    loaded = models.LinearModel.load(spark, f"file://{tmp_path}/model")
    assert loaded.transform(df).collect() == model.transform(df).collect()
    assert (loaded.coefficients(), loaded.intercept()) == (model.coefficients(), model.intercept())
