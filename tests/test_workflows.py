"""Workflows against brute-force pandas/numpy recomputations, and laws of the
approximate and randomised jobs, on the test tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tabprep import presets as P
from tabprep.plans import house_records, housing, restaurants, sales


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def joined(folder, year):
    return read(folder, f"properties_{year}").merge(read(folder, f"transactions_{year}"), on="parcelid", how="inner")


def with_defaults(df):
    df = df.copy()
    for c in P.ZERO_DEFAULT_COLUMNS:
        df[c] = df[c].fillna(0.0)
    df["unitcnt"] = df["unitcnt"].fillna(1.0)
    df["fireplaceflag"] = df["fireplaceflag"].astype("boolean").fillna(False)
    return df


class LeastSquares:
    """Brute-force least squares with intercept: scaled columns, minimum-norm solution."""

    def __init__(self, frame, features, label):
        features = [c for c in features if c in frame.columns]
        x = frame[features].astype(float)
        self.means = x.mean()
        self.features = [c for c in features if not np.isnan(self.means[c])]
        x = x[self.features].fillna(self.means[self.features])
        self.mu, self.sd = x.mean(), x.std(ddof=0).replace(0, 1.0)
        self.beta, *_ = np.linalg.lstsq(self.design(x), frame[label].values, rcond=1e-12)

    def design(self, x):
        return np.column_stack([np.ones(len(x))] + [((x[c] - self.mu[c]) / self.sd[c]).values for c in self.features])

    def predict(self, frame):
        x = frame[self.features].astype(float).fillna(self.means[self.features])
        return self.design(x) @ self.beta


def metrics(pred, y):
    e = pred - y
    mse = float(np.mean(e * e)) if len(e) else None
    var = float(np.var(y)) if len(y) else None
    return {
        "n_test": len(y),
        "rmse": math.sqrt(mse) if mse is not None else None,
        "mae": float(np.mean(np.abs(e))) if len(e) else None,
        "explained_variance": float(np.mean((pred - np.mean(y)) ** 2)) if len(y) else None,
        "mse": mse,
        "r2": (1 - mse / var) if var else None,
    }


def close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_period_regression_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    prepared = {}
    for year in (2016, 2017):
        df = with_defaults(joined(base, year))
        for c in P.MEAN_FILL_COLUMNS:
            df[c] = df[c].astype(float).fillna(df[c].astype(float).mean())
        prepared[year] = df
    model = LeastSquares(prepared[2017], P.REGRESSION_FEATURES, "logerror")
    want = metrics(model.predict(prepared[2016]), prepared[2016]["logerror"].values)
    got = housing.cross_period_regression_job(spark, base).first().asDict()
    assert got["n_train"] == len(prepared[2017])
    for k, v in want.items():
        assert close(got[k], v), (k, got[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complete_case_report_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    clean = {y: with_defaults(joined(base, y)).drop(columns=P.SPARSE_COLUMNS) for y in (2016, 2017)}
    model = LeastSquares(clean[2016], P.REGRESSION_FEATURES, "logerror")

    def complete(df):
        numeric = df.select_dtypes(include="number")
        return df[df.notna().all(axis=1) & ~np.isnan(numeric.astype(float)).any(axis=1)]

    train, test = complete(clean[2016]), complete(clean[2017])
    test_rmse = math.sqrt(np.mean((model.predict(test) - test["logerror"].values) ** 2)) if len(test) else None
    dif = train["logerror"].values - model.predict(train)
    want = {"test_rmse": test_rmse}
    for name, v in (("logerror", train["logerror"].values), ("diferror", dif)):
        want[f"{name}_count"] = float(len(v))
        want[f"{name}_mean"] = float(np.mean(v)) if len(v) else None
        want[f"{name}_stddev"] = float(np.std(v, ddof=1)) if len(v) >= 2 else None
        want[f"{name}_min"] = float(np.min(v)) if len(v) else None
        want[f"{name}_max"] = float(np.max(v)) if len(v) else None
    got = {r["statistic"]: r["value"] for r in housing.complete_case_report_job(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert close(got[k], want[k], 1e-6), (k, got[k], want[k])


def test_per_county_regression_brute_force(spark, sf001):
    train = with_defaults(joined(sf001, 2016))
    test = with_defaults(joined(sf001, 2017))
    got = {r["regionidcounty"]: r.asDict() for r in housing.per_county_regression_job(spark, sf001).collect()}
    counties = sorted(train["regionidcounty"].dropna().unique())
    assert sorted(got) == counties
    for county in counties:
        tr = train[train["regionidcounty"] == county]
        te = test[test["regionidcounty"] == county]
        model = LeastSquares(tr, P.REGRESSION_FEATURES, "logerror")
        want = metrics(model.predict(te), te["logerror"].values)
        assert got[county]["n_train"] == len(tr) and got[county]["n_test"] == len(te)
        assert close(got[county]["rmse"], want["rmse"], 1e-6)
        assert close(got[county]["r2"], want["r2"], 1e-6)


def test_mixed_regression_brute_force(spark, sf001):
    df = read(sf001, "restaurants").sort_values("id").reset_index(drop=True)
    cols = sorted([c for c in df.columns if c.startswith("p") and c[1:].isdigit()], key=lambda c: int(c[1:]))
    frame = df[cols].astype(float)
    for c in restaurants.CATEGORIES:
        counts = df[c].value_counts()
        for level in sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]:
            frame[f"{c}={level}"] = (df[c] == level).astype(float)
    frame["revenue"] = df["revenue"]
    model = LeastSquares(frame, [c for c in frame.columns if c != "revenue"], "revenue")
    got = restaurants.linear_regression_mixed_job(spark, sf001).toPandas().sort_values("id")
    assert np.allclose(got["prediction"].values, model.predict(frame), rtol=1e-9, atol=1e-6)


def test_tree_classifier_laws(spark, sf001):
    out = restaurants.tree_classifier_job(spark, sf001).toPandas()
    df = read(sf001, "restaurants")
    assert set(out["predicted_type"]) <= set(df["type"])
    assert (out["predicted_type"] == out["type"]).mean() >= df["type"].value_counts(normalize=True).max()
    scores = df.set_index("id")[[c for c in df.columns if c.startswith("p") and c[1:].isdigit()]]
    merged = out.set_index("id").join(scores)
    groups = merged.groupby(list(scores.columns))["predicted_type"].nunique()
    assert (groups == 1).all()


def test_approximate_quantiles_within_rank_error(spark, sf001):
    values = np.sort(np.concatenate([read(sf001, f"transactions_{y}")["logerror"].values for y in (2016, 2017)]))
    n = len(values)
    for r in sales.approx_logerror_quantiles_job(spark, sf001).collect():
        assert r["value"] in set(values)
        below, upto = np.searchsorted(values, r["value"], side="left"), np.searchsorted(values, r["value"], side="right")
        assert below - (0.001 * n + 1) <= r["probability"] * n <= upto + (0.001 * n + 1)


def test_approximate_medians_within_rank_error(spark, sf001):
    houses = read(sf001, "properties_2017")
    got = {r["column_name"]: r["median"] for r in house_records.approx_column_medians_job(spark, sf001).collect()}
    for c in P.MEAN_FILL_COLUMNS:
        v = np.sort(houses[c].astype(float).dropna().values)
        if len(v) == 0:
            assert got[c] is None
            continue
        # With ties a value covers a range of ranks, from the values below it to
        # the values below or equal to it; the median's range must reach n/2.
        below, upto = np.searchsorted(v, got[c], side="left"), np.searchsorted(v, got[c], side="right")
        tolerance = 0.001 * len(v) + 1
        assert got[c] in set(v)
        assert below - tolerance <= len(v) / 2 <= upto + tolerance


def test_approximate_distinct_zips_within_five_percent(spark, sf001):
    both = pd.concat([read(sf001, f"properties_{y}")[["regionidcounty", "regionidzip"]] for y in (2016, 2017)])
    exact = both.groupby("regionidcounty", dropna=False)["regionidzip"].nunique()
    got = {r["regionidcounty"]: r["zips"] for r in house_records.approx_distinct_zips_job(spark, sf001).collect()}
    for county, n in exact.items():
        key = None if pd.isna(county) else int(county)
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_holdout_predictions_equal_fits_on_the_rest(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    df = read(base, "restaurants")
    got = restaurants.holdout_comparison_job(spark, base).toPandas().set_index("id").sort_index()
    test = df[df["id"].isin(got.index)].set_index("id").sort_index()
    train = df[~df["id"].isin(got.index)]
    cols = sorted([c for c in df.columns if c.startswith("p") and c[1:].isdigit()], key=lambda c: int(c[1:]))

    def encode(frame, levels):
        out = frame[cols].astype(float).copy()
        for c, kept in levels.items():
            for level in kept:
                out[f"{c}={level}"] = (frame[c] == level).astype(float)
        return out

    levels = {}
    for c in restaurants.CATEGORIES:
        counts = train[c].value_counts()
        levels[c] = sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]
    numeric = LeastSquares(train.assign(revenue=train["revenue"]), cols, "revenue")
    mixed_train = encode(train, levels).assign(revenue=train["revenue"].values)
    mixed = LeastSquares(mixed_train, [c for c in mixed_train.columns if c != "revenue"], "revenue")
    assert np.allclose(got["prediction_numeric"].values, numeric.predict(test), rtol=1e-8, atol=1e-4)
    assert np.allclose(got["prediction_mixed"].values, mixed.predict(encode(test, levels)), rtol=1e-8, atol=1e-4)
    n = len(df)
    assert abs(len(got) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
