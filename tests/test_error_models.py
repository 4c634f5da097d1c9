"""Models of the error label against dense NumPy fits on the same rows."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.operators.level_effects import LevelModel, fit_level_effects
from tabprep.operators.moments import Moments, moments_by_group
from tabprep.plans import error_models as E
from tabprep.plans.housing import cross_period_regression_job


def sales_frame(base, *years):
    """Joined sales with defaults, in pandas."""
    parts = []
    for year in years:
        df = pd.read_parquet(os.path.join(base, f"properties_{year}.parquet")).merge(
            pd.read_parquet(os.path.join(base, f"transactions_{year}.parquet")), on="parcelid"
        )
        parts.append(df.assign(year=year))
    df = pd.concat(parts, ignore_index=True)
    df[P.ZERO_DEFAULT_COLUMNS] = df[P.ZERO_DEFAULT_COLUMNS].fillna(0.0)
    df["unitcnt"] = df["unitcnt"].fillna(1.0)
    return df


def scaled(train, rows):
    """Inputs of ``rows`` with gaps at the training means, in training standard deviations."""
    x = train[P.REGRESSION_FEATURES].astype(float)
    mean = x.mean()
    filled = x.fillna(mean)
    keep = [c for c in x if filled[c].std(ddof=0) > 1e-9 * max(abs(mean[c]), 1)]
    spread = filled[keep].std(ddof=0)
    return ((rows[keep].astype(float).fillna(mean[keep]) - mean[keep]) / spread).to_numpy(), keep, spread


def predictions(train, rows, penalty=0.0):
    x, _, _ = scaled(train, train)
    y = train[P.LABEL].to_numpy()
    system = x.T @ x / len(x) + penalty * np.eye(x.shape[1])
    beta = np.linalg.lstsq(system, x.T @ (y - y.mean()) / len(x), rcond=1e-12)[0]
    return scaled(train, rows)[0] @ beta + y.mean()


def rmse(train, rows, penalty=0.0):
    return float(np.sqrt(np.mean((predictions(train, rows, penalty) - rows[P.LABEL]) ** 2)))


def test_effects_of_two_codes_match_a_dense_fit(spark, tmp_path):
    rng = np.random.default_rng(3)
    n = 600
    # Made-up rows: NULL levels, a gap in an input, an input constant within every level of g.
    g, h = rng.integers(0, 40, n), rng.integers(0, 4, n)
    a, b = rng.normal(50, 9, n) + g, g * 2.0
    y = 0.02 * a + np.sin(g) + h * 0.3 + rng.normal(0, 0.1, n)
    rows = [
        (i, None if g[i] == 0 else int(g[i]), None if h[i] == 0 else f"h{h[i]}", None if i % 17 == 0 else float(a[i]), float(b[i]), float(y[i]))
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "id int, g int, h string, a double, b double, y double")
    fit_level_effects(df, ["a", "b"], ["h", "g"], "y").save(spark, str(tmp_path / "model"))
    model = LevelModel.load(spark, str(tmp_path / "model"))
    got = [r["prediction"] for r in model.transform(df).orderBy("id").collect()]
    filled = np.where(np.arange(n) % 17 == 0, np.nan, a)
    filled = np.where(np.isnan(filled), np.nanmean(filled), filled)
    design = np.column_stack([filled, g[:, None] == np.arange(40), h[:, None] == np.arange(4)]).astype(float)
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(got, want, atol=1e-8)
    sums = model.terms.groupBy("code").agg(F.sum(F.col("n") * F.col("effect")).alias("s")).collect()
    assert all(abs(r["s"]) < 1e-8 for r in sums)
    # A level that training never saw counts as the mean term.
    new = spark.createDataFrame([(99, "h1", None, 3.0), (None, "h1", None, 3.0)], "g int, h string, a double, b double")
    unseen, null = [r["prediction"] for r in model.transform(new).collect()]
    effect = model.terms.where("code = 'g' AND level IS NULL").first()["effect"]
    assert null - unseen == pytest.approx(effect, abs=1e-12)


def test_five_thousand_levels(spark):
    df = spark.range(20_000).selectExpr(
        "CAST(id % 5000 AS INT) AS zip", "xxhash64(id) % 1000 / 10D AS a",
        "(xxhash64(id) % 1000) * 0.05 + (id % 5000) % 7 + (xxhash64(id, 1) % 100) / 100D AS y",
    )
    effects = fit_level_effects(df, ["a"], ["zip"], "y")
    frame = df.toPandas()
    centred = frame[["a", "y"]] - frame.groupby("zip")[["a", "y"]].transform("mean")
    slope = (centred.a @ centred.y) / (centred.a @ centred.a)
    want = (frame.y - slope * frame.a).groupby(frame.zip).mean()
    got = {int(r["level"]): r["effect"] for r in effects.terms.collect()}
    assert len(got) == 5000 and effects.weights["a"] == pytest.approx(slope, rel=1e-9)
    assert np.allclose([got[z] for z in want.index], want - want.mean(), atol=1e-8)


def test_zip_effects_match_a_dense_fit(spark, sf001):
    got = {r["regionidzip"]: r for r in E.zip_error_effects_job(spark, sf001).collect()}
    sales = sales_frame(sf001, 2016, 2017)
    x, _, _ = scaled(sales, sales)
    zips = sales["regionidzip"].fillna(-1).to_numpy()
    levels = np.unique(zips)
    design = np.column_stack([x, zips[:, None] == levels]).astype(float)
    terms = np.linalg.lstsq(design, sales[P.LABEL].to_numpy(), rcond=1e-12)[0][x.shape[1]:]
    counts = (zips[:, None] == levels).sum(axis=0)
    want = terms - terms @ counts / counts.sum()
    for level, n, effect in zip(levels, counts, want):
        row = got.pop(None if level == -1 else int(level))
        assert row["n"] == n and row["effect"] == pytest.approx(effect, abs=1e-7)
    assert not got


def test_every_month_equals_its_own_fit(spark, sf001):
    sales = sales_frame(sf001, 2016, 2017)
    day = pd.to_datetime(sales[P.SALE_DATE])
    months = E.monthly_retraining_backtest_job(spark, sf001).collect()
    assert [r["month"] for r in months] == sorted({d.date().replace(day=1) for d in day if d.year == 2017})
    for r in months:
        start = pd.Timestamp(r["month"])
        test = sales[(day >= start) & (day < start + pd.DateOffset(months=1))]
        train = sales[day < start]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        assert r["rmse_retrained"] == pytest.approx(rmse(train, test), rel=1e-7)
        assert r["rmse_frozen"] == pytest.approx(rmse(sales[day < "2017-01-01"], test), rel=1e-7)


def test_first_month_has_no_model(spark):
    rows = [(dt.date(2017, 1, 5), 0.5, 1.0), (dt.date(2017, 3, 5), 0.7, 2.0)]
    sales = spark.createDataFrame(rows, "transactiondate date, logerror double, yearbuilt double")
    sales = sales.select("*", *[F.lit(None).cast("double").alias(c) for c in P.REGRESSION_FEATURES if c != "yearbuilt"])
    first, second = E.monthly_backtest(sales, 2017).collect()
    assert (first["n_train"], first["rmse_retrained"], first["rmse_frozen"]) == (0, None, None)
    assert second["rmse_retrained"] == pytest.approx(0.2) and second["rmse_frozen"] is None
    assert E.monthly_backtest(sales.limit(0), 2017).count() == 0


def test_later_sales_change_no_earlier_row(spark):
    rows = [("a", dt.date(2016, 1, 1), 1.0), ("a", dt.date(2016, 1, 1), 3.0), ("a", dt.date(2016, 2, 1), 5.0), (None, dt.date(2016, 3, 1), 1.0)]
    schema = "g string, day date, y double"

    def values(sales):
        found = E.past_mean(spark.createDataFrame(sales, schema), "g", "day", "y", "n", "m")
        return {(r["g"], r["day"], r["y"]): (r["n"], r["m"]) for r in found.collect()}

    before = values(rows)
    assert before[("a", dt.date(2016, 2, 1), 5.0)] == (2, 2.0) and before[("a", dt.date(2016, 1, 1), 3.0)] == (0, None)
    assert before[(None, dt.date(2016, 3, 1), 1.0)] == (0, None)
    after = values([*rows, ("a", dt.date(2016, 2, 1), 9.0), ("a", dt.date(2016, 4, 1), 7.0)])
    assert {k: after[k] for k in before} == before


def test_importance_matches_numpy_in_any_unit(spark, sf001):
    sales = E.sales_with_defaults(spark, sf001, 2016)
    got = {r["feature"]: r for r in E.feature_importance(sales).collect()}
    frame = sales_frame(sf001, 2016)
    x, keep, spread = scaled(frame, frame)
    y = frame[P.LABEL].to_numpy()
    beta = np.linalg.lstsq(x, y - y.mean(), rcond=1e-12)[0]
    for c, b in zip(keep, beta):
        assert got[c]["standardised"] == pytest.approx(b / y.std(), abs=1e-7)
        assert got[c]["coefficient"] * spread[c] == pytest.approx(b, abs=1e-8)
    assert all(got[c]["coefficient"] == got[c]["standardised"] == 0 for c in P.REGRESSION_FEATURES if c not in keep)
    converted = sales.withColumns({"yearbuilt": F.col("yearbuilt") * 1e12, "latitude": F.col("latitude") * 1e-12})
    again = {r["feature"]: r["standardised"] for r in E.feature_importance(converted).collect()}
    assert all(again[c] == pytest.approx(got[c]["standardised"], abs=1e-8) for c in again)


def test_penalties_match_separate_fits(spark, sf001):
    sales = sales_frame(sf001, 2016, 2017)
    fold = sales["parcelid"] % 5
    for r in E.penalty_search_job(spark, sf001).collect():
        parts = [(sales[fold != f], sales[fold == f]) for f in range(5)]
        squares = sum(len(test) * rmse(train, test, r["penalty"]) ** 2 for train, test in parts)
        assert r["n"] == len(sales) and r["rmse"] == pytest.approx(np.sqrt(squares / len(sales)), rel=1e-7)


def test_own_statistics_give_the_cross_period_result(spark, sf001):
    rows = {r["statistics"]: r.asDict() for r in E.fill_statistics_comparison_job(spark, sf001).collect()}
    want = cross_period_regression_job(spark, sf001).first().asDict()
    for name in ("n_test", "rmse", "mae", "explained_variance", "mse", "r2"):
        assert rows["own"][name] == pytest.approx(want[name], rel=1e-8)
    train, test = sales_frame(sf001, 2017), sales_frame(sf001, 2016)
    assert rows["training"]["rmse"] == pytest.approx(rmse(train, test), rel=1e-7)
    codes = {r["features"]: r for r in E.category_codes_comparison_job(spark, sf001).collect()}
    assert codes["numeric"]["rmse"] == pytest.approx(rows["training"]["rmse"], rel=1e-9)
    assert codes["numeric"]["n_train"] == codes["with_codes"]["n_train"] == len(train)


def test_every_parcel_is_scored_by_its_latest_record(spark, sf001):
    got = {r["parcelid"]: r for r in E.predict_current_parcels_job(spark, sf001).collect()}
    new, old = [pd.read_parquet(os.path.join(sf001, f"properties_{y}.parquet")).assign(snapshot=y) for y in (2017, 2016)]
    latest = pd.concat([new, old]).drop_duplicates("parcelid")
    latest[P.ZERO_DEFAULT_COLUMNS] = latest[P.ZERO_DEFAULT_COLUMNS].fillna(0.0)
    latest["unitcnt"] = latest["unitcnt"].fillna(1.0)
    want = predictions(sales_frame(sf001, 2016, 2017), latest)
    assert len(got) == len(latest)
    assert all(got[k]["snapshot"] == s for k, s in zip(latest["parcelid"], latest["snapshot"]))
    assert np.allclose([got[k]["prediction"] for k in latest["parcelid"]], want, atol=1e-8)


def test_sums_of_groups_add_up(spark, sf001):
    sales = E.sales_with_defaults(spark, sf001, 2016)
    scale, by_county = moments_by_group(sales, P.REGRESSION_FEATURES, P.LABEL, "regionidcounty")
    _, whole = moments_by_group(sales, P.REGRESSION_FEATURES, P.LABEL, "year")
    assert None in by_county
    assert np.allclose(sum(by_county.values(), Moments.none(scale)).products, whole[2016].products, rtol=1e-9, atol=1e-9)
