"""Fits and fills on inputs made up to be small, ill-scaled or repeated."""

from types import SimpleNamespace

import numpy as np
import pytest

from tabprep import session
from tabprep.operators.grouped import fit_grouped_least_squares
from tabprep.operators.impute import fit_tree_fill
from tabprep.plans.housing import prepare_dataset


def test_features_of_very_different_spread_both_count(spark):
    rng = np.random.default_rng(1)
    small, large = rng.normal(size=200) * 1e-7, rng.normal(size=200) * 1e7
    label = 3e7 * small + 2e-7 * large + 5
    rows = [("g", float(a), float(b), 4.25, float(y)) for a, b, y in zip(small, large, label)]
    df = spark.createDataFrame(rows, "g string, small double, large double, same double, y double")
    model, _ = fit_grouped_least_squares(df, "g", ["small", "large", "same"], "y")
    assert model.first()["beta"] == pytest.approx([3e7, 2e-7, 0.0], rel=1e-6)


def test_tree_keeps_codes_as_categories_when_all_differ(spark):
    rows = [(i % 3, 1000 + 37 * i % 11, float(i)) for i in range(9)] + [(None, 5, 1.0)]
    df = spark.createDataFrame(rows, "target int, zip int, size double")
    fill = fit_tree_fill(df, "target", ["zip"], ["size"])
    attribute = fill._features(df).schema["_features"].metadata["ml_attr"]["attrs"]
    assert len(attribute["nominal"][0]["vals"]) == 9
    assert fill.predict(df, "p").filter("p is null").count() == 0


def test_sales_of_one_house_draw_their_own_codes(spark):
    houses = [(0, None)] + [(i, i % 10) for i in range(1, 200)]
    house = spark.createDataFrame(houses, "parcelid long, regionidcity int")
    sales = [(0, 0.5, "2016-01-02")] * 60 + [(0, i / 100, "2016-01-01") for i in range(60)] + [(i, 0.0, "2016-01-01") for i in range(1, 200)]
    sales = spark.createDataFrame(sales, "parcelid long, logerror double, transactiondate string")
    prepared = prepare_dataset(house, sales).select("parcelid", "logerror", "transactiondate", "regionidcity")
    drawn = prepared.filter("parcelid = 0")
    assert drawn.filter("logerror = 0.5").select("regionidcity").distinct().count() > 3
    again = prepare_dataset(house.repartition(7), sales.repartition(5)).select(prepared.columns)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, prepared.collect()))


def test_clusters_need_a_shared_checkpoint_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    stub = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(stub)
