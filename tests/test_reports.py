"""Reports whose values no SQL states, against pandas or the steps they are made of."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.operators.sampling import sample_rows
from tabprep.operators.tables import join_labels
from tabprep.plans import housing, io_jobs, restaurants
from tabprep.sources import tables
from tests.test_error_models import predictions, sales_frame


def test_county_errors_match_pandas(spark, sf001):
    train, test = sales_frame(sf001, 2017), sales_frame(sf001, 2016)
    test[P.MEAN_FILL_COLUMNS] = test[P.MEAN_FILL_COLUMNS].fillna(test[P.MEAN_FILL_COLUMNS].mean())
    error = predictions(train, test) - test[P.LABEL]
    groups = error.groupby(test["regionidcounty"].fillna(-1))
    rows = {-1 if r["regionidcounty"] is None else r["regionidcounty"]: r for r in housing.cross_period_error_by_county_job(spark, sf001).collect()}
    assert rows.keys() == set(groups.groups)
    for county, e in groups:
        r = rows[county]
        assert r["n"] == len(e)
        assert (r["rmse"], r["mae"], r["mean_error"]) == pytest.approx((np.sqrt((e**2).mean()), e.abs().mean(), e.mean()), rel=1e-6)


def test_sampled_fill_is_the_tree_of_that_sample(spark, sf001):
    house, sales = tables.properties(spark, sf001, 2016), tables.transactions(spark, sf001, 2016)
    out = housing.sampled_tree_imputation(house, sales, fraction=0.3)
    sample = join_labels(house, sample_rows(sales, 0.3, 42)).drop(*P.OUTCOME_COLUMNS)
    assert out.columns == sample.columns and abs(out.count() / sales.count() - 0.3) < 0.05
    want = housing.tree_fill(sample.repartition(3))
    columns = [P.PARCEL_KEY, P.TREE_TARGET]
    assert sorted(map(tuple, out.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    known = sample.where(F.col(P.TREE_TARGET).isNotNull()).select(columns)
    assert known.exceptAll(out.select(columns)).count() == 0 and out.where(F.col(P.TREE_TARGET).isNull()).count() == 0


def test_tree_accuracy_beats_the_commonest_value(spark, sf001):
    row = housing.tree_fill_accuracy_job(spark, sf001).first()
    known = tables.properties(spark, sf001, 2016).where(F.col(P.TREE_TARGET).isNotNull()).count()
    assert row["n_train"] + row["n_test"] == known
    assert row["accuracy"] >= row["baseline_accuracy"] > 0


def test_holdout_errors_belong_to_the_predictions(spark, sf001):
    rows = restaurants.holdout_comparison_job(spark, sf001).toPandas()
    found = restaurants.holdout_rmse_job(spark, sf001).first()
    want = [np.sqrt(((rows[f"prediction_{k}"] - rows["revenue"]) ** 2).mean()) for k in ("numeric", "mixed")]
    assert (found["n_test"], found["rmse_numeric"], found["rmse_mixed"]) == pytest.approx((len(rows), *want), rel=1e-9)


def test_prepared_profile_matches_the_table(spark, sf001):
    frame = io_jobs.prepare_dataset_job(spark, sf001).toPandas()
    for r in io_jobs.prepared_table_profile_job(spark, sf001).collect():
        column = frame[r["column_name"]]
        assert r["null_fraction"] == pytest.approx(column.isna().mean(), abs=1e-9)
        if r["mean"] is not None:
            assert r["mean"] == pytest.approx(column.astype(float).mean(), rel=1e-9)
