"""Stored fill rules, the CSV-to-CSV preparation and columns attached to rows without a key."""

import os

import pytest
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.operators.tables import attach_by_key, attach_by_row_id, join_labels
from tabprep.plans import preparation
from tabprep.plans.housing import code_columns, housing_defaults, prepare_dataset, prepared_regression
from tabprep.sources import tables
from tabprep.sources.csv import write_csv


def test_stored_rules_prepare_new_sales(spark, sf001, tmp_path):
    house = tables.properties(spark, sf001, 2016)
    codes = code_columns(house)
    learnt_on = housing_defaults(join_labels(house, tables.transactions(spark, sf001, 2016)))
    rules = preparation.learn_fill_rules(learnt_on, codes)
    rules.save(spark, str(tmp_path / "rules"))
    new_house, new_sales = tables.properties(spark, sf001, 2017), tables.transactions(spark, sf001, 2017)
    out = preparation.prepare_new_sales(spark, new_house, new_sales, str(tmp_path / "rules"))
    rows = sorted(map(repr, out.collect()))
    # Half of the new rows are filled as they are among all of them.
    half = new_sales.where("parcelid % 2 = 0")
    part = preparation.prepare_new_sales(spark, new_house.repartition(5), half, str(tmp_path / "rules"))
    assert set(map(repr, part.collect())) <= set(rows) and part.count() == out.where("parcelid % 2 = 0").count()

    recorded = housing_defaults(join_labels(new_house, new_sales))
    known = {c: {r[0] for r in learnt_on.select(c).distinct().collect() if r[0] is not None} for c in codes}
    for c in codes:
        before = recorded.groupBy(c).count().where(f"{c} IS NOT NULL")
        after = dict(out.groupBy(c).count().collect())
        assert all(after[r[0]] >= r[1] for r in before.collect())
        assert None not in after or not known[c]
        seen = {r[0] for r in before.collect()}
        assert {v for v in after if v is not None} - seen <= known[c]
    means = learnt_on.agg(*[F.avg(F.nanvl(F.col(c), F.lit(None))).alias(c) for c in P.REGRESSION_FEATURES]).first()
    filled = join_labels(new_house.where("lotsizesquarefeet IS NULL").select("parcelid"), out.drop("logerror"))
    assert {r[0] for r in filled.select("lotsizesquarefeet").collect()} == {means["lotsizesquarefeet"]}
    quality = out.groupBy("parcelid").agg(F.count_distinct(P.TREE_TARGET).alias("n")).where("n > 1")
    assert quality.count() == 0


def test_rules_without_any_known_code(spark, tmp_path):
    # Made-up sales whose building quality is never known.
    columns = [*P.REGRESSION_FEATURES, *P.CATEGORY_COLUMNS]
    row = [1.0] * len(P.REGRESSION_FEATURES) + [None] + [3] * (len(P.CATEGORY_COLUMNS) - 1)
    types = ["double"] * len(P.REGRESSION_FEATURES) + ["int"] * len(P.CATEGORY_COLUMNS)
    sales = spark.createDataFrame([tuple(row)], ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
    preparation.learn_fill_rules(sales, P.CATEGORY_COLUMNS).save(spark, str(tmp_path / "rules"))
    rules = preparation.FillRules.load(spark, str(tmp_path / "rules"))
    assert rules.tree is None
    filled = rules.transform(sales, ["regionidzip"]).first()
    assert filled["buildingqualitytypeid"] is None and filled["regionidcity"] == 3


def test_four_raw_files_become_two_prepared_tables(spark, sf0001, tmp_path):
    paths = []
    for year in (2017, 2016):
        for name in (tables.PROPERTIES[year], tables.TRANSACTIONS[year]):
            paths.append(str(tmp_path / name))
            write_csv(tables.read_table(spark, sf0001, name), paths[-1])
    output = str(tmp_path / "prepared")
    with pytest.raises(Exception):
        preparation.prepare_csv_periods(spark, *paths[:3], str(tmp_path / "missing"), output)
    assert not os.path.exists(output)
    preparation.prepare_csv_periods(spark, *paths, output)
    assert sorted(os.listdir(output)) == ["test", "train"]
    want = prepare_dataset(tables.properties(spark, sf0001, 2017), tables.transactions(spark, sf0001, 2017))
    found = prepared_regression(spark, f"{output}/train", f"{output}/test").metrics.first()
    assert found["n_train"] == want.count() and found["rmse"] > 0
    with pytest.raises(FileExistsError):
        preparation.prepare_csv_periods(spark, *paths, output)


def test_equal_rows_keep_their_own_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", 2)] * 50, "g string, v int").repartition(7)
    # The derived column differs between equal rows, which only the row id tells apart.
    out = attach_by_row_id(df, lambda rows: rows.repartition(3).withColumn("v", F.hash("_row_id")), "v")
    assert out.columns == ["g", "v"] and out.count() == 200
    assert out.select("v").distinct().count() == 200
    assert out.groupBy("g").count().where("count = 100").count() == 2


def test_a_repeated_key_is_refused(spark):
    df = spark.createDataFrame([(1, 5), (2, 6)], "k int, v int")
    assert sorted(map(tuple, attach_by_key(df, df.where("k = 1"), "k", "v").collect())) == [(1, 5), (2, None)]
    with pytest.raises(Exception, match="repeated row key"):
        attach_by_key(df, df.union(df), "k", "v").collect()
