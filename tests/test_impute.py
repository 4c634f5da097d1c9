"""Imputers keep rows, order, types and known values, and fill as specified."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabprep.operators import impute


def test_mean_fill_truncates_integers(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None)], "k long, x int")
    out = dict(impute.impute_mean(df, ["x"]).collect())
    assert out[4] == 1  # mean 5/3 truncates toward zero
    assert impute.impute_mean(df, ["x"]).schema["x"].dataType.simpleString() == "int"


def test_mean_fill_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, float("nan")), (4, None)], "k long, x double")
    out = dict(impute.impute_mean(df, ["x"]).collect())
    assert out == {1: 1.0, 2: 2.0, 3: 1.5, 4: 1.5}


def test_all_missing_column_left_alone(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, x double")
    assert impute.impute_mean(df, ["x"]).collect() == df.collect()
    filled = impute.impute_weighted(df, ["x"], ["k"])
    assert [r["x"] for r in filled.collect()] == [None, None]


def test_typed_defaults_skip_text_flags(spark):
    # Made-up flags: a text flag holding 'Y' or NULL and a boolean flag.
    df = spark.createDataFrame(
        [(1, "Y", None, None, float("nan")), (2, None, True, 3.0, None)],
        "k long, taxdelinquencyflag string, fireplaceflag boolean, unitcnt double, poolsizesum double",
    )
    out = impute.fill_defaults(
        df, {"fireplaceflag": False, "taxdelinquencyflag": False, "absentflag": False}, ["poolsizesum", "absent"], ["unitcnt"]
    ).orderBy("k").collect()
    assert [r["taxdelinquencyflag"] for r in out] == ["Y", None]
    assert [r["fireplaceflag"] for r in out] == [False, True]
    assert [r["unitcnt"] for r in out] == [1.0, 3.0]
    assert [r["poolsizesum"] for r in out] == [0.0, 0.0]


def test_sentinel_keeps_known_values(spark):
    df = spark.createDataFrame([(1, None), (2, 404), (3, 7)], "k long, c int")
    assert dict(impute.fill_sentinel(df, ["c", "absent"]).collect()) == {1: 404, 2: 404, 3: 7}


def test_sparse_columns_threshold_is_strict(spark):
    rows = [(i, None if i < 6 else 1, None if i < 7 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, at_limit int, above int")
    assert impute.drop_sparse_columns(df, 0.60).columns == ["k", "at_limit"]


def weighted_input(spark, n=20000):
    # Made-up codes: value 1 three times as common as 2, with 30% gaps and a second column.
    rows = []
    for i in range(n):
        a = None if i % 10 < 3 else (1 if i % 4 else 2)
        b = None if i % 7 == 0 else 10 + (i % 3)
        rows.append((i, a, b))
    return spark.createDataFrame(rows, "k long, a int, b int")


def test_weighted_fill_keeps_known_values_and_draws_known_levels(spark):
    df = weighted_input(spark)
    out = impute.impute_weighted(df, ["a", "b"], ["k"], seed=7)
    assert out.columns == df.columns
    assert out.schema == df.schema
    joined = df.alias("i").join(out.alias("o"), "k")
    assert joined.where(F.col("i.a").isNotNull() & (F.col("i.a") != F.col("o.a"))).count() == 0
    assert out.where(F.col("a").isNull() | F.col("b").isNull()).count() == 0
    assert {r["a"] for r in out.select("a").distinct().collect()} <= {1, 2}
    assert out.count() == df.count()


def test_weighted_fill_follows_frequencies(spark):
    df = weighted_input(spark)
    known = Counter(r["a"] for r in df.where(F.col("a").isNotNull()).collect())
    total = sum(known.values())
    out = impute.impute_weighted(df, ["a"], ["k"], seed=11)
    drawn = Counter(
        r["a"] for r in out.join(df.where(F.col("a").isNull()).select("k"), "k").collect()
    )
    m = sum(drawn.values())
    for v, n in known.items():
        p = n / total
        assert abs(drawn[v] / m - p) <= 0.005 + 4 * math.sqrt(p * (1 - p) / m)


def test_weighted_fill_ignores_partitioning(spark):
    df = weighted_input(spark, 3000)
    one = impute.impute_weighted(df.coalesce(1), ["a", "b"], ["k"], seed=3).orderBy("k").collect()
    many = impute.impute_weighted(df.repartition(7), ["a", "b"], ["k"], seed=3).orderBy("k").collect()
    assert one == many


def test_weighted_fill_lookup_paths_agree(spark):
    df = weighted_input(spark, 3000)
    fitted = impute.fit_weighted_fill(df, ["a", "b"], seed=5)
    assert set(fitted.inline) == {"a", "b"}
    inline = fitted.transform(df, ["k"]).orderBy("k").collect()
    fitted.inline = {}
    broadcast = fitted.transform(df, ["k"]).orderBy("k").collect()
    fitted.max_broadcast_rows = 0
    shuffled = fitted.transform(df, ["k"]).orderBy("k").collect()
    assert inline == broadcast == shuffled


def test_weighted_fill_many_values(spark):
    # Made-up codes with 500 levels of uneven frequency, so buckets span several values.
    rows = [(i, None if i % 4 == 0 else (i * 7919) % 500 + (i % 3) * 1000) for i in range(20000)]
    df = spark.createDataFrame(rows, "k long, a int")
    fitted = impute.fit_weighted_fill(df, ["a"], seed=2)
    inline = fitted.transform(df, ["k"]).orderBy("k").collect()
    fitted.inline = {}
    joined = fitted.transform(df, ["k"]).orderBy("k").collect()
    assert inline == joined
    # Too many values to keep in the plan: the distribution is checkpointed and joined.
    large = impute.fit_weighted_fill(df, ["a"], seed=2, max_inline_values=10)
    assert large.inline == {}
    assert large.transform(df, ["k"]).orderBy("k").collect() == inline
    known = {r["a"] for r in df.where(F.col("a").isNotNull()).collect()}
    assert {r["a"] for r in inline} <= known


def test_tree_fill_recovers_planted_rule(spark):
    # Made-up houses: quality is a function of the county code only.
    rows = []
    for i in range(3000):
        county = 1000 + i % 6
        quality = {0: 1, 1: 7, 2: 4, 3: 1, 4: 7, 5: 4}[i % 6]
        rows.append((i, None if i % 5 == 0 else quality, county, float(i % 50), None if i % 11 == 0 else float(i)))
    df = spark.createDataFrame(rows, "k long, q int, county int, area double, other double")
    out = impute.impute_tree(df, "q", ["county"], ["area", "other"])
    assert out.columns == df.columns and out.schema == df.schema
    got = {r["k"]: r["q"] for r in out.collect()}
    for i in range(3000):
        assert got[i] == {0: 1, 1: 7, 2: 4, 3: 1, 4: 7, 5: 4}[i % 6]


@pytest.mark.parametrize("rows", [[(1, 3, 1), (2, 4, 2)], [(1, None, 1), (2, None, 2)]])
def test_tree_fill_without_gaps_or_known_targets_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "k long, q int, county int")
    assert impute.impute_tree(df, "q", ["county"], []).collect() == df.collect()


def test_weighted_fill_rejects_text_codes(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, c string")
    with pytest.raises(ValueError):
        impute.impute_weighted(df, ["c"], ["k"])


def test_weighted_fill_frequencies_monitor(spark):
    df = weighted_input(spark)
    rows = impute.weighted_fill_frequencies(df, ["a", "b"], ["k"], seed=13).collect()
    for r in rows:
        m = sum(x["drawn_cells"] for x in rows if x["column_name"] == r["column_name"])
        p = r["known_share"]
        assert abs(r["drawn_share"] - p) <= 0.005 + 4 * math.sqrt(p * (1 - p) / m)
    assert sum(r["drawn_cells"] for r in rows if r["column_name"] == "a") == df.where(F.col("a").isNull()).count()
