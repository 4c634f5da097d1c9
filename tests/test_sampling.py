"""Sampling and splitting laws: sub-multiset, size, partition invariance, independent copies."""

import math
from collections import Counter

from tabprep.operators.sampling import assign_split, sample_rows


def repeated_rows(spark, n=20000):
    # Made-up sale rows; every fifth row is delivered three times.
    rows = []
    for i in range(n):
        rows.append((i // 3, (i % 97) / 100.0))
        if i % 5 == 0:
            rows += [(i // 3, (i % 97) / 100.0)] * 2
    return spark.createDataFrame(rows, "parcelid long, logerror double")


def test_sample_is_sub_multiset_of_right_size(spark):
    df = repeated_rows(spark)
    n = df.count()
    kept = [tuple(r) for r in sample_rows(df, 0.1, seed=42).collect()]
    source = Counter(tuple(r) for r in df.collect())
    assert not Counter(kept) - source
    assert abs(len(kept) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_sample_ignores_partitioning(spark):
    df = repeated_rows(spark, 4000)
    a = sorted(tuple(r) for r in sample_rows(df.coalesce(1), 0.1, seed=9).collect())
    b = sorted(tuple(r) for r in sample_rows(df.repartition(11), 0.1, seed=9).collect())
    assert a == b


def test_copies_decide_independently(spark):
    # Made-up rows: one row delivered 2000 times.
    df = spark.createDataFrame([(1, 0.5)] * 2000, "parcelid long, logerror double")
    k = sample_rows(df, 0.5, seed=1).count()
    assert 0 < k < 2000
    assert abs(k - 1000) <= 4 * math.sqrt(500)


def test_split_is_disjoint_complete_and_reproducible(spark):
    df = spark.range(5000).withColumnRenamed("id", "id")
    a = assign_split(df.coalesce(1), [0.9, 0.1], 12345, ["id"], ["train", "test"]).collect()
    b = assign_split(df.repartition(9), [0.9, 0.1], 12345, ["id"], ["train", "test"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sides = Counter(r["side"] for r in a)
    assert sum(sides.values()) == 5000
    assert abs(sides["test"] - 500) <= 4 * math.sqrt(0.09 * 5000)


def test_cluster_settings_size_shuffle_width():
    from tabprep.session import cluster_settings

    settings = cluster_settings(input_bytes=100 * 2**40)
    assert settings["spark.sql.adaptive.enabled"] == "true"
    assert int(settings["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert "spark.sql.shuffle.partitions" not in cluster_settings()


def test_keyed_uniform_sql_equals_column_form(spark):
    from pyspark.sql import functions as F

    from tabprep.functions.random import keyed_uniform, keyed_uniform_sql

    df = spark.range(200).withColumn("t", F.concat(F.lit("x"), F.col("id").cast("string")))
    rows = df.select(
        keyed_uniform(7, "salt's", "id", "t").alias("a"), F.expr(keyed_uniform_sql(7, "salt's", ["id", "t"])).alias("b")
    ).collect()
    assert all(r["a"] == r["b"] and 0.0 <= r["a"] < 1.0 for r in rows)
