"""Indexing, one-hot encoding and vector flattening."""

from pyspark.sql import functions as F

from tabprep.operators import features


def test_index_order_by_frequency_then_text(spark):
    df = spark.createDataFrame([(v,) for v in [4, 4, 4, 9, 9, 10, 10, 1]], "c int")
    model, _ = features.index_categories(df, ["c"])
    assert model.labelsArray[0] == ["4", "10", "9", "1"]


def test_raw_code_one_hot_width_and_last_code(spark):
    df = spark.createDataFrame([(2,), (404,), (399675,)], "c int")
    encoded = features.one_hot_codes(df, ["c"])
    size, active = features.flatten_one_hot("cvect")
    got = {r["c"]: (r["s"], r["a"]) for r in encoded.select("c", size.alias("s"), active.alias("a")).collect()}
    assert got == {2: (399675, 2), 404: (399675, 404), 399675: (399675, None)}


def test_string_one_hot_rarest_level_is_reference_and_unseen_adds_nothing(spark):
    train = spark.createDataFrame([("FC",), ("FC",), ("FC",), ("IL",), ("IL",), ("DT",)], "t string")
    enc = features.fit_category_encoding(train, ["t"])
    test = spark.createDataFrame([("FC",), ("DT",), ("MB",)], "t string")
    size, active = features.flatten_one_hot("t_enc")
    got = {r["t"]: (r["s"], r["a"]) for r in enc.transform(test).select("t", size.alias("s"), active.alias("a")).collect()}
    assert got == {"FC": (2, 0), "DT": (2, None), "MB": (2, None)}


def test_assembled_features_keep_list_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "x double, y double, z double")
    out = features.assemble_features(df, ["z", "x", "y"], "f").select(features.vector_as_array("f").alias("a"))
    assert out.first()["a"] == [3.0, 1.0, 2.0]


def test_dense_vector_parts(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([0.0, 0.0, 5.0]),)], ["v"])
    size, active = features.flatten_one_hot("v")
    r = df.select(size.alias("s"), active.alias("a")).first()
    assert (r["s"], r["a"]) == (3, 2)
    assert F is not None
