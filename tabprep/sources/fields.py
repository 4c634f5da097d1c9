"""Small settings of a fitted object, stored as one line of JSON in a folder."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def write_fields(spark: SparkSession, fields: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(fields),)], "value string").coalesce(1).write.text(path)


def read_fields(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])
