"""Named Parquet tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROPERTIES = {2016: "properties_2016", 2017: "properties_2017"}
TRANSACTIONS = {2016: "transactions_2016", 2017: "transactions_2017"}
RESTAURANTS = "restaurants"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def properties(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    return read_table(spark, base_dir, PROPERTIES[year])


def transactions(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    return read_table(spark, base_dir, TRANSACTIONS[year])


def restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RESTAURANTS)
