"""CSV sink and source jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabprep.operators.profiling import null_and_mean_profile
from tabprep.plans.housing import prepare_dataset
from tabprep.session import scratch_path
from tabprep.sources import tables
from tabprep.sources.csv import csv_round_trip


def csv_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the 2017 sales as a headered CSV folder and read them back with their schema."""
    sales = tables.transactions(spark, base_dir, 2017)
    return csv_round_trip(spark, sales, scratch_path(spark, "sales-csv"))


def prepare_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model-ready 2016 table: joined sales with defaults, drawn codes and mean-filled numerics."""
    return prepare_dataset(tables.properties(spark, base_dir, 2016), tables.transactions(spark, base_dir, 2016))


def prepared_table_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL share and mean of every column of the prepared 2016 table.

    Shows which columns preparation left with gaps (the optional regression
    features are not filled; the model fills them with training means).
    """
    prepared = prepare_dataset_job(spark, base_dir)
    numeric = [f.name for f in prepared.schema.fields if f.dataType.typeName() in ("double", "integer", "long")]
    return null_and_mean_profile(prepared, numeric)
