"""Streaming jobs run to completion over the files present now.

Each job streams its source with ``availableNow`` (process what is there, then
stop), keeps its checkpoint and output under the session's checkpoint folder and
returns the stored result.  Run again with the same folders, a job resumes from
its last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabprep import presets as P
from tabprep.operators.models import LinearModel
from tabprep.plans.housing import fit_logerror_model, joined_period
from tabprep.session import scratch_path
from tabprep.sources import tables
from tabprep.streaming import sales_stream as S


def table_pattern(base_dir: str, name: str) -> str:
    """Files of table ``name`` in ``base_dir``: the table itself and any later arrivals."""
    return os.path.join(base_dir, f"{name}*.parquet")


def streaming_transaction_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "sale-ingest")
    q = S.ingest_sales(spark, table_pattern(base_dir, "transactions_2017"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(S.SALE_SCHEMA).parquet(f"{root}/table")


def streaming_monthly_error_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "monthly-error")
    q = S.monthly_error_stream(spark, table_pattern(base_dir, "transactions_2017"), f"{root}/result", f"{root}/checkpoint")
    q.awaitTermination()
    return S.monthly_error_table(spark, f"{root}/result")


def prepare_scoring(spark: SparkSession, base_dir: str, root: str) -> None:
    """Store in ``root`` what scoring needs: the 2016 model and the 2017 houses, sorted by parcel."""
    fit_logerror_model(joined_period(spark, base_dir, 2016)).save(spark, f"{root}/model")
    S.store_by_key(tables.properties(spark, base_dir, 2017), f"{root}/houses", P.PARCEL_KEY)


def score_new_sales(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Score the sale files of ``source`` that ``root`` has no result of yet.

    The model is loaded once, at the start; nothing is trained.  After a stop, calling this
    again with the same folders goes on where the stream was.
    """
    model = LinearModel.load(spark, f"{root}/model")
    return S.score_sales_stream(
        spark, model, source, f"{root}/houses", f"{root}/scored", f"{root}/checkpoint",
        max_files_per_trigger=max_files_per_trigger, available_now=available_now,
    )


def streaming_score_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score arriving 2017 sales with the 2016 model."""
    root = scratch_path(spark, "scored-sales")
    prepare_scoring(spark, base_dir, root)
    score_new_sales(spark, table_pattern(base_dir, "transactions_2017"), root).awaitTermination()
    return S.scored_sales(spark, f"{root}/scored")


def streaming_null_monitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "null-monitor")
    schema = tables.properties(spark, base_dir, 2017).schema
    q = S.null_monitor_stream(spark, table_pattern(base_dir, "properties_2017"), schema, f"{root}/result", f"{root}/checkpoint")
    q.awaitTermination()
    return S.null_monitor_table(spark, f"{root}/result", schema.names)

