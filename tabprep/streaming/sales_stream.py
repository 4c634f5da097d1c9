"""Structured Streaming jobs over arriving sale and house-record files.

Sources are file streams with a declared schema (no inference on a stream); each
job keeps its progress in a checkpoint folder so a stopped query resumes from the
last committed micro-batch.  Exactly-once results come from the sinks:

* appends go to a Parquet file sink, which records every committed batch in its
  own log, so a replayed batch never adds rows twice;
* running aggregates are kept in Spark's state store and each micro-batch's
  updated rows are written to a folder named by the batch id (overwritten if the
  batch is replayed); readers take the newest row per key;
* scored batches are written to such folders too, and readers take all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabprep import presets as P
from tabprep.operators.models import LinearModel
from tabprep.session import stored

SCORED_COLUMNS = [P.PARCEL_KEY, P.SALE_DATE, P.LABEL, "prediction"]

SALE_SCHEMA = T.StructType(
    [
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
    ]
)


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder or a file pattern), oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet table, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer.option("path", table_path), available_now).start()


def ingest_sales(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType = SALE_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream sale files into a stored sale table (every input row exactly once)."""
    return append_to_table(read_stream(spark, source, schema, max_files_per_trigger), table_path, checkpoint, available_now)


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id:020d}"))

    return write


def latest_rows(spark: SparkSession, root: str, key_cols: list[str]) -> DataFrame:
    """The newest row per key among the batches written by an update-mode query."""
    batches = spark.read.parquet(root)
    value_cols = [c for c in batches.columns if c not in key_cols and c != "batch_id"]
    newest = batches.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_row")
    )
    return newest.select(*key_cols, *[F.col("_row").getField(c).alias(c) for c in value_cols])


def last_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest batch written by a complete-mode query."""
    batches = spark.read.parquet(root)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == newest).drop("batch_id")


def monthly_error_stream(
    spark: SparkSession,
    source: str,
    result_root: str,
    checkpoint: str,
    schema: T.StructType = SALE_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running per-month count, sum and absolute sum of logerror, written as updated rows.

    No watermark is set: a row dated in any earlier month, however late, still
    updates its month; the state holds one row per calendar month.
    """
    sales = read_stream(spark, source, schema, max_files_per_trigger)
    y = F.col(P.LABEL)
    monthly = sales.groupBy(F.trunc(P.SALE_DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(y).alias("sum_logerror"), F.sum(F.abs(y)).alias("sum_abs_logerror")
    )
    writer = monthly.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(result_root)
    )
    return _trigger(writer, available_now).start()


def monthly_error_table(spark: SparkSession, result_root: str) -> DataFrame:
    """(month, sales, mean_logerror, mean_abs_logerror) from the stored running totals."""
    rows = latest_rows(spark, result_root, ["month"])
    return rows.select(
        "month",
        "sales",
        (F.col("sum_logerror") / F.col("sales")).alias("mean_logerror"),
        (F.col("sum_abs_logerror") / F.col("sales")).alias("mean_abs_logerror"),
    )


def store_by_key(df: DataFrame, path: str, key: str) -> None:
    """Store a table sorted by ``key``, so that a filter on a key range reads only matching files."""
    df.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.parquet(path)


def score_sales_stream(
    spark: SparkSession,
    model: LinearModel,
    source: str,
    house_path: str,
    result_root: str,
    checkpoint: str,
    schema: T.StructType = SALE_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Join arriving sales to their house record, score them with ``model`` and store the result.

    ``house_path`` holds the house records as ``store_by_key`` writes them.  Each micro-batch
    reads just the houses in its own range of parcels.  Sales without a house record produce
    nothing.  ``scored_sales`` reads the result.
    """
    write = _batch_writer(result_root)

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch, "arrived-sales")
        first, last = batch.agg(F.min(P.PARCEL_KEY), F.max(P.PARCEL_KEY)).first()
        house = spark.read.parquet(house_path).where(F.col(P.PARCEL_KEY).between(first, last))
        write(model.transform(batch.join(house, on=P.PARCEL_KEY)).select(SCORED_COLUMNS), batch_id)

    sales = read_stream(spark, source, schema, max_files_per_trigger)
    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    return _trigger(writer, available_now).start()


def scored_sales(spark: SparkSession, result_root: str) -> DataFrame:
    """The scored rows of all batches."""
    return spark.read.parquet(result_root).select(SCORED_COLUMNS)


def null_monitor_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of rows and of non-NULL values of every column, over arriving records."""
    records = read_stream(spark, source, schema, max_files_per_trigger)
    counts = records.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(schema.names)]
    )
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(result_root)
    )
    return _trigger(writer, available_now).start()


def null_monitor_table(spark: SparkSession, result_root: str, columns: list[str]) -> DataFrame:
    """(column_name, rows, non_null) from the newest running counts."""
    wide = last_batch(spark, result_root)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"), F.col(f"_n{i}").alias("non_null"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
