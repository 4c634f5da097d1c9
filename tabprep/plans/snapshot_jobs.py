"""Jobs comparing or merging the 2016 and 2017 house snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.operators import snapshots
from tabprep.plans.housing import code_columns
from tabprep.session import scratch_path
from tabprep.sources import tables


def null_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.null_drift(
        tables.properties(spark, base_dir, 2016), tables.properties(spark, base_dir, 2017), "null_2016", "null_2017"
    )


def feature_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.mean_drift(
        tables.properties(spark, base_dir, 2016),
        tables.properties(spark, base_dir, 2017),
        P.MEAN_FILL_COLUMNS,
        "mean_2016",
        "mean_2017",
    )


def parcel_value_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.value_change(
        tables.properties(spark, base_dir, 2016),
        tables.properties(spark, base_dir, 2017),
        P.PARCEL_KEY,
        "taxvaluedollarcnt",
        "value_2016",
        "value_2017",
    )


def parcels_added_removed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.added_removed(
        tables.properties(spark, base_dir, 2016), tables.properties(spark, base_dir, 2017), P.PARCEL_KEY
    )


def current_property_state(spark: SparkSession, older: DataFrame, newer: DataFrame, path: str) -> DataFrame:
    """Store ``older`` as a parcel table in ``path``, merge ``newer`` into it, read the latest records.

    Each row carries ``snapshot``, the year of the record kept.
    """
    table = snapshots.SnapshotTable(spark, path, P.PARCEL_KEY)
    table.merge(older, 2016)
    table.merge(newer, 2017)
    return table.read()


def current_property_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_property_state(
        spark,
        tables.properties(spark, base_dir, 2016),
        tables.properties(spark, base_dir, 2017),
        scratch_path(spark, "parcel-state"),
    )


def unseen_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    old = tables.properties(spark, base_dir, 2016)
    new = tables.properties(spark, base_dir, 2017)
    codes = code_columns(old)
    out = snapshots.unseen_levels(old, new, codes)
    return out.select("column_name", F.col("value").cast("int"), F.col("rows_new").alias("rows_2017"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.

ASSESSED_VALUE_CHANGE = """
SELECT a.parcelid, a.taxvaluedollarcnt AS value_2016, b.taxvaluedollarcnt AS value_2017,
       b.taxvaluedollarcnt - a.taxvaluedollarcnt AS change,
       CASE WHEN a.taxvaluedollarcnt <> 0 THEN b.taxvaluedollarcnt / a.taxvaluedollarcnt END AS change_ratio
FROM properties_2016 a JOIN properties_2017 b ON a.parcelid = b.parcelid
WHERE a.taxvaluedollarcnt IS NOT NULL AND NOT isnan(a.taxvaluedollarcnt)
  AND b.taxvaluedollarcnt IS NOT NULL AND NOT isnan(b.taxvaluedollarcnt)
"""

PARCELS_IN_ONE_SNAPSHOT = """
SELECT parcelid, 'removed' AS status FROM properties_2016
WHERE parcelid NOT IN (SELECT parcelid FROM properties_2017)
UNION ALL
SELECT parcelid, 'added' FROM properties_2017
WHERE parcelid NOT IN (SELECT parcelid FROM properties_2016)
"""

NULL_SHARE_DRIFT = """
WITH a AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM properties_2016) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
     b AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM properties_2017) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
     na AS (SELECT count(*) AS rows FROM properties_2016),
     nb AS (SELECT count(*) AS rows FROM properties_2017),
     j AS (
       SELECT coalesce(a.column_name, b.column_name) AS column_name,
              (na.rows - a.non_null) / na.rows AS null_2016,
              (nb.rows - b.non_null) / nb.rows AS null_2017
       FROM a FULL OUTER JOIN b ON a.column_name = b.column_name CROSS JOIN na CROSS JOIN nb
     )
SELECT column_name, null_2016, null_2017, null_2017 - null_2016 AS change FROM j
"""

_MEANS = """
UNPIVOT (
  SELECT avg(CASE WHEN isnan(COLUMNS({cols})) THEN NULL ELSE COLUMNS({cols}) END) FROM {table}
) ON COLUMNS(*) INTO NAME column_name VALUE mean
"""

_MEAN_FILL_LIST = (
    "['bathroomcnt', 'bedroomcnt', 'calculatedbathnbr', 'calculatedfinishedsquarefeet', 'finishedsquarefeet12', "
    "'fireplacecnt', 'fullbathcnt', 'garagetotalsqft', 'latitude', 'longitude', 'lotsizesquarefeet', 'poolsizesum', "
    "'roomcnt', 'unitcnt', 'yearbuilt', 'structuretaxvaluedollarcnt', 'taxvaluedollarcnt', 'assessmentyear', "
    "'landtaxvaluedollarcnt', 'taxamount', 'taxdelinquencyyear']"
)

FEATURE_MEAN_DRIFT = f"""
WITH a AS ({_MEANS.format(cols=_MEAN_FILL_LIST, table="properties_2016")}),
     b AS ({_MEANS.format(cols=_MEAN_FILL_LIST, table="properties_2017")})
SELECT a.column_name, a.mean AS mean_2016, b.mean AS mean_2017,
       CASE WHEN a.mean IS NOT NULL AND a.mean <> 0 THEN (b.mean - a.mean) / abs(a.mean) END AS relative_change
FROM a JOIN b ON a.column_name = b.column_name
"""

LATEST_PARCEL_RECORDS = """
SELECT *, 2017 AS snapshot FROM properties_2017
UNION ALL
SELECT *, 2016 AS snapshot FROM properties_2016 WHERE parcelid NOT IN (SELECT parcelid FROM properties_2017)
"""

_CODE_LEVELS = """
UNPIVOT (SELECT CAST(COLUMNS(lambda c: c LIKE '%id%' AND c <> 'parcelid') AS DOUBLE) FROM {table})
ON COLUMNS(*) INTO NAME column_name VALUE value
"""

CODE_LEVELS_NEW_IN_2017 = f"""
WITH a AS ({_CODE_LEVELS.format(table="properties_2016")}),
     b AS ({_CODE_LEVELS.format(table="properties_2017")})
SELECT b.column_name, CAST(b.value AS INTEGER) AS value, count(*) AS rows_2017
FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.column_name = b.column_name AND a.value = b.value)
GROUP BY b.column_name, b.value
"""
