"""Jobs over the sale tables: validation, repeats, lateness and error-label profiles."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.operators import profiling, quality
from tabprep.operators.sampling import sample_rows
from tabprep.operators.tables import join_labels
from tabprep.session import scratch_path, stored
from tabprep.sources import tables

log = logging.getLogger(__name__)

# Each sale table reports one calendar year.
PERIODS = {2016: (dt.date(2016, 1, 1), dt.date(2016, 12, 31)), 2017: (dt.date(2017, 1, 1), dt.date(2017, 12, 31))}


def sales_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sale tables with the period that delivered each row."""
    parts = [tables.transactions(spark, base_dir, y).withColumn("period", F.lit(y)) for y in PERIODS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("period", P.PARCEL_KEY, P.LABEL, P.SALE_DATE)


def house_keys_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [tables.properties(spark, base_dir, y).select(F.lit(y).alias("period"), P.PARCEL_KEY) for y in PERIODS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(sales_by_period(spark, base_dir), "copies")


def late_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [
        quality.late_rows(tables.transactions(spark, base_dir, y), P.SALE_DATE, s, e).withColumn("period", F.lit(y))
        for y, (s, e) in PERIODS.items()
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("period", P.PARCEL_KEY, P.LABEL, P.SALE_DATE, "days_outside")


def orphan_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [
        quality.orphan_rows(
            tables.transactions(spark, base_dir, y), tables.properties(spark, base_dir, y), P.PARCEL_KEY
        ).withColumn("period", F.lit(y))
        for y in PERIODS
    ]
    return parts[0].unionByName(parts[1]).select("period", P.PARCEL_KEY, P.LABEL, P.SALE_DATE)


def validate_transactions(spark: SparkSession, base_dir: str, out_dir: str) -> quality.Routed:
    """Give every sale row one status and route it: 'ok' rows to ``<out_dir>/clean``,
    the others with their status to ``<out_dir>/quarantine``, both partitioned by
    period.  The counts per period and status are logged and returned."""
    checked = quality.validation_status(
        sales_by_period(spark, base_dir), house_keys_by_period(spark, base_dir), P.PARCEL_KEY, P.SALE_DATE, "period", PERIODS
    ).select("period", P.PARCEL_KEY, P.LABEL, P.SALE_DATE, "status")
    routed = quality.route_by_status(checked, f"{out_dir}/clean", f"{out_dir}/quarantine", "period")
    for r in routed.counts.orderBy("period", "status").collect():
        log.info("sale rows of %s with status %s: %s", r["period"], r["status"], r["rows"])
    return routed


def validate_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status per sale row: duplicate, orphan, late or ok (first match wins), routed to
    clean and quarantine tables under the checkpoint folder."""
    return validate_transactions(spark, base_dir, scratch_path(spark, "sale-validation")).rows


def repeat_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels sold at least twice across both years, repeated deliveries counted once."""
    pooled = sales_by_period(spark, base_dir).select(P.PARCEL_KEY, P.LABEL, P.SALE_DATE).dropDuplicates()
    per_parcel = pooled.groupBy(P.PARCEL_KEY).agg(
        F.count(F.lit(1)).alias("sales"),
        F.min(P.SALE_DATE).alias("first_date"),
        F.max(P.SALE_DATE).alias("last_date"),
        (F.max(P.LABEL) - F.min(P.LABEL)).alias("logerror_spread"),
    )
    return per_parcel.where(F.col("sales") >= 2)


def logerror_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pooled = sales_by_period(spark, base_dir)
    y = F.col(P.LABEL)
    return pooled.groupBy(F.trunc(P.SALE_DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(y).alias("mean_logerror"),
        F.avg(F.abs(y)).alias("mean_abs_logerror"),
        F.when(F.count(y) >= 2, F.stddev_samp(y)).alias("stddev_logerror"),
    )


def joined_by_period(spark: SparkSession, base_dir: str, house_cols: list[str]) -> DataFrame:
    """join_labels of each year (house columns pruned to ``house_cols``) with the period."""
    parts = []
    for y in PERIODS:
        house = tables.properties(spark, base_dir, y).select(P.PARCEL_KEY, *house_cols)
        parts.append(join_labels(house, tables.transactions(spark, base_dir, y)).withColumn("period", F.lit(y)))
    return parts[0].unionByName(parts[1])


def logerror_by_county_job(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = joined_by_period(spark, base_dir, ["regionidcounty"])
    y = F.col(P.LABEL)
    return joined.groupBy("period", "regionidcounty").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(y).alias("mean_logerror"), F.avg(F.abs(y)).alias("mean_abs_logerror")
    )


def logerror_by_landuse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per land-use code: sales, mean, exact lower median of logerror and share of all sales.

    The median comes from value counts and a running count over the sorted distinct
    values, so a code holding most rows is neither collected into memory nor
    shuffled row by row.  Groups are matched with a null-safe join (a NULL code is
    its own group).
    """
    joined = stored(joined_by_period(spark, base_dir, ["propertylandusetypeid"]), "landuse-sales")
    y = F.col(P.LABEL)
    stats = joined.groupBy("propertylandusetypeid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(y).alias("mean_logerror"),
    )
    medians = profiling.exact_lower_median(joined, ["propertylandusetypeid"], P.LABEL, "median_logerror")
    per_code = stats.alias("s").join(
        medians.alias("m"), F.col("s.propertylandusetypeid").eqNullSafe(F.col("m.propertylandusetypeid")), "left"
    ).select("s.propertylandusetypeid", "s.sales", "s.mean_logerror", "m.median_logerror")
    # The window runs over one row per land-use code, never over sale rows.
    share = F.col("sales") / F.sum("sales").over(Window.partitionBy(F.lit(1)))
    return per_code.select("propertylandusetypeid", "sales", "mean_logerror", "median_logerror", share.alias("share"))


def approx_logerror_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pooled = sales_by_period(spark, base_dir)
    return profiling.approx_quantiles(pooled, P.LABEL, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def sample_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded Bernoulli tenth of the 2017 sale rows; copies decide independently."""
    return sample_rows(tables.transactions(spark, base_dir, 2017), 0.10, seed=42)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.

_BOTH_SALE_TABLES = """
(SELECT 2016 AS period, parcelid, logerror, transactiondate FROM transactions_2016
 UNION ALL
 SELECT 2017 AS period, parcelid, logerror, transactiondate FROM transactions_2017)
"""

_BOTH_YEARS_JOINED = """
(SELECT 2016 AS period, p.regionidcounty, p.propertylandusetypeid, t.logerror
 FROM transactions_2016 t JOIN properties_2016 p ON p.parcelid = t.parcelid
 UNION ALL
 SELECT 2017 AS period, p.regionidcounty, p.propertylandusetypeid, t.logerror
 FROM transactions_2017 t JOIN properties_2017 p ON p.parcelid = t.parcelid)
"""

REPEATED_SALES_PER_PARCEL = f"""
WITH s AS (SELECT DISTINCT parcelid, logerror, transactiondate FROM {_BOTH_SALE_TABLES})
SELECT parcelid, count(*) AS sales, min(transactiondate) AS first_date, max(transactiondate) AS last_date,
       max(logerror) - min(logerror) AS logerror_spread
FROM s GROUP BY parcelid HAVING count(*) >= 2
"""

SALE_ROWS_DELIVERED_TWICE = f"""
SELECT period, parcelid, logerror, transactiondate, count(*) AS copies
FROM {_BOTH_SALE_TABLES} GROUP BY period, parcelid, logerror, transactiondate HAVING count(*) >= 2
"""

SALES_OUTSIDE_THEIR_PERIOD = """
SELECT 2016 AS period, parcelid, logerror, transactiondate,
       CAST(CASE WHEN transactiondate < DATE '2016-01-01' THEN DATE '2016-01-01' - transactiondate
                 ELSE transactiondate - DATE '2016-12-31' END AS INTEGER) AS days_outside
FROM transactions_2016 WHERE transactiondate < DATE '2016-01-01' OR transactiondate > DATE '2016-12-31'
UNION ALL
SELECT 2017, parcelid, logerror, transactiondate,
       CAST(CASE WHEN transactiondate < DATE '2017-01-01' THEN DATE '2017-01-01' - transactiondate
                 ELSE transactiondate - DATE '2017-12-31' END AS INTEGER)
FROM transactions_2017 WHERE transactiondate < DATE '2017-01-01' OR transactiondate > DATE '2017-12-31'
"""

SALES_WITHOUT_HOUSE_RECORD = """
SELECT 2016 AS period, t.parcelid, t.logerror, t.transactiondate FROM transactions_2016 t
WHERE NOT EXISTS (SELECT 1 FROM properties_2016 p WHERE p.parcelid = t.parcelid)
UNION ALL
SELECT 2017, t.parcelid, t.logerror, t.transactiondate FROM transactions_2017 t
WHERE NOT EXISTS (SELECT 1 FROM properties_2017 p WHERE p.parcelid = t.parcelid)
"""

MONTHLY_LOGERROR_PROFILE = f"""
SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month, count(*) AS sales,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror,
       CASE WHEN count(*) >= 2 THEN stddev_samp(logerror) END AS stddev_logerror
FROM {_BOTH_SALE_TABLES} GROUP BY 1
"""

LOGERROR_BY_COUNTY_AND_YEAR = f"""
SELECT period, regionidcounty, count(*) AS sales, avg(logerror) AS mean_logerror,
       avg(abs(logerror)) AS mean_abs_logerror
FROM {_BOTH_YEARS_JOINED} GROUP BY period, regionidcounty
"""

LOGERROR_BY_LAND_USE = f"""
SELECT propertylandusetypeid, count(*) AS sales, avg(logerror) AS mean_logerror,
       quantile_disc(logerror, 0.5) AS median_logerror, count(*) / sum(count(*)) OVER () AS share
FROM {_BOTH_YEARS_JOINED} GROUP BY propertylandusetypeid
"""

SALE_ROW_STATUS = f"""
WITH h AS (
  SELECT 2016 AS period, parcelid FROM properties_2016
  UNION ALL
  SELECT 2017 AS period, parcelid FROM properties_2017
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY period, parcelid, logerror, transactiondate) AS copy
  FROM {_BOTH_SALE_TABLES}
)
SELECT period, parcelid, logerror, transactiondate,
       CASE WHEN copy > 1 THEN 'duplicate'
            WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.period = n.period AND h.parcelid = n.parcelid) THEN 'orphan'
            WHEN transactiondate < make_date(period, 1, 1) OR transactiondate > make_date(period, 12, 31) THEN 'late'
            ELSE 'ok' END AS status
FROM n
"""
