"""Jobs over the house snapshots: projections, profiles, fills and encodings.

Each ``*_job(spark, base_dir)`` reads the named tables from ``base_dir`` and returns
a DataFrame; the work is the operator of the same name applied to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep import presets as P
from tabprep.functions.columns import present
from tabprep.operators import features, impute, profiling
from tabprep.operators.nearest import fill_from_nearest
from tabprep.operators.tables import (
    drop_columns,
    drop_incomplete_rows,
    flag_known,
    join_labels,
    preview_rows,
    project_columns,
    select_by_rule,
)
from tabprep.plans.housing import code_columns, housing_defaults
from tabprep.sources import tables


def project_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2017)
    return project_columns(
        house, {"parcelid": "parcel", "regionidcounty": "county", "yearbuilt": "built", "taxvaluedollarcnt": "value"}
    )


def drop_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_columns(tables.properties(spark, base_dir, 2016), P.SPARSE_COLUMNS)


def select_by_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code columns chosen by the name rule, with their 1-based schema positions."""
    house = tables.properties(spark, base_dir, 2016)
    chosen = select_by_rule(house.columns, P.code_column_rule)
    return spark.createDataFrame(chosen, "column_name string, position int")


def split_on_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2016)
    return flag_known(house, P.TREE_TARGET, "target_known").select(P.PARCEL_KEY, "target_known")


def drop_incomplete_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = drop_columns(housing_defaults(tables.properties(spark, base_dir, 2017)), P.SPARSE_COLUMNS)
    return drop_incomplete_rows(house).select(P.PARCEL_KEY)


def join_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_labels(tables.properties(spark, base_dir, 2016), tables.transactions(spark, base_dir, 2016))


def row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.row_counts(tables.properties(spark, base_dir, 2016))


def null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    profile = profiling.null_profile(tables.properties(spark, base_dir, 2016), threshold=P.SPARSE_THRESHOLD)
    return profile.select("column_name", "null_fraction", "flagged").orderBy(
        F.col("null_fraction").desc(), F.col("column_name")
    )


def column_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.column_means(tables.properties(spark, base_dir, 2017), P.MEAN_FILL_COLUMNS)


def category_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_frequencies(tables.properties(spark, base_dir, 2016), "heatingorsystemtypeid")


def describe_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_columns(
        tables.properties(spark, base_dir, 2016), ["yearbuilt", "taxamount", "calculatedfinishedsquarefeet"]
    )


def category_cdf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_cdf(tables.properties(spark, base_dir, 2016), "heatingorsystemtypeid")


def fill_regions_from_nearest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, zip and neighbourhood of every 2017 house, gaps taken from the nearest house that knows the code."""
    regions = ["regionidcity", "regionidzip", "regionidneighborhood"]
    house = tables.properties(spark, base_dir, 2017).select(P.PARCEL_KEY, *regions, "latitude", "longitude")
    return fill_from_nearest(house, regions, P.PARCEL_KEY, "latitude", "longitude").select(P.PARCEL_KEY, *regions)


def preview_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2017).select(
        P.PARCEL_KEY, "regionidcity", "yearbuilt", "taxvaluedollarcnt"
    )
    return preview_rows(house, 20, [P.PARCEL_KEY])


def fill_defaults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing_defaults(tables.properties(spark, base_dir, 2016))


def fill_sentinel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2016)
    filled = impute.fill_sentinel(house, P.CATEGORY_COLUMNS, P.SENTINEL_CODE)
    return filled.select(P.PARCEL_KEY, *P.CATEGORY_COLUMNS)


def drop_sparse_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns kept by the sparse-column rule (NULL share at most 60%), with positions."""
    house = tables.properties(spark, base_dir, 2016)
    kept = impute.sparse_columns(house, P.SPARSE_THRESHOLD).where(F.col("keep"))
    return kept.select("column_name", F.col("position").cast("int"))


def impute_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2017)
    return impute.impute_mean(house, P.MEAN_FILL_COLUMNS).select(P.PARCEL_KEY, *P.MEAN_FILL_COLUMNS)


def impute_weighted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-weighted draws into the 16 code columns, keyed on the parcel."""
    house = tables.properties(spark, base_dir, 2016)
    codes = code_columns(house)
    filled = impute.impute_weighted(house, codes, [P.PARCEL_KEY], seed=42)
    return filled.select(P.PARCEL_KEY, *[F.col(c).cast("int").alias(c) for c in sorted(codes)])


def weighted_fill_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known against drawn value shares of the 16 code columns of the 2016 houses."""
    house = tables.properties(spark, base_dir, 2016)
    return impute.weighted_fill_frequencies(house, code_columns(house), [P.PARCEL_KEY], seed=42)


def index_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2017)
    _, indexed = features.index_categories(house, ["propertylandusetypeid"], "_index")
    return indexed.select(P.PARCEL_KEY, "propertylandusetypeid", F.col("propertylandusetypeid_index").alias("landuse_index"))


def decode_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every land-use index in use, decoded back to its code with the fitted labels."""
    house = tables.properties(spark, base_dir, 2017)
    model, indexed = features.index_categories(house, ["propertylandusetypeid"], "_index")
    labels = model.labelsArray[0]
    used = indexed.select(F.col("propertylandusetypeid_index").alias("landuse_index")).distinct()
    used = used.where(F.col("landuse_index") < F.lit(float(len(labels))))
    decoded = features.decode_labels(used, "landuse_index", labels, "_code")
    return decoded.select(F.col("landuse_index").cast("int"), F.col("_code").cast("int").alias("propertylandusetypeid"))


def one_hot_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2016).where(F.col("heatingorsystemtypeid").isNotNull())
    encoded = features.one_hot_codes(house.select(P.PARCEL_KEY, "heatingorsystemtypeid"), ["heatingorsystemtypeid"])
    size, active = features.flatten_one_hot("heatingorsystemtypeidvect")
    return encoded.select(P.PARCEL_KEY, size.cast("int").alias("vector_size"), active.cast("int").alias("active_index"))


def assemble_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = impute.impute_mean(tables.properties(spark, base_dir, 2017), P.MEAN_FILL_COLUMNS)
    cols = present(house, P.MEAN_FILL_COLUMNS)
    assembled = features.assemble_features(house.select(P.PARCEL_KEY, *cols), cols, "_features")
    return assembled.select(P.PARCEL_KEY, features.vector_as_array("_features").alias("features"))


def null_profile_by_county_job(spark: SparkSession, base_dir: str) -> DataFrame:
    house = tables.properties(spark, base_dir, 2016)
    cols = [c for c in house.columns if c not in (P.PARCEL_KEY, "regionidcounty")]
    profile = profiling.null_profile(house, cols, group_by=["regionidcounty"])
    return profile.select("regionidcounty", "column_name", "rows", "null_fraction")


def approx_column_medians_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_medians(tables.properties(spark, base_dir, 2017), P.MEAN_FILL_COLUMNS)


def approx_distinct_zips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    both = (
        tables.properties(spark, base_dir, 2016)
        .select("regionidcounty", "regionidzip")
        .unionByName(tables.properties(spark, base_dir, 2017).select("regionidcounty", "regionidzip"))
    )
    return profiling.approx_distinct(both, "regionidcounty", "regionidzip").select(
        "regionidcounty", F.col("distinct").cast("long").alias("zips")
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.

PROJECTED_HOUSE_COLUMNS = """
SELECT parcelid AS parcel, regionidcounty AS county, yearbuilt AS built, taxvaluedollarcnt AS value
FROM properties_2017
"""

HOUSES_WITHOUT_SPARSE_COLUMNS = """
SELECT * EXCLUDE (buildingclasstypeid, finishedsquarefeet13, basementsqft, storytypeid, yardbuildingsqft26,
                  architecturalstyletypeid, typeconstructiontypeid, finishedsquarefeet6, pooltypeid10, decktypeid,
                  pooltypeid2, hashottuborspa, yardbuildingsqft17, taxdelinquencyflag, finishedsquarefeet15,
                  finishedfloor1squarefeet, finishedsquarefeet50, threequarterbathnbr, pooltypeid7, poolcnt,
                  numberofstories, airconditioningtypeid, garagecarcnt, regionidneighborhood)
FROM properties_2016
"""

BUILDING_QUALITY_KNOWN = """
SELECT parcelid, buildingqualitytypeid IS NOT NULL AS target_known FROM properties_2016
"""

SALES_JOINED_TO_HOUSES = """
SELECT p.*, t.logerror, t.transactiondate
FROM properties_2016 p JOIN transactions_2016 t ON p.parcelid = t.parcelid
"""

CATEGORY_CODES_WITH_SENTINEL = """
SELECT parcelid,
       coalesce(buildingqualitytypeid, 404) AS buildingqualitytypeid,
       coalesce(heatingorsystemtypeid, 404) AS heatingorsystemtypeid,
       coalesce(propertylandusetypeid, 404) AS propertylandusetypeid,
       coalesce(regionidcity, 404) AS regionidcity,
       coalesce(regionidzip, 404) AS regionidzip,
       coalesce(regionidcounty, 404) AS regionidcounty
FROM properties_2016
"""

HEATING_CODE_FREQUENCIES = """
SELECT heatingorsystemtypeid AS value, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM properties_2016 WHERE heatingorsystemtypeid IS NOT NULL GROUP BY heatingorsystemtypeid
"""

HEATING_CODE_CUMULATIVE_COUNTS = """
WITH c AS (
  SELECT heatingorsystemtypeid AS value, count(*) AS n
  FROM properties_2016 WHERE heatingorsystemtypeid IS NOT NULL GROUP BY heatingorsystemtypeid
)
SELECT value, n,
       CAST(sum(n) OVER (ORDER BY n, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
       sum(n) OVER (ORDER BY n, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n) OVER () AS cumulative_share
FROM c
"""

FIRST_TWENTY_HOUSES = """
SELECT parcelid, regionidcity, yearbuilt, taxvaluedollarcnt FROM properties_2017 ORDER BY parcelid LIMIT 20
"""

HOUSE_COLUMN_SUMMARIES = """
SELECT 'yearbuilt' AS column_name, count(yearbuilt) AS count, avg(yearbuilt) AS mean,
       CASE WHEN count(yearbuilt) >= 2 THEN stddev_samp(yearbuilt) END AS stddev,
       CAST(min(yearbuilt) AS DOUBLE) AS min, CAST(max(yearbuilt) AS DOUBLE) AS max
FROM properties_2016
UNION ALL
SELECT 'taxamount', count(taxamount), avg(taxamount),
       CASE WHEN count(taxamount) >= 2 THEN stddev_samp(taxamount) END,
       CAST(min(taxamount) AS DOUBLE), CAST(max(taxamount) AS DOUBLE)
FROM properties_2016
UNION ALL
SELECT 'calculatedfinishedsquarefeet', count(calculatedfinishedsquarefeet), avg(calculatedfinishedsquarefeet),
       CASE WHEN count(calculatedfinishedsquarefeet) >= 2 THEN stddev_samp(calculatedfinishedsquarefeet) END,
       CAST(min(calculatedfinishedsquarefeet) AS DOUBLE), CAST(max(calculatedfinishedsquarefeet) AS DOUBLE)
FROM properties_2016
"""

_LAND_USE_RANKS = """
WITH c AS (
  SELECT propertylandusetypeid AS code, count(*) AS n
  FROM properties_2017 WHERE propertylandusetypeid IS NOT NULL GROUP BY propertylandusetypeid
),
r AS (
  SELECT code, row_number() OVER (ORDER BY n DESC, CAST(code AS VARCHAR)) - 1 AS idx FROM c
)
"""

LAND_USE_FREQUENCY_INDEX = _LAND_USE_RANKS + """
SELECT p.parcelid, p.propertylandusetypeid,
       CAST(coalesce(r.idx, (SELECT count(*) FROM c)) AS DOUBLE) AS landuse_index
FROM properties_2017 p LEFT JOIN r ON p.propertylandusetypeid = r.code
"""

LAND_USE_INDEX_DECODED = _LAND_USE_RANKS + """
SELECT CAST(idx AS INTEGER) AS landuse_index, code AS propertylandusetypeid FROM r
"""

_MEAN_FILL_LIST = (
    "['bathroomcnt', 'bedroomcnt', 'calculatedbathnbr', 'calculatedfinishedsquarefeet', 'finishedsquarefeet12', "
    "'fireplacecnt', 'fullbathcnt', 'garagetotalsqft', 'latitude', 'longitude', 'lotsizesquarefeet', 'poolsizesum', "
    "'roomcnt', 'unitcnt', 'yearbuilt', 'structuretaxvaluedollarcnt', 'taxvaluedollarcnt', 'assessmentyear', "
    "'landtaxvaluedollarcnt', 'taxamount', 'taxdelinquencyyear']"
)

HOUSE_ROW_COUNTS = """
WITH c AS (SELECT count(COLUMNS(*)) FROM properties_2016)
SELECT column_name, (SELECT count(*) FROM properties_2016) AS rows, non_null
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE non_null)
"""

HOUSE_NULL_PROFILE = """
WITH c AS (SELECT count(COLUMNS(*)) FROM properties_2016),
     n AS (SELECT count(*) AS rows FROM properties_2016)
SELECT column_name, (rows - non_null) / rows AS null_fraction, (rows - non_null) / rows > 0.6 AS flagged
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE non_null) CROSS JOIN n
"""

KEPT_DENSE_COLUMNS = """
WITH c AS (SELECT count(COLUMNS(*)) FROM properties_2016),
     n AS (SELECT count(*) AS rows FROM properties_2016),
     p AS (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'properties_2016')
SELECT u.column_name, CAST(p.ordinal_position AS INTEGER) AS position
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE non_null) u
CROSS JOIN n JOIN p ON p.column_name = u.column_name
WHERE (rows - non_null) / rows <= 0.6
"""

CODE_COLUMNS_BY_NAME_RULE = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'properties_2016' AND column_name LIKE '%id%' AND column_name <> 'parcelid'
"""

FEATURE_MEANS_2017 = f"""
WITH m AS (
  SELECT avg(CASE WHEN isnan(COLUMNS({_MEAN_FILL_LIST})) THEN NULL ELSE COLUMNS({_MEAN_FILL_LIST}) END)
  FROM properties_2017
)
UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE mean
"""

HOUSE_FEATURES_MEAN_FILLED = f"""
SELECT parcelid,
       coalesce(CASE WHEN isnan(COLUMNS({_MEAN_FILL_LIST})) THEN NULL ELSE COLUMNS({_MEAN_FILL_LIST}) END,
                avg(CASE WHEN isnan(COLUMNS({_MEAN_FILL_LIST})) THEN NULL ELSE COLUMNS({_MEAN_FILL_LIST}) END) OVER ())
FROM properties_2017
"""

_HOUSES_WITH_DEFAULTS_2016 = """
SELECT * REPLACE (
  CASE WHEN fireplacecnt IS NULL OR isnan(fireplacecnt) THEN 0 ELSE fireplacecnt END AS fireplacecnt,
  CASE WHEN poolsizesum IS NULL OR isnan(poolsizesum) THEN 0 ELSE poolsizesum END AS poolsizesum,
  CASE WHEN taxdelinquencyyear IS NULL OR isnan(taxdelinquencyyear) THEN 0 ELSE taxdelinquencyyear END AS taxdelinquencyyear,
  CASE WHEN garagetotalsqft IS NULL OR isnan(garagetotalsqft) THEN 0 ELSE garagetotalsqft END AS garagetotalsqft,
  CASE WHEN unitcnt IS NULL OR isnan(unitcnt) THEN 1 ELSE unitcnt END AS unitcnt,
  coalesce(fireplaceflag, false) AS fireplaceflag)
FROM {table}
"""

HOUSES_WITH_DEFAULTS = _HOUSES_WITH_DEFAULTS_2016.format(table="properties_2016")

COMPLETE_HOUSES_2017 = (
    "WITH d AS ("
    + _HOUSES_WITH_DEFAULTS_2016.format(table="properties_2017")
    + """),
k AS (
  SELECT * EXCLUDE (buildingclasstypeid, finishedsquarefeet13, basementsqft, storytypeid, yardbuildingsqft26,
                    architecturalstyletypeid, typeconstructiontypeid, finishedsquarefeet6, pooltypeid10, decktypeid,
                    pooltypeid2, hashottuborspa, yardbuildingsqft17, taxdelinquencyflag, finishedsquarefeet15,
                    finishedfloor1squarefeet, finishedsquarefeet50, threequarterbathnbr, pooltypeid7, poolcnt,
                    numberofstories, airconditioningtypeid, garagecarcnt, regionidneighborhood)
  FROM d
)
SELECT parcelid FROM k
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(COLUMNS(['bathroomcnt', 'bedroomcnt', 'calculatedbathnbr', 'calculatedfinishedsquarefeet',
                         'finishedsquarefeet12', 'fips', 'fireplacecnt', 'fullbathcnt', 'garagetotalsqft', 'latitude',
                         'longitude', 'lotsizesquarefeet', 'poolsizesum', 'rawcensustractandblock', 'roomcnt',
                         'unitcnt', 'yearbuilt', 'structuretaxvaluedollarcnt', 'taxvaluedollarcnt', 'assessmentyear',
                         'landtaxvaluedollarcnt', 'taxamount', 'taxdelinquencyyear', 'censustractandblock']))
"""
)

NULL_PROFILE_PER_COUNTY = """
WITH c AS (
  SELECT regionidcounty, count(*) AS rows, count(COLUMNS(* EXCLUDE (parcelid, regionidcounty)))
  FROM properties_2016 GROUP BY regionidcounty
)
SELECT regionidcounty, column_name, rows, (rows - non_null) / rows AS null_fraction
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (regionidcounty, rows)) INTO NAME column_name VALUE non_null)
"""

HEATING_CODES_ONE_HOT = """
WITH m AS (SELECT max(heatingorsystemtypeid) AS width FROM properties_2016)
SELECT parcelid, width AS vector_size,
       CASE WHEN heatingorsystemtypeid < width THEN heatingorsystemtypeid END AS active_index
FROM properties_2016 CROSS JOIN m
WHERE heatingorsystemtypeid IS NOT NULL
"""

REGIONS_OF_NEAREST_HOUSE = """
WITH placed AS (SELECT * FROM properties_2017 WHERE isfinite(latitude) AND isfinite(longitude)),
pairs AS (
  SELECT a.parcelid, b.regionidcity AS city, b.regionidzip AS zip, b.regionidneighborhood AS area,
         row((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2, b.parcelid) AS far
  FROM placed a CROSS JOIN placed b
  WHERE a.regionidcity IS NULL OR a.regionidzip IS NULL OR a.regionidneighborhood IS NULL
),
near AS (
  SELECT parcelid, arg_min(city, far) FILTER (city IS NOT NULL) AS city, arg_min(zip, far) FILTER (zip IS NOT NULL) AS zip,
         arg_min(area, far) FILTER (area IS NOT NULL) AS area
  FROM pairs GROUP BY parcelid
)
SELECT p.parcelid, coalesce(regionidcity, city) AS regionidcity, coalesce(regionidzip, zip) AS regionidzip,
       coalesce(regionidneighborhood, area) AS regionidneighborhood
FROM properties_2017 p LEFT JOIN near USING (parcelid)
"""
