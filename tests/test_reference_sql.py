"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from tabprep.plans import error_models, house_records, housing, restaurants, sales, snapshot_jobs
from tests.conftest import rows_match

TABLES = ["properties_2016", "properties_2017", "transactions_2016", "transactions_2017", "restaurants"]

CASES = [
    (house_records.project_columns_job, house_records.PROJECTED_HOUSE_COLUMNS),
    (house_records.drop_columns_job, house_records.HOUSES_WITHOUT_SPARSE_COLUMNS),
    (house_records.split_on_null_job, house_records.BUILDING_QUALITY_KNOWN),
    (house_records.join_labels_job, house_records.SALES_JOINED_TO_HOUSES),
    (house_records.fill_sentinel_job, house_records.CATEGORY_CODES_WITH_SENTINEL),
    (house_records.category_frequencies_job, house_records.HEATING_CODE_FREQUENCIES),
    (house_records.category_cdf_job, house_records.HEATING_CODE_CUMULATIVE_COUNTS),
    (house_records.preview_rows_job, house_records.FIRST_TWENTY_HOUSES),
    (house_records.describe_columns_job, house_records.HOUSE_COLUMN_SUMMARIES),
    (house_records.index_categories_job, house_records.LAND_USE_FREQUENCY_INDEX),
    (house_records.decode_labels_job, house_records.LAND_USE_INDEX_DECODED),
    (sales.repeat_sales_job, sales.REPEATED_SALES_PER_PARCEL),
    (sales.duplicate_transactions_job, sales.SALE_ROWS_DELIVERED_TWICE),
    (sales.late_transactions_job, sales.SALES_OUTSIDE_THEIR_PERIOD),
    (sales.orphan_transactions_job, sales.SALES_WITHOUT_HOUSE_RECORD),
    (sales.logerror_by_month_job, sales.MONTHLY_LOGERROR_PROFILE),
    (sales.logerror_by_county_job, sales.LOGERROR_BY_COUNTY_AND_YEAR),
    (sales.logerror_by_landuse_job, sales.LOGERROR_BY_LAND_USE),
    (snapshot_jobs.parcel_value_change_job, snapshot_jobs.ASSESSED_VALUE_CHANGE),
    (snapshot_jobs.parcels_added_removed_job, snapshot_jobs.PARCELS_IN_ONE_SNAPSHOT),
    (restaurants.revenue_by_city_group_job, restaurants.REVENUE_BY_CITY_GROUP_AND_TYPE),
    (housing.date_split_regression_job, housing.DATE_SPLIT_TWO_FEATURE_REGRESSION),
    (house_records.row_counts_job, house_records.HOUSE_ROW_COUNTS),
    (house_records.null_profile_job, house_records.HOUSE_NULL_PROFILE),
    (house_records.drop_sparse_columns_job, house_records.KEPT_DENSE_COLUMNS),
    (house_records.select_by_rule_job, house_records.CODE_COLUMNS_BY_NAME_RULE),
    (house_records.column_means_job, house_records.FEATURE_MEANS_2017),
    (house_records.impute_mean_job, house_records.HOUSE_FEATURES_MEAN_FILLED),
    (house_records.fill_defaults_job, house_records.HOUSES_WITH_DEFAULTS),
    (house_records.drop_incomplete_rows_job, house_records.COMPLETE_HOUSES_2017),
    (house_records.null_profile_by_county_job, house_records.NULL_PROFILE_PER_COUNTY),
    (snapshot_jobs.null_drift_job, snapshot_jobs.NULL_SHARE_DRIFT),
    (snapshot_jobs.feature_drift_job, snapshot_jobs.FEATURE_MEAN_DRIFT),
    (snapshot_jobs.current_property_state_job, snapshot_jobs.LATEST_PARCEL_RECORDS),
    (snapshot_jobs.unseen_levels_job, snapshot_jobs.CODE_LEVELS_NEW_IN_2017),
    (sales.validate_transactions_job, sales.SALE_ROW_STATUS),
    (house_records.one_hot_codes_job, house_records.HEATING_CODES_ONE_HOT),
    (error_models.past_error_by_zip_job, error_models.MEAN_EARLIER_ERROR_PER_ZIP),
    (house_records.fill_regions_from_nearest_job, house_records.REGIONS_OF_NEAREST_HOUSE),
    (restaurants.one_hot_strings_job, restaurants.RESTAURANT_TYPE_ONE_HOT),
]


def duck(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    got = [tuple(r) for r in job(spark, base).collect()]
    want = duck(base, sql)
    ok, why = rows_match(got, want, rel=1e-8, abs_tol=1e-10)
    assert ok, why
