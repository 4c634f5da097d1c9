"""Sale-row validation against a brute-force reading of the rules."""

import datetime as dt
from collections import Counter

from tabprep.operators import quality

PERIODS = {2016: (dt.date(2016, 1, 1), dt.date(2016, 12, 31))}


def test_status_precedence(spark):
    d = dt.date
    # Made-up sale rows covering each status and the precedence between them.
    sales = [
        (2016, 1, 0.1, d(2016, 3, 1)),  # ok
        (2016, 1, 0.1, d(2016, 3, 1)),  # duplicate of the row above
        (2016, 9, 0.2, d(2016, 4, 1)),  # orphan
        (2016, 9, 0.2, d(2016, 4, 1)),  # duplicate beats orphan
        (2016, 2, 0.3, d(2015, 12, 30)),  # late
        (2016, 9, 0.4, d(2015, 12, 30)),  # orphan beats late
    ]
    houses = [(2016, 1), (2016, 2)]
    s = spark.createDataFrame(sales, "period int, parcelid long, logerror double, transactiondate date")
    h = spark.createDataFrame(houses, "period int, parcelid long")
    out = quality.validation_status(s, h, "parcelid", "transactiondate", "period", PERIODS).collect()
    got = Counter((r["parcelid"], r["transactiondate"], r["status"]) for r in out)
    assert got == Counter(
        {
            (1, d(2016, 3, 1), "ok"): 1,
            (1, d(2016, 3, 1), "duplicate"): 1,
            (9, d(2016, 4, 1), "orphan"): 1,
            (9, d(2016, 4, 1), "duplicate"): 1,
            (2, d(2015, 12, 30), "late"): 1,
            (9, d(2015, 12, 30), "orphan"): 1,
        }
    )


def test_route_by_status_writes_clean_and_quarantine(spark, tmp_path):
    d = dt.date
    s = spark.createDataFrame(
        [(2016, 1, 0.1, d(2016, 3, 1)), (2016, 1, 0.1, d(2016, 3, 1)), (2016, 5, 0.2, d(2016, 3, 2))],
        "period int, parcelid long, logerror double, transactiondate date",
    )
    h = spark.createDataFrame([(2016, 1)], "period int, parcelid long")
    checked = quality.validation_status(s, h, "parcelid", "transactiondate", "period", PERIODS)
    routed = quality.route_by_status(checked, str(tmp_path / "clean"), str(tmp_path / "quarantine"), "period")
    assert routed.rows.count() == 3
    assert {(r["status"], r["rows"]) for r in routed.counts.collect()} == {("ok", 1), ("duplicate", 1), ("orphan", 1)}
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 1
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_days_outside_counts_to_nearest_bound(spark):
    d = dt.date
    s = spark.createDataFrame([(d(2015, 12, 1),), (d(2017, 1, 3),), (d(2016, 6, 1),)], "transactiondate date")
    out = quality.late_rows(s, "transactiondate", d(2016, 1, 1), d(2016, 12, 31)).collect()
    assert sorted(r["days_outside"] for r in out) == [3, 31]
