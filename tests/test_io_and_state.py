"""CSV round trips, keyed-table upserts and streaming restarts."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabprep.operators.snapshots import SnapshotTable
from tabprep.plans import housing, stream_jobs
from tabprep.sources.csv import csv_round_trip, read_csv_inferred, read_csv_raw, write_csv
from tabprep.streaming import sales_stream as S


def test_inference_edge_cases(spark, tmp_path):
    path = tmp_path / "in.csv"
    # Made-up CSV: an all-empty column, a code with a leading zero and a header with a blank.
    path.write_text("id,empty,code,City Group\n1,,0100, Big Cities \n2,,0200,Other\n")
    inferred = read_csv_inferred(spark, str(path))
    types = dict((f.name, f.dataType.simpleString()) for f in inferred.schema.fields)
    assert types["empty"] == "string" and types["code"] == "int" and "City Group" in types
    pinned = read_csv_inferred(spark, str(path), text_columns=["code"])
    assert [r["code"] for r in pinned.orderBy("id").collect()] == ["0100", "0200"]
    raw = read_csv_raw(spark, str(path))
    assert all(f.dataType.simpleString() == "string" for f in raw.schema.fields)
    assert [r["City Group"] for r in raw.orderBy("id").collect()] == [" Big Cities ", "Other"]


def test_csv_round_trip_keeps_multiset_and_refuses_overwrite(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 0.5, "a, b"), (1, 0.5, "a, b"), (2, float("nan"), None), (3, None, ' q"uote ')],
        "k long, x double, t string",
    )
    back = csv_round_trip(spark, df, str(tmp_path / "out"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    try:
        write_csv(df, str(tmp_path / "out"))
        raise AssertionError("second write should refuse an existing folder")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)
    write_csv(df.limit(1), str(tmp_path / "out"), mode="overwrite", single_file=True)
    assert read_csv_inferred(spark, str(tmp_path / "out"), schema=df.schema).count() == 1
    assert len([f for f in os.listdir(tmp_path / "out") if f.endswith(".csv")]) == 1


def test_merging_a_snapshot_again_changes_nothing(spark, tmp_path):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    table = SnapshotTable(spark, str(tmp_path / "state"), "k")
    table.merge(old, 2016)
    table.merge(new, 2017)
    once = sorted(map(tuple, table.read().collect()))
    assert once == [(1, "a", 2016), (2, None, 2017), (3, "c", 2017)]
    table.merge(new, 2017)
    # An older snapshot that arrives late replaces no newer record.
    table.merge(old, 2016)
    assert sorted(map(tuple, SnapshotTable(spark, str(tmp_path / "state"), "k").read().collect())) == once
    # A corrected delivery of the same year wins over the first one.
    table.merge(spark.createDataFrame([(3, "d")], "k long, v string"), 2017)
    assert (3, "d", 2017) in set(map(tuple, table.read().collect()))


def write_arrivals(folder, rows, parts):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("parcelid", pa.int64()), ("logerror", pa.float64()), ("transactiondate", pa.date32())])
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step : (i + 1) * step]
        cols = list(zip(*chunk)) if chunk else [[], [], []]
        pq.write_table(pa.table([list(c) for c in cols], schema=schema), os.path.join(folder, f"sales_{i:03d}.parquet"))


def sale_rows():
    import datetime as dt

    # Made-up sales, with a repeated row and rows dated in an earlier month arriving late.
    rows = [(i % 50, (i % 13) / 100.0, dt.date(2017, 1 + (i % 6), 1 + i % 27)) for i in range(600)]
    rows += [rows[5], rows[5], (7, 0.2, dt.date(2016, 11, 3))]
    return rows


def test_stream_ingest_resumes_without_loss_or_duplication(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    rows = sale_rows()
    write_arrivals(src, rows[:300], 3)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    S.ingest_sales(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    write_arrivals(src + "_late", rows[300:], 4)
    for f in os.listdir(src + "_late"):
        os.replace(os.path.join(src + "_late", f), os.path.join(src, "late_" + f))
    S.ingest_sales(spark, src, table, ck, max_files_per_trigger=2).awaitTermination()
    S.ingest_sales(spark, src, table, ck).awaitTermination()
    stored = sorted(map(tuple, spark.read.schema(S.SALE_SCHEMA).parquet(table).collect()))
    assert stored == sorted(rows)


def test_monthly_error_exact_after_restart(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    rows = sale_rows()
    write_arrivals(src, rows[:200], 2)
    result, ck = str(tmp_path / "result"), str(tmp_path / "ck")
    S.monthly_error_stream(spark, src, result, ck, max_files_per_trigger=1).awaitTermination()
    write_arrivals(src + "_more", rows[200:], 3)
    for f in os.listdir(src + "_more"):
        os.replace(os.path.join(src + "_more", f), os.path.join(src, "more_" + f))
    S.monthly_error_stream(spark, src, result, ck, max_files_per_trigger=1).awaitTermination()
    got = {r["month"]: (r["sales"], round(r["mean_logerror"], 9)) for r in S.monthly_error_table(spark, result).collect()}
    full = spark.createDataFrame(rows, "parcelid long, logerror double, transactiondate date")
    want = {
        r["m"]: (r["n"], round(r["mean"], 9))
        for r in full.groupBy(F.trunc("transactiondate", "month").alias("m"))
        .agg(F.count("*").alias("n"), F.avg("logerror").alias("mean"))
        .collect()
    }
    assert got == want


def test_scoring_goes_on_after_a_stop(spark, sf0001, tmp_path):
    root, source = str(tmp_path / "scoring"), str(tmp_path / "arrivals")
    stream_jobs.prepare_scoring(spark, sf0001, root)
    sales = pq.read_table(os.path.join(sf0001, "transactions_2017.parquet"))
    step = sales.num_rows // 5 + 1
    os.makedirs(source)
    for i in range(5):
        pq.write_table(sales.slice(i * step, step), f"{source}/sales_{i}.parquet")
    query = stream_jobs.score_new_sales(spark, source, root, max_files_per_trigger=1, available_now=False)
    while not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    assert 0 < S.scored_sales(spark, f"{root}/scored").count() < sales.num_rows - step
    stream_jobs.score_new_sales(spark, source, root).awaitTermination()
    got = sorted(map(tuple, S.scored_sales(spark, f"{root}/scored").collect()))
    want = sorted(map(tuple, housing.score_rows_job(spark, sf0001).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(got, want))
