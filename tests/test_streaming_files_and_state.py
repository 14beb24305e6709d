"""File streams and the indicator stream."""

import json
import os

import pytest
from tickframe.plans.common import bars
from tickframe.schema import PRICES
from tickframe.session import work_location
from tickframe.streaming import files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_folder_stream_numbers_lines_across_file_splits(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up landed file for the test, long enough to be cut into many splits.
    lines = ["datetime,open,high,low,close,volume"] + [f"2024-01-{1 + i % 28:02d} 10:{i % 60:02d}:00,{i},{i + 1},{i},{i},{i * 10}" for i in range(400)]
    (landing / "SPL.US_H1.csv").write_text("\n".join(lines) + "\n")
    base = work_location(spark, "t-csv-split")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        files.run_csv_folder(spark, files.csv_folder_stream(spark, str(landing)), f"{base}/bars", f"{base}/bad", f"{base}/ck")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {r["line_no"]: r for r in files.read_csv_output(spark, f"{base}/bars").collect()}
    assert len(got) == 400 and min(got) == 2 and max(got) == 401
    for i in range(400):
        assert got[i + 2]["open"] == float(i) and got[i + 2]["volume"] == float(i * 10)


def test_many_small_symbol_files_are_published_in_one_batch(spark, tmp_path):
    rows = spark.range(120).selectExpr(
        "concat('S', id) AS symbol", "'D1' AS timeframe", "timestamp_seconds(id * 86400) AS ts", *[f"double(id) AS {c}" for c in PRICES], "'realtime' AS segment"
    )
    rows.write.partitionBy("segment", "symbol").parquet(str(tmp_path / "data"))
    files.publish_segment(spark, str(tmp_path / "data"), str(tmp_path / "checkpoint"), sink=str(tmp_path / "messages"))
    assert files.read_messages(spark, str(tmp_path / "messages")).count() == 120
    assert [p.name for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]
