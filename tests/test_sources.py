"""Readers and writers: CSV count files, weather payloads, outputs, coverage."""

import json
import os

import pytest
from pyspark.sql import functions as F

from countlab.sources import counts, coverage, outputs, weather
from countlab.sources.tables import load_table


def test_count_files_round_trip(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up count lines, one with junk text kept as landed.
    (landing / "data-2024-01.csv").write_text("1,IN,FIETSERS,2024-01-01 08:00:00,2024-01-01 08:15:00,3\n"
                                              "1,IN,FIETSERS,n/a,,4\n")
    (landing / "data-2024-02.csv").write_text("2,OUT,fietsers ,2024-02-01 08:00:00,,5\n")
    (landing / "notes.txt").write_text("not a count file\n")
    df = counts.read_count_files(spark, f"file://{landing}")
    rows = sorted(df.collect(), key=lambda r: (r.source_file, r.aantal))
    assert [r.source_file for r in rows] == ["data-2024-01.csv", "data-2024-01.csv", "data-2024-02.csv"]
    assert rows[1].van == "n/a" and rows[2].voertuig_type == "fietsers "


def test_no_count_file_fails(spark, tmp_path):
    with pytest.raises(counts.NoCountFilesError):
        counts.read_count_files(spark, f"file://{tmp_path}")
    empty = spark.createDataFrame([], "site_id string, richting string, voertuig_type string, van string, "
                                      "tot string, aantal bigint, source_file string")
    with pytest.raises(counts.NoCountFilesError):
        counts.read_counts(empty)


def test_weather_latest_fetch_wins(spark):
    body = lambda t: json.dumps({"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"],
                                            "temperature_2m": [t, None], "precipitation": [0.0, 0.5],
                                            "wind_speed_10m": [3.0, 4.0], "cloud_cover": [10.0, 20.0]}})
    rows = [(1, 50.88, 4.70, "2024-01-01", "2024-01-31", "Europe/Brussels", "2024-02-01 00:00:00", body(1.0)),
            (2, 50.88, 4.70, "2024-01-01", "2024-01-31", "Europe/Brussels", "2024-02-03 00:00:00", body(2.0))]
    df = spark.createDataFrame(rows, "payload_id long, latitude double, longitude double, start_date string, "
                                     "end_date string, timezone string, fetched_at string, body string")
    df = df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    out = {r.timestamp.hour: r for r in weather.read_weather(df).collect()}
    assert len(out) == 2 and out[0].temperature_2m == 2.0 and out[1].temperature_2m is None


def test_weather_key_unique_on_landed_table(spark, data_root):
    w = weather.read_weather(load_table(spark, f"{data_root}/sf0.001", "weather_payloads"))
    assert w.count() == w.select("latitude", "longitude", "timestamp").distinct().count()


def test_missing_months_range(spark):
    landed = spark.createDataFrame([("data-2024-01.csv",), ("data-2024-03.csv",), ("data-2030-01.csv",)],
                                   "source_file string")
    got = [r.file_name for r in coverage.missing_months(landed, "2024-01", "2024-04").orderBy("month").collect()]
    assert got == ["data-2024-02.csv", "data-2024-04.csv"]


def test_outputs_overwrite_and_tolerate_absent(spark, tmp_path):
    import datetime as dt
    root = f"file://{tmp_path}/out"
    hourly = spark.createDataFrame([("1", "IN", dt.datetime(2024, 1, 1, 8), 3)],
                                   "site_id string, richting string, timestamp timestamp_ntz, count int")
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), "1", 3)], "date date, site_id string, count bigint")
    imp = spark.createDataFrame([("temperature_2m", 0.5, 0.1)], "feature string, importance_mean double, importance_std double")
    outputs.write_outputs(spark, root, hourly, daily)
    first = outputs.read_outputs(spark, root)
    assert first.present == {"hourly": True, "daily": True, "importance": False, "pdp": False}
    assert first.tables["pdp"].columns == ["feature", "grid_value", "prediction"]
    counts_ = outputs.write_outputs(spark, root, hourly, daily, imp)
    counts_ = outputs.write_outputs(spark, root, hourly, daily, imp)
    assert {r.table_name: r.n_rows for r in counts_.collect()} == {"hourly": 1, "daily": 1, "importance": 1}
    again = outputs.read_outputs(spark, root)
    assert "importance" in again.tables["importance"].columns
    assert os.path.isdir(f"{tmp_path}/out/hourly/year=2024")
    with pytest.raises(FileNotFoundError):
        outputs.read_outputs(spark, f"file://{tmp_path}/none")
