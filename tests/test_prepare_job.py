"""The end-to-end preparation job against the daily rollup computed without outlier removal."""

import os

from pyspark.sql import functions as F

from countlab.plans import prepare as preparation
from countlab.plans.prepare import daily_table, prepare


def test_prepare_removes_at_most_one_percent_and_keeps_daily_values(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    out = prepare(spark, data_dir, f"file://{tmp_path}/prepared")
    report = out.report
    assert {"unknown_site_rows", "unknown_sites", "outlier_n_outliers", "outlier_share"} <= set(report)
    assert report["outlier_share"] <= 0.01
    assert any(name.startswith("year=") for name in os.listdir(tmp_path / "prepared" / "hourly"))

    keys = ["date", "site_id", "gemeente"]
    fixed = ["day_of_week", "month", "year", "is_weekend", "is_holiday", "day_of_week_sin",
             "day_of_week_cos", "month_sin", "month_cos", "lat", "lon"]
    full = daily_table(spark, data_dir).select(*keys, F.col("count").alias("full_count"),
                                               *[F.col(c).alias(f"full_{c}") for c in fixed])
    joined = out.daily.join(full, keys, "left")
    assert joined.filter(F.col("full_count").isNull()).count() == 0
    assert joined.filter(F.col("count") > F.col("full_count")).count() == 0
    for c in fixed:
        assert joined.filter(~F.col(c).eqNullSafe(F.col(f"full_{c}"))).count() == 0


def test_second_run_replaces_all_years(spark, data_root, tmp_path):
    source, out = tmp_path / "landed", f"file://{tmp_path}/prepared"
    source.mkdir()
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name.startswith(("counter_sites", "weather_payloads")):
            os.symlink(f"{data_root}/sf0.001/{name}", source / name)
    lines = spark.read.parquet(f"{data_root}/sf0.001/counter_readings.parquet")
    counts = []
    for files in (lines, lines.filter("source_file < 'data-2021'")):
        files.write.mode("overwrite").parquet(f"file://{source}/counter_readings.parquet")
        hourly = prepare(spark, f"file://{source}", out).hourly
        counts.append({r.year for r in hourly.select("year").distinct().collect()})
    assert max(counts[0]) > 2021 and max(counts[1]) < 2021


def test_readings_are_read_once(spark, data_root, tmp_path, monkeypatch):
    seen, landed = spark.sparkContext.accumulator(0), preparation.landed_lines

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    lines = landed(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(preparation, "landed_lines", lambda *args: lines.mapInPandas(count, lines.schema))
    prepare(spark, f"{data_root}/sf0.001", f"file://{tmp_path}/prepared")
    assert seen.value == lines.count()
