"""Coverage and audit of a few made-up reading lines, with results worked out by hand."""

import datetime as dt

from countlab.operators import quality

LINES = "site_id string, van string, aantal bigint, source_file string"


def test_offline_hours(spark):
    # All of 30 March 2024 but hour 5, nothing on the 31st (hour 2 doesn't exist), one hour on 1 April.
    rows = [("1", dt.datetime(2024, 3, 30, h), 0 if h < 3 else 1) for h in range(24) if h != 5]
    rows += [rows[0], ("1", dt.datetime(2024, 3, 30, 1, 15), 4), ("1", dt.datetime(2024, 4, 1, 7), 0)]
    readings = spark.createDataFrame(rows, "site_id string, van timestamp_ntz, aantal bigint")
    found = {r.date.isoformat(): tuple(r)[2:] for r in quality.site_coverage(readings).collect()}
    assert found == {
        "2024-03-30": (23, 2, [5], False),
        "2024-03-31": (0, 0, [h for h in range(24) if h != 2], False),
        "2024-04-01": (1, 1, [h for h in range(24) if h != 7], False)}


def test_faulty_lines_are_set_aside_once(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    file = "data-2024-02.csv"
    lines = spark.createDataFrame(
        [("1", "2024-02-01 00:00:00", 1, file)] * 3 + [("9", "n/a", -1, file)] * 2
        + [("1", "2024-01-31 23:45:00", 2, file), ("1", None, None, "other.csv"),
           ("1", "2024-01-31 23:45:00", 2, "other.csv")], LINES)
    sites = spark.createDataFrame([("1",), ("1",), (None,)], "site_id string")
    report = {r.source_file: tuple(r)[1:] for r in
              quality.audit_readings(lines, sites, str(tmp_path / "audit")).collect()}
    assert report == {file: (6, 2, 0, 2, 2, 3, 1, 2), "other.csv": (2, 1, 1, 0, 0, 0, 0, 1)}
    faulty = spark.read.parquet(str(tmp_path / "audit/faulty")).collect()
    assert sorted((r.reasons, r.lines) for r in faulty) == [
        (["bad_time", "negative_count", "unknown_site", "repeated"], 2), (["bad_time", "no_count"], 1),
        (["repeated"], 2)]
    assert spark.read.parquet(str(tmp_path / "audit/clean")).count() == 3
