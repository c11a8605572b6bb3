"""The incremental hourly job counts each landed file once across stops and reruns."""

import os

from countlab.operators.cleaning import filter_type, parse_readings
from countlab.operators.rollup import hourly_rollup
from countlab.streaming.incremental import run_incremental_hourly

# Made-up count files; the March file carries a late line for a January hour.
FILES = {
    "data-2024-01.csv": ["1,IN,FIETSERS,2024-01-01 08:00:00,,3", "1,IN,FIETSERS,2024-01-01 08:30:00,,4",
                         "1,IN,FIETSERS,bad,,1", "2,OUT,VOETGANGERS,2024-01-02 09:00:00,,7"],
    "data-2024-02.csv": ["1,IN,FIETSERS,2024-02-01 08:00:00,,5", "1,IN,FIETSERS,2024-02-01 08:00:00,,5"],
    "data-2024-03.csv": ["1,IN,FIETSERS,2024-01-01 08:45:00,,10", "2,OUT,FIETSERS,2024-03-05 17:15:00,,2"],
}


def land(directory, names):
    for name in names:
        (directory / name).write_text("\n".join(FILES[name]) + "\n")


def as_set(df):
    return {(r.site_id, r.richting, r.timestamp, r["count"]) for r in df.collect()}


def test_restart_and_rerun_count_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    state = f"file://{tmp_path}/state"
    land(landing, ["data-2024-01.csv", "data-2024-02.csv"])
    run_incremental_hourly(spark, f"file://{landing}", state)
    land(landing, ["data-2024-03.csv"])
    os.utime(landing / "data-2024-03.csv", (1_500_000_000, 1_500_000_000))  # landed late, with an old date
    run_incremental_hourly(spark, f"file://{landing}", state)
    result = as_set(run_incremental_hourly(spark, f"file://{landing}", state))
    lines = [tuple(l.split(",")) for f in FILES.values() for l in f]
    batch = spark.createDataFrame(
        [(a, b, c, d, e or None, int(g)) for a, b, c, d, e, g in lines],
        "site_id string, richting string, voertuig_type string, van string, tot string, aantal bigint")
    expected = as_set(hourly_rollup(parse_readings(filter_type(batch))))
    assert result == expected
    jan = [r for r in result if r[2].month == 1]
    assert jan == [("1", "IN", jan[0][2], 17)]
