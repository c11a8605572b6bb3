"""Hand-computed cases for cleaning, rollups, joins and calendar features.

All site names, counts and weather values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countlab.operators import cleaning, features, joins, profiles, rollup
from countlab.sources.tables import COUNTER_SITES

LINES = [
    ("1", "IN", "FIETSERS", "2024-01-01 08:00:00", "2024-01-01 08:15:00", 3),
    ("1", "IN", "FIETSERS", "2024-01-01 08:45:00", "2024-01-01 09:00:00", 4),
    ("1", "OUT", "FIETSERS", "2024-01-01 08:15:00", "2024-01-01 08:30:00", 5),
    ("1", "IN", "FIETSERS", "2024-01-01 09:00:00", "2024-01-01 09:15:00", 0),
    ("1", "IN", "VOETGANGERS", "2024-01-01 08:00:00", "2024-01-01 08:15:00", 9),
    ("1", "IN", "FIETSERS", "not-a-time", "2024-01-01 08:30:00", 9),
    ("1", "IN", "FIETSERS", "2024-01-01 08:30:00", "2024-01-01 08:45:00", None),
    ("2", "IN", "FIETSERS", "2024-01-01 08:00:00", "2024-01-01 08:15:00", 6),
    ("99", "IN", "FIETSERS", "2024-01-01 08:00:00", "2024-01-01 08:15:00", 2),
]
LINE_SCHEMA = "site_id string, richting string, voertuig_type string, van string, tot string, aantal bigint"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


@pytest.fixture(scope="module")
def sites(spark):
    rows = [("1", "Telpunt A", 4.70, 50.88, "Leuven", None, None, None, None, 15, "2019-01-01"),
            ("2", "Telpunt B", 3.72, 51.04, None, None, None, None, None, 15, "01/02/2019")]
    return spark.createDataFrame(rows, COUNTER_SITES)


@pytest.fixture(scope="module")
def weather(spark):
    rows = [(dt.datetime(2024, 1, 1, 8), 4.0, 1.0, 10.0, 40.0),
            (dt.datetime(2024, 1, 1, 9), 7.0, 0.5, 12.0, 60.0)]
    return spark.createDataFrame(
        rows, "timestamp timestamp_ntz, temperature_2m double, precipitation double, "
              "wind_speed_10m double, cloud_cover double")


def hourly_of(lines):
    return rollup.hourly_rollup(cleaning.parse_readings(cleaning.filter_type(lines)))


def test_hourly_rollup_buckets_and_sums(lines):
    got = {(r.site_id, r.richting, r.timestamp.hour, r["count"]) for r in hourly_of(lines).collect()}
    assert got == {("1", "IN", 8, 7), ("1", "OUT", 8, 5), ("1", "IN", 9, 0), ("2", "IN", 8, 6),
                   ("99", "IN", 8, 2)}


def test_site_join_drops_unknown_and_counts_them(lines, sites):
    hourly = hourly_of(lines)
    assert joins.join_sites(hourly, sites).count() == 4
    lost = joins.unknown_site_rows(hourly, sites).first()
    assert (lost.n_rows, lost.n_sites) == (1, 1)


def test_duplicate_site_fails(spark, lines, sites):
    doubled = sites.unionByName(sites.limit(1))
    with pytest.raises(joins.DuplicateSiteError):
        joins.join_sites(hourly_of(lines), doubled)


def test_coordinates_keep_unknown_sites(lines, sites):
    out = joins.attach_coordinates(hourly_of(lines), sites)
    assert out.count() == 5
    assert out.filter(F.col("site_id") == "99").first().lat is None


def test_daily_rollup_sums_rain_per_row_or_per_hour(lines, sites, weather):
    feats = features.hourly_features(joins.join_sites(hourly_of(lines), sites), weather)
    daily = rollup.daily_rollup(feats).collect()
    assert len(daily) == 1
    row = daily[0]
    assert (row.site_id, row["count"], row.temperature_2m, row.precipitation) == ("1", 12, 5.0, 2.5)
    assert row.is_holiday is True
    once = rollup.daily_rollup_hour_once(feats).first()
    assert once.precipitation == 1.5


def test_hour_profiles(lines, sites, weather):
    feats = features.hourly_features(joins.join_sites(hourly_of(lines), sites), weather)
    mean = {(r.hour, r.day_type): r.avg_count for r in profiles.hourly_mean_profile(feats).collect()}
    assert mean[(8, "Weekday")] == 6.0
    total = {(r.hour, r.day_type): r.avg_total for r in profiles.hourly_total_profile(feats).collect()}
    assert total[(8, "Weekday")] == 18.0


def test_wall_clock_hour_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        df = spark.createDataFrame([("1", "IN", "FIETSERS", "2024-03-31 02:30:00", None, 1)], LINE_SCHEMA)
        ts = hourly_of(df).first().timestamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert ts == dt.datetime(2024, 3, 31, 2, 0)


def test_rush_hour_flags(spark):
    hours = [6, 7, 9, 10, 15, 16, 18, 19]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, h),) for h in hours], "timestamp timestamp_ntz")
    rows = {r.hour: (r.is_morning_rush, r.is_evening_rush)
            for r in features.calendar_features(df).collect()}
    assert [h for h in hours if rows[h][0]] == [7, 9]
    assert [h for h in hours if rows[h][1]] == [16, 18]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Brussels", "America/New_York"])
def test_period_labels(spark, zone):
    cases = {dt.datetime(2020, 3, 13, 0): "pre_covid", dt.datetime(2020, 3, 13, 1): "other",
             dt.datetime(2020, 3, 14, 0): "first_lockdown", dt.datetime(2021, 9, 1, 0): "other"}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(k,) for k in cases], "timestamp timestamp_ntz")
        got = {r.timestamp: r.covid_period for r in features.label_periods(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == cases


def test_holidays(spark):
    days = {dt.date(2024, 4, 1): True, dt.date(2024, 5, 9): True, dt.date(2024, 5, 20): True,
            dt.date(2024, 7, 21): True, dt.date(2024, 7, 22): False, dt.date(2024, 12, 25): True}
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(12)),) for d in days],
                               "timestamp timestamp_ntz")
    got = {r.timestamp.date(): r.is_holiday for r in features.flag_holidays(df).collect()}
    assert got == days


def test_holiday_calendar_lists_shared_date_once(spark):
    df = spark.createDataFrame([(dt.datetime(2008, 6, 1),)], "timestamp timestamp_ntz")
    cal = features.holiday_calendar(df).collect()
    dates = [r.date for r in cal]
    assert dates.count(dt.date(2008, 5, 1)) == 1
    assert len(dates) == len(set(dates)) == 11


def test_cyclical_values(spark):
    df = spark.createDataFrame([(0, 1), (3, 6), (6, 12)], "day_of_week int, month int")
    got = {(r.day_of_week, r.month): (r.day_of_week_sin, r.day_of_week_cos, r.month_sin, r.month_cos)
           for r in features.cyclical_encoding(df).collect()}
    expected = {(0, 1): (0, 1, 0.5, 0.866025), (3, 6): (0.433884, -0.900969, 0, -1),
                (6, 12): (-0.781831, 0.623490, 0, 1)}
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-6)


def test_selection_filters(lines, sites):
    joined = joins.join_sites(hourly_of(lines), sites)
    assert profiles.filter_selection(joined, years=[]).count() == 0
    assert profiles.filter_selection(joined, years=[2024], municipality="Leuven").count() == 3
    assert profiles.filter_selection(joined).count() == 4
