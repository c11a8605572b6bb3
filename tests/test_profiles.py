"""Profiles of a few made-up hourly rows, with results worked out by hand."""

import datetime as dt

import pytest

from countlab.models import splits
from countlab.operators import profiles
from countlab.operators.cleaning import parse_readings
from countlab.operators.features import calendar_features


@pytest.fixture(scope="module")
def january(spark):
    # One site, eight dates with totals 1 to 7 and 100, each split over two hours.
    rows = [("1", "IN", dt.datetime(2024, 1, day + 1, hour), total - 1 if hour else 1, 1, 2024)
            for day, total in enumerate([1, 2, 3, 4, 5, 6, 7, 100]) for hour in (0, 1)]
    return spark.createDataFrame(
        rows, "site_id string, richting string, timestamp timestamp_ntz, count int, month int, year int")


def test_box_statistics_of_eight_dates(january):
    row = profiles.monthly_seasonality(january).first()
    assert (row.month, row.q1, row.median, row.q3) == (1, 2.75, 4.5, 6.25)
    assert (row.lower_whisker, row.upper_whisker, row.n_dates, row.n_outside) == (1.0, 7.0, 8, 1)
    assert tuple(profiles.approx_monthly_seasonality(january).first()) == (1, 2.75, 4.5, 6.25, 8)
    assert profiles.site_seasonality(january).first().median == 4.5


def test_year_zero_is_no_time(spark):
    rows = [("1", "IN", t, 1) for t in ("0000-01-01 00:00:00", "0000-00-00 00:00:00", "2024-01-01 00:00:00")]
    lines = spark.createDataFrame(rows, "site_id string, richting string, van string, aantal bigint")
    assert [r.van for r in parse_readings(lines).collect()] == [dt.datetime(2024, 1, 1)]


HOURLY = "site_id string, gemeente string, timestamp timestamp_ntz, count int"


def test_latest_years_are_those_of_all_municipalities(spark):
    rows = [("1", "A", dt.datetime(2020, 1, 1, 5), 1), ("1", "A", dt.datetime(2023, 1, 1, 5), 7),
            ("1", "A", dt.datetime(2023, 1, 8, 5), 8), ("2", "B", dt.datetime(2021, 1, 1, 5), 20),
            ("2", "B", dt.datetime(2022, 1, 1, 5), 30), ("2", None, dt.datetime(2023, 1, 1, 5), 40)]
    hourly = calendar_features(spark.createDataFrame(rows, HOURLY))
    assert [tuple(r) for r in profiles.hourly_total_profile(hourly, municipality="A").collect()] == [
        (5, "Weekend", 7.5, 2)]
    assert {tuple(r) for r in profiles.hourly_total_profile(hourly).collect()} == {
        (5, "Weekday", 20.0, 1), (5, "Weekend", (30 + 47 + 8) / 3, 3)}
    assert {tuple(r) for r in profiles.daily_total_profiles(hourly, years=[2020, 2023], municipality="A").collect()
            } == {("day_of_week", 2, 1.0, 1), ("day_of_week", 6, 7.5, 2), ("month", 1, 16 / 3, 3)}


def test_heatmap_has_every_cell_of_the_busiest_site(spark):
    rows = [("1", "A", dt.datetime(2024, 1, 1, 3), 4), ("1", "A", dt.datetime(2024, 1, 8, 3), 6),
            ("1", "A", dt.datetime(2024, 1, 9, 3), None), ("2", "B", dt.datetime(2024, 1, 1, 3), 9)]
    cells = profiles.busiest_site_heatmap(calendar_features(spark.createDataFrame(rows, HOURLY))).collect()
    assert len({(r.day_of_week, r.hour) for r in cells}) == len(cells) == 7 * 24
    assert [tuple(r) for r in cells if r.avg_count is not None] == [("1", "A", 0, 3, 5.0)]


@pytest.fixture(scope="module")
def two_sites(spark):
    """Made-up rows of a busy and a quiet site in A, and of a site without a municipality."""
    first, second = dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 6, 8)  # a Friday and a Saturday
    rows = [("1", "IN", first, 30, "A", 51.0, 4.0, 5.0, 1.0, 10.0), ("1", "OUT", first, 10, "A", 51.0, 4.0, 5.0, 1.0, 10.0),
            ("1", "IN", second, 20, "A", 51.0, 4.0, None, None, 10.0), ("2", "IN", first, 8, "A", 50.0, 3.0, 8.0, 0.5, 4.0),
            ("3", "IN", first, 99, None, 50.0, 3.0, None, None, None)]
    return calendar_features(spark.createDataFrame(
        rows, "site_id string, richting string, timestamp timestamp_ntz, count int, gemeente string, lat double, "
              "lon double, temperature_2m double, precipitation double, wind_speed_10m double"))


def test_rankings(two_sites):
    assert [tuple(r) for r in profiles.top_municipalities(two_sites).collect()] == [(1, "A", 34.0)]
    assert [tuple(r) for r in profiles.top_sites(two_sites).collect()] == [
        (1, "1", "A", 51.0, 4.0, 20.0, 30.0, 20.0, 50.5, 3.5), (2, "2", "A", 50.0, 3.0, 8.0, 8.0, 9.8, 50.5, 3.5)]
    assert [r.site_id for r in profiles.top_sites(two_sites, top_n=1).collect()] == ["1"]


def test_weather_by_date(two_sites):
    assert [tuple(r) for r in profiles.daily_weather_summary(two_sites).collect()] == [
        (dt.date(2024, 1, 5), 147, 6.0, 2.5, 8.0)]


def test_site_views(spark, two_sites):
    sites = spark.createDataFrame([("1", "one", "A"), ("7", "silent", None)], "site_id string, naam string, gemeente string")
    found = {r.site_id: tuple(r)[3:] for r in profiles.site_activity(two_sites, sites).collect()}
    assert found == {"1": (dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 6, 8), 3, 2, 60, 20.0),
                     "7": (None, None, 0, 0, 0, None)}
    names = spark.createDataFrame([("1", "IN", "to town"), ("1", "IN", "to A")],
                                  "site_id string, richting string, omschrijving string")
    balance = {(r.site_id, r.richting): tuple(r)[2:] for r in profiles.direction_balance(two_sites, names).collect()}
    assert balance[("1", "IN")] == ("to A", 2, 50, pytest.approx(5 / 6)) and balance[("2", "IN")] == (None, 1, 8, 1.0)
    hours = {(r.site_id, r.day_type): (r.hour, r.avg_count, r.n_rows) for r in profiles.site_hourly_profile(two_sites).collect()}
    assert hours[("1", "Weekday")] == (8, 20.0, 2) and hours[("1", "Weekend")] == (8, 20.0, 1)


def test_time_span_counts_each_side(spark):
    dates = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 1, 2, 5, 9)], "date date")
    assert {tuple(r) for r in splits.time_span(dates, dt.date(2024, 1, 5)).collect()} == {
        ("all", dt.date(2024, 1, 1), dt.date(2024, 1, 9), 5), ("train", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 3),
        ("test", dt.date(2024, 1, 5), dt.date(2024, 1, 9), 2)}
