"""Growth, lockdown, event and gap queries on hand-made hourly counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countlab.models.fitting import fit_model
from countlab.models.new_locations import new_location_error
from countlab.operators.events import event_days
from countlab.operators.expectations import like_for_like_growth, lockdown_impact
from countlab.operators.features import time_features
from countlab.operators.quality import fill_offline_hours
from synthetic import DAILY_SCHEMA, daily_rows

HOURLY = "site_id string, richting string, timestamp timestamp_ntz, count int, gemeente string"


def hourly(spark, rows):
    return spark.createDataFrame(rows, HOURLY)


def test_growth_compares_equal_hours_of_the_same_counter(spark):
    rows = [("1", "IN", dt.datetime(2024, 5, 6, 8), 10, "A"), ("1", "IN", dt.datetime(2025, 5, 7, 8), 12, "A"),
            ("1", "IN", dt.datetime(2025, 5, 7, 9), 50, "A"), ("2", "IN", dt.datetime(2025, 5, 7, 8), 900, "A"),
            ("3", "IN", dt.datetime(2025, 5, 7, 8), 5, None)]
    found = {(r.gemeente, r.year): r[2:] for r in like_for_like_growth(time_features(hourly(spark, rows))).collect()}
    assert found == {("A", 2024): (1, 0, 0, 0.0, None), ("A", 2025): (3, 1, 12, 10.0, 1.2),
                     (None, 2025): (1, 0, 0, 0.0, None)}


def test_lockdown_against_normal_hours(spark):
    # Tuesdays in April at 8 and 12: 2019 before, 2020 in the first lockdown.
    rows = [("1", "IN", dt.datetime(2019, 4, 2, 8), 10, "A"), ("1", "IN", dt.datetime(2019, 4, 9, 8), 30, "A"),
            ("1", "IN", dt.datetime(2020, 4, 7, 8), 5, "A"), ("1", "IN", dt.datetime(2020, 4, 7, 12), 15, "A")]
    row, = lockdown_impact(time_features(hourly(spark, rows))).collect()
    assert tuple(row) == ("1", "first_lockdown", "A", pytest.approx(45 / 60), 1, 5, 20.0, 0.25)


def test_events_have_witnesses(spark):
    """Made-up Tuesdays in May: all of A is busy on the 9th, one counter of A on the 16th, one far away on the 9th."""
    rows = []
    for site, town in (("1", "A"), ("2", "A"), ("3", "A"), ("4", None), ("5", "B")):
        for year in range(2019, 2024):
            for week in range(4):
                date = dt.datetime(year, 5, 3, 8) + dt.timedelta(weeks=week)
                date += dt.timedelta(days=(1 - date.weekday()) % 7)
                rows.append((site, "IN", date, 100 + year % 3 + week, town))
    busy = {("1", dt.date(2023, 5, 9)), ("2", dt.date(2023, 5, 9)), ("3", dt.date(2023, 5, 16)), ("4", dt.date(2023, 5, 9))}
    rows = [(s, d, t, 5000 if (s, t.date()) in busy else c, g) for s, d, t, c, g in rows]
    found = {(r.site_id, r.date): (r.n_witnesses, r.n_agreeing, r.verdict) for r in event_days(hourly(spark, rows)).collect()}
    assert found == {("1", dt.date(2023, 5, 9)): (2, 1, "event"), ("2", dt.date(2023, 5, 9)): (2, 1, "event"),
                     ("3", dt.date(2023, 5, 16)): (2, 0, "fault"), ("4", dt.date(2023, 5, 9)): (0, 0, "unknown")}


def test_gaps_take_the_median_of_neighbouring_weeks(spark):
    at = dt.datetime(2024, 1, 1, 8)
    rows = [("1", "IN", at + dt.timedelta(weeks=k), c, "A") for k, c in ((0, 10), (2, 20), (3, 60))]
    spring = dt.datetime(2024, 3, 24, 2)
    rows += [("2", "IN", spring + dt.timedelta(weeks=k), 7, "A") for k in (0, 2)]  # hour 2 of 31 March doesn't exist
    found = fill_offline_hours(hourly(spark, rows).drop("gemeente"))
    assert found.where("not is_estimated").count() == 5
    assert [tuple(r) for r in found.where("is_estimated").collect()] == [
        ("1", "IN", at + dt.timedelta(weeks=1), 20.0, True)]


def test_hours_of_a_long_silence_are_never_listed(spark):
    """One wrong year in a line gives a series 60 million hours, of which three can be filled."""
    at = dt.datetime(1800, 1, 6, 8)
    rows = [("1", "IN", t, 10, "A") for t in (at, at + dt.timedelta(weeks=2), dt.datetime(8800, 1, 1, 9))]
    filled = fill_offline_hours(hourly(spark, rows).drop("gemeente"), weeks=1).where("is_estimated")
    assert sorted(r.timestamp for r in filled.collect()) == [
        at + dt.timedelta(weeks=1), at + dt.timedelta(weeks=3), dt.datetime(8799, 12, 25, 9)]


def test_new_locations_are_predicted_by_the_others(spark):
    daily = spark.createDataFrame(daily_rows(60), DAILY_SCHEMA).checkpoint()
    for row in new_location_error(daily).collect():
        others, own = daily.where(F.col("gemeente") != row.gemeente), daily.where(F.col("gemeente") == row.gemeente)
        scored = fit_model("ridge", {"alpha": 1.0}, others).transform(own)
        expected = scored.agg(F.count("*"), F.avg("count"), F.avg("prediction"),
                              F.avg(F.abs(F.col("count") - F.col("prediction")))).first()
        assert row.n_train == 120 and tuple(row[2:6]) == pytest.approx(tuple(expected), rel=1e-5)
    with pytest.raises(ValueError, match="too few"):
        new_location_error(daily.where("gemeente = 'Aadorp'"))
