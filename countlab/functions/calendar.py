"""Column expressions for wall-clock time, calendars, holidays and periods.

All timestamps in this package are naive local wall-clock times
(TIMESTAMP_NTZ).  The expressions here never pass through a session time
zone, so a reading at 02:30 on a daylight-saving change day stays in the
02:00 bucket and the repeated autumn hour shares one bucket.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, functions as F


def wall_clock_hour(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its whole hour without any zone shift."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6 (not Spark's ``dayofweek``, where Monday = 2)."""
    return F.weekday(ts).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour, day_of_week, month, year and the weekend / rush-hour flags."""
    hour = F.hour(ts).cast("int")
    dow = day_of_week(ts)
    return {
        "hour": hour,
        "day_of_week": dow,
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "is_weekend": dow >= 5,
        "is_morning_rush": hour.between(7, 9),
        "is_evening_rush": hour.between(16, 18),
    }


def cyclical_columns(day_of_week_col: Column, month_col: Column) -> dict[str, Column]:
    """Sine/cosine pairs so that Sunday sits next to Monday and December next to January."""
    dow_angle = day_of_week_col.cast("double") * F.lit(2.0 * math.pi / 7.0)
    month_angle = month_col.cast("double") * F.lit(2.0 * math.pi / 12.0)
    return {
        "day_of_week_sin": F.sin(dow_angle),
        "day_of_week_cos": F.cos(dow_angle),
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
    }


# Pandemic periods: label, first and last instant (both inclusive, at 00:00).
# Where two periods overlap, the later one in this list wins.
DEFAULT_PERIODS: list[tuple[str, str, str]] = [
    ("pre_covid", "2019-01-01", "2020-03-13"),
    ("first_lockdown", "2020-03-14", "2020-05-03"),
    ("summer", "2020-05-04", "2020-10-18"),
    ("second_lockdown", "2020-10-19", "2021-05-08"),
    ("post_covid", "2022-03-07", "2099-12-31"),
]


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def period_label(ts: Column, periods=None, whole_day_ends: bool = False,
                 default: str = "other") -> Column:
    """Label a timestamp with the last period whose closed interval contains it.

    Bounds are midnight of the given dates, so by default only 00:00 of a last
    day is inside; ``whole_day_ends`` extends each end to the whole day.
    """
    periods = DEFAULT_PERIODS if periods is None else periods
    expr = None
    for label, start, end in reversed(periods):
        lo = ntz_literal(dt.datetime.fromisoformat(start))
        hi_dt = dt.datetime.fromisoformat(end)
        if whole_day_ends:
            hi_dt = hi_dt + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
        hi = ntz_literal(hi_dt)
        cond = (ts >= lo) & (ts <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    ell = (e * 2 + i * 2 - h - k + 32) % 7
    m = F.floor((a + h * 11 + ell * 22) / 451).cast("int")
    n = h + ell - m * 7 + 114
    month = F.floor(n / 31).cast("int")
    day = (n % 31) + 1
    return F.make_date(y, month, day)


# Belgian public holidays.  Fixed dates as (month, day): New Year, Labour Day,
# National Day, Assumption, All Saints, Armistice, Christmas.
FIXED_HOLIDAYS: list[tuple[int, int]] = [(1, 1), (5, 1), (7, 21), (8, 15), (11, 1), (11, 11), (12, 25)]
# Movable feasts as days after Easter Sunday: Easter Sunday, Easter Monday,
# Ascension, Whit Sunday, Whit Monday.
EASTER_OFFSETS: list[int] = [0, 1, 39, 49, 50]


def is_belgian_holiday(date_col: Column) -> Column:
    """True when the date is a Belgian public holiday; a pure projection, no join."""
    md = F.month(date_col) * 100 + F.dayofmonth(date_col)
    fixed = md.isin([m * 100 + d for m, d in FIXED_HOLIDAYS])
    movable = F.datediff(date_col, easter_sunday(F.year(date_col))).isin(EASTER_OFFSETS)
    return fixed | movable


def holiday_dates_of_year(year: Column) -> Column:
    """Array of the distinct holiday dates of one year, ascending."""
    fixed = [F.make_date(year, F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    easter = easter_sunday(year)
    movable = [F.date_add(easter, off) for off in EASTER_OFFSETS]
    return F.array_sort(F.array_distinct(F.array(*fixed, *movable)))
