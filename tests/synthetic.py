"""Made-up daily modelling rows with a planted linear signal, for model tests."""

import datetime as dt
import math

import numpy as np

DAILY_SCHEMA = (
    "date date, site_id string, gemeente string, count bigint, temperature_2m double, "
    "precipitation double, wind_speed_10m double, cloud_cover double, day_of_week int, month int, "
    "year int, is_weekend boolean, is_holiday boolean, covid_period string, day_of_week_sin double, "
    "day_of_week_cos double, month_sin double, month_cos double, lat double, lon double")

TOWNS = [("Aadorp", 50.9, 4.1), ("Beekveld", 51.1, 4.4), ("Cranenburg", 50.8, 3.9)]


def daily_rows(n_days: int = 120, seed: int = 7, noise: float = 5.0):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 1, 2)
    rows = []
    for d in range(n_days):
        date = start + dt.timedelta(days=d)
        for s, (town, lat, lon) in enumerate(TOWNS):
            temp = float(rng.uniform(-2, 28))
            rain = float(rng.choice([0.0, 0.0, 0.5, 2.0, 6.0]))
            wind = float(rng.uniform(0, 40))
            cloud = float(rng.uniform(0, 100))
            dow = date.weekday()
            count = int(round(100 + 10 * temp - 4 * rain + 30 * s + rng.normal(0, noise)))
            rows.append((date, str(s + 1), town, count, temp, rain, wind, cloud, dow, date.month,
                         date.year, dow >= 5, False, "post_covid",
                         math.sin(2 * math.pi * dow / 7), math.cos(2 * math.pi * dow / 7),
                         math.sin(2 * math.pi * date.month / 12), math.cos(2 * math.pi * date.month / 12),
                         lat, lon))
    return rows


FORMULA = "SELECT *, 100 + 10 * temperature_2m - 4 * precipitation AS prediction FROM __THIS__"
