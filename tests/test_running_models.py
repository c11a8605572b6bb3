"""Models from sums that add up, against separate fits."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from countlab.models import local_weather, monthly, sensitivity
from countlab.models.encoding import encoded_names
from countlab.models.fitting import fit_model
from countlab.models.running import NUMBERS, running_models
from countlab.models.tuning import cross_validate
from countlab.models.splits import EmptySplitError, fold_frames, plan_folds, with_positions
from synthetic import DAILY_SCHEMA, daily_rows


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(daily_rows(), DAILY_SCHEMA).checkpoint()


def mae(model, test):
    return model.transform(test).agg(F.avg(F.abs(F.col("count") - F.col("prediction")))).first()[0]


def test_equals_the_fitted_ridge(daily):
    found = running_models(daily.withColumn("part", F.lit(0)), "part", [10.0])[0][0]
    fitted = fit_model("ridge", {"alpha": 10.0}, daily).model
    reg = dict(zip(encoded_names(fitted), fitted.stages[-1].coefficients.toArray()))
    spread = daily.agg(F.stddev_pop("temperature_2m")).first()[0]
    assert found.coefficients[NUMBERS.index("temperature_2m")] == pytest.approx(reg["temperature_2m"] / spread, rel=1e-5)
    assert found.effects[0] == pytest.approx({k[9:]: v for k, v in reg.items() if k.startswith("gemeente=")}, rel=1e-5)


def test_each_month_is_scored_by_all_earlier_ones(daily):
    holed = daily.withColumn("cloud_cover", F.when(F.col("date") != dt.date(2023, 2, 3), F.col("cloud_cover")))
    scored, learned, left_out = monthly.monthly_retraining(holed)
    rows = {r.month: r for r in scored.collect()}
    assert sorted(rows) == [dt.date(2023, m, 1) for m in (2, 3, 4, 5)] and left_out == 3
    for month, row in rows.items():
        usable = holed.dropna()
        train, test = usable.where(F.col("date") < month), usable.where(F.trunc("date", "month") == F.lit(month))
        assert (row.n_train, row.n_test) == (train.count(), test.count())
        assert row.actual_total == test.agg(F.sum("count")).first()[0]
        assert row.mae == pytest.approx(mae(fit_model("ridge", {"alpha": 1.0}, train), test), rel=1e-3)
    assert learned.first().n_train == 357


def test_ridge_folds_equal_separate_fits(daily):
    plan = plan_folds(daily, 3)
    found = cross_validate(daily, "ridge", [{"alpha": 1.0}, {"alpha": 100.0}], k=3)
    assert len(found) == 6
    for r in found:
        train, test = fold_frames(with_positions(daily, plan), plan, r["fold"])
        assert (r["n_train"], r["n_test"]) == (train.count(), test.count())
        assert r["mae"] == pytest.approx(mae(fit_model("ridge", r["params"], train), test), rel=1e-5)


def test_weather_effects_within_sites(spark):
    """Made-up sites of very different level; in one town the weather never changes within a site."""
    rng = np.random.default_rng(1)
    rows = []
    for day in range(40):
        for town, site, level in (("A", "1", 10), ("A", "2", 5000), ("B", "3", 0)):
            t, p, w, c = (float(v) for v in rng.uniform(0, 20, 4).round(1))
            if town == "B":
                t, p, w, c = 5.1, 0.3, 1.7, 50.0
            rows.append((town, site, int(round(1000 * (level + 3 * t - 2 * p + 0.5 * w - 0.1 * c))), t + level, p, w, c))
    rows.append(("C", "4", 5, None, 1.0, 1.0, 1.0))
    rows.append(("D", "5", 5, 1.0, 1.0, 1.0, 1.0))
    frame = spark.createDataFrame(rows, "gemeente string, site_id string, count long, temperature_2m double, "
                                        "precipitation double, wind_speed_10m double, cloud_cover double")
    found = {r.gemeente: r for r in sensitivity.weather_sensitivity(frame).collect()}
    assert sorted(found) == ["A", "B", "D"]
    assert found["A"][3:] == pytest.approx((3000, -2000, 500, -100)) and found["A"].n_days == 80
    assert found["B"][3:] == found["D"][3:] == (None,) * 4


def test_equal_weather_gives_equal_errors(daily):
    rows = local_weather.local_weather_benefit(daily, daily.where("site_id != '3'")).collect()
    assert [r.weather_source for r in rows] == ["regional", "nearest"] and rows[0][1:] == rows[1][1:]
    assert rows[0].n_train + rows[0].n_test == 240
    with pytest.raises(EmptySplitError):
        local_weather.local_weather_benefit(daily, daily.limit(0))
