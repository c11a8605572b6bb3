"""Explanations and scenarios checked with a fixed model: 100 + 10 * temperature - 4 * rain."""

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from countlab.models import explain, scenarios
from countlab.models.encoding import MODEL_INPUTS
from countlab.operators.profiles import municipality_centroids
from synthetic import DAILY_SCHEMA, FORMULA, daily_rows

@pytest.fixture(scope="module")
def model(spark):
    return SQLTransformer(statement=FORMULA)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(daily_rows(n_days=60, noise=20.0), DAILY_SCHEMA).cache()


def test_permutation_importance_of_fixed_model(rows, model):
    imp = {r.feature: r for r in explain.permutation_importance(model, rows).collect()}
    assert set(imp) == set(MODEL_INPUTS)
    for f in MODEL_INPUTS:
        if f not in ("temperature_2m", "precipitation"):
            assert imp[f].importance_mean == 0.0 and imp[f].importance_std == 0.0
    pdf = rows.select("temperature_2m", "precipitation", "count").toPandas()
    pred = 100 + 10 * pdf.temperature_2m - 4 * pdf.precipitation
    resid = pdf["count"] - pred
    s = pdf["count"].var(ddof=0)
    for f, b in (("temperature_2m", 10.0), ("precipitation", -4.0)):
        x = pdf[f]
        v = x.var(ddof=0)
        c = np.mean((x - x.mean()) * (resid - resid.mean()))
        expected = 2 * (b * b * v + b * c) / s
        assert imp[f].importance_mean == pytest.approx(expected, rel=0.15)


def test_partial_dependence_slopes(rows, model):
    pdp = explain.partial_dependence(model, rows)
    slopes = {r.feature: r.slope for r in explain.pdp_slope(pdp).collect()}
    assert slopes["temperature_2m"] == pytest.approx(10.0)
    assert slopes["precipitation"] == pytest.approx(-4.0)
    assert abs(slopes["wind_speed_10m"]) < 1e-6 and abs(slopes["cloud_cover"]) < 1e-6
    rel = explain.pdp_relative_change(pdp)
    means = rel.groupBy("feature").agg(F.avg("pct_change").alias("m")).collect()
    assert all(abs(r.m) < 1e-9 for r in means)


def test_top_features_ranks(rows, model):
    imp = explain.permutation_importance(model, rows)
    top = explain.top_features(imp, top_n=15, column="importance_mean").collect()
    assert {top[0].feature, top[1].feature} == {"temperature_2m", "precipitation"}
    rest = [r.feature for r in top[2:]]
    assert rest == sorted(rest) and len(top) == 14


def test_scenarios_with_fixed_model(spark, rows, model):
    munis = rows.select("gemeente").distinct()
    cents = municipality_centroids(rows)
    sc = scenarios.scenario_rows(munis, cents, temperature_2m=20, precipitation=2.0)
    pred = scenarios.scenario_prediction(model, sc).first()
    assert pred.avg_prediction == pytest.approx(100 + 200 - 8) and pred.n_municipalities == 3
    one = scenarios.scenario_rows(munis, cents, municipality="Onbekend").first()
    assert (one.lat, one.lon) == (51.0, 4.5)
    sweep = {r.temperature_2m: r.avg_prediction for r in scenarios.scenario_sweep(model, sc).collect()}
    assert len(sweep) == 41 and sweep[-5.0] == pytest.approx(100 - 50 - 8)


def test_request_batch(spark, rows, model):
    # Made-up what-if requests: region-wide, named, unknown name, a repeat and a null input.
    reqs = spark.createDataFrame(
        [(1, None, 10.0, 1.0, 5.0, 2), (2, "Aadorp", 20.0, 0.0, 5.0, 6), (3, "aadorp ", 20.0, 0.0, 5.0, 6),
         (4, None, 10.0, 1.0, 5.0, 2), (5, "Aadorp", None, 0.0, 5.0, 1)],
        "request_id bigint, gemeente string, temperature_2m double, precipitation double, "
        "wind_speed_10m double, day_of_week int")
    out = {r.request_id: r for r in scenarios.scenario_requests_batch(
        model, reqs, rows.select("gemeente").distinct(), municipality_centroids(rows)).collect()}
    assert out[1].n_municipalities == 3 and out[1].avg_prediction == pytest.approx(196.0)
    assert out[4].avg_prediction == out[1].avg_prediction
    assert out[2].n_municipalities == 1 and out[2].avg_prediction == pytest.approx(300.0)
    assert out[3].n_municipalities == 1
    assert out[5].avg_prediction is None
