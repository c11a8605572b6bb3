"""Splits, folds, metrics, ridge and tree fits, tuning, persistence."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from countlab.models import encoding, registry, splits, tuning
from countlab.models.fitting import fit_model
from countlab.models.metrics import regression_metrics
from synthetic import DAILY_SCHEMA, FORMULA, daily_rows


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(daily_rows(), DAILY_SCHEMA).cache()


def ten_days(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), i) for i in range(10)]
    return spark.createDataFrame(rows, "date date, count bigint")


def test_quantile_cutoff_and_split(spark):
    df = ten_days(spark)
    cut = splits.cutoff_date(df)
    assert cut == dt.date(2024, 1, 8)
    labelled = splits.time_split(df, cut)
    assert splits.train_rows(labelled).count() == 7 and splits.test_rows(labelled).count() == 3
    fixed = splits.time_split(df, dt.date(2024, 1, 6))
    assert [r.date.day for r in splits.train_rows(fixed).orderBy("date").collect()] == [1, 2, 3, 4, 5]


def test_split_fails_when_a_side_is_empty(spark):
    with pytest.raises(splits.EmptySplitError):
        splits.time_split(ten_days(spark), dt.date(2023, 12, 31))


def test_approx_cutoff_within_rank_error(daily):
    exact = splits.quantile_cutoff(daily).first().cutoff
    approx = splits.approx_quantile_cutoff(daily).first().cutoff
    assert abs((approx - exact).days) <= 2


def test_expanding_folds_sizes(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i // 2), str(i % 2), "X") for i in range(14)]
    df = spark.createDataFrame(rows, "date date, site_id string, gemeente string")
    summary = splits.fold_summary(df).orderBy("fold").collect()
    assert [r.n_train for r in summary] == [4, 6, 8, 10, 12]
    assert all(r.n_test == 2 for r in summary)
    plan = splits.plan_folds(df)
    positioned = splits.with_positions(df, plan)
    for i in range(5):
        tr, te = splits.fold_frames(positioned, plan, i)
        assert tr.count() == 4 + 2 * i and te.count() == 2
        assert tr.agg(F.max("date")).first()[0] <= te.agg(F.min("date")).first()[0]


def test_ranked_dates_add_few_partitions(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i // 7), str(i % 7), "X") for i in range(84)]
    df = spark.createDataFrame(rows, "date date, site_id string, gemeente string").repartition(2)
    plan = splits.plan_folds(df, k=1)
    cut_dates = {c.date for c in plan.cuts.values() if c.date}
    # A cached table keeps its partitions, and each is a task of every fit and scoring.
    positioned = splits.with_positions(df, plan).cache()
    assert positioned.count() == 84
    assert positioned.rdd.getNumPartitions() <= 2 + len(cut_dates)
    positioned.unpersist()


def test_regression_metrics_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, predicted double")
    m = regression_metrics(df).first()
    assert (m.mae, m.rmse, m.r2) == pytest.approx((0.666667, 1.154701, -1.0), abs=1e-6)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, predicted double")
    assert regression_metrics(const).first().r2 == 1.0


def test_ridge_matches_closed_form(daily):
    fitted = fit_model("ridge", {"alpha": 10.0}, daily)
    names = encoding.encoded_names(fitted.model)
    enc = fitted.model.stages[:-1]
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    x = np.array([r.v for r in PipelineModel(stages=enc).transform(daily)
                  .select(vector_to_array("features").alias("v")).collect()])
    y = np.array([r["count"] for r in daily.select("count").collect()], dtype=float)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(x.shape[1]), xc.T @ yc)
    reg = fitted.model.stages[-1]
    assert len(names) == x.shape[1]
    assert np.allclose(reg.coefficients.toArray(), w, atol=1e-6)
    assert reg.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=1e-6)


def test_unseen_category_encodes_as_zeros(daily, spark):
    enc = encoding.fit_encoder(daily)
    row = daily.limit(1).withColumn("gemeente", F.lit("Nergens"))
    from pyspark.ml.functions import vector_to_array
    v = enc.transform(row).select(vector_to_array("features").alias("v")).first().v
    names = encoding.encoded_names(enc)
    assert all(v[i] == 0 for i, n in enumerate(names) if n.startswith("gemeente="))


def test_missing_input_is_named(daily):
    with pytest.raises(encoding.MissingInputError, match="lat"):
        encoding.require_inputs(daily.drop("lat"))


def test_encoder_needs_complete_inputs(daily):
    holed = daily.withColumn("wind_speed_10m", F.when(F.col("site_id") == "1", None)
                             .otherwise(F.col("wind_speed_10m")))
    with pytest.raises(encoding.NullInputError):
        encoding.fit_encoder(holed)
    encoding.fit_encoder(holed, drop_nulls=True)


def test_forest_predictions_within_training_range(daily):
    train = daily.filter(F.col("date") < dt.date(2023, 4, 1))
    test = daily.filter(F.col("date") >= dt.date(2023, 4, 1))
    fitted = fit_model("random_forest", {"n_estimators": 20, "max_depth": 6, "min_samples_leaf": 5}, train)
    lo, hi = train.agg(F.min("count"), F.max("count")).first()
    preds = fitted.transform(test).select("prediction", "count")
    p = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi
    mae = preds.agg(F.avg(F.abs(F.col("count") - F.col("prediction")))).first()[0]
    mean = train.agg(F.avg("count")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("count") - F.lit(mean)))).first()[0]
    assert mae < base


def test_ridge_grid_search_equals_time_cv(daily):
    grid = [{"alpha": a} for a in (0.1, 1.0, 10.0)]
    search = tuning.grid_search(daily, "ridge", grid, refit=False)
    cv = tuning.ridge_time_cv(daily, alphas=(0.1, 1.0, 10.0))
    means = {r.alpha: r.mean_mae for r in cv.collect()}
    for r in search.table.collect():
        assert r.mean_cv_mae == pytest.approx(means[float(r.params["alpha"])])
    assert search.table.filter("is_best").count() == 1


def test_boosted_candidates_share_a_fit(daily):
    grid = [{"learning_rate": 0.1, "max_depth": 3, "max_iter": it} for it in (3, 6)]
    folds = tuning.cross_validate(daily, "hist_gradient_boosting", grid, k=3)
    assert len(folds) == 6 and all(r["mae"] > 0 for r in folds)


def test_more_boosted_candidates_take_no_more_jobs(spark, daily):
    grid = [{"learning_rate": rate, "max_depth": depth, "max_iter": 4} for rate in (0.1, 0.2) for depth in (2, None)]
    jobs, found = [], []
    for candidates in (grid[-1:], grid):
        before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        found.append(tuning.cross_validate(daily, "hist_gradient_boosting", candidates, k=3))
        jobs.append(spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - before)
    assert jobs[0] == jobs[1] > 0
    assert [r["mae"] for r in found[0]] == pytest.approx([r["mae"] for r in found[1] if r["candidate"] == 4])


def test_save_and_load_keep_predictions(spark, daily, tmp_path):
    fitted = fit_model("ridge", {"alpha": 1.0}, daily)
    store = f"file://{tmp_path}/store"
    metrics = {"mae": 3.0, "rmse": 4.0, "r2": 0.9}
    registry.save_model(spark, store, fitted.model, "ridge", {"alpha": 1.0}, metrics,
                        encoding.MODEL_INPUTS, dt.date(2023, 4, 1), 10, 5)
    registry.save_model(spark, store, fitted.model, "ridge", {"alpha": 1.0},
                        dict(metrics, mae=5.0), encoding.MODEL_INPUTS, dt.date(2023, 4, 1), 10, 5)
    model, meta = registry.load_model(spark, store, "best")
    assert meta["version"] == 1
    assert registry.load_model(spark, store, "latest")[1]["version"] == 2
    a = [r.prediction for r in fitted.transform(daily).orderBy("date", "site_id").collect()]
    b = [r.prediction for r in model.transform(daily).orderBy("date", "site_id").collect()]
    assert a == b


def test_run_table_appends(spark, tmp_path):
    store = f"file://{tmp_path}/runs"
    table = spark.createDataFrame(
        [("ridge", {"alpha": "1.0"}, 1.0, 2.0, 3.0, 0.5, True),
         ("random_forest", {}, 1.5, 2.5, 3.5, 0.4, False)],
        "model_family string, best_params map<string,string>, cv_mae double, test_mae double, "
        "test_rmse double, test_r2 double, is_best boolean")
    registry.record_runs(spark, store, table, 100)
    registry.record_runs(spark, store, table, 100)
    runs = registry.runs(spark, store).collect()
    assert sorted(r.version for r in runs) == [1, 2, 3, 4]
    assert [r.test_mae for r in runs] == sorted(r.test_mae for r in runs)


def test_fixed_formula_model_is_usable(daily):
    model = SQLTransformer(statement=FORMULA)
    r = model.transform(daily.limit(1)).first()
    assert r.prediction == pytest.approx(100 + 10 * r.temperature_2m - 4 * r.precipitation)


def test_null_inputs_fail_unless_dropped(spark, daily):
    holed = daily.withColumn("cloud_cover", F.when(F.col("site_id") != "1", F.col("cloud_cover")))
    with pytest.raises(encoding.NullInputError, match="cloud_cover"):
        encoding.check_nulls(holed)
    assert encoding.check_nulls(holed, drop=True).count() == daily.filter("site_id != '1'").count()


def test_forest_does_not_depend_on_partitions(daily):
    params = {"n_estimators": 5, "max_depth": 4, "min_samples_leaf": 5}
    first, second = ({(r.date, r.site_id): r.prediction for r in
                      fit_model("random_forest", params, daily.repartition(n)).transform(daily).collect()}
                     for n in (1, 5))
    assert first == second


def test_each_recorded_row_has_its_own_id(spark, tmp_path):
    rows = [(family, {"a": "1"}, 1.0, 2.0, 3.0, 0.5) for family in ("ridge", "random_forest")]
    table = spark.createDataFrame(rows, "model_family string, best_params map<string,string>, cv_mae double, "
                                        "test_mae double, test_rmse double, test_r2 double")
    registry.record_runs(spark, f"file://{tmp_path}", table, 10)
    registry.record_runs(spark, f"file://{tmp_path}", table, 10)
    assert registry.runs(spark, f"file://{tmp_path}").select("run_id").distinct().count() == 4
