"""The ledger of fits, and versions that are claimed by several jobs at once."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from countlab.models import encoding, registry, tuning
from countlab.models.explain import native_importance
from countlab.models.fitting import fit_model
from countlab.models.ledger import FitLedger
from countlab.sources.publish import publish
from synthetic import DAILY_SCHEMA, daily_rows

GRIDS = {"ridge": [{"alpha": 1.0}, {"alpha": 10.0}],
         "random_forest": [{"n_estimators": 3, "max_depth": 3, "min_samples_leaf": 5}],
         "hist_gradient_boosting": [{"learning_rate": 0.1, "max_depth": d, "max_iter": i}
                                    for d in (2, None) for i in (5, 20)]}


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(daily_rows(), DAILY_SCHEMA).checkpoint()


def test_a_second_comparison_fits_nothing(spark, daily, tmp_path, monkeypatch):
    train, test = daily.where("date < '2023-04-01'"), daily.where("date >= '2023-04-01'")
    store = f"file://{tmp_path}"
    # A search that was stopped: only one family is done.
    tuning.cross_validate(train, "hist_gradient_boosting", GRIDS["hist_gradient_boosting"][:1], 3,
                          ledger=FitLedger(store, train))
    first = tuning.compare_models(train, test, GRIDS, k=3, ledger=FitLedger(store, train)).table.collect()
    assert [r.model_family for r in first] == list(GRIDS) and sum(r.is_best for r in first) == 1

    def fails(*args, **kwargs):
        raise AssertionError("fitted again")
    monkeypatch.setattr(tuning, "fit_model", fails)
    monkeypatch.setattr(tuning, "regressor", fails)
    monkeypatch.setattr(tuning, "running_models", fails)
    again = FitLedger(store, train.repartition(3))
    assert tuning.compare_models(train, test, GRIDS, k=3, ledger=again).table.collect() == first
    trees = tuning.tree_time_cv(train, GRIDS, 3, ledger=again)
    assert trees.count() == 15 and trees.where("is_best").select("model_family", "candidate").distinct().count() == 2
    with pytest.raises(AssertionError, match="fitted again"):
        tuning.compare_models(train, test, GRIDS, k=3, ledger=FitLedger(store, train.where("site_id != '1'")))


def test_one_of_several_folders_gets_a_name(spark, tmp_path):
    for name in range(150):
        for k in range(8):
            (tmp_path / f"made/{name}-{k}").mkdir(parents=True)
            (tmp_path / f"made/{name}-{k}/part").write_text(str(k))
        with ThreadPoolExecutor(8) as pool:
            won = list(pool.map(lambda k: publish(
                spark, f"file://{tmp_path}/made/{name}-{k}", f"file://{tmp_path}/kept/{name}"), range(8)))
        assert sum(won) == 1
        assert [(p.name, p.read_text()) for p in (tmp_path / f"kept/{name}").iterdir()] == [("part", str(won.index(True)))]


def test_jobs_at_once_get_versions_of_their_own(spark, daily, tmp_path):
    store = f"file://{tmp_path}"
    table = spark.createDataFrame(
        [(f, {"a": "1"}, 1.0, 2.0, 3.0, 0.5) for f in GRIDS],
        "model_family string, best_params map<string,string>, cv_mae double, test_mae double, test_rmse double, "
        "test_r2 double")
    model = fit_model("ridge", {"alpha": 1.0}, daily).model

    def save(n: int) -> int:
        tables = [spark.createDataFrame([(f"from {n}", float(n))], "feature string, importance double")] * 2
        return registry.save_model(spark, store, model, f"model {n}", {}, {"mae": n, "rmse": 1, "r2": 0},
                                   encoding.MODEL_INPUTS, dt.date(2023, 4, 1), 1, 1, *tables)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: registry.record_runs(spark, store, table, 100), range(4)))
        versions = list(pool.map(save, range(4)))
    runs = registry.runs(spark, store)
    assert sorted(r.version for r in runs.collect()) == list(range(1, 13))
    assert runs.select("run_id").distinct().count() == 12
    assert sorted(versions) == [1, 2, 3, 4]
    for n, version in enumerate(versions):
        _, meta = registry.load_model(spark, store, version)
        assert meta["model_name"] == f"model {n}"
        shown = registry.load_explanations(spark, store, version)
        assert {t.first().feature for t in shown.values()} == {f"from {n}"}


@pytest.mark.parametrize("family", ["random_forest", "hist_gradient_boosting"])
def test_tree_shares_follow_the_only_input_that_varies(daily, family):
    fixed = {c: F.lit(1.0) for c in encoding.SCALED[1:]} | {c: F.lit("a") for c in encoding.CATEGORICAL}
    rows = daily.withColumns(fixed | {"is_weekend": F.lit(False)}).withColumn(
        "count", (100 * F.col("temperature_2m")).cast("long"))
    fitted = fit_model(family, GRIDS[family][0], rows)
    shares = dict(native_importance(fitted))
    assert shares.pop("temperature_2m") == pytest.approx(1) and set(shares.values()) == {0.0}

