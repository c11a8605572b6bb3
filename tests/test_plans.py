"""Physical plans: pushed filters, broadcast dimensions, no Python in the relational path."""

import pytest

from countlab.models import explain
from countlab.plans import queries
from synthetic import DAILY_SCHEMA, FORMULA, daily_rows


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_hourly_features_plan(spark, data_root):
    df = queries.hourly_features(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "FIETSERS" in optimized


def test_scan_prunes_columns(spark, data_root):
    df = queries.hourly_rollup(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("landed_at" not in line and "tot:" not in line for line in read_schema)
    assert "EqualTo(voertuig_type,FIETSERS)" in plan


@pytest.mark.parametrize("name", ["busiest_site_heatmap", "hourly_total_profile", "daily_total_profiles"])
def test_profiles_read_the_readings_once_and_no_weather(spark, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in optimized.splitlines() if "Relation [" in line]
    assert sum("source_file" in line for line in relations) == 1
    assert not any("payload_id" in line for line in relations)


def test_explanations_do_not_depend_on_partitioning(spark):
    from pyspark.ml.feature import SQLTransformer
    model = SQLTransformer(statement=FORMULA)
    rows = spark.createDataFrame(daily_rows(n_days=30, noise=15.0), DAILY_SCHEMA)
    a = {r.feature: r.importance_mean for r in explain.permutation_importance(model, rows).collect()}
    b = {r.feature: r.importance_mean
         for r in explain.permutation_importance(model, rows.repartition(7)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)
