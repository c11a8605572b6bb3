"""The random forest on small made-up rows."""

import time

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from countlab.models import forest
from countlab.models.forest import RandomForest, RandomForestModel

SETTINGS = dict(numericCols=["x", "z"], categoryCols=["town"], labelCol="y", numTrees=12, seed=1)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    made = [(float(x), 1.0, float(t), float(100 * (x > 4) + 50 * (t == 2) * (x > 7)))
            for x, t in zip(rng.integers(0, 10, 600), rng.integers(0, 4, 600))]
    return spark.createDataFrame(made, "x double, z double, town double, y double")


def errors(model, rows):
    return model.transform(rows).agg(F.max(F.abs(F.col("y") - F.col("prediction")))).first()[0]


def test_learns_steps_and_interactions(rows):
    model = RandomForest(**SETTINGS).fit(rows)
    assert errors(model, rows) < 1e-9
    gains = model.gains()
    assert sum(gains.values()) == pytest.approx(1)
    assert set(gains) == {("x", None), ("town", 2)}
    assert model.nodes["tree"].nunique() == 12


def test_does_not_depend_on_partitions_or_order(spark):
    rows = spark.range(600).selectExpr("id % 10 + 0D x", "id + 0D z", "id % 4 + 0D town", "100D * int(id % 10 > 4) y")
    one, other = (RandomForest(**SETTINGS, rowsPerBlock=40).fit(r)
                  for r in (rows.coalesce(1), rows.orderBy("x", "town").repartition(7)))
    assert one.nodes.equals(other.nodes)
    assert one.nodes["tree"].nunique() == 15  # every block has a tree
    assert errors(one, rows) < 50


def test_saved_model_predicts_the_same(rows, tmp_path):
    model = PipelineModel([RandomForest(**SETTINGS).fit(rows)])
    model.save(f"file://{tmp_path}/model")
    loaded = PipelineModel.load(f"file://{tmp_path}/model")
    assert isinstance(loaded.stages[0], RandomForestModel)
    assert model.transform(rows).exceptAll(loaded.transform(rows)).isEmpty()


def test_depth_leaf_size_and_odd_rows(spark, rows):
    stumps = RandomForest(**SETTINGS, maxDepth=1).fit(rows)
    assert (stumps.nodes.groupby("tree").size() == 3).all()
    assert (RandomForest(**SETTINGS, minInstancesPerNode=400).fit(rows).nodes["column"] == -1).all()
    odd = spark.createDataFrame([(None, 1.0, 2.0), (5.0, 1.0, 99.0)], "x double, z double, town double")
    assert [r.prediction is None for r in stumps.transform(odd).orderBy("x").collect()] == [True, False]
    flat = RandomForest(**SETTINGS).fit(rows.withColumn("y", F.lit(7.0)))
    assert errors(flat, rows.withColumn("y", F.lit(7.0))) == 0
    with pytest.raises(ValueError, match="no rows"):
        RandomForest(**SETTINGS).fit(rows.limit(0))


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(5)
    x, draws = np.stack([rng.normal(size=80), rng.integers(0, 5, 80)]), rng.integers(0, 3, 80).astype(float)
    y = np.round(20 * x[0] + 30 * (x[1] == 3) + rng.normal(size=80))
    root = forest._grow(x, 1, y, draws, [np.argsort(c, kind="stable") for c in x], 1, 5).iloc[0]

    def squares(side):
        return np.sum(draws[side] * (y[side] - np.average(y[side], weights=draws[side])) ** 2)
    sides = [x[0] <= v for v in x[0]] + [x[1] == k for k in range(5)]
    falls = [squares(y == y) - squares(s) - squares(~s) for s in sides
             if draws[s].sum() >= 5 and draws[~s].sum() >= 5]
    assert root["gain"] == pytest.approx(max(falls))


def test_deep_trees_of_many_rows_grow_in_seconds():
    """Such trees used to need statistics of every input and category for each of their nodes."""
    rng = np.random.default_rng(3)
    x = np.stack([*rng.normal(size=(4, 50_000)), rng.integers(0, 250, 50_000)])
    y = np.round(100 * x[:4].sum(axis=0) + 50 * rng.normal(size=50_000))
    started = time.process_time()
    nodes = forest._grow(x, 4, y, np.ones(len(y)), [np.argsort(c, kind="stable") for c in x], 15, 5)
    assert len(nodes) > 5_000
    assert time.process_time() - started < 5
