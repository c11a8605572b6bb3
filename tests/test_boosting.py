"""The boosted trees on small made-up rows."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from countlab.models import boosting
from countlab.models.boosting import BoostedTrees, BoostedTreesModel, fit_together, predictions

SETTINGS = dict(numericCols=["x", "z"], categoryCols=["town"], labelCol="y", maxIter=60, stepSize=0.2,
                minInstancesPerNode=5)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    made = [(float(x), 1.0, float(t), float(100 * (x > 4) + 50 * (t == 2) * (x > 7)))
            for x, t in zip(rng.integers(0, 10, 600), rng.integers(0, 4, 600))]
    return spark.createDataFrame(made, "x double, z double, town double, y double")


def errors(model, rows):
    return model.transform(rows).agg(F.max(F.abs(F.col("y") - F.col("prediction")))).first()[0]


def test_learns_steps_and_interactions(rows):
    model = BoostedTrees(**SETTINGS).fit(rows)
    assert errors(model, rows) < 1
    assert errors(model.first_rounds(3), rows) > 10
    gains = model.gains()
    assert sum(gains.values()) == pytest.approx(1)
    assert set(gains) == {("x", None), ("town", 2)}


def test_does_not_depend_on_partitions_or_order(spark, rows):
    models = [BoostedTrees(**SETTINGS, rowsPerBlock=250).fit(r)
              for r in (rows.coalesce(1), rows.orderBy("x", "town").repartition(7))]
    assert models[0].getOrDefault("nodes") == models[1].getOrDefault("nodes")
    assert errors(models[0], rows) < 40
    bounded = BoostedTrees(**SETTINGS, rowsPerBlock=100, maxBlocks=2).fit(rows)
    assert bounded.getOrDefault("nodes")["tree"].count(-1) == 2


def test_learners_fitted_together_equal_those_fitted_alone(spark, rows):
    learners = [BoostedTrees(**SETTINGS | changed) for changed in (
        {}, {"maxIter": 5, "rowsPerBlock": 250}, {"maxDepth": 1, "rowsPerBlock": 100, "maxBlocks": 2})]
    alone, together = [learner.fit(rows) for learner in learners], list(fit_together(learners, rows))
    assert [m.getOrDefault("nodes") for m in together] == [m.getOrDefault("nodes") for m in alone]
    odd = rows.limit(5).drop("y").unionByName(spark.createDataFrame([(None, 1.0, 2.0)], "x double, z double, town double"))
    scored = odd.withColumn("all", predictions(alone))
    for place, model in enumerate(alone):
        assert model.transform(scored).where(~F.col("all")[place].eqNullSafe(F.col("prediction"))).isEmpty()


def test_saved_model_predicts_the_same(rows, tmp_path):
    model = PipelineModel([BoostedTrees(**SETTINGS).fit(rows)])
    model.save(f"file://{tmp_path}/model")
    loaded = PipelineModel.load(f"file://{tmp_path}/model")
    assert isinstance(loaded.stages[0], BoostedTreesModel)
    assert model.transform(rows).exceptAll(loaded.transform(rows)).isEmpty()


def test_depth_leaf_size_and_odd_rows(spark, rows):
    stumps = BoostedTrees(**SETTINGS | {"maxIter": 1}, maxDepth=1).fit(rows)
    assert len(stumps.getOrDefault("nodes")["tree"]) == 4
    odd = spark.createDataFrame([(None, 1.0, 2.0), (5.0, 1.0, 99.0)], "x double, z double, town double")
    assert [r.prediction is None for r in stumps.transform(odd).orderBy("x").collect()] == [True, False]
    flat = BoostedTrees(**SETTINGS).fit(rows.withColumn("y", F.lit(7.0)))
    assert errors(flat, rows.withColumn("y", F.lit(7.0))) == 0
    with pytest.raises(ValueError, match="no rows"):
        BoostedTrees(**SETTINGS).fit(rows.limit(0))


def test_scoring_time_hardly_grows_with_the_blocks():
    """Large tables have trees of many blocks; walking each of them for each row took over 1 microsecond."""
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"a": rng.normal(size=20_000), "k": rng.integers(0, 9, 20_000).astype(float)})
    rows["y"] = np.exp(rows["a"]) * (rows["k"] % 4)
    nodes = boosting._boost("y", ["a"], ["k"], 30, 0.1, 31, 31, 20)(rows)
    root = nodes.index - nodes.groupby("tree").cumcount()
    nodes["left"] += root
    nodes["right"] += root
    blocks = pd.concat([nodes.assign(left=nodes["left"] + b * len(nodes), right=nodes["right"] + b * len(nodes))
                        for b in range(32)])
    predict = boosting._predict({c: blocks[c].to_numpy() for c in boosting.NODE_COLUMNS}, 1)
    started = time.process_time()
    found = next(iter(predict(iter([(rows["a"], rows["k"])]))))
    assert time.process_time() - started < 0.4e-6 * len(rows) * 32 * 31
    walked = []
    for a, k in zip(rows["a"][:200], rows["k"][:200]):
        total = 0.0
        for at in np.flatnonzero(np.diff(nodes["tree"], prepend=-2)):
            while (node := nodes.loc[at]).column >= 0:
                at = int(node.left if (a <= node.split if node.column == 0 else k == node.split) else node.right)
            total += node.value
        walked.append(32 * total)
    assert found[:200].to_numpy() == pytest.approx(walked)
