"""Model explanations: permutation importance, partial dependence, native importance.

Both model-agnostic explanations expand the scored rows into one table
(rows x features x repeats, or rows x grid values) that is scored by a single
``transform`` and reduced by grouped aggregates; nothing loops over rows on
the driver.

Sampling and shuffling are derived from a seeded hash of each row's key, not
from ``rand()``, so repartitioning the input never changes the result.
Permutations are drawn within random blocks of at most ``block_rows`` rows:
every block is a uniformly random subset and its permutation is uniform, so
the importance estimate keeps its meaning while no window ever holds more
than one block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from countlab.models.encoding import LABEL, MODEL_INPUTS, encoded_names, split_keys
from countlab.operators.joins import bounded_broadcast
from countlab.sources.weather import WEATHER_VARIABLES

DEFAULT_KEYS = ["date", "site_id", "gemeente"]


def _unit_hash(*cols) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(1 << 53)


def seeded_sample(rows: DataFrame, keys: list[str], sample_size: int | None, seed: int) -> DataFrame:
    """Up to ``sample_size`` rows chosen by a seeded hash of their key (all rows for None).

    A distributed top-k: each task keeps its own ``sample_size`` smallest
    hashes before the final merge.
    """
    hashed = rows.withColumn("_h0", _unit_hash(F.lit(seed), *keys))
    if sample_size is None:
        return hashed
    return hashed.orderBy("_h0", *keys).limit(int(sample_size))


def permutation_importance(model, rows: DataFrame, keys: list[str] | None = None,
                           features: list[str] | None = None, n_repeats: int = 5, seed: int = 42,
                           sample_size: int | None = None, block_rows: int = 5000) -> DataFrame:
    """Drop in R² when one raw input at a time is shuffled; mean and population std over repeats.

    The drop is computed row by row as ``sum((y - p')^2 - (y - p)^2) / SS_tot``,
    so an input the model ignores gets exactly 0.
    """
    keys = keys or DEFAULT_KEYS
    features = features or MODEL_INPUTS
    carried = list(dict.fromkeys([*keys, *features, LABEL]))
    base = seeded_sample(rows, keys, sample_size, seed).select(*carried, "_h0")
    n = base.count()
    n_blocks = max(1, math.ceil(n / block_rows))
    base = base.withColumn("_block", F.least(F.floor(F.col("_h0") * n_blocks), F.lit(n_blocks - 1)))
    base = base.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_block").orderBy("_h0", *keys)))
    base_scored = model.transform(base).withColumnRenamed("prediction", "_p0")
    base_scored = base_scored.select(*carried, "_block", "_pos", "_p0")
    stats = base_scored.agg(F.var_pop(F.col(LABEL).cast("double")).alias("v"),
                            F.count(F.lit(1)).alias("n")).first()
    ss_total = float(stats["v"] or 0.0) * int(stats["n"])

    combos = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(r).alias("repeat"))
                       for f in features for r in range(n_repeats)])
    expanded = base_scored.select("*", F.explode(combos).alias("_c")).select(
        "*", F.col("_c.feature").alias("_feature"), F.col("_c.repeat").alias("_repeat")).drop("_c")
    perm_key = _unit_hash(F.lit(seed), F.col("_feature"), F.col("_repeat"), *keys)
    expanded = expanded.withColumn("_perm", F.row_number().over(
        Window.partitionBy("_feature", "_repeat", "_block").orderBy(perm_key, *keys)))
    donors = base_scored.select("_block", F.col("_pos").alias("_perm"),
                                *[F.col(f).alias(f"_d_{f}") for f in features])
    joined = expanded.join(bounded_broadcast(donors), ["_block", "_perm"])
    permuted = joined.withColumns({f: F.when(F.col("_feature") == f, F.col(f"_d_{f}")).otherwise(F.col(f))
                                   for f in features})
    scored = model.transform(permuted)
    y = F.col(LABEL).cast("double")
    diff = (y - F.col("prediction")) ** 2 - (y - F.col("_p0")) ** 2
    per_repeat = scored.groupBy("_feature", "_repeat").agg(F.sum(diff).alias("d"))
    drop = (F.col("d") / F.lit(ss_total)) if ss_total > 0 else F.lit(0.0)
    return (per_repeat.select("_feature", drop.alias("drop"))
            .groupBy(F.col("_feature").alias("feature"))
            .agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std")))


def pdp_grid(sample: DataFrame, features: list[str], grid_resolution: int = 50,
             percentiles: tuple[float, float] = (0.05, 0.95),
             exact: bool = True) -> list[tuple[str, float]]:
    """Grid values per feature: even steps between two percentiles, or the distinct values.

    Only the grid (at most ``grid_resolution`` values per feature) reaches the driver.
    ``exact=False`` takes approximate percentiles, whose memory does not grow
    with the number of distinct values (for unsampled, very large inputs).
    """
    lo, hi = percentiles
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        q = (F.percentile(x, F.array(F.lit(lo), F.lit(hi))) if exact
             else F.percentile_approx(x, [lo, hi], 10_000))
        aggs += [F.count_distinct(f).alias(f"{f}_k"), q.alias(f"{f}_q")]
    stats = sample.agg(*aggs).first()
    few = [f for f in features if stats[f"{f}_k"] < grid_resolution]
    distinct = {}
    if few:
        vals = sample.agg(*[F.array_sort(F.collect_set(F.col(f).cast("double"))).alias(f) for f in few]).first()
        distinct = {f: list(vals[f]) for f in few}
    grid = []
    for f in features:
        if f in distinct:
            grid += [(f, float(v)) for v in distinct[f]]
        elif stats[f"{f}_q"] is not None:
            a, b = stats[f"{f}_q"]
            grid += [(f, a + (b - a) * i / (grid_resolution - 1)) for i in range(grid_resolution)]
    return grid


def partial_dependence(model, rows: DataFrame, features: list[str] | None = None,
                       keys: list[str] | None = None, grid_resolution: int = 50,
                       sample_size: int | None = None, seed: int = 42,
                       grid: list[tuple[str, float]] | None = None, exact: bool = True) -> DataFrame:
    """Mean prediction as each feature is set to each grid value, others as observed.

    ``exact`` is as for ``pdp_grid``.  The rows are spread over the cluster
    before each is expanded to all grid values.
    """
    keys = keys or DEFAULT_KEYS
    features = features or WEATHER_VARIABLES
    sample = seeded_sample(rows, keys, sample_size, seed).drop("_h0")
    if grid is None:
        grid = pdp_grid(sample, features, grid_resolution, exact=exact)
    points = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(float(v)).alias("grid_value"))
                       for f, v in grid])
    spread = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism, *keys)
    expanded = spread.select("*", F.explode(points).alias("_g")).select(
        "*", F.col("_g.feature").alias("_feature"), F.col("_g.grid_value").alias("_grid")).drop("_g")
    expanded = expanded.withColumns({f: F.when(F.col("_feature") == f, F.col("_grid")).otherwise(F.col(f))
                                     for f in features})
    scored = model.transform(expanded)
    return (scored.groupBy(F.col("_feature").alias("feature"), F.col("_grid").alias("grid_value"))
            .agg(F.avg("prediction").alias("prediction")))


def pdp_relative_change(pdp: DataFrame) -> DataFrame:
    """Percent change of each curve's prediction from that curve's own mean."""
    base = F.avg("prediction").over(Window.partitionBy("feature"))
    return pdp.select("feature", "grid_value", "prediction",
                      (F.lit(100.0) * F.try_divide(F.col("prediction") - base, base)).alias("pct_change"))


def pdp_slope(pdp: DataFrame) -> DataFrame:
    """Least-squares slope of prediction on grid value per feature."""
    return pdp.groupBy("feature").agg(F.regr_slope("prediction", "grid_value").alias("slope"),
                                      F.count(F.lit(1)).cast("bigint").alias("n_points"))


def native_importance(fitted) -> list[tuple[str, float]]:
    """Importance per encoded column as the model reports it.

    Ridge: absolute coefficients.  Trees: share of total split gain.
    """
    pipeline = fitted.model if hasattr(fitted, "model") else fitted
    names = encoded_names(pipeline)
    reg = pipeline.stages[-1]
    if hasattr(reg, "coefficients"):
        values = [abs(float(c)) for c in reg.coefficients.toArray()]
    elif hasattr(reg, "gains"):
        gains = reg.gains()
        values = [gains.get(key, 0.0) for key in split_keys(pipeline)]
    else:
        values = [float(v) for v in reg.featureImportances.toArray()]
    return list(zip(names, values))


def top_features(importance: DataFrame, top_n: int = 15, column: str = "importance") -> DataFrame:
    """The ``top_n`` most important inputs, largest first, ties by name."""
    ranked = importance.orderBy(F.col(column).desc(), F.col("feature").asc()).limit(top_n)
    w = Window.orderBy(F.col(column).desc(), F.col("feature").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature",
                         F.col(column).alias("importance"))

