"""Encoding of the fourteen model inputs, learned from training rows only.

Numeric and cyclical inputs are standardised with the training mean and
population standard deviation (1 where it is 0); the two categoricals are
one-hot encoded with one column per value seen in training (unseen values
encode as all zeros); the two flags become 1/0.  The fitted encoder is a
``PipelineModel`` of built-in stages, so it is saved and loaded with the
regressor that follows it.
"""

from __future__ import annotations

import functools
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

log = logging.getLogger(__name__)

NUMERIC = ["temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover", "lat", "lon"]
CYCLICAL = ["day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"]
CATEGORICAL = ["gemeente", "covid_period"]
FLAGS = ["is_weekend", "is_holiday"]
MODEL_INPUTS = NUMERIC + CYCLICAL + CATEGORICAL + FLAGS
SCALED = NUMERIC + CYCLICAL
LABEL = "count"
FEATURES_COL = "features"
# The encoder's columns before categories become one-hot, for learners that split by category.
SPLIT_NUMERIC = [f"{c}__z" for c in SCALED] + [f"{c}__b" for c in FLAGS]
SPLIT_CATEGORIES = [f"{c}__idx" for c in CATEGORICAL]
ENCODED = [FEATURES_COL, *SPLIT_NUMERIC, *SPLIT_CATEGORIES]


class MissingInputError(ValueError):
    """A model input column is absent."""


class NullInputError(ValueError):
    """A numeric or flag model input holds nulls."""


def require_inputs(df: DataFrame, inputs: list[str] = MODEL_INPUTS) -> None:
    missing = [c for c in inputs if c not in df.columns]
    if missing:
        raise MissingInputError(f"missing model input column(s): {', '.join(missing)}")


def has_null_input() -> F.Column:
    """A numeric or flag input is null."""
    return functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in SCALED + FLAGS])


def check_nulls(df: DataFrame, drop: bool = False) -> DataFrame:
    """Fail on nulls in numeric or flag inputs, or drop those rows when asked and log how many there are."""
    cols = SCALED + FLAGS
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    bad = {c: counts[c] for c in cols if counts[c]}
    if bad and not drop:
        raise NullInputError(f"null model inputs (column: rows): {bad}; pass drop_nulls=True to drop them")
    if bad:
        log.warning("rows with null model inputs are left out (column: rows): %s", bad)
    return df.dropna(subset=cols) if bad else df


def _scaling_sql(stats) -> str:
    parts = []
    for c in SCALED:
        mean = stats[f"{c}_mean"]
        std = stats[f"{c}_std"]
        if mean is None:
            mean = 0.0
        if not std:
            std = 1.0
        parts.append(f"(CAST({c} AS DOUBLE) - ({float(mean)!r})) / ({float(std)!r}) AS `{c}__z`")
    for c in FLAGS:
        parts.append(f"CASE WHEN {c} THEN 1.0 ELSE 0.0 END AS `{c}__b`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_encoder(train: DataFrame, drop_nulls: bool = False) -> PipelineModel:
    """Learn scaling and categories from ``train`` and return the fitted encoder."""
    require_inputs(train)
    train = check_nulls(train, drop_nulls)
    aggs = []
    for c in SCALED:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    stats = train.agg(*aggs).first()
    scaler = SQLTransformer(statement=_scaling_sql(stats))
    indexers = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__idx" for c in CATEGORICAL],
                             handleInvalid="keep", stringOrderType="alphabetAsc")
    index_model = indexers.fit(train)
    # The indexer maps unseen values to one extra index; dropping the last
    # one-hot slot turns exactly that index into all zeros.
    onehot = OneHotEncoder(inputCols=[f"{c}__idx" for c in CATEGORICAL],
                           outputCols=[f"{c}__ohe" for c in CATEGORICAL], dropLast=True)
    indexed = index_model.transform(train.limit(0))
    onehot_model = onehot.fit(indexed)
    assembler = VectorAssembler(
        inputCols=[f"{c}__z" for c in SCALED] + [f"{c}__ohe" for c in CATEGORICAL]
        + [f"{c}__b" for c in FLAGS],
        outputCol=FEATURES_COL, handleInvalid="error")
    return PipelineModel(stages=[scaler, index_model, onehot_model, assembler])


def encoded_names(encoder: PipelineModel) -> list[str]:
    """Names of the encoded columns in vector order (one-hot columns as name=value)."""
    index_model = encoder.stages[1]
    names = list(SCALED)
    for col, labels in zip(CATEGORICAL, index_model.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names + list(FLAGS)


def split_keys(encoder: PipelineModel) -> list[tuple[str, int | None]]:
    """For each encoded column, the column that trees split and, if it is one-hot, the category."""
    categories = [(f"{column}__idx", k) for column, labels in zip(CATEGORICAL, encoder.stages[1].labelsArray)
                  for k in range(len(labels))]
    return [(f"{c}__z", None) for c in SCALED] + categories + [(f"{c}__b", None) for c in FLAGS]


def encode_long(encoder: PipelineModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (row, encoded feature): keys, feature name and value."""
    names = F.array(*[F.lit(n) for n in encoded_names(encoder)])
    encoded = encoder.transform(rows).select(*keys, vector_to_array(FEATURES_COL).alias("v"))
    return (encoded.select(*keys, F.posexplode("v").alias("i", "value"))
            .select(*keys, F.element_at(names, F.col("i") + 1).alias("feature"), "value"))
