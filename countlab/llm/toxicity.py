"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Trained with FTRL: per-coordinate rates, and an L1 penalty that leaves only the
weights of telling features, few enough to ship to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from countlab.llm.ftrl import FtrlModel, probabilities
from countlab.llm.staging import broadcast_if_small
from countlab.llm.textual import LOWER, PUNCTUATION, combine, span_hashes, text_chunks, word_spans

FEATURE_BITS = 20
SAMPLE_ROWS = 4000
EPOCHS = 4


class ToxicityModel(NamedTuple):
    features: np.ndarray  # sorted, those with a weight
    weights: np.ndarray
    bias: float


def word_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed words, word pairs and pairs with one word between, run by run.

    Yields (number of texts, text of each feature, feature); features repeat
    as often as they occur.
    """
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, PUNCTUATION)
        words = span_hashes(data, starts, ends)
        texts, features = [rows], [words]
        for stride in (1, 2):
            inside = rows[:-stride] == rows[stride:]
            texts.append(rows[:-stride][inside])
            features.append(combine(words, 2, stride)[inside])
        yield (len(offsets) - 1, np.concatenate(texts),
               (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for texts, rows, features in word_features(batch.column("text")):
            found += [np.unique(features[rows == k]) for k in range(texts)]
        yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"),
                                          pa.array(found, pa.list_(pa.int32()))], ["order", "label", "features"])


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most about ``sample_rows`` labelled documents, half of each class.

    Labels other than 0 and 1 are left out.  Without examples of both classes
    the model gives every text the score of the only class, or 0.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
                           ).where("id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.empty(0, dtype=np.int64), np.empty(0), 60.0 if 1 in sizes else -60.0)
    share = F.when(F.col("label") == 1, sample_rows / 2 / sizes[1]).otherwise(sample_rows / 2 / sizes[0])
    chosen = (labels.withColumn("order", F.xxhash64("id"))
              .where(F.pmod("order", F.lit(1 << 20)) < share * F.lit(1 << 20)))
    sample = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(broadcast_if_small(chosen), "id").select("order", "label", "text")
              .mapInArrow(_sample_features, "order long, label int, features array<int>").toArrow())
    model = FtrlModel(1 << FEATURE_BITS, 1, rate=0.5, l1=2.0, l2=0.1)
    order = np.argsort(sample["order"].to_numpy(), kind="stable")
    examples = [np.asarray(x.values) for x in sample["features"]]
    target = sample["label"].to_numpy().astype(float)
    for _ in range(EPOCHS):
        for k in order:
            model.learn(examples[k], np.ones(len(examples[k])), target[k:k + 1])
    weights = model.weights()[0]
    features = np.flatnonzero(weights[:-1])
    return ToxicityModel(features, weights[features], float(weights[-1]))


def _score(model: ToxicityModel) -> Callable:
    dense = np.zeros(1 << FEATURE_BITS)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense[model.features] = model.weights
        for column in columns:
            scores = [np.empty(0)]
            for texts, rows, features in word_features(column):
                telling = dense[features] != 0
                # A feature counts once in a text, however often it occurs.
                seen = np.unique(rows[telling] * (1 << FEATURE_BITS) + features[telling])
                total = np.bincount(seen >> FEATURE_BITS, dense[seen & ((1 << FEATURE_BITS) - 1)], texts)
                scores.append(probabilities(total[:, None] + model.bias)[:, 0])
            yield pa.array(np.concatenate(scores))
    return score


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance, from 0 to 1, that a text is toxic; null and empty texts get the base rate's."""
    return F.arrow_udf(_score(model), "double")(text)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
