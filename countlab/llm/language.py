"""Language identification by sparse multinomial regression on character n-grams.

Character 1- to 3-grams are hashed, weighted by TF-IDF and scored by a softmax
regression trained with FTRL under an elastic-net penalty; a temperature fitted
on rows kept out of the training calibrates the scores.  Document frequencies
cover all learnable documents; the regression itself learns from a sample of
at most about ``sample_rows`` labelled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from countlab.llm.ftrl import FtrlModel, probabilities
from countlab.llm.staging import small_batches
from countlab.llm.textual import text_chunks

FEATURES = 1 << 14
SAMPLE_ROWS = 4000
EPOCHS = 3
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # FEATURES x languages, with the document frequencies' weights
    bias: np.ndarray
    idf: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    """Lower-cased code of every letter; 32 for anything else."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of hashed letter n-grams (rows x FEATURES), and which rows have a letter."""
    for _, data, offsets in text_chunks(column, max_rows=64):
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
        total = np.zeros((len(offsets) - 1) * FEATURES, dtype=np.int64)
        known = codes != 32
        key = np.zeros(len(codes), dtype=np.uint32)
        for n in range(3):
            # A gram starts at a letter; what follows may be a word end, never another text.
            length = len(codes) - n
            if length <= 0:
                break
            key = (key[:length] + codes[n:]) * np.uint32(0x9E3779B1)
            keep = known[:length] & (rows[:length] == rows[n:])
            total += np.bincount(rows[:length][keep] * FEATURES + (key[keep] >> np.uint32(18)), minlength=len(total))
        yield total.reshape(-1, FEATURES), np.bincount(rows[known], minlength=len(offsets) - 1) > 0


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, documents = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for counts, _ in ngram_counts(batch.column(0)):
            total += (counts > 0).sum(axis=0)
            documents += len(counts)
    found = np.append(np.flatnonzero(total), -1)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.append(total[found[:-1]], documents))],
                                     ["feature", "documents"])


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, times = [], []
        for counts, _ in ngram_counts(batch.column("text")):
            for row in counts:
                at = np.flatnonzero(row)
                found.append(at)
                times.append(row[at])
        yield pa.RecordBatch.from_arrays(
            [batch.column("order"), batch.column("language"), pa.array(found, pa.list_(pa.int32())),
             pa.array(times, pa.list_(pa.int32()))], ["order", "language", "features", "counts"])


def train(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
          sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from the rows of ``documents`` that have a language; None if there are none.

    Each language gives up to about ``sample_rows`` divided by their number,
    chosen by a hash of the text, so the sample doesn't depend on partitions.
    """
    rows = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    sizes = {r["language"]: r["count"] for r in rows.where("language is not null and text is not null")
             .groupBy("language").count().orderBy("language").limit(sample_rows).collect()}
    if not sizes:
        return None
    frequencies = (rows.select("text").mapInArrow(_document_frequencies, "feature long, documents long")
                   .groupBy("feature").agg(F.sum("documents").alias("documents")))
    with small_batches(documents.sparkSession):
        frequencies = frequencies.toArrow()
    found, documents_with = frequencies["feature"].to_numpy(), frequencies["documents"].to_numpy()
    total = documents_with[found == -1].sum()
    idf = np.full(FEATURES, np.log(1.0 + total) + 1)
    idf[found[found >= 0]] = np.log((1 + total) / (1 + documents_with[found >= 0])) + 1

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_rows / len(sizes) / n))])
    order = F.xxhash64("text")
    sample = (rows.where("language is not null and text is not null").withColumn("order", order)
              .where(F.pmod("order", F.lit(1 << 20)) < F.lit(1 << 20) * share[F.col("language")])
              .mapInArrow(_sample_features, "order long, language string, features array<int>, counts array<int>"))
    with small_batches(documents.sparkSession):
        sample = sample.toArrow()
    languages = sorted(sizes)
    order = np.argsort(sample["order"].to_numpy(), kind="stable")
    target = np.eye(len(languages))[[languages.index(x) for x in sample["language"].to_pylist()]]
    examples = []
    for at, times in zip(sample["features"], sample["counts"]):
        at = np.asarray(at.values)
        examples.append((at, _weighted(np.asarray(times.values)[None, :], idf[at])[0]))
    model = FtrlModel(FEATURES, len(languages), rate=1.0, l1=0.02, l2=0.02)
    # A one-output softmax would be a logistic: with a single language the answer is certain.
    kept_out = order[::5] if len(order) >= 50 else order
    learned = np.setdiff1d(order, kept_out) if len(order) >= 50 else order
    for _ in range(EPOCHS if len(languages) > 1 else 0):
        for k in learned[np.argsort(sample["order"].to_numpy()[learned], kind="stable")]:
            model.learn(*examples[k], target[k])
    weights = model.weights()
    scores = np.array([weights[:, examples[k][0]] @ examples[k][1] + weights[:, -1] for k in kept_out])
    choices = np.geomspace(0.02, 5, 60)
    loss = [-np.log((probabilities(scores / t) * target[kept_out]).sum(axis=1) + 1e-12).mean() for t in choices]
    return LanguageModel(languages, weights[:, :-1].T.astype(np.float32), weights[:, -1], idf,
                         float(choices[int(np.argmin(loss))]))


def _predict(model: LanguageModel | None) -> Callable:
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            names, scores = [], []
            for counts, lettered in ngram_counts(column):
                if model is None:
                    names += [UNDETERMINED] * len(counts)
                    scores.append(np.zeros(len(counts)))
                    continue
                raw = _weighted(counts, model.idf).astype(np.float32) @ model.weights + model.bias
                chance = (probabilities(raw / model.temperature) if len(model.languages) > 1
                          else np.ones((len(counts), 1)))
                best = chance.argmax(axis=1)
                names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
                scores.append(np.where(lettered, chance.max(axis=1), 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                ["language", "score"])
    return predict


def identify(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the most likely ``language`` of a text and its calibrated ``score``.

    A null text, or one without a letter, is undetermined (``und``, score 0),
    as is every text if there was nothing to learn from.
    """
    # Were it deterministic, a filter on the result would make Spark compute it twice.
    return F.arrow_udf(_predict(model), "language string, score double").asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four labelled ones.

    ``held_out`` marks the documents that the model never saw.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
