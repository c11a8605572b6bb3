"""Prepares a document corpus for training, from raw rows to packed sequences.

Every stage takes the documents that the one before kept, written as Parquet
in between, so a lost executor costs no more than the stage at hand.  Executors
serve all stages, so stages that return texts from Python make the session send
them in small batches: memory that one stage took would be missing in the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.llm.decontamination import benchmark_leaks
from countlab.llm.language import UNDETERMINED, identify, train
from countlab.llm.ngram_join import jaccard_components
from countlab.llm.packing import pack_documents
from countlab.llm.secrets import redact, scan_versions
from countlab.llm.staging import broadcast_if_small, keep_batches_small, staged
from countlab.session import scratch_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of no determinable language; fill in missing languages.

    Without any labelled text to learn from, texts with a letter stay as they are.
    """
    keep_batches_small(spark)
    model = train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang_found", identify(F.col("text"), model).language)
    return (found.where(F.col("lang_found") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_found")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = jaccard_components(docs)
    kept = docs.join(broadcast_if_small(groups.where("component_id != doc_id").select("doc_id").distinct()),
                     "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; rows without an id stay."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = staged(leaks.select("doc_id").distinct(), "leaking-documents")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    keep_batches_small(spark)
    scanned = scan_versions(docs, scratch_dir(spark, "blob-ledger"))
    return (scanned.withColumn("text", redact(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
