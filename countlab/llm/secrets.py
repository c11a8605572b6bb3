"""Secret scanning with an incremental ledger of scanned contents.

Every version of every file is known by the hash of its content.  The ledger
holds one row per content and rule version that was ever scanned, so a run
scans only contents it hasn't seen under the current rules, and findings are
joined back to all paths that hold the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from countlab.llm.staging import broadcast_if_small
from countlab.session import scratch_dir

# Kinds in the order in which spans that start together are listed: pattern,
# group whose length counts, least length, and a string that every match has
# (lower-cased where the pattern ignores case).
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6, ("passw", "secret", "token", "api")),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, ("AKIA",)),
    "hex": (r"[0-9a-f]{24,}", 0, 24, None),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
                    0, 1, ("PRIVATE KEY-----",)),
    "web_token": (r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1, ("eyJ",)),
    "code_host": (r"\bgh[pousr]_[A-Za-z0-9]{36,}", 0, 1, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
}
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
_COMPILED = {kind: re.compile(rule[0], re.ASCII | (re.IGNORECASE if kind == "assign" else 0))
             for kind, rule in RULES.items()}
SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in a text, by start, then kind; ends are exclusive."""
    lower, found = text.lower(), []
    for order, (kind, (_, group, least, marks)) in enumerate(RULES.items()):
        if marks is None or any(m in (lower if kind == "assign" else text) for m in marks):
            found += [(m.start(), order, kind, m.end()) for m in _COMPILED[kind].finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text.as_py())]
                 for text in batch.column("content")]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("blob_id"), pa.array(found, kind)], ["blob_id", "spans"])


def scan_versions(versions: DataFrame, ledger_path: str, content_column: str = "text") -> DataFrame:
    """Add ``blob_id`` and the secrets' ``spans`` to every file version.

    Contents that the ledger at ``ledger_path`` lacks under the current rules
    are scanned and appended to it.  A null content reads as empty.  All rows
    and columns are kept (columns named like the two new ones are replaced);
    a content that occurs often is scanned once.
    """
    spark = versions.sparkSession
    content = F.coalesce(content_column, F.lit(""))
    blob_id = F.unhex(F.sha2(content.cast("binary"), 256))
    blobs = versions.select(blob_id.alias("blob_id"), content.alias("content")).dropDuplicates(["blob_id"])
    try:
        seen = spark.read.parquet(ledger_path).where(F.col("rules") == RULE_VERSION).select("blob_id")
        blobs = blobs.join(seen, "blob_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (blobs.mapInArrow(_scan, f"blob_id binary, spans {SPANS}").withColumn("rules", F.lit(RULE_VERSION))
     .write.mode("append").parquet(ledger_path))
    # Clean contents need no join; a retried append may list one twice.
    found = (spark.read.parquet(ledger_path).where((F.col("rules") == RULE_VERSION) & (F.size("spans") > 0))
             .select("blob_id", "spans").dropDuplicates(["blob_id"]))
    kept = versions.drop("blob_id", "spans").withColumn("blob_id", blob_id)
    return (kept.join(broadcast_if_small(found), "blob_id", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))).select(*kept.columns, "spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping secrets count as one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    state = F.aggregate(spans, start, lambda s, x: F.when(x["start"] >= s["at"], F.struct(
        F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)).alias("done"),
        x["end"].alias("at"))).otherwise(F.struct(s["done"].alias("done"), F.greatest(s["at"], x["end"]).alias("at"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scanned = scan_versions(documents, scratch_dir(spark, "blob-ledger"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    return scanned.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
