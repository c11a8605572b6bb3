"""Exact Jaccard similarity join of texts on word shingles, by T-occurrence search.

Every shingle has an inverted list of the documents that hold it.  Two sets
that reach the threshold share at least T shingles, so the search may leave
out each document's T - 1 longest lists: a partner must still occur in one of
the short ones (DivideSkip with the largest number of skipped lists).  Spark's
shuffle merges the short lists; the long ones are probed by binary search in
the partner's sorted set, which gives the exact overlap.

Lists are ordered by how often their shingle occurs, so passages that many
documents share fall among the skipped lists.  Any order gives the same
result.  Documents with equal shingle sets are searched once, and pairs that
are already known to be in one component are not compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from countlab.llm.components import connected_components
from countlab.llm.staging import broadcast_if_small, small_batches, staged
from countlab.llm.textual import shingle_sets, slices

PERCENT = 80
SHINGLE_WORDS = 5
# Shingles with the longest lists, shipped to every task (16 bytes each).
LONG_LISTS = 1 << 18
LONG_LIST_DOCUMENTS = 64
# Shingle occurrences counted at a time when looking for long lists.
COUNTING_BLOCK = 1_500_000
# Groups above this size are compared in blocks, in numpy.
SMALL_GROUP = 64
BLOCK_ROWS = 1024
BUCKETS = 128


def _frequent(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(block: list[np.ndarray]) -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(block), return_counts=True)
            often = times >= 4
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)),
                                               pa.array(times[often])], ["shingle", "documents"])
        block, held = [], 0
        for batch in slices(batches):
            for shingles in shingle_sets(batch.column(0), size):
                block.append(shingles)
                held += len(shingles)
                if held >= COUNTING_BLOCK:
                    yield frequent(block)
                    block, held = [], 0
        if block:
            yield frequent(block)
    return count


def long_lists(texts: DataFrame, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and their document counts, at most ``LONG_LISTS``.

    A shingle is counted where it occurs in four documents of a block; rarer
    ones have short lists anyway.
    """
    counts = (texts.mapInArrow(_frequent(size), "shingle long, documents long")
              .groupBy("shingle").agg(F.sum("documents").alias("documents"))
              .where(F.col("documents") >= LONG_LIST_DOCUMENTS)
              .orderBy(F.desc("documents"), "shingle").limit(LONG_LISTS))
    with small_batches(texts.sparkSession):
        counts = counts.toArrow()
    shingles = counts["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], counts["documents"].to_numpy()[order]


def _signatures(size: int, percent: int, shingles: np.ndarray, documents: np.ndarray) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, ids, histograms, short, long = [], [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                n = len(found)
                scanned = n - -(-percent * n // 100) + 1 if n else 0
                length = np.zeros(n, dtype=np.int64)
                if len(shingles):
                    at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                    length = np.where(shingles[at] == found, documents[at], 0)
                first = np.argsort(length, kind="stable")[:scanned]
                counts.append(n)
                ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                buckets = np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=BUCKETS)
                histograms.append(np.minimum(buckets, 65535).astype("<u2").tobytes())
                short.append(found[first[length[first] == 0]].view(np.int64))
                long.append(found[first[length[first] > 0]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(histograms, pa.binary()), _lists(short), _lists(long)],
                ["id", "n_shingles", "set_id", "histogram", "short", "long"])
    return sign


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, BUCKETS).astype(np.int64)


def _may_reach(n_a, n_b, shared_at_most, percent: int, full) -> np.ndarray:
    enough = 100 * shared_at_most >= percent * (n_a + n_b - shared_at_most)
    return (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)) & (enough | full)


def _overlap_possible(percent: int) -> Callable:
    """Keep pairs whose hash histograms allow the threshold; never loses a link."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = _matrix(batch.column("histogram_a")), _matrix(batch.column("histogram_b"))
            full = (np.maximum(a, b) == 65535).any(axis=1)
            mask = _may_reach(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(),
                              np.minimum(a, b).sum(axis=1), percent, full)
            yield batch.select(["a", "b"]).filter(pa.array(mask))
    return keep


def _set_rows(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("hub", "part", "member")] + [pa.array(found, pa.binary())],
                ["hub", "part", "member", "shingles"])
    return sets


def _verify(percent: int) -> Callable:
    """Probe each member's sorted set with its hub's; rows come sorted, hubs first."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hub_sets = None, []
        for batch in slices(batches):
            links = []
            for hub, part, member, packed in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(packed, dtype=np.uint64)
                if (hub, part) != key:
                    key, hub_sets = (hub, part), []
                if member is None:
                    hub_sets.append(found)
                    continue
                for other in hub_sets:
                    few, many = sorted((found, other), key=len)
                    at = np.searchsorted(many, few)
                    shared = int((many[np.minimum(at, len(many) - 1)] == few).sum()) if len(many) else 0
                    if shared and 100 * shared >= percent * (len(few) + len(many) - shared):
                        links.append((hub, member))
                        break
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                             ["a", "b"])
    return verify


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold, by their exact overlap.

    ``shared`` is the most shingles that both have in their short lists.  With
    a common order of shingles, all others that they share are among the
    skipped lists of one of them, so their number has a bound.
    """
    # Sizes decide most pairs; only the others get to their histograms.
    sizes = broadcast_if_small(classes.select("node", "n_shingles"))
    possible = (pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
                .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                .where((F.col("shared") + F.ceil(percent * F.greatest("n_a", "n_b") / 100) - 1) * (100 + percent)
                       >= percent * (F.col("n_a") + F.col("n_b"))))
    possible = staged(possible.select("a", "b", "n_a", "n_b"), "possible-pairs")
    counts = classes.select("node", "histogram")
    wide = (counts.toDF("a", "histogram_a").join(broadcast_if_small(possible), "a")
            .join(counts.toDF("b", "histogram_b"), "b"))
    likely = staged(wide.mapInArrow(_overlap_possible(percent), "a long, b long"), "likely-pairs")
    # A hub's partners are dealt to parts of about 64, so none gathers in one task.
    parts = likely.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / 64).alias("parts"))
    dealt = staged(likely.join(parts, "a").select(
        F.col("a").alias("hub"), F.pmod(F.xxhash64("b"), "parts").alias("part"),
        F.col("b").alias("member")), "dealt-pairs")
    needed = dealt.select("hub", "part", F.lit(None).cast("long").alias("member")).distinct().union(dealt)
    needed = needed.withColumn("id", F.coalesce("member", "hub"))
    return (texts.join(broadcast_if_small(needed), "id")
            .select("hub", "part", "member", "text")
            .mapInArrow(_set_rows(size), "hub long, part long, member long, shingles binary")
            .repartition("hub", "part").sortWithinPartitions("hub", "part", F.asc_nulls_first("member"))
            .mapInArrow(_verify(percent), "a long, b long"))


def _block_pairs(percent: int) -> Callable:
    """Pairs of one large group that lie in different components and may reach the threshold."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = {c: table[c].to_numpy() for c in ("shingle", "node", "component", "n_shingles", "block", "few")}
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        counts = _matrix(table["histogram"].combine_chunks())
        hot = table["hot"].to_pylist()
        left, right = np.flatnonzero(column["block"] == one), np.flatnonzero(column["block"] == two)
        pairs = []
        for i in left:
            j = right[column["component"][right] != column["component"][i]]
            if one == two:
                j = j[column["node"][j] > column["node"][i]]
            n, size = column["n_shingles"], column["n_shingles"][i]
            j = j[100 * np.minimum(n[j], size) >= percent * np.maximum(n[j], size)]
            full = (np.maximum(counts[j], counts[i]) == 65535).any(axis=1)
            j = j[_may_reach(size, n[j], np.minimum(counts[j], counts[i]).sum(axis=1), percent, full)]
            own = set(hot[i])
            # A pair that shares several large groups is reported by one of them.
            for k in j:
                both = own.intersection(hot[k])
                if min(both) == column["shingle"][i]:
                    pairs.append((*sorted((column["node"][i], column["node"][k])),
                                  len(both) + min(column["few"][i], column["few"][k])))
        return pa.table({name: pa.array([p[at] for p in pairs], pa.int64())
                         for at, name in enumerate(("a", "b", "shared"))})
    return compare


def _remaining_pairs(shared: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose ends are still in different components."""
    known = components.toDF("node", "component")
    rows = (shared.join(known, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    split = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = staged(rows.join(split.where("low < high").select("shingle"), "shingle"), "split-groups")
    small = rows.where(F.col("size") <= SMALL_GROUP)
    other = small.select("shingle", F.col("node").alias("b"), F.col("component").alias("component_b"))
    pairs = (small.withColumnRenamed("node", "a").join(other, "shingle")
             .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("component_b")))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    large = rows.where(F.col("size") > SMALL_GROUP)
    hot = staged(large.groupBy("node").agg(F.sort_array(F.collect_set("shingle")).alias("hot")), "large-groups")
    for end in ("a", "b"):
        pairs = pairs.join(hot.select(F.col("node").alias(end), F.size("hot").alias(f"more_{end}")), end, "left")
    # What a pair shares in large groups isn't counted here, but can't be more than either has.
    pairs = pairs.select("a", "b", (F.col("shared") + F.least(
        F.coalesce("more_a", F.lit(0)), F.coalesce("more_b", F.lit(0)))).alias("shared"))
    few = small.groupBy("node").agg(F.count(F.lit(1)).alias("few"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    dealt = (large.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("one", F.least("block", "with")).withColumn("two", F.greatest("block", "with"))
             .join(hot, "node").join(classes.select("node", "n_shingles", "histogram"), "node")
             .join(few, "node", "left").withColumn("few", F.coalesce("few", F.lit(0))))
    return pairs.union(dealt.groupBy("shingle", "one", "two")
                       .applyInArrow(_block_pairs(percent), "a long, b long, shared long")
                       ).groupBy("a", "b").agg(F.max("shared").alias("shared"))


def jaccard_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Link texts whose shingle sets have ``100 * intersection >= percent * union``.

    Returns, for each row of ``documents``: the id (under its own name),
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null and empty texts, and texts of white space only, have no shingles and
    link with nothing.  Rows that share an id count as one document.  A row
    with a null id is returned, and never names a component.  Other columns of
    the input are ignored.  An empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shingles, counts = long_lists(texts.select("text"), size)
    signatures = staged(texts.mapInArrow(
        _signatures(size, percent, shingles, counts),
        "id long, n_shingles long, set_id binary, histogram binary, short array<long>, long array<long>"),
        "signatures")
    sets = signatures.where("n_shingles > 0 and id is not null").groupBy("set_id")
    classes = staged(sets.agg(F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                              F.first("histogram").alias("histogram")), "classes")

    def listed(lists: str) -> DataFrame:
        return sets.agg(F.min("id").alias("node"), F.first(lists).alias("shingles")).select(
            "node", F.explode("shingles").alias("shingle"))

    short, long = listed("short"), listed("long")
    group = Window.partitionBy("shingle")
    short = short.select("shingle", "node", F.min("node").over(group).alias("hub"),
                         F.count(F.lit(1)).over(group).alias("size"))
    # Lists known to be long are summed up before they meet, and joined with skew splitting.
    long = long.join(long.groupBy("shingle").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("size")),
                     "shingle").select("shingle", "node", "hub", "size")
    shared = staged(short.union(long).where("size > 1"), "shared-shingles")

    # First every document with the smallest id it shares a list with, then what that leaves apart.
    stars = (shared.where("node != hub").groupBy(F.col("hub").alias("a"), F.col("node").alias("b"))
             .agg(F.count(F.lit(1)).alias("shared")))
    links = staged(_verified(stars, classes, texts, size, percent), "star-links")
    components = connected_components(links)
    rest = _remaining_pairs(shared, classes, components, percent)
    rest = staged(_verified(rest, classes, texts, size, percent), "other-links")
    if not rest.isEmpty():
        components = connected_components(links.union(rest))
    named = (classes.select("set_id", "node").join(components, "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component")))
    return (signatures.select("id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on five-word shingles at 0.8."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
