"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random hyperplanes and sorts the vectors by the bits that say
on which side of each they lie; similar vectors tend to stand close together.
Every vector is compared with those in a window around it.  How many leading
bits it shares with the ends of its window tells how likely the pass was to find
a neighbour at the threshold.  Vectors go through more passes, with wider
windows, until that chance is high enough for each, so it holds at any size and
where many vectors lie close together.  Links found join vectors into
components; inside a component all links are then counted exactly, in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.llm.components import connected_components
from countlab.llm.staging import staged

COSINE = 0.9
WINDOW = 32
WIDEST_WINDOW = 1024
# So few vectors are compared each with each once they have gone through a first round.
LAST_ROWS = 4096
HASH_BITS = 48
FOUND = 0.97
# A vector at the rim of a dense region overrates its passes: those that part it from the region
# leave few vectors around it, but part it from its neighbours there too.
MARGIN = 2
PASSES_AT_ONCE = 8
BLOCK_ROWS = 1024


def _planes(number: int, size: int) -> np.ndarray:
    return np.random.default_rng(number).standard_normal((size, HASH_BITS))


def _agreement(vectors: np.ndarray, which: np.ndarray, cosine: float) -> np.ndarray:
    """Chance that a neighbour at the threshold lies on the same side of the first 0, 1, 2... planes.

    The farther a vector is from a plane, the less likely the plane parts the two.
    """
    at = np.linspace(0, 6, 601)
    same_side = [NormalDist().cdf(x) for x in at]
    chance = np.ones((len(vectors), HASH_BITS + 1), dtype=np.float32)
    for k in np.unique(which):
        own = which == k
        reach = np.abs(vectors[own] @ _planes(k, vectors.shape[1])) * cosine / math.sqrt(max(1 - cosine ** 2, 1e-12))
        chance[own, 1:] = np.cumprod(np.interp(reach, at, same_side), axis=1)
    return chance


def _missed(order: np.ndarray, which: np.ndarray, agreement: np.ndarray, linked: np.ndarray, window: int) -> np.ndarray:
    """Logarithm of the chance that a pass missed a neighbour at the threshold, for each sorted row.

    ``linked`` tells which rows link with the one ``window`` after them.  A
    neighbour outside the window shares no more leading bits than the window's
    end does.  If that end is a link itself, the vectors around are of one group,
    which many other links hold together.
    """
    rows = np.arange(len(order))
    shared = np.zeros(len(order), dtype=np.int64)
    for step in (window, -window):
        # Beyond the first and last row, other tasks may hold more rows of the pass.
        end = np.clip(rows + step, np.searchsorted(which, which), np.searchsorted(which, which, side="right") - 1)
        bits = HASH_BITS + 1 - np.frexp((order ^ order[end]).astype(np.float64))[1]
        joined = np.zeros(len(order), dtype=bool)
        joined[slice(None, len(linked)) if step > 0 else slice(len(order) - len(linked), None)] = linked
        shared = np.maximum(shared, np.where(joined, 0, bits))
    return np.log(np.maximum(1 - agreement[rows, np.minimum(shared, HASH_BITS)].astype(np.float64), 1e-9))


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors, and a fingerprint that equal directions share; null if there is no direction."""
    for batch in batches:
        units, prints = [], []
        for vector in batch.column(1).to_pylist():
            unit = np.array([np.nan if x is None else x for x in vector or [0.0]], dtype=np.float64)
            size = np.abs(unit).max() if len(unit) and np.isfinite(unit).all() else 0
            if size > 0:
                unit = unit / size  # first, so that squares neither overflow nor vanish
                unit = unit / np.sqrt(unit @ unit) + 0.0
                units.append(unit)
                prints.append(hashlib.blake2b(unit.tobytes(), digest_size=16).digest())
            else:
                units.append(None)
                prints.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.list_(pa.float64())),
                                          pa.array(prints, pa.binary())], ["id", "unit", "print"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _hashes(passes: range) -> Callable:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("unit"))
            for k in passes:
                order = (vectors @ _planes(k, vectors.shape[1]) > 0) @ (1 << np.arange(HASH_BITS)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(order), k, dtype=np.int32)), pa.array(order.astype(np.int64)),
                     batch.column("node"), batch.column("unit")], ["pass", "order", "node", "unit"])
    return hashes


def _neighbours(cosine: float, window: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, which, vectors = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32), None
        seen, linked = [], [np.empty(0, dtype=bool)]
        for batch in batches:
            if not batch.num_rows:
                continue
            old, new = len(nodes), _matrix(batch.column("unit"))
            nodes = np.append(nodes, batch.column("node").to_numpy())
            which = np.append(which, batch.column("pass").to_numpy())
            vectors = new if vectors is None else np.concatenate([vectors, new])
            seen.append([*(batch.column(c).to_numpy() for c in ("node", "order", "pass")),
                         _agreement(new, batch.column("pass").to_numpy(), cosine)])
            left, right = [], []
            for step in range(1, min(window, len(nodes) - 1) + 1):
                first = max(old - step, 0)
                a, b = slice(first, len(nodes) - step), slice(first + step, None)
                close = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine) & (which[a] == which[b])
                left.append(nodes[a][close])
                right.append(nodes[b][close])
                if step == window:
                    linked.append(close)
            a, b = (pa.array(np.concatenate(x or [nodes[:0]])) for x in (left, right))
            yield pa.RecordBatch.from_arrays([a, b, pa.nulls(len(a), pa.float64())], ["a", "b", "missed"])
            nodes, which, vectors = nodes[-window:], which[-window:], vectors[-window:]
        if seen:
            node, order, which, agreement = (np.concatenate(x) for x in zip(*seen))
            missed = _missed(order, which, agreement, np.concatenate(linked), window)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.nulls(len(node), pa.int64()), pa.array(missed)],
                                             ["a", "b", "missed"])
    return compare


def _count_links(cosine: float) -> Callable:
    """Links between the two blocks of each group; rows come sorted by group, then block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
            sides = [[r for r in rows if r[1] == side] for side in (rows[0][0][1], rows[0][0][2])]
            vectors = [np.array([r[4] for r in side]) for side in sides]
            if not (sides[0] and sides[1]):
                return
            close = vectors[0] @ vectors[1].T >= cosine
            if rows[0][0][1] == rows[0][0][2]:
                np.fill_diagonal(close, False)
            else:
                yield from zip((r[2] for r in sides[1]), (np.array([r[3] for r in sides[0]]) @ close).tolist())
            yield from zip((r[2] for r in sides[0]), (close @ np.array([r[3] for r in sides[1]])).tolist())

        key, rows = None, []
        for batch in batches:
            found = []
            for component, one, two, *row in zip(*(batch.column(c).to_pylist() for c in (
                    "component", "one", "two", "block", "node", "copies", "unit"))):
                if (component, one, two) != key:
                    found += links(rows) if rows else ()
                    key, rows = (component, one, two), []
                rows.append((key, *row))
            yield _counts(found)
        yield _counts(list(links(rows)) if rows else [])
    return count


def _counts(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                                      ["node", "links"])


def _links(nodes: DataFrame, cosine: float, window: int, found: float) -> DataFrame:
    """Pairs of close vectors, from as many passes as each vector needs."""
    spark = nodes.sparkSession
    open_nodes, links, first = nodes.select("node", "unit", F.lit(0.0).alias("missed")), None, 0
    while (count := open_nodes.count()) > 1 or links is None:
        last = first > 0 and count <= LAST_ROWS
        passes = range(first, first + (1 if last else PASSES_AT_ONCE))
        window = count if last else window
        hashed = open_nodes.select("node", "unit").mapInArrow(
            _hashes(passes), "pass int, order long, node long, unit array<double>")
        # Tasks hold many windows each, since none reaches into the next task.
        tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), count * len(passes) // (8 * window) + 1)
        dealt = hashed.repartition(1) if last else hashed.repartitionByRange(tasks, "pass", "order")
        seen = staged(dealt.sortWithinPartitions("pass", "order", "node")
                      .mapInArrow(_neighbours(cosine, window), "a long, b long, missed double"), "near-vectors")
        near = seen.where("b is not null").select("a", "b").distinct()
        links = near if links is None else links.union(near)
        if last:
            break
        missed = seen.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("missed").alias("more"))
        open_nodes = staged(open_nodes.join(missed, "node").withColumn("missed", F.col("missed") + F.col("more"))
                            .where(F.col("missed") > MARGIN * math.log(1 - found)).drop("more"), "open-vectors")
        first, window = passes.stop, min(2 * window, max(window, WIDEST_WINDOW))
    return links


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           cosine: float = COSINE, window: int = WINDOW, found: float = FOUND) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``; one row per row of ``vectors``.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own).

    No link is below the threshold; a pair at the threshold is found with a
    chance of about ``found``, closer pairs more surely.  Null, empty and zero
    vectors, and those with null or non-finite parts, link with nothing.
    All vectors must have one length.  Vectors of equal direction are compared
    once.  Rows that repeat an id with the same vector count as copies.
    """
    units = staged(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column))
                   .mapInArrow(_unit, "id long, unit array<double>, print binary"), "unit-vectors")
    nodes = staged(units.where("print is not null and id is not null").groupBy("print").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "directions")
    components = connected_components(_links(nodes, cosine, window, found))
    members = components.union(components.select(F.col("component").alias("node"), "component").distinct()).distinct()
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    counted = (nodes.join(members.join(blocks, "component"), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("one", F.least("block", "with")).withColumn("two", F.greatest("block", "with"))
               .repartition("component", "one", "two").sortWithinPartitions("component", "one", "two", "block")
               .mapInArrow(_count_links(cosine), "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    facts = (nodes.select("print", "node", "copies").join(members, "node", "left").join(counted, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "id")
    return units.select("id", "print").join(facts, "print", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
