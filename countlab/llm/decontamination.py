"""Find benchmark passages in documents, allowing for small edits.

Each benchmark item is cut into overlapping passages, so close together that
every quote of ``QUOTE_BYTES`` holds a whole one.  By the q-gram lemma, a text
region within k edits of a passage of length L shares at least
L - q + 1 - k * q of its q-grams, all near one diagonal.  Shared q-grams are
counted in overlapping bands of diagonals, first for whole items, then for the
passages of those that reach the bound; what is left is verified by an
alignment that stays inside the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.llm.textual import LOWER, WHITE_SPACE, mix, text_chunks

GRAM = 8
PASSAGE_BYTES = 60
STRIDE = 10
# Every quote of this length is found, wherever it was cut from an item.
QUOTE_BYTES = PASSAGE_BYTES + STRIDE - 1
EDIT_SHARE = 0.1
# Shorter items must be quoted word for word: an edit could make another phrase of them.
EDITED_BYTES = 40
# Still shorter items are everyday phrases rather than signs of a leak.
LEAST_BYTES = 20
# Benchmark text searched in one pass over the documents; more takes more passes.
PASS_BYTES = 16_000_000
FOLD = np.where(WHITE_SPACE, 32, LOWER).astype(np.uint8)
FILTER_BITS = 22
COUNTER_BITS = 20


class Passages(NamedTuple):
    items: np.ndarray    # item number of each passage
    starts: np.ndarray   # where each passage begins in ``text``
    lengths: np.ndarray
    edits: np.ndarray    # edit budget of each passage
    text: np.ndarray
    grams: np.ndarray    # sorted distinct q-grams
    first: np.ndarray    # first posting of each q-gram, with a last end
    place: np.ndarray    # postings: place in ``text``, and first passage of the item there
    head: np.ndarray
    present: np.ndarray  # filter over hashed q-grams


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    wide = data.astype(np.uint64)
    for step in (1, 2, 4):
        wide = wide[:-step] | (wide[step:] << np.uint64(8 * step))
    return wide


def cut_passages(texts: list[str]) -> Passages:
    """Index the passages of the items; items under ``LEAST_BYTES`` have none."""
    data, items, starts, lengths, places, heads, base = [], [], [], [], [], [], 0
    for number, text in enumerate(texts):
        folded = FOLD[np.frombuffer(text.strip().encode(), dtype=np.uint8)]
        if len(folded) < LEAST_BYTES:
            continue
        places.append(np.arange(base, base + len(folded) - GRAM + 1))
        heads.append(np.full(len(places[-1]), len(starts)))
        last = max(len(folded) - PASSAGE_BYTES, 0)
        for start in (*range(0, last, STRIDE), last):
            items.append(number)
            starts.append(base + start)
            lengths.append(min(PASSAGE_BYTES, len(folded)))
        data.append(folded)
        base += len(folded)
    starts, lengths = np.array(starts, dtype=np.int64), np.array(lengths, dtype=np.int64)
    text, place, head = (np.concatenate(x) if x else np.empty(0, dtype=kind)
                         for x, kind in ((data, np.uint8), (places, np.int64), (heads, np.int64)))
    found = _grams(text)[place] if len(text) else np.empty(0, dtype=np.uint64)
    order = np.argsort(found, kind="stable")
    grams, first = np.unique(found[order], return_index=True)
    present = np.zeros(1 << FILTER_BITS, dtype=bool)
    present[mix(grams) >> np.uint64(64 - FILTER_BITS)] = True
    edits = np.where(lengths < EDITED_BYTES, 0, lengths * EDIT_SHARE).astype(np.int64)
    return Passages(np.array(items, dtype=np.int64), starts, lengths, edits,
                    text, grams, np.append(first, len(found)), place[order], head[order], present)


def find_passages(data: np.ndarray, offsets: np.ndarray, known: Passages
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, passage and number of edits of every passage found in a run of texts."""
    none = (np.empty(0, dtype=np.int64),) * 3
    if len(data) < GRAM or not len(known.starts):
        return none
    data = FOLD[data]
    grams = _grams(data)
    hits = np.flatnonzero(known.present[mix(grams) >> np.uint64(64 - FILTER_BITS)])
    at = np.minimum(np.searchsorted(known.grams, grams[hits]), len(known.grams) - 1)
    rows = np.searchsorted(offsets, hits, side="right") - 1
    keep = (known.grams[at] == grams[hits]) & (hits + GRAM <= offsets[rows + 1])
    hits, at, rows = hits[keep], at[keep], rows[keep]
    counts = known.first[at + 1] - known.first[at]
    posting = np.repeat(known.first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    place, head, hit = known.place[posting], known.head[posting], np.repeat(np.arange(len(hits)), counts)
    # Bands are twice as wide as the edit budget and overlap by half, so every
    # alignment within the budget lies inside one of them.
    least = known.lengths - GRAM + 1 - known.edits * GRAM
    width = np.maximum(known.edits, 1)
    band = (hits[hit] - place + len(known.text)) // width[head]
    # Passages share no more than their item does.  Counters that several items
    # happen to use only let more through.
    counter = (mix(head.astype(np.uint64)) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64) + band
    shared = np.bincount(counter & ((1 << COUNTER_BITS) - 1), minlength=1 << COUNTER_BITS)
    beside = shared + np.maximum(np.roll(shared, 1), np.roll(shared, -1))
    keep = beside[counter & ((1 << COUNTER_BITS) - 1)] >= least[head]
    place, head, band, row = place[keep], head[keep], band[keep], rows[hit[keep]]
    # Every passage that holds the q-gram at this place.
    low = np.maximum(np.searchsorted(known.starts, place + GRAM - known.lengths[head]), head)
    counts = np.searchsorted(known.starts, place, side="right") - low
    passage = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    pairs, pair = np.unique(np.repeat(row, counts) * len(known.starts) + passage, return_inverse=True)
    key = pair * (1 << 32) + np.repeat(band, counts)
    key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
    row, passage = np.divmod(pairs[key >> 32], len(known.starts))
    keep = shared >= least[passage]
    key, row, passage = key[keep], row[keep], passage[keep]
    start = (key & 0xFFFFFFFF) * width[passage] - len(known.text) + known.starts[passage]
    needed = np.concatenate([_align(data, offsets, known, row[k:k + 2000], passage[k:k + 2000], start[k:k + 2000])
                             for k in range(0, len(key), 2000)]) if len(key) else np.empty(0, dtype=np.int64)
    close = needed <= known.edits[passage]
    return row[close], passage[close], needed[close]


def _align(data: np.ndarray, offsets: np.ndarray, known: Passages, row: np.ndarray, passage: np.ndarray,
           start: np.ndarray) -> np.ndarray:
    """Least edits that turn each passage into some region inside its band of diagonals.

    Where that exceeds the passage's budget, some larger number than the budget.
    """
    length, edits = known.lengths[passage], known.edits[passage]
    steps = np.arange(2 * int(edits.max()) + 1)
    cost = np.where(steps <= 2 * edits[:, None], 0, PASSAGE_BYTES)
    low, high = offsets[row][:, None], offsets[row + 1][:, None]
    first = known.starts[passage]
    result, left = np.full(len(row), PASSAGE_BYTES), np.arange(len(row))
    for i in range(int(length.max())):
        if i % 8 == 7:
            # Costs never fall from letter to letter, so these can't come back under the budget.
            within = (cost.min(axis=1) <= edits) & (length > i)
            cost, low, high, first, start, length, edits, left = (
                x[within] for x in (cost, low, high, first, start, length, edits, left))
            if not len(left):
                break
        at = start[:, None] + i + steps
        inside = (at >= low) & (at < high)
        letter = known.text[np.minimum(first + i, len(known.text) - 1)][:, None]
        same = inside & (data[np.clip(at, 0, len(data) - 1)] == letter)
        moved = cost + ~same
        moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(moved - steps, axis=1) + steps
        done = length == i + 1
        result[left[done]] = cost[done].min(axis=1)
    return result


def _search(known: Passages, passages_of: np.ndarray) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, data, offsets in text_chunks(batch.column(1)):
                row, passage, edits = find_passages(data, offsets, known)
                order = np.lexsort((edits, passage, row))
                row, passage, edits = row[order], passage[order], edits[order]
                # A passage may be seen in two bands; the better one counts.
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (passage[1:] != passage[:-1])
                found.append((first + row[new], known.items[passage[new]], edits[new]))
            row, item, edits = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in range(3))
            pair, first, count = np.unique(row * (1 << 32) + item, return_index=True, return_counts=True)
            item = pair & 0xFFFFFFFF
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(pair >> 32)), pa.array(item), pa.array(count),
                 pa.array(passages_of[item]),
                 pa.array(np.add.reduceat(edits, first) if len(first) else first)],
                ["id", "item", "passages_found", "passages", "edits"])
    return search


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text") -> DataFrame:
    """Benchmark items of which a document holds a passage, within a tenth of edits.

    Returns one row per document row and item: the document's id, the item's
    id, ``passages_found`` of the item's ``passages`` and the ``edits`` in those
    found.  Letter case of A-Z and kinds of white space don't matter.

    Every quote of at least ``QUOTE_BYTES`` is found, and every shorter item that
    is quoted whole.  Items under ``EDITED_BYTES`` must be quoted without edits,
    and those under ``LEAST_BYTES`` are everyday phrases and not searched.

    Null and empty texts hold nothing; null and empty items are not searched.  Repeated documents and repeated items are each reported.
    Rows with a null id are searched like any other.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("item_text")
                             ).where("item_text is not null")
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    passes, result = size // PASS_BYTES + 1, None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_text"), F.lit(passes)) == k).orderBy("item_id").collect()
        known = cut_passages([r["item_text"] for r in part])
        ids = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(part)],
                                    f"item long, {item_column} {items.schema['item_id'].dataType.simpleString()}")
        found = texts.mapInArrow(_search(known, np.bincount(known.items, minlength=len(part))),
                                 "id long, item long, passages_found long, passages long, edits long")
        found = found.join(F.broadcast(ids), "item").select(
            F.col("id").alias(id_column), item_column, "passages_found", "passages", "edits")
        result = found if result is None else result.union(found)
    return result


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
