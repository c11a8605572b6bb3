"""Best-fit packing of tokenised documents into training sequences.

The packing is bulk-synchronous.  Documents and gaps are ordered by size; the
documents of one size are matched together to the tightest gaps that hold
them, and a document's rank among those of its size decides which gap it gets.
The gaps shrink and the next size follows.  Documents of equal size are
interchangeable, so the sweep itself only needs the number of documents of
each size (never more numbers than a sequence has tokens); ranks and
placements are computed by Spark over all documents.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from countlab.llm.staging import broadcast_if_small, staged
from countlab.llm.token_counts import PRE_TOKEN, UNSETTLED, default_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")
# The fast encoder recurses over a run of white space.
LONG_RUN = re.compile(r"\s{50000}")
_encoders: dict[int, Encoder] = {}


class Encoder:
    """Token ids of a byte-level vocabulary, given as a tokenizer's JSON file.

    Most texts go through a faster encoder with the same vocabulary.  The tokenizer
    itself takes those that the two may treat differently: texts with control strings,
    with characters on which Unicode versions differ, or with very long runs of white
    space.
    """

    def __init__(self, content: str):
        parsed = json.loads(content)
        self.content, self.tokenizer = content, None
        # A vocabulary file shows every byte as a character: printable ones as they are, others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        control = [t["content"] for t in parsed["added_tokens"]]
        ranks = {bytes(byte[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items()
                 if token not in control}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.control = re.compile("|".join(map(re.escape, control)) or r"(?!)")

    def ids(self, text: str) -> np.ndarray:
        if (self.control.search(text) or not text.isascii() and UNSETTLED.search(text)
                or len(text) >= 50_000 and LONG_RUN.search(text)):
            self.tokenizer = self.tokenizer or Tokenizer.from_str(self.content)
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


def encoder(content: str) -> Encoder:
    """One encoder of a tokenizer file's content per Python process."""
    key = zlib.crc32(content.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(content)
    return _encoders[key]


def cut(tokens: int, capacity: int) -> np.ndarray:
    """Piece boundaries of a document: full pieces, preceded by the remainder."""
    first = tokens % capacity or capacity
    return np.concatenate([[0], np.arange(first, tokens + 1, capacity)]) if tokens > capacity else np.array([0, tokens])


def _tokenise(content: str, capacity: int, end_id: int) -> Callable:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).ids
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                bounds = cut(len(ids), capacity).tolist()
                for piece, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), task,
                                 int(seen[end - start])))
                    seen[end - start] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3,
                                                             pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])
    return pieces


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match sizes to gaps, largest first.

    ``counts`` has the number of documents of each size.  Returns runs
    (size, first rank, count, first sequence, offset): the documents of that
    size and those ranks go, one each, to consecutive sequences at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size of the gap: (first sequence, count)
    opened, runs = 0, []
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]

        def fill(gap: int, sequence: int, sequences: int, each: int) -> None:
            nonlocal rank, left
            for k in range(each if sequences else 0):
                runs.append((size, rank, sequences, sequence, capacity - gap + k * size))
                rank += sequences
            left -= sequences * each
            if sequences and gap > each * size:
                gaps[gap - each * size].append((sequence, sequences))

        for gap in sorted(g for g in gaps if g >= size):
            groups, each = gaps.pop(gap), gap // size
            while groups and left:
                sequence, sequences = groups.pop()
                full = min(sequences, left // each)
                fill(gap, sequence, full, each)
                partly = int(full < sequences and left > 0)
                fill(gap, sequence + full, partly, left)
                if sequences > full + partly:
                    groups.append((sequence + full + partly, sequences - full - partly))
            if groups:
                gaps[gap] += groups
            if not left:
                break
        each = capacity // size
        full, partly = left // each, int(left % each > 0)
        fill(capacity, opened, full, each)
        fill(capacity, opened + full, partly, left)
        opened += full + partly
    return runs


def _place(runs: np.ndarray) -> Callable:
    sizes, ranks, _, sequences, offsets = runs.T
    keys = sizes * (1 << 50) + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, size * (1 << 50) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return place


def pack_documents(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack every document's tokens, closed by ``end_id``, into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut; all their pieces but the
    first are full.  Returns one row per piece: ``doc_id``, ``piece``, its
    ``start`` and ``length`` in the document's tokens, ``ids_crc32`` of its ids
    as little-endian 32-bit numbers, ``sequence_id`` and its ``offset`` there.

    Null and empty texts hold the end token alone.  Repeated rows and rows
    with a null id are packed like any other.  ``vocabulary`` is the path of a
    byte-level tokenizer's JSON file; ids are those that it gives, a control
    string inside a text being one token.  Other columns are ignored; an empty table gives none.
    """
    content = Path(vocabulary or default_tokenizer()).read_text()
    pieces = staged(documents.select(F.col(id_column).cast("long"), F.col(text_column))
                    .mapInArrow(_tokenise(content, capacity, end_id), PIECES), "pieces")
    # A piece's rank among those of its length: those of earlier tasks, then its place in its own.
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(tasks.select("length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                   "piece-counts")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(best_fit(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    return (pieces.join(broadcast_if_small(tasks.drop("n")), ["length", "task"])
            .withColumn("rank", F.col("before") + F.col("place"))
            .mapInArrow(_place(runs), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 1024-token sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
