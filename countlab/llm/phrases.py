"""Word phrases that occur together more often than their parts would suggest.

Every word of a text starts a window of up to four words, a suffix cut short.
Windows are dealt to tasks by their leading words: boundaries drawn from a sample
cut the sorted order of all windows into ranges of about equal size, so a common
leading word or word pair spreads over many tasks.  Each task orders pointers to its
windows by multikey quicksort, one word at a time.  The windows that equal the pivot
share a phrase, so their number is its count; parts with too few windows are dropped
unsorted.  Only phrases on a boundary occur in two ranges; their counts are added up.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from countlab.llm.staging import staged

LONGEST = 4                  # words of a window
LEAST_COUNT = 30
REPORTED = 2000              # phrases reported for each language
CONTAINED_PERCENT = 80       # a phrase goes if a longer one around it has this share of its count
RANGE_BYTES = 4 << 20        # text whose windows a task holds at once; they take some 60 times as much memory
SAMPLED_TEXTS = 2_000        # texts that the boundaries come from; only the balance depends on them
SORTED_AT_ONCE = 1 << 15     # parts of this size are finished by one plain sort
END = 0                      # stands for the missing words of a window at the end of a piece
PIECE_END = re.compile(r"[.,;:!?\n-\r]")
# Bytes of a text as they are compared: A-Z in lower case, tabs as spaces, ends of pieces as line ends.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[ord("\t")] = ord(" ")
FOLDED[[*map(ord, ".,;:!?"), *range(10, 14)]] = ord("\n")
ROUTED = "range int, lang string, words array<string>, codes array<int>, counts array<int>"


def blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[str, str]]:
    """Texts by language, joined up to ``length`` characters in all; longer ones are cut where a piece ends."""
    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            start = 0
            while start < len(text):
                end = PIECE_END.search(text, start + length)
                part = text[start:end.start() if end else None]
                held.setdefault(lang, []).append(part)
                start = end.end() if end else len(text)
                size += len(part)
                if size >= length:
                    yield from ((of, "\n".join(parts)) for of, parts in held.items())
                    held, size = {}, 0
    yield from ((of, "\n".join(parts)) for of, parts in held.items())


def windows_of(block: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Sorted words, distinct windows in order, and their counts; words are numbered from 1."""
    letters = FOLDED[np.frombuffer(block.encode(), np.uint8)]
    inside = (letters != ord(" ")) & (letters != ord("\n"))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    encoded = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[inside])).dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(1, len(order) + 1)
    words = number[encoded.indices.to_numpy()]
    piece = np.searchsorted(np.flatnonzero(letters == ord("\n")), starts)
    windows = np.full((len(words), LONGEST), END, np.int32)
    windows[:, 0] = words
    for k in range(1, LONGEST):
        windows[:-k, k] = np.where(piece[k:] == piece[:-k], words[k:], END)
    pairs = windows[:, ::2].astype(np.int64) << 32 | windows[:, 1::2]
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    windows = windows[order]
    first = np.flatnonzero(np.concatenate([[len(words) > 0], (windows[1:] != windows[:-1]).any(axis=1)]))
    counts = np.diff(np.concatenate([first, [len(words)]]))
    return encoded.dictionary.take(pa.array(np.argsort(number))).to_pylist(), windows[first], counts


def place(boundary: tuple[str, ...], words: list[str], windows: np.ndarray) -> int:
    """Number of windows before a boundary of up to three words."""
    low, high = 0, len(windows)
    for k, word in enumerate(boundary):
        at = bisect_left(words, word)
        column = windows[low:high, k]
        if at == len(words) or words[at] != word:
            return low + int(np.searchsorted(column, at + 1))
        low, high = (low + int(np.searchsorted(column, at + 1, side)) for side in ("left", "right"))
    return low


def _sample(ranges: int, range_bytes: int, every: int) -> Callable:
    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[tuple[str, ...]] = []
        start = 0
        for lang, block in blocks(batches, range_bytes):
            words, windows, _ = windows_of(block)
            names = ["", *words]
            seen += [(lang, *(names[c] for c in w if c != END)) for w in windows[start::every, :3].tolist()]
            start = (start - len(windows)) % every
        seen.sort()
        found = sorted({seen[k * len(seen) // ranges] for k in range(1, ranges)} if seen else set())
        yield pa.RecordBatch.from_arrays([pa.array(map(list, found), pa.list_(pa.string()))], ["boundary"])
    return boundaries


def _route(boundaries: list[tuple[str, ...]], range_bytes: int) -> Callable:
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in blocks(batches, range_bytes):
            first = bisect_left(boundaries, (lang,))
            own = [b[1:] for b in boundaries[first:bisect_left(boundaries, (lang + "\0",))]]
            words, windows, counts = windows_of(block)
            cuts = [0, *(place(b, words, windows) for b in own), len(windows)]
            for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                if start == end:
                    continue
                used, codes = np.unique(windows[start:end].T, return_inverse=True)
                codes = codes.ravel() + int(used[0] != END)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + k], pa.int32()), pa.array([lang]),
                     pa.array([[words[c - 1] for c in used.tolist() if c != END]], pa.list_(pa.string())),
                     pa.array([codes], pa.list_(pa.int32())), pa.array([counts[start:end]], pa.list_(pa.int32()))],
                    ["range", "lang", "words", "codes", "counts"])
    return routed


def frequent(windows: np.ndarray, counts: np.ndarray, least: int
             ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Phrases that occur ``least`` times: pointers to windows that start with them, their length, their counts."""
    parts = [(np.arange(len(windows)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if counts[pointers].sum() < least:
            continue
        if len(pointers) <= SORTED_AT_ONCE:
            pointers = pointers[np.lexsort(windows[pointers, depth:].T[::-1])]
            new = np.zeros(len(pointers), bool)
            new[0] = True
            for length in range(depth + 1, LONGEST + 1):
                word = windows[pointers, length - 1]
                new[1:] |= word[1:] != word[:-1]
                first = np.flatnonzero(new)
                totals = np.add.reduceat(counts[pointers], first)
                kept = (totals >= least) & (word[first] != END)
                yield pointers[first[kept]], length, totals[kept]
            continue
        word = windows[pointers, depth]
        pivot = np.sort(word[[0, len(word) // 2, -1]])[1]
        parts += [(pointers[word < pivot], depth), (pointers[word > pivot], depth)]
        equal = pointers[word == pivot]
        total = counts[equal].sum()
        if pivot != END and total >= least:
            yield equal[:1], depth + 1, np.array([total])
            if depth + 1 < LONGEST:
                parts.append((equal, depth + 1))


def _count(boundaries: list[tuple[str, ...]], least: int) -> Callable:
    def phrases(table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        found: list[tuple[str, str | None, int, int]] = []
        for lang in pc.unique(table["lang"]).to_pylist():
            rows = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            encoded = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
            words, numbers = encoded.dictionary.to_pylist(), encoded.indices.to_numpy() + 1
            windows, start = [], 0
            for size, codes in zip(pc.list_value_length(rows["words"]).to_pylist(), rows["codes"]):
                own = np.concatenate([np.array([END], np.int32), numbers[start:start + size]])
                windows.append(own[codes.values.to_numpy().reshape(LONGEST, -1)].T)
                start += size
            windows = np.concatenate(windows)
            counts = pc.list_flatten(rows["counts"]).to_numpy().astype(np.int64)
            found.append((lang, None, 0, int(counts.sum())))
            shared = {b[1:k] for b in boundaries[max(number - 1, 0):number + 1] if b[0] == lang
                      for k in range(2, len(b) + 1) if k <= 3}
            for phrase in shared:
                here = np.ones(len(windows), bool)
                for k, word in enumerate(phrase):
                    here &= windows[:, k] == (words.index(word) + 1 if word in words else -1)
                found.append((lang, " ".join(phrase), len(phrase), int(counts[here].sum())))
            for pointers, length, totals in frequent(windows, counts, least):
                for codes, total in zip(windows[pointers, :length].tolist(), totals.tolist()):
                    phrase = tuple(words[c - 1] for c in codes)
                    if phrase not in shared:
                        found.append((lang, " ".join(phrase), length, total))
        columns = zip(*found)
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                        ["lang", "phrase", "length", "f"])
    return phrases


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every phrase of one to four words that occurs ``least`` times, with its count ``f``.

    Rows with a null ``phrase`` hold the number of all words of a language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    size = texts.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    one_in = max(size["rows"] // SAMPLED_TEXTS, 1)
    ranges = (size["bytes"] or 0) // range_bytes + 1
    boundaries = []
    if ranges > 1:
        # About 200 windows for each range; a word takes some six bytes.
        every = max(size["bytes"] // one_in // 6 // (200 * ranges), 1)
        sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0).limit(SAMPLED_TEXTS)
        boundaries = [tuple(r.boundary) for r in sample.mapInArrow(
            _sample(ranges, range_bytes, every), "boundary array<string>").collect()]
    routed = texts.mapInArrow(_route(boundaries, range_bytes), ROUTED)
    counted = routed.groupBy("range").applyInArrow(
        _count(boundaries, least), "lang string, phrase string, length int, f long")
    total = counted.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))
    return staged(total.where((F.col("f") >= least) | F.col("phrase").isNull()), "phrases")


def _words(first: str, count: str) -> F.Column:
    return F.expr(f"array_join(slice(words, {first}, {count}), ' ')")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED,
                 contained_percent: int = CONTAINED_PERCENT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends; phrases
    don't cross a cut.  A phrase that occurs ``a`` times is cut in two where its parts,
    occurring ``l`` and ``r`` times, explain it best; its ``score`` is 2,000,000 a / (l + r),
    rounded down.  Phrases that mostly occur inside one longer phrase are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the language's words.

    Null and empty texts hold no words; a null ``lang`` reads ``und``.  Repeated rows
    count each time.  Long texts are cut where a piece ends.  Other columns are
    ignored; an empty table gives none.

    Every task that reads texts sends a part to every range, so for more than some
    100 GB raise ``range_bytes`` as far as executors have memory.
    """
    counts = phrase_counts(documents, least, range_bytes)
    phrases = counts.where(F.col("phrase").isNotNull()).select("lang", "phrase", "f")
    candidates = (counts.where("length > 1").withColumnRenamed("f", "a")
                  .withColumn("words", F.split("phrase", " ")))
    cuts = (candidates.withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
            .select("lang", "phrase", "a", "k", _words("1", "k").alias("first"), _words("k + 1", "length").alias("rest"))
            .join(phrases.toDF("lang", "first", "l"), ["lang", "first"])
            .join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (l + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inside = (candidates.where("length > 2").withColumnRenamed("a", "around")
              .withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
              .withColumn("start", F.explode(F.expr("sequence(1, length - size + 1)")))
              .groupBy("lang", _words("start", "size").alias("phrase")).agg(F.max("around").alias("around")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        f"around is null or 100 * cast(around as decimal(20)) < {contained_percent} * cast(a as decimal(20))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= reported)
            .join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
