"""Personal data in texts: fixed patterns plus a conditional random field.

The patterns find well-formed e-mail and IP addresses, payment cards and phone
numbers.  A linear-chain CRF over the shapes of words, trained from a small
table labelled by those patterns, also marks similar spans that they miss.
Words without a digit or ``@`` are never personal data here, so the chain is
decoded over the runs of other words, many at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from countlab.llm.secrets import SPANS, span_list
from countlab.llm.textual import WHITE_SPACE, text_chunks, word_spans

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
# Kind of a span that only the random field marks.
LEARNED_KINDS = tuple(f"likely_{kind}" for kind in KINDS)
LABELLED_RUNS = 2000
SAMPLE_DOCUMENTS = 20_000
FEATURES = 1 << 14
EPOCHS = 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A failed match can't start anew inside the same digits, so only a run's start is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = np.isin(np.arange(256), [*b"0123456789@"])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every match holds one ``@``, so each is grown from there in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of well-formed personal data, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


def telling_runs(column: pa.Array) -> Iterator[tuple[int, list[list[tuple[int, int]]]]]:
    """For each text that has any: its runs of words with a digit or ``@``, as code point spans."""
    for first, data, offsets in text_chunks(column):
        starts, ends, rows = word_spans(data, offsets, WHITE_SPACE)
        telling = np.concatenate([[0], np.cumsum(_TELLING[data])])
        words = np.flatnonzero(telling[ends] > telling[starts])
        if not len(words):
            continue
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        rows, origin = rows[words], points[offsets[rows[words]]]
        spans = np.stack([points[starts[words]] - origin, points[ends[words]] - origin], axis=1).tolist()
        new = np.concatenate([[True], (np.diff(words) > 1) | (np.diff(rows) > 0)])
        bounds = [*np.flatnonzero(new).tolist(), len(words)]
        row, runs = int(rows[0]), []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if rows[a] != row:
                yield first + row, runs
                row, runs = int(rows[a]), []
            runs.append([tuple(s) for s in spans[a:b]])
        yield first + row, runs


def shape(word: str) -> str:
    """``Abc-12`` becomes ``Aaa-99``; long words keep their first and last 12 characters."""
    word = word if len(word) <= 24 else word[:12] + word[-12:]
    return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", word)))


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features of each word of a run: its shape, and those around it."""
    shapes = ["<", *map(shape, words), ">"]
    short = [re.sub(r"(.)\1+", r"\1", s) for s in shapes]
    return np.array([[zlib.crc32(f"{k}{value}".encode()) % FEATURES for k, value in enumerate((
        shapes[i], short[i], short[i][:2], short[i][-2:], short[i - 1] + " " + short[i],
        short[i] + " " + short[i + 1], min(len(words[i - 1]), 24)))] for i in range(1, len(words) + 1)])


class RandomField(NamedTuple):
    emissions: np.ndarray    # FEATURES x labels
    transitions: np.ndarray  # from label, to label; before and after a run stands "other"


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (np.log(np.exp(values - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def train_field(runs: list[tuple[list[str], list[str]]], epochs: int = EPOCHS, rate: float = 0.3) -> RandomField:
    """Fit by adaptive gradient steps on the likelihood of each labelled run."""
    count = len(LABELS)
    emissions, transitions = np.zeros((FEATURES, count)), np.zeros((count, count))
    seen_e, seen_t = np.full_like(emissions, 1e-3), np.full_like(transitions, 1e-3)
    examples = [(word_features(words), np.array([0, *map(LABELS.index, labels), 0])) for words, labels in runs]
    for _ in range(epochs):
        for features, labels in examples:
            score = emissions[features].sum(axis=1)
            forward, backward = [transitions[0] + score[0]], [transitions[:, 0]]
            for row in score[1:]:
                forward.append(_log_sum(forward[-1][:, None] + transitions, 0) + row)
            for row in score[:0:-1]:
                backward.append(_log_sum(transitions + row + backward[-1], 1))
            forward, backward = np.array(forward), np.array(backward[::-1])
            total = _log_sum(forward[-1] + transitions[:, 0], 0)
            gradient = np.exp(forward + backward - total)
            change = np.zeros_like(transitions)
            change[0] += gradient[0]
            change[:, 0] += gradient[-1]
            for k in range(1, len(score)):
                change += np.exp(forward[k - 1][:, None] + transitions + score[k] + backward[k] - total)
            np.subtract.at(change, (labels[:-1], labels[1:]), 1)
            gradient[np.arange(len(score)), labels[1:-1]] -= 1
            step = np.repeat(gradient, features.shape[1], axis=0)
            at = features.ravel()
            np.add.at(seen_e, at, step ** 2)
            np.subtract.at(emissions, at, rate * step / np.sqrt(seen_e[at]))
            seen_t += change ** 2
            transitions -= rate * change / np.sqrt(seen_t)
    return RandomField(emissions, transitions)


def decode(runs: list[np.ndarray], field: RandomField) -> list[np.ndarray]:
    """Best labels of each run of word features (Viterbi), all runs side by side."""
    if not runs:
        return []
    order = sorted(range(len(runs)), key=lambda k: -len(runs[k]))
    lengths = np.array([len(runs[k]) for k in order])
    firsts = np.cumsum(lengths) - lengths
    score = field.emissions[np.concatenate([runs[k] for k in order])].sum(axis=1)
    best = field.transitions[0] + score[firsts]
    came = []
    for step in range(1, int(lengths[0])):
        going = int(np.searchsorted(-lengths, -step))  # runs longer than ``step`` come first
        paths = best[:going, :, None] + field.transitions
        came.append(paths.argmax(axis=1))
        best[:going] = paths.max(axis=1) + score[firsts[:going] + step]
    label = (best + field.transitions[:, 0]).argmax(axis=1)
    labels = np.empty(len(score), dtype=np.int64)
    for step in range(int(lengths[0]) - 1, -1, -1):
        going = int(np.searchsorted(-lengths, -step))
        labels[firsts[:going] + step] = label[:going]
        if step:
            label[:going] = came[step - 1][np.arange(going), label[:going]]
    result = [labels[:0]] * len(runs)
    for k, first, length in zip(order, firsts, lengths):
        result[k] = labels[first:first + length]
    return result


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, labels = [], []
        for row, runs in telling_runs(batch.column(0)):
            text = batch.column(0)[row].as_py()
            found = find_patterns(text)
            for run in runs:
                words.append([text[a:b] for a, b in run])
                labels.append([next((kind for kind, s, e in found if s < b and a < e), "other") for a, b in run])
        kind = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(words, kind), pa.array(labels, kind)], ["words", "labels"])


def labelled_runs(documents: DataFrame, text_column: str = "text", runs: int = LABELLED_RUNS,
                  sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """A small table of word runs with their labels, at most ``runs``.

    They come from about ``sample_documents`` documents, chosen by a hash of
    their text, and are labelled by the fixed patterns.
    """
    share = min(1.0, sample_documents / max(documents.count(), 1))
    chosen = documents.select(text_column).where(F.pmod(F.xxhash64(text_column), F.lit(1 << 20)) <= share * (1 << 20))
    return (chosen.mapInArrow(_label, "words array<string>, labels array<string>")
            .where(F.size("words") <= 50).distinct().orderBy(F.xxhash64("words"), "words").limit(runs))


def _mark(field: RandomField) -> Callable:
    def mark(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            result: list[list[tuple[str, int, int]]] = [[] for _ in range(len(column))]
            where, features = [], []
            for row, runs in telling_runs(column):
                text = column[row].as_py()
                result[row] = find_patterns(text)
                for run in runs:
                    where.append((row, text, run))
                    features.append(word_features([text[a:b] for a, b in run]))
            added: dict[int, list[tuple[int, int, int]]] = {}
            for (row, text, run), labels in zip(where, decode(features, field)):
                cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    start, end = run[a][0], run[b - 1][1]
                    while start < end and text[start] in "(<[\"'":
                        start += 1
                    while start < end and text[end - 1] in ".,;:!?)>]\"'":
                        end -= 1
                    if labels[a] and start < end:
                        added.setdefault(row, []).append((int(labels[a]), start, end))
            for row, spans in added.items():
                taken = sorted((s, e) for _, s, e in result[row])
                starts = np.array([s for s, _ in taken])
                reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
                for label, start, end in sorted(spans):
                    before = int(np.searchsorted(starts, end))
                    if not before or reach[before - 1] <= start:
                        result[row].append((LEARNED_KINDS[label - 1], start, end))
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in result],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
    return mark


def personal_data(text: Column, field: RandomField) -> Column:
    """Spans of personal data in a text, by kind, then start; ends are exclusive.

    Spans that only the random field marks have kinds of their own and never
    overlap the others.  Null and empty texts have none.
    """
    return F.arrow_udf(_mark(field), SPANS)(text)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    field = train_field([(r["words"], r["labels"]) for r in labelled_runs(documents).collect()])

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return documents.select("doc_id", personal_data(F.col("text"), field).alias("found")).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(of(*KINDS)).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"))
