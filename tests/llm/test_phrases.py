"""Phrase mining against brute force on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from countlab.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, words int"
WORDS = ["the", "The", "of", "sea", "é", "x\x01y", "blue", "zz", "a", "_"]


def brute_force(rows, least=30, reported=2000):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[k:k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, *words] = (a, counts[lang, *words[:k]], counts[lang, *words[k:]], total[lang], score)
    dropped = {(lang, *words[s:s + size]) for lang, *words in found for size in range(2, len(words))
               for s in range(len(words) - size + 1)
               if 100 * counts[lang, *words] >= 80 * counts[lang, *words[s:s + size]]}
    result = []
    for lang in total:
        best = sorted(((-v[4], -v[0], " ".join(k[1:]).encode(), v) for k, v in found.items()
                       if k[0] == lang and k not in dropped))
        result += [(lang, rank, phrase.decode(), *v) for rank, (*_, phrase, v) in enumerate(best[:reported], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [("".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", " \t", ". ", "\n"]) for _ in range(rng.randint(1, 90))),
             rng.choice(["en", "en", "nl", None])) for _ in range(120)]
    made += [("deep blue sea at night", "en")] * 40 + [("of the " * 300, "en")]
    return made + [(None, "en"), ("", None), (" . ,", "fr")]


@pytest.mark.parametrize("range_bytes", [1500, phrases.RANGE_BYTES])
def test_equals_brute_force(spark, rows, range_bytes):
    documents = spark.createDataFrame([(k, text, lang, "clash", 1) for k, (text, lang) in enumerate(rows)], SCHEMA)
    found = sorted(map(tuple, phrases.collocations(documents, range_bytes=range_bytes).collect()))
    assert found == brute_force(rows)
    assert len(found) > 20


def test_quicksort_counts_every_prefix(monkeypatch):
    monkeypatch.setattr(phrases, "SORTED_AT_ONCE", 8)
    rng = np.random.default_rng(2)
    windows, counts = rng.integers(1, 5, (3000, 4)), rng.integers(1, 4, 3000)
    windows[:50, 2:] = phrases.END
    expected = Counter()
    for window, count in zip(windows.tolist(), counts.tolist()):
        expected.update({tuple(window[:k]): count for k in range(1, 5) if window[k - 1]})
    found = {tuple(windows[p, :length].tolist()): total for pointers, length, totals in phrases.frequent(windows, counts, 20)
             for p, total in zip(pointers, totals.tolist())}
    assert found == {phrase: n for phrase, n in expected.items() if n >= 20}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 3 * 10**15
    counts = spark.createDataFrame([("en", "a", 1, many), ("en", "b", 1, many), ("en", "a b", 2, many - 1),
                                    ("en", None, 0, 2 * many)], "lang string, phrase string, length int, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *args: counts)
    assert [r.score for r in phrases.collocations(counts).collect()] == [2_000_000 * (many - 1) // (2 * many)]
