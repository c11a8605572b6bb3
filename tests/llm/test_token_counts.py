"""Token counts against the tokenizer itself."""

import pytest
from tokenizers import Tokenizer

from countlab.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string"
ODD = [None, "", " ", "\n\n  \t x", "It's they'LL  we've'", "end<|endoftext|> of <|endoftext|>", "a<|endoftext|", "éé　ñ ١٢ ½",
       "౜ new letter \U000323b0", "smile \U0001f600\U0001f9ff", "word " * 700, "word " * 700, "﻿x​ \x85y"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_counts.default_tokenizer())


def expected(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_tokenizers(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 5)
    rows = [(k, text, "clash") for k, text in enumerate(ODD)] + [(None, "no id", None)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in found), key=str) == sorted(
        ((k, len((t or "").encode()), n := expected(tokenizer, t), n > 512) for k, t, _ in rows), key=str)


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_in_small_windows(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW", 7)
    monkeypatch.setattr(token_counts, "CACHED", 3)
    with open(token_counts.default_tokenizer()) as file:
        counter = token_counts.TokenCounter(file.read(), {})
    for text in [t for t in ODD if t] + ["x" * 3000 + " " * 1_000_000 + "y  z", "\n a\n\n b  \n"]:
        assert counter.count(text) == expected(tokenizer, text)


def test_settled_characters_are_split_like_the_tokenizer(tokenizer):
    settled = [c for c in map(chr, [*range(0xD800), *range(0x1F000, 0x1FB00)]) if not token_counts.UNSETTLED.match(c)]
    for start in range(0, len(settled), 500):
        for before in "a1!":
            text = "".join(f"{before}{c}\n" for c in settled[start:start + 500])
            assert [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == [
                m.span() for m in token_counts.PRE_TOKEN.finditer(text)]
