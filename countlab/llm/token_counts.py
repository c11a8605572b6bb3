"""Token counts of texts under a byte-level vocabulary, without tokenising every word again.

A byte-level tokenizer first splits a text into pre-tokens (roughly, words with
the space before them) and then merges within each, so a text's count is the sum
over its pre-tokens.  The counts of frequent pre-tokens are broadcast as a hash
table of bounded size.  Each worker encodes the others itself and remembers them
in a bounded cache.  No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

TOKEN_LIMIT = 512
FREQUENT = 65_536          # entries of the broadcast table
SAMPLED_TEXTS = 2_000      # texts that it is drawn from; it only saves work, so any texts would do
CACHED = 500_000           # entries of a worker's own cache
LONGEST_KEPT = 64          # characters of the longest pre-token in either
WINDOW = 1 << 20           # characters split at once
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No pre-token runs from another character into white space.
BORDER = regex.compile(r"\S(?=\s)")
# Outside these ranges, Unicode versions differ on what is a letter, so the tokenizer splits such texts itself.
UNSETTLED = regex.compile(r"[^\u0000-ԯ֐-࡟ऀ-௿฀-⁯₠-ꞿ가-힣"
                          r"\U0001F000-\U0001FAFF]")
_counters: dict[int, TokenCounter] = {}


def default_tokenizer() -> str:
    """Tokenizer file of the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text, a window at a time."""
    start = 0
    while start < len(text):
        border = BORDER.search(text, start + WINDOW)
        end = border.end() if border else len(text)
        yield PRE_TOKEN.findall(text, start, end)
        start = end


class TokenCounter(dict):
    """Tokens of each frequent pre-token; others are encoded on demand and cached."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.cache: dict[str, int] = {}
        control = [regex.escape(t["content"]) for t in json.loads(tokenizer)["added_tokens"]]
        self.whole = regex.compile("|".join([UNSETTLED.pattern, *control]))

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, pre_token: str) -> int:
        count = self.cache.get(pre_token)
        if count is None:
            count = self.encoded(pre_token)
            if len(self.cache) >= CACHED:
                self.cache.clear()
            if len(pre_token) <= LONGEST_KEPT:
                self.cache[pre_token] = count
        return count

    def count(self, text: str) -> int:
        if self.whole.search(text):
            return self.encoded(text)
        return sum(sum(map(self.__getitem__, window)) for window in pre_tokens(text))


def _counter(tokenizer: str, frequent: dict[str, int]) -> TokenCounter:
    """One counter per Python process, so that its cache serves later tasks too."""
    key = zlib.crc32(repr(frequent).encode(), zlib.crc32(tokenizer.encode()))
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(tokenizer, frequent)
    return _counters[key]


def _most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            for window in pre_tokens(text.as_py()):
                seen.update(p for p in window if len(p) <= LONGEST_KEPT)
        if len(seen) > 8 * FREQUENT:
            seen = Counter(dict(seen.most_common(4 * FREQUENT)))
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in seen.most_common(FREQUENT)], pa.string())],
                                     ["pre_token"])


def frequent_lengths(texts: DataFrame, tokenizer: str) -> dict[str, int]:
    """Tokens of the most frequent pre-tokens in a sample of ``texts``, a table with one column."""
    text = F.col(texts.columns[0])
    one_in = max(texts.count() // SAMPLED_TEXTS, 1)
    sample = texts.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(one_in)) == 0)).limit(SAMPLED_TEXTS)
    rows = sample.mapInArrow(_most_frequent, "pre_token string").limit(FREQUENT).collect()
    encoder = TokenCounter(tokenizer, {})
    return {r.pre_token: encoder.encoded(r.pre_token) for r in rows}


def _count(shared, token_limit: int) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or _counter(*shared.value)
            texts = batch.column(1)
            tokens = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), tokens,
                 pc.greater(tokens, token_limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return counts


def count_tokens(documents: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``token_limit``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, read by the
    driver.  Counts equal that tokenizer's own, without added start and end
    tokens; control strings such as ``<|endoftext|>`` count as it takes them, as
    one token.

    Null texts count as empty: no bytes, no tokens.  Repeated rows and null ids
    stay.  Long texts are split a window at a time.  Other columns are ignored,
    whatever their names; an empty table gives none.
    """
    content = Path(tokenizer or default_tokenizer()).read_text()
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((content, frequent_lengths(rows.select("text"), content)))
    return rows.mapInArrow(_count(shared, token_limit),
                           "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
