"""The tree of shared openings against brute force on small made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from countlab.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, path string, ends int"


def brute_force(conversations):
    members, children, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
                   leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                  for n in members)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over few different turns, so that they share openings; copies, long and empty ones."""
    rng = random.Random(4)
    turns = [("user", "hello  there"), ("user", "one\ttwo three"), ("assistant", ""), ("", "yes"), ("us", "erhello")]
    made = {k: tuple(rng.choice(turns) for _ in range(rng.randint(0, 6))) for k in range(150)}
    made |= {k: made[7] for k in range(200, 230)}
    made |= {k: (turns[1],) * (60 + k % 3) for k in range(300, 306)}
    return made


def columns(frame):
    return sorted(tuple(r) for r in frame.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect())


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, conversations, monkeypatch, small):
    if small:  # many ranges
        monkeypatch.setattr(prefix_tree, "TURNS_PER_RANGE", 40)
    rows = [(c, None if k == 0 else k, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", None, None)], SCHEMA).repartition(5)
    assert columns(prefix_tree.prefix_tree(turns, everyone)) == brute_force(conversations)


def test_empty_table(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
