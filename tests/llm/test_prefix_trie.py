"""The trie of shared beginnings equals one that plain Python builds. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from relgraph.llm.prefix_trie import build_prefix_trie, end_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]] += 1
    for start, convs in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not children[start]
            saved[start[:depth]] += (len(convs) - 1) * len(start[-1][1].encode()) if start else 0
    return sorted((
        min(convs), len(start), min(members[start[:-1]]) if start else -1, len(convs), children[start], leaves[start], saved[start],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(start)).encode()).hexdigest(),
    ) for start, convs in members.items())


def rows_of(trie) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in end_digests(trie).select(COLUMNS).collect())


@pytest.mark.parametrize("block", [4, 4096])
def test_equals_plain_trie(spark, block):
    """Conversations of up to 54 turns, in blocks of a few turns and in one; one has no turns."""
    said = {c: [("user", "é" * (c * t // 3 % 2)) for t in range(c * 9)] for c in range(7)}
    rows = [(c, t, *turn) for c, turns in said.items() for t, turn in enumerate(turns)]
    trie = build_prefix_trie(spark.createDataFrame(rows[::-1], TURNS), spark.createDataFrame([(0,), (3,), (None,)], "conv_id long"), block=block)
    assert rows_of(trie) == plain_trie(said)


def test_odd_rows(spark):
    """Null turns come first, null texts are empty, repeated rows count, a null id belongs nowhere."""
    long = "word " * 300_000
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 7, "user", "b"), (2, 8, "user", long),
            (3, 1, "user", "b"), (3, 1, "user", "b"), (None, 1, "user", "b")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS + ", name_1 int")
    b, empty = ("user", "b"), ("", "")
    assert rows_of(build_prefix_trie(turns)) == plain_trie({1: [empty, b], 2: [empty, b, ("user", long)], 3: [b, b]})


def test_role_and_text_are_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", ""), (2, 0, "a", "b")], TURNS)
    assert build_prefix_trie(turns).nodes.count() == 3


def test_no_conversations(spark):
    assert rows_of(build_prefix_trie(spark.createDataFrame([], TURNS))) == []
