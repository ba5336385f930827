"""Common beginnings of conversations against a plain version, on made-up chat turns."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.conversation_trie import common_beginnings
from tidemark.llm.turn_tree import middle_first


def plainly(conversations: dict[int, list[tuple[str, str]]]) -> tuple[set, set]:
    """The same trie from a table of all beginnings."""
    holders: dict[tuple, list[int]] = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            holders.setdefault(tuple(said[:depth]), []).append(conv)
    below = {node: [n for n in holders if n[: len(node)] == node] for node in holders}
    children = {node: [n for n in below[node] if len(n) == len(node) + 1] for node in holders}
    nodes = {
        (
            min(holders[node]),
            len(node),
            min(holders[node[:-1]]) if node else None,
            len(holders[node]),
            len(children[node]),
            sum(not children[n] for n in below[node]),
            sum((len(holders[n]) - 1) * len(n[-1][1]) for n in below[node] if n),
        )
        for node in holders
    }
    return nodes, {(conv, min(holders[tuple(said)]), len(said)) for conv, said in conversations.items()}


def same(spark, turns, ids, expected, ranges=None):
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, depth string, shard string")
    known = spark.createDataFrame([(c,) for c in ids], "conv_id bigint")
    nodes, ends = (t.collect() for t in common_beginnings(table, known, ranges=ranges))
    assert len(nodes) == len(expected[0]) and {tuple(r) for r in nodes} == expected[0]
    assert len(ends) == len(expected[1]) and {tuple(r) for r in ends} == expected[1]


@pytest.mark.parametrize("ranges", [None, 1, 7, 40])
def test_nodes_and_ends(spark, ranges):
    """Half of the conversations are copies of one, and many begin alike."""
    rng = random.Random(12)
    said = [(role, text) for role in ("user", "assistant", "") for text in ("hi", "hello é😀", "", "ok", "bye", "1")]
    conversations = {3 * n: [rng.choice(said[: 2 + depth]) for depth in range(rng.randrange(7))] for n in range(150)}
    conversations |= {3 * n + 1: [said[0], said[1], said[3]] for n in range(150)}
    conversations[-5] = [said[0]] * 300
    turns = [(c, k, role or None, text or None, "clash", "clash") for c, s in conversations.items() for k, (role, text) in enumerate(s)]
    rng.shuffle(turns)
    same(spark, turns, conversations, plainly(conversations), ranges)


def test_odd_rows(spark):
    """Turns without number come first, rows without conversation count nowhere, repeated rows are turns of their own."""
    turns = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "x"), (3, 7, "use", "ra")]
    conversations = {1: [("user", "a"), ("user", "b")], 2: [("user", "a")] * 2, 3: [("use", "ra")], 9: []}
    same(spark, [(*t, "", "") for t in turns], [9, 9, 2], plainly(conversations))
    same(spark, [], [], (set(), set()))


def test_middle_first():
    assert list(middle_first(7)) == [3, 1, 5, 0, 2, 4, 6] and sorted(middle_first(100)) == list(range(100))
