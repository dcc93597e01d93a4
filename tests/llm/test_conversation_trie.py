"""The conversation trie against one built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest

from formshift.llm.conversation_trie import SLICE, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node with its members, children and totals, from whole prefixes."""
    members, children, rows = {}, {}, {}
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children.get(node, [])]
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows[node] = (
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
            sum(r[5] for r in below) or 1,
            sum(r[6] for r in below) + (len(members[node]) - 1) * len(node[-1][1] if node else ""),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def found(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("piece", [3, 10_000])
def test_trie_equals_one_built_node_by_node(spark, piece):
    # Made-up chats of few different turns, so that many begin alike; one is a long chain.
    pick = random.Random(5)
    chats = {i: [(pick.choice("ua"), pick.choice(["hi", "só"])) for _ in range(pick.randrange(6))] for i in range(60)}
    chats[70] = [("u", str(i)) for i in range(90)]
    chats[71] = chats[70][:50] + [("u", "other")]
    chats |= {i: chats[71] for i in range(100, 160)}
    rows = [(c, t, *turn, "extra") for c, turns in chats.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found(conversation_trie(spark.createDataFrame(rows, TURNS), ids, piece)) == trie(chats)


def test_turns_across_slices_nulls_ties_and_repeats(spark):
    numbers = [0, SLICE - 1, SLICE, 5 * SLICE]
    # Made-up turns: number, role, text.
    rows = [(1, n, "u", str(n)) for n in numbers] + [(2, i, "u", str(n)) for i, n in enumerate(numbers)]
    rows += [(3, None, "u", "b"), (3, None, "u", "a"), (3, 1, None, None), (3, 1, None, None), (None, 1, "u", "lost")]
    chats = {1: [("u", str(n)) for n in numbers], 3: [("u", "a"), ("u", "b"), ("", ""), ("", "")]}
    chats[2] = chats[1]
    got = conversation_trie(spark.createDataFrame([(*r, "extra") for r in rows], TURNS))
    assert found(got) == trie(chats)


def test_no_turns_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
