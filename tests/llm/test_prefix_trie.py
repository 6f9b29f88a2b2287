"""The trie of conversation beginnings against one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidemark.llm.prefix_trie import ordered_conversations, prefix_trie

SCHEMA = "conv_id long, messages array<struct<role: string, text: string>>, key string, path int"


def plain(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            members[messages[:depth]].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(all(m[:-1] != n or not m for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if conversations[c] == node)
        children = sum(bool(m) and m[:-1] == node for m in members)
        parent = members[node[:-1]][0] if node else -1
        out.append((convs[0], len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def trie(spark, conversations: dict[int, tuple]) -> list[tuple]:
    rows = spark.createDataFrame([(c, list(m), "x", 1) for c, m in conversations.items()], SCHEMA).repartition(3)
    return sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(rows).collect())


def test_equals_plain_trie(spark):
    # Short made-up turns, so that many conversations begin alike; some are equal, some end inside others.
    pick = random.Random(3)
    turns = [("user", "hi"), ("user", ""), ("", "hi"), ("bot", "é🙂"), ("userh", "i")]
    conversations = {pick.randrange(10_000): tuple(pick.choice(turns[: 2 + d]) for d in range(pick.randrange(5))) for _ in range(150)}
    assert trie(spark, conversations) == plain(conversations)


def test_popular_conversation_and_none_at_all(spark):
    same = {c: (("user", "hello"), ("bot", "yes")) for c in range(3000)} | {9000: (("user", "hello"),), 9001: ()}
    assert trie(spark, same) == plain(same)
    assert trie(spark, {1: ()}) == plain({1: ()})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_put_in_order(spark):
    # Made-up turns with missing numbers, roles and texts, and a number used twice.
    rows = [(1, 2, "bot", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "bot", "b"), (None, 1, "user", "x"), (2, 5, None, None)]
    found = ordered_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(m) for m in r.messages] for r in found} == {1: [("", "a"), ("user", ""), ("bot", "b"), ("bot", "c")], 2: [("", "")]}
