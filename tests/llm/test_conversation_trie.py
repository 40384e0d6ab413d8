"""The tree of common beginnings against a plain version that keeps all beginnings in a dict."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerloom.llm import conversation_trie as module
from ledgerloom.llm.conversation_trie import conversation_trie, gather_turns

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>, depth string"


def plain_trie(rows: list[tuple]) -> list[tuple]:
    members, ends, children = defaultdict(set), defaultdict(set), defaultdict(set)
    for i, turns, _ in rows:
        if i is not None:
            turns = tuple((role or "", text or "") for role, text in turns or [])
            ends[turns].add(i)
            for d in range(len(turns) + 1):
                members[turns[:d]].add((i, turns))
                if d:
                    children[turns[: d - 1]].add(turns[:d])

    def below(node):
        leaves, saved = map(sum, zip((0, 0), *(below(c) for c in children[node]), strict=True))
        return leaves or 1, saved + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)

    first = {node: min(inside)[0] for node, inside in members.items()}
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return sorted(
        (first[n], len(n), first[n[:-1]] if n else -1, len(m), len(children[n]), *below(n), digest(n)) for n, m in list(members.items())
    )


def found_trie(df) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in conversation_trie(df).collect())


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations from few words, so that many begin alike; a third are the same."""
    r = random.Random(8)
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["yes", "no", "maybe é", "", None]))
    some = [(i, [turn() for _ in range(r.randrange(7))], "x") for i in range(400)]
    some += [(1000 + i, [("user", "hello"), ("assistant", "hi")], "x") for i in range(200)]
    some += [(2000, [("user", "again")] * 60, "x"), (2001, [("user", "again")] * 45 + [("user", "stop")], "x")]
    return [*some, some[3], (5, [("user", "another with a known id")], "x"), (None, [("user", "no id")], "x"), (3000, None, "x"), (-4, [], "x")]


@pytest.mark.parametrize("shards", ["1", "3", "40"])
def test_trie_matches_all_beginnings(spark, rows, shards, monkeypatch):
    monkeypatch.setattr(module, "_IDS", 64)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found_trie(spark.createDataFrame(rows, SCHEMA)) == plain_trie(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_conversations_make_no_nodes(spark, rows):
    assert found_trie(spark.createDataFrame(rows, SCHEMA).limit(0)) == []


def test_messages_keep_their_order_on_disk(monkeypatch):
    monkeypatch.setattr(module, "_BLOCK", 3)
    queue, out = module.MessageQueue(), []
    for i in range(50):
        queue.send(module.Node(i, None, 0, 0, None, None))
        if i % 4 == 3:
            out += [queue.next() and queue.take().place]
    while queue.next():
        out.append(queue.take().place)
    assert out == list(range(50)) and not queue.files


def test_turns_are_gathered_in_order(spark):
    turns = [(1, 2, "b", "second"), (1, None, "a", None), (1, 1, "a", "first"), (2, 1, None, "x")]  # made up
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert found == {1: [("a", None), ("a", "first"), ("b", "second")], 2: [(None, "x")]}
