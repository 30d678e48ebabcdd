"""The trie of conversation beginnings against a plain walk over all prefixes."""

import hashlib
import random

import pytest

from nightload.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("band", [2, 3, 16])
def test_nodes_match_a_plain_walk(spark, monkeypatch, band):
    monkeypatch.setattr(trie, "BAND", band)
    made = random.Random(band)
    # made-up turns of few words, so that many conversations begin alike
    conversations = {i: [(made.choice(["user", ""]), made.choice(["é", "yes", ""])) for _ in range(made.choice([1, 2, 5, 9]))] for i in range(60)}
    conversations[60] = conversations[3] * 6  # a long one
    conversations[61] = []
    rows = [(i, n, role or None, text or None, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "x")]
    made.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_long_conversations_are_numbered_by_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("if(id < 18000, 7, id) conv_id", "if(id = 5, null, id) turn", "'user' role", "cast(id as string) text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = trie.numbered_turns(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.where("conv_id = 7").select("_part").distinct().count() > 1
    assert found.where("conv_id = 7 and place <> if(text = '5', 1, int(text) + if(int(text) < 5, 2, 1))").count() == 0
    assert found.where("conv_id <> 7 and place <> 1").count() == 0


def test_no_turns_give_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
