"""Conversation prefixes against a trie built in memory. All turns here are made up for the test."""

import random

import pytest

from fleetlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """Nodes and ends of {conv_id: [(role, text), ...]} by trying every prefix."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    name = {prefix: min(ids) for prefix, ids in members.items()}
    nodes = {}
    for prefix, ids in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in under if len(p) == len(prefix) + 1]
        leaves = [p for p in under if not any(q[:len(p)] == p and len(q) > len(p) for q in under)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)
        nodes[name[prefix], len(prefix)] = (name[prefix[:-1]] if prefix else None, len(ids), len(children), len(leaves), saved)
    return nodes, {(name[tuple(turns)], len(turns), conv_id) for conv_id, turns in conversations.items()}


def found(trie):
    nodes, ends = trie
    rows = nodes.collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows}
    assert len(got) == len(rows)
    return got, {tuple(r) for r in ends.collect()}


@pytest.mark.parametrize("task_nodes", [3, 100_000])
def test_nodes_and_sums(spark, task_nodes):
    rnd = random.Random(task_nodes)
    conversations = {c: [(rnd.choice(["user", "assistant"]), rnd.choice(["a", "bb", "", "dé"])) for _ in range(rnd.randint(1, 5))]
                     for c in range(60)}
    conversations[70] = [("user", "again")] * 25  # one long chain
    conversations |= {c: [("user", "a"), ("assistant", "bb")] for c in range(80, 110)}  # copies
    rows = [(c, i * 3, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(7,), (200,)], "conv_id long"), task_nodes)
    assert found(trie) == expected(conversations | {200: []})


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "t", "x"), (None, 0, "user", "t", "x"),
            (2, None, "", "", None), (2, 5, "user", "t", None), (3, 1, "user", "same", "x"), (3, 1, "user", "same", "x")]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert found(trie) == expected({1: [("", ""), ("user", "t")], 2: [("", ""), ("user", "t")], 3: [("user", "same")] * 2})
    assert found(prefix_trie(spark.createDataFrame([], SCHEMA))) == ({}, set())


def test_tied_turns_have_one_order(spark):
    rows = [(1, 0, "user", text, "") for text in "abcdef"]
    first = found(prefix_trie(spark.createDataFrame(rows + [(2, *r[1:]) for r in reversed(rows)], SCHEMA)))
    assert [n[1] for n in first[0].values()] == [2] * 7
