"""The prefix tree against a brute-force version that lists every prefix of every conversation."""

import hashlib
import random
from collections import defaultdict

from cairn.llm.conversation_trie import prefix_trie


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return rows


def trie_of(spark, conversations):
    turns = [(c, i, role, text, "x") for c, found in conversations.items() for i, (role, text) in enumerate(found)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = prefix_trie(frame, ids).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    made_up = {}                                      # made-up chat turns that often share beginnings
    for conv in range(120):
        start = list(made_up[rng.randrange(conv)])[:rng.randrange(14)] if conv and rng.random() < 0.8 else []
        made_up[conv * 7] = start + [(rng.choice(["user", "assistant"]), rng.choice(["ja", "né", "", "ok then"])) for _ in range(rng.randrange(6))]
        made_up[conv] = made_up[conv * 7]
    assert trie_of(spark, made_up) == brute_force(made_up)


def test_hot_conversation_and_one_long_one(spark):
    shared = [("user", "hello"), ("assistant", "hi")] * 3
    made_up = {c: shared for c in range(300)} | {c: shared[:c % 7] for c in range(300, 330)}
    made_up[400] = shared + [("user", str(i)) for i in range(70)]
    assert trie_of(spark, made_up) == brute_force(made_up)


def test_nulls_repeated_turns_and_no_turns(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, None, "user", "a"), (2, 0, "", ""), (2, 0, "", ""), (None, 1, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    same = {1: [("user", "a"), ("", "")], 2: [("user", "a"), ("", ""), ("", "")]}
    assert {(r[0], r[1]): tuple(r[2:]) for r in prefix_trie(frame).collect()} == brute_force(same)
    assert prefix_trie(frame.limit(0)).count() == 0
    assert trie_of(spark, {5: [], 3: []}) == brute_force({5: [], 3: []})
