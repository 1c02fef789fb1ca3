"""The prefix trie against a plain version, with made-up conversations that share their starts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ecolens.llm.prefix_trie import list_digests, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def plain_trie(convs):
    """The same nodes from a dictionary of all prefixes."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, m in members.items():
        own = (len(m) - 1) * len(prefix[-1][1].split()) if prefix else 0
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not children[prefix]
            saved[prefix[:d]] += own
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p])
                  for p, m in members.items())


def made_up(n, longest, seed=3):
    rnd = random.Random(seed)
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", ""), ("assistant", "d e f")]
    convs = {}
    for c in range(n):
        start = convs[rnd.randrange(c)] if c and rnd.random() < 0.8 else ()
        start = start[:rnd.randint(0, len(start))]
        convs[c] = start + tuple(rnd.choices(turns, k=rnd.randint(0, longest - len(start))))
    return convs


def found_rows(nodes):
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.select(*COLUMNS).collect())


def test_trie_equals_the_plain_version_for_short_and_split_conversations(spark):
    convs = made_up(60, 21)
    rows = [(c, i, *t, "x") for c, turns in convs.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    wanted = plain_trie(convs)
    for piece in (1024, 4, 1):
        nodes, ends = prefix_trie(turns, every, piece=piece)
        assert found_rows(nodes) == wanted, piece
        assert ends.count() == len(convs)


def test_nulls_ties_repeats_and_missing_conversations(spark):
    rows = [(1, 5, "user", "late"), (1, None, None, None), (1, 2, "b", "x"), (1, 2, "a", "x"),
            (2, 0, "", ""), (2, 1, "a", "x"), (2, 1, "b", "x"), (3, 0, "q", "q"), (3, 0, "q", "q"),
            (None, 0, "user", "no conversation")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    nodes, _ = prefix_trie(turns)
    by_depth = {(r.conv_id, r.depth): r.n_convs for r in nodes.collect()}
    assert by_depth == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (1, 3): 2, (1, 4): 1, (3, 1): 1, (3, 2): 1}
    nodes, ends = prefix_trie(turns.where("false"))
    assert nodes.count() == ends.count() == 0
    nodes, ends = prefix_trie(turns.where("false"), turns.select("conv_id"))
    assert found_rows(nodes) == [(1, 0, -1, 3, 0, 1, 0)] and ends.count() == 3


def test_list_digests_take_numbers_in_order(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 7 == 0, "").otherwise("b").alias("k"), "id")
    rows = rows.union(spark.createDataFrame([("c", 5)], "k string, id bigint"))
    found = {r.k: r.digest for r in list_digests(rows, "k", "id").collect()}
    text = {"": range(0, 20_000, 7), "b": [i for i in range(20_000) if i % 7], "c": [5]}
    assert found == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in text.items()}
