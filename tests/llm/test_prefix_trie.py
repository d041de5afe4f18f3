"""The prefix trie against a brute-force one on made-up conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from eventlab.llm import prefix_trie
from eventlab.llm.staging import Staging

SCHEMA = "conv_id long, turn int, role string, text string, node string"  # the last column clashes with an internal name


def brute(turns, ids):
    talks = {i: [] for i in ids}
    for i, turn, role, text, _ in turns:
        if i is not None:
            talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(rows)] for i, rows in talks.items()}
    members = {}
    for i, rows in talks.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(i)
    expected = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        has_child = lambda n: any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)
        ends = ",".join(str(i) for i in sorted(inside) if len(talks[i]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        expected.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in below), sum(not has_child(n) for n in below),
            saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(expected, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_made_up_conversations(spark):
    rng = random.Random(4)
    turns = []
    for i in range(60):
        for turn in range(rng.randint(1, 7)):
            turns.append((i * 3000 - 9000, turn or None, "user" if turn % 2 else None, rng.choice(["a", "é", "", None]), "x"))
    turns += [(7, k, "user", "same", "x") for k in range(40)] + [(8, k, "user", "same", "x") for k in range(25)] + [(None, 1, "user", "lost", "x")]
    rng.shuffle(turns)
    ids = [7, 500_000, 500_001]
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert rows(found) == brute(turns, ids)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(nothing).count() == 0
    assert rows(prefix_trie.prefix_trie(nothing, spark.createDataFrame([(3,), (12,)], "conv_id long"))) == [
        (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())
    ]


def test_totals_of_a_random_tree(spark):
    rng = random.Random(1)
    parent = {k: rng.randrange(max(0, k - 3), k) if k % 3 else k - 1 for k in range(1, 300)}
    depth, weight = {0: 0}, {k: rng.randint(0, 9) for k in range(300)}
    for k in range(1, 300):
        depth[k] = depth[parent[k]] + 1
    total = dict(weight)
    for k in range(299, 0, -1):
        total[parent[k]] += total[k]
    tree = spark.createDataFrame([(k, parent.get(k), depth[k], 1, weight[k]) for k in range(300)], "node long, parent long, depth long, leaves long, saved long")
    found = prefix_trie.subtree_totals(tree, Staging(spark, "test"))
    assert {r["node"]: r["saved"] for r in found.collect()} == total
    assert found.filter("node = 0").first()["leaves"] == 300
