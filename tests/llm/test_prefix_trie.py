"""The conversation trie against brute force. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from scanlens.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(paths):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    return {(own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest()) for path, own in members.items()}


def test_equals_brute_force(spark, monkeypatch):
    """Shared openings, copies, null fields and turn numbers, and one long conversation; also in many shards."""
    pick, paths, rows = random.Random(3), {}, []
    for conv in range(150):
        turns = [("user" if i % 2 else None, pick.choice(["yes please", "no", None, "what is the time now"]))
                 for i in range(pick.randrange(1, 6) if conv else 300)]
        paths[conv] = tuple((role or "", text or "") for role, text in turns)
        rows += [(conv, i or None, *turn) for i, turn in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id")], SCHEMA).withColumn("id", F.lit("x")).withColumn("key", F.lit(1))
    want = brute_force(paths)
    assert {tuple(r) for r in P.prefix_trie(turns).collect()} == want
    monkeypatch.setattr(P, "TASK_NODES", 100)
    assert {tuple(r) for r in P.prefix_trie(turns).collect()} == want
    more = spark.createDataFrame([(5,), (500,), (600,), (600,)], "conv_id long")
    assert {tuple(r) for r in P.prefix_trie(turns, more).collect()} == brute_force(paths | {500: (), 600: ()})


def test_without_conversations(spark):
    assert P.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = P.SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()
