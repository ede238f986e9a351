"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from scanlens.llm import near_duplicates as near_duplicates_module
from scanlens.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from scanlens.llm.groups import components, with_group_stats
from scanlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.conftest import prose, table


def test_exact_duplicates_keep_the_largest_id(spark, odd_texts):
    texts = odd_texts + [prose(7) + "a", prose(7) + "b", prose(7) + "a"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    docs = table(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == want
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_exact_duplicates_of_an_empty_table_and_clashing_columns(spark):
    assert exact_duplicates(table(spark, [])).count() == 0
    docs = table(spark, ["a", "a"]).withColumn("id", F.lit("x")).withColumn("size", F.lit(1)).withColumn("digest", F.lit(None))
    assert sorted(tuple(r) for r in exact_duplicates(docs).collect()) == [(0, 1, 2, False), (1, 1, 2, True)]


def brute_force(texts, words, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def edited(text, edits, seed):
    words, pick = text.split(), random.Random(seed)
    for n in range(edits):
        words[pick.randrange(len(words))] = f"edit{seed}x{n}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    """A chain of edits, and a group whose members are linked to each other but not to its smallest id."""
    chain = [prose(3, 200)]
    for seed in range(6):
        chain.append(edited(chain[-1], 3, seed))
    base = prose(4, 200)
    far = edited(base, 14, 50)
    group = [edited(base, 9, 20), base, *[edited(base, n % 6, 30 + n) for n in range(25)], far, edited(far, 1, 51), far.upper()]
    texts = odd_texts + chain + group
    docs = table(spark, texts)
    for words, percent in ((3, 85), (5, 80)):
        want = brute_force(texts, words, percent)
        assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, words=words, percent=percent).collect()} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}


def test_group_stats_of_a_hot_key(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7 == 0).cast("int").alias("k"))
    got = with_group_stats(rows, ["k"], "id", least=("min", F.col("id")), n=("sum", F.lit(1)))
    assert {tuple(r) for r in got.select("k", "least", "n").distinct().collect()} == {(0, 1, 4285), (1, 0, 715)}
    assert got.count() == 5000


def test_links_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    """Near copies that are alike but unlike the smallest ids of their group."""
    base, counted = prose(11, 300), []
    near = edited(base, 22, 90)
    texts = [edited(base, 18, 60 + n) for n in range(4)] + [edited(near, 1, 100 + n) for n in range(150)]
    monkeypatch.setattr(near_duplicates_module, "components", lambda links: counted.append(links.count()) or components(links))
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(table(spark, texts), words=3, percent=78).collect()}
    assert got == brute_force(texts, 3, 78)
    assert max(counted) < 20 * len(texts)
