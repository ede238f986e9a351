"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from scanlens.llm import embedding_duplicates as E

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, cosine):
    links, root = {row[0]: 0 for row in rows}, {row[0]: row[0] for row in rows}
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    pairs = [(i, j) for i, v, a in usable for j, w, b in usable
             if i != j and a == b and len(v) == len(w) and v @ w >= cosine * np.linalg.norm(v) * np.linalg.norm(w) - 1e-12]
    for i, _ in pairs:
        links[i] += 1
    for _ in rows:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (links[i], root[i], root[i] == i) for i in links}


def found(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_equals_brute_force(spark, monkeypatch):
    """Copies, a chain of near copies, a dense group, scaled vectors, other labels and odd vectors, in small tiles."""
    pick = np.random.default_rng(5)
    vectors = [pick.normal(size=12) for _ in range(60)]
    chain = [pick.normal(size=12)]
    for _ in range(8):
        chain.append(chain[-1] + pick.normal(size=12) * 0.13)
    centre = pick.normal(size=12)
    vectors += [*chain, *[centre + pick.normal(size=12) * 0.12 for _ in range(40)], *[centre] * 30, 7 * centre, -centre]
    rows = [(i, v.tolist(), int(pick.integers(2))) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0], [2.0], [1e200] * 12, [1e-200] * 12]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, centre.tolist(), None), (2001, centre.tolist(), None)]
    want = brute_force([row for row in rows if row[0] not in (1008, 1009)], 0.98)
    want |= {1008: (1, 1008, True), 1009: (1, 1008, False)}
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "v", "digest", "lead", "tile")})
    assert found(E.near_duplicate_vectors(table)) == want
    monkeypatch.setattr(E, "TILE", 20)
    monkeypatch.setattr(E, "BLOCK", 8)
    assert found(E.near_duplicate_vectors(table)) == want


def test_empty_table(spark):
    assert E.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_products_stop_early_only_without_a_near_pair():
    a, b = np.eye(8)[:4], np.eye(8)[4:]
    assert E.cosines(a, b, 0.98) is None
    assert E.cosines(a, np.vstack([b, a[:1]]), 0.98)[0, 4] == 1
