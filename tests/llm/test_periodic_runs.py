"""Periodic runs against brute force, on texts of few distinct words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scanlens.llm.periodic_runs import longest_run, periodic_runs, text_runs
from tests.llm.conftest import table


def brute_force(text, least=12):
    words, best = (text or "").encode().split(), {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                best.setdefault((start, end - start + period), period)
            start = end + 1
    runs = sorted((*stretch, period) for stretch, period in best.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_equals_brute_force():
    pick, texts = random.Random(2), [None, "", " \t", "one", "ab " * 500]
    for _ in range(300):
        words = [pick.choice("abcdefghij"[:pick.choice([1, 2, 3, 10])]) for _ in range(pick.choice([5, 12, 40, 150]))]
        start = pick.randrange(len(words))
        period = 1 + pick.randrange(1 + (len(words) - start) // 2)
        texts.append(" ".join(w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)))
    assert text_runs(texts) == [brute_force(text) for text in texts]


def test_table_with_odd_rows(spark, odd_texts):
    """Only ASCII white space separates words, so a no-break space keeps two together."""
    texts = [*odd_texts, "x y\u00a0z " * 9 + "x"]
    docs = table(spark, texts).withColumn("id", F.lit("x")).withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit(2))
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()}
    assert got == {i: brute_force(text) if len(text or "") < 10_000 else ([], text) for i, text in enumerate(texts)}
    best = periodic_runs(docs).where("size(runs) > 0").select(longest_run(F.col("runs")).alias("r")).select("r.start", "r.length", "r.period")
    assert [tuple(r) for r in best.collect()] == [(0, 19, 2)]
    assert periodic_runs(table(spark, [])).count() == 0
