"""Stored intermediate results."""

from __future__ import annotations

import time

from scanlens.session import CLEANUP, materialize


def shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).name()).startswith("shuffle_")}


def test_a_stored_result_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP, None)
    counts = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    stored = materialize(counts)
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP, None) == setting
    assert {tuple(r) for r in stored.collect()} == {(k, 100) for k in range(10)} == {tuple(r) for r in counts.collect()}
