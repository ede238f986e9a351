"""Groups of hosts with nearly equal port ranges."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from scanlens.operators.port_groups import compare_blocks, host_groups


def brute_force(sets: dict[str, set[int]]) -> dict[str, tuple[str, int, int]]:
    alike = {a: {b for b in sets if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])} for a in sets}
    out = {}
    for host in sets:
        group, fresh = {host}, {host}
        while fresh:
            fresh = set().union(*(alike[h] for h in fresh)) - group
            group |= fresh
        out[host] = (min(group), len(group), len(alike[host]) - 1)
    return out


def groups(spark, rows: list[tuple[str, int | None]], **options) -> dict[str, tuple[str, int, int]]:
    found = host_groups(spark.createDataFrame(rows, "host_ip string, port int"), **options).collect()
    assert len({r["host_ip"] for r in found}) == len(found)
    return {r["host_ip"]: (r["group_id"], r["group_size"], r["alike_hosts"]) for r in found}


def test_a_chain_is_one_group(spark):
    rows = [(host, 100 * b + 7) for host, n in (("a", 4), ("b", 5), ("c", 6)) for b in range(n)]
    want = {"a": ("a", 3, 1), "b": ("a", 3, 2), "c": ("a", 3, 1)}
    assert groups(spark, rows) == groups(spark, [*rows, *rows, ("b", None), ("d", None)]) == want
    assert groups(spark, []) == {}


def test_random_sets_equal_brute_force(spark):
    """Many copies of one set, variants of a few sets, and sets of their own (made up for the test)."""
    pick = random.Random(7)
    sets = {f"copy{i}": set(range(40)) for i in range(300)}
    for i in range(200):
        base = set(range(10 * (i % 5), 10 * (i % 5) + pick.choice([5, 20, 45])))
        sets[f"near{i}"] = (base - set(pick.sample(sorted(base), pick.randint(0, 3)))) | set(pick.sample(range(656), pick.randint(0, 4)))
        sets[f"own{i}"] = set(pick.sample(range(656), pick.randint(1, 12)))
    assert groups(spark, [(host, b) for host, own in sets.items() for b in own], bucket_size=1) == brute_force(sets)


def test_blocks_of_sets_equal_brute_force(spark):
    """Sets are compared in many small blocks; the fleets overlap and form chains (made up for the test)."""
    pick = random.Random(11)
    sets = {f"h{i}": set(range(i % 60, i % 60 + pick.randint(8, 30))) - {pick.randint(0, 90)} for i in range(400)}
    assert groups(spark, [(host, b) for host, own in sets.items() for b in own], bucket_size=1, block=32) == brute_force(sets)


def test_many_alike_sets_give_one_row_each():
    """The links of a fleet grow with the square of its size, the rows that leave a task do not."""
    sets = pd.DataFrame({"id": [f"h{i:04}" for i in range(1200)], "hosts": 2, "block": 0, "buckets": [np.array([*range(50), 50 + i]) for i in range(1200)]})
    found = compare_blocks(sets)
    assert len(found) == 1200 and set(found["root"]) == {"h0000"} and set(found["others"]) == {2 * 1199}
