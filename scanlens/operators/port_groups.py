"""Hosts that expose nearly the same ranges of ports.

Equal sets of port buckets are compared once, whatever the number of hosts that share
them. The distinct sets are ordered by size and cut into blocks, and each task compares
two blocks by one matrix product. Blocks whose sizes lie too far apart never meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.operators.graphs import components
from scanlens.session import materialize, share_package

LEAST_SHARED = (4, 5)
BLOCK = 4096
STRIP = 512
COLUMNS = 2048


def bucket_sets(ports: DataFrame, bucket_size: int = 100) -> DataFrame:
    """Per host of ``ports`` (host_ip, port), its distinct port buckets in ascending order."""
    pairs = ports.where("port IS NOT NULL").select("host_ip", F.floor(F.col("port") / bucket_size).cast("int").alias("bucket")).distinct()
    return pairs.groupBy("host_ip").agg(F.array_sort(F.collect_list("bucket")).alias("buckets"))


def smallest_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each node 0 to ``count`` - 1, the smallest node that the links (a, b) lead to."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def shared_members(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every set of ``one`` with every set of ``other``.

    Members are taken in parts, so the width of the matrices has a limit.
    """
    members, place = np.unique(np.concatenate([*one, *other]), return_inverse=True)
    row = np.repeat(np.arange(len(one) + len(other)), [len(s) for s in (*one, *other)])
    shared = np.zeros((len(one), len(other)), np.float32)
    for start in range(0, len(members), COLUMNS):
        inside = (place >= start) & (place < start + COLUMNS)
        has = np.zeros((len(one) + len(other), min(COLUMNS, len(members) - start)), np.float32)
        has[row[inside], place[inside] - start] = 1
        shared += has[:len(one)] @ has[len(one):].T
    return shared


def compare_blocks(sets: pd.DataFrame) -> pd.DataFrame:
    """Compare the sets (id, hosts, buckets, block) of two blocks, or of one block with itself.

    Rows (id, root, others): ``others`` counts the hosts of the sets alike to the set,
    and the pairs (id, root) connect what the links connect. However many sets are alike, each has one row.
    """
    part, whole = LEAST_SHARED
    sets = sets.sort_values(["block", "id"], ignore_index=True)
    buckets, hosts = list(sets["buckets"]), sets["hosts"].to_numpy(float)
    size = np.array([len(b) for b in buckets])
    first = int((sets["block"] == sets["block"].iloc[0]).sum())
    same = first == len(sets)
    right = 0 if same else first
    others, root = np.zeros(len(sets)), np.arange(len(sets))
    for start in range(0, first, STRIP):
        rows = np.arange(start, min(start + STRIP, first))
        shared = shared_members(buckets[start:rows[-1] + 1], buckets[right:])
        alike = shared * (part + whole) >= (size[rows, None] + size[None, right:]) * part
        if same:
            alike[np.arange(len(rows)), rows] = False
        others[rows] += alike @ hosts[right:]
        if not same:
            others[right:] += hosts[rows] @ alike
        a, b = np.nonzero(alike)
        known = np.flatnonzero(root != np.arange(len(sets)))
        root = smallest_linked(np.concatenate([a + start, known]), np.concatenate([b + right, root[known]]), len(sets))
    found = others > 0
    return pd.DataFrame({"id": sets["id"][found], "root": sets["id"].to_numpy()[root[found]], "others": others[found].astype(np.int64)})


def alike_sets(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows (id, root, others) of all alike ``sets`` (id, hosts, buckets), some for each set; see ``compare_blocks``."""
    share_package(sets.sparkSession)
    part, whole = LEAST_SHARED
    size = F.size("buckets")
    blocks = materialize(sets.repartitionByRange(-(-sets.count() // block) or 1, size, "id").withColumn("block", F.spark_partition_id()))
    sizes = blocks.groupBy("block").agg(F.min(size).alias("least"), F.max(size).alias("most"))
    near = (F.col("a.block") <= F.col("b.block")) & (F.col("a.most") * whole >= F.col("b.least") * part)
    pairs = sizes.alias("a").join(sizes.alias("b"), near).select(F.col("a.block").alias("one"), F.col("b.block").alias("other"))
    members = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    return blocks.join(F.broadcast(members), "block").groupBy("one", "other").applyInPandas(
        lambda group: compare_blocks(group), "id string, root string, others long")


def host_groups(ports: DataFrame, bucket_size: int = 100, block: int = BLOCK) -> DataFrame:
    """Group the hosts of ``ports`` (host_ip, port) that are alike directly or through other hosts.

    One row per host with a port: ``group_id`` is the smallest host of its group,
    ``group_size`` the hosts in it, ``alike_hosts`` the other hosts alike to it directly.
    Null ports and repeated rows change nothing.
    """
    hosts = materialize(bucket_sets(ports, bucket_size))
    sets = materialize(hosts.groupBy("buckets").agg(F.min("host_ip").alias("id"), F.count("*").alias("hosts")))
    links = materialize(alike_sets(sets, block))
    alike = links.groupBy("id").agg(F.sum("others").alias("others"))
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    grouped = materialize(sets.join(alike, "id", "left").join(roots, "id", "left").select(
        "buckets", "hosts", F.coalesce("root", "id").alias("group_id"), (F.coalesce("others", F.lit(0)) + F.col("hosts") - 1).alias("alike_hosts")))
    sizes = grouped.groupBy("group_id").agg(F.sum("hosts").alias("group_size"))
    return hosts.join(grouped.join(sizes, "group_id"), "buckets").select("host_ip", "group_id", "group_size", "alike_hosts")
