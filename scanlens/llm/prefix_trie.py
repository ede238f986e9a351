"""Prefix trie of conversations: which openings they share, and the tokens that sharing saves.

A node is a distinct sequence of first turns, known by the digest of that sequence.
Distinct conversations are ordered by their turns and cut into shards, so each shard
holds a contiguous piece of the trie. In a shard a minimal perfect hash gives every
distinct prefix a slot in flat arrays, into which counts are scattered and then added
up from the deepest nodes to their parents. Only nodes on the two edges of a shard can
also lie in other shards; these few are merged and added up in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.session import materialize, share_package

SHARD_NODES = 1_000_000
TASK_NODES = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE_SCHEMA = ("digest binary, parent binary, depth long, conv_id long, n_convs long, n_tokens long, n_children long, "
               "n_leaves long, saved_tokens long, ends_sha256 string, edge boolean, parent_conv_id long")


class SlotTable:
    """Minimal perfect hash of distinct 128-bit keys: each key has one slot of 0..n-1.

    Keys that share a place at one level move on to the next one. The key stored in a
    slot is compared on every look-up, so an unknown key gets -1 and never another's slot.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(keys)
        left, used = keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            single = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append(np.where(single, np.cumsum(single) - 1 + used, -1))
            placed = single[places]
            self.keys[self.levels[-1][places[placed]]] = left[placed]
            left, used = left[~placed], used + int(placed.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ keys[:, 1]) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, table in enumerate(self.levels):
            slots[left] = table[self._places(keys[left], level, len(table))]
            left = left[slots[left] < 0]
        known = slots >= 0
        known[known] = (self.keys[slots[known]] == keys[known]).all(axis=1)
        return np.where(known, slots, -1)


def _as_keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """``nodes`` with children, leaves and saved tokens of whole subtrees, from the deepest nodes to the root.

    ``parent_slot`` is the row of the parent, -1 for none. A node on the edge of a shard
    is not added to its parent, as other shards may hold more of it.
    """
    children, leaves, saved = (nodes[c].to_numpy(copy=True) for c in ("n_children", "n_leaves", "saved_tokens"))
    parent, edge = nodes["parent_slot"].to_numpy(), nodes["edge"].to_numpy(bool)
    own = (nodes["n_convs"] * nodes["n_tokens"] - nodes["n_tokens"]).to_numpy()
    order = np.argsort(-nodes["depth"].to_numpy(), kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(nodes["depth"].to_numpy()[order])) + 1):
        whole = level[~edge[level]]
        leaves[whole] += children[whole] == 0
        saved[whole] += own[whole]
        whole = whole[parent[whole] >= 0]
        for total, part in ((children, np.ones_like(children)), (leaves, leaves), (saved, saved)):
            np.add.at(total, parent[whole], part[whole])
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved)


def shard_nodes(convs: pd.DataFrame) -> pd.DataFrame:
    """The trie nodes of one shard of distinct conversations, which are sorted by ``path``."""
    prefixes, before, tokens, last = [], [], [], []
    for path, counts in zip(convs["path"], convs["tokens"]):
        running = xxhash.xxh3_128()
        before.append(-1)
        prefixes.append(running.digest())
        for turn in path:
            running.update(turn)
            before.append(len(prefixes) - 1)
            prefixes.append(running.digest())
        tokens += [0, *counts]
        last.append(len(prefixes) - 1)
    keys, last = _as_keys(prefixes), np.array(last)
    lengths = np.diff(last, prepend=-1)
    table = SlotTable(np.unique(keys, axis=0))
    slots, size = table.find(keys), len(table.keys)

    def scattered(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        flat = np.zeros(size, dtype)
        flat[slots] = values
        return flat

    before = np.array(before)
    n_convs, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(n_convs, slots, np.repeat(convs["copies"].to_numpy(), lengths))
    np.minimum.at(least, slots, np.repeat(convs["id"].to_numpy(), lengths))
    ends, edge = np.full(size, NO_ENDS, object), np.zeros(size, bool)
    ends[slots[last]] = convs["ends"]
    edge[slots[:lengths[0]]] = edge[slots[len(slots) - lengths[-1]:]] = True
    parent = scattered(np.where(before < 0, -1, slots[before]))
    none = np.zeros(size, np.int64)
    names = np.array([key.tobytes() for key in table.keys], object)
    return add_up(pd.DataFrame({
        "digest": names, "parent": np.where(parent < 0, None, names[parent]), "parent_slot": parent,
        "depth": scattered(np.arange(len(keys)) - np.repeat(last + 1 - lengths, lengths)),
        "conv_id": least, "n_convs": n_convs, "n_tokens": scattered(np.array(tokens)),
        "n_children": none, "n_leaves": none, "saved_tokens": none, "ends_sha256": ends, "edge": edge,
        "parent_conv_id": pd.Series(least[parent]).where((parent >= 0) & ~edge[parent]).astype("Int64")}))


def _with_ends(convs: DataFrame, tasks: int) -> DataFrame:
    """One row (id, copies, ends) for each distinct ``key``: smallest id, number of ids, digest of the id list.

    The list of a hot key is written in pieces by many tasks; one task only hashes the
    pieces as they arrive, in order, and never holds the list.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = batch.groupby("key", sort=False)["id"]
            yield pd.DataFrame({"id": runs.first(), "copies": runs.size(),
                                "ids": runs.agg(lambda ids: ",".join(map(str, ids)))}).reset_index()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        out = []
        for _, parts in groupby(rows, lambda row: row.key):
            first = next(parts)
            running, copies = hashlib.sha256(first.ids.encode()), first.copies
            for part in parts:
                running.update(b"," + part.ids.encode())
                copies += part.copies
            out.append((first.id, copies, running.hexdigest()))
            if len(out) == 10_000:
                yield pd.DataFrame(out, columns=["id", "copies", "ends"])
                out = []
        yield pd.DataFrame(out, columns=["id", "copies", "ends"])

    return (convs.select("key", "id").repartitionByRange(tasks, "key", "id").sortWithinPartitions("key", "id")
            .mapInPandas(pieces, "key string, id long, copies long, ids string")
            .repartition(tasks, "key").sortWithinPartitions("key", "id")
            .mapInPandas(digests, "id long, copies long, ends string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. Conversations follow their turn numbers,
    null first, and equal numbers an order of their contents; a null role or text
    counts as empty. Rows with a null conv_id are left out, other columns ignored.
    ``conversations`` may list further ids (conv_id), which then count even without
    turns. Without any conversation there are no nodes.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations that start with
    the node's turns, and with ``depth`` it identifies the node; ``parent_conv_id`` does
    so for its parent. ``saved_tokens`` are the words of last turns that need not be
    processed again, summed over the subtree, as are the childless nodes ``n_leaves``.
    ``ends_sha256`` is the SHA-256 of the ids that end here, ascending, with commas between.

    One conversation has to fit into a task, in 24 bytes a turn; copies of a
    conversation and shared openings may be of any number.
    """
    spark = turns.sparkSession
    share_package(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text))).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("tokens"))
    convs = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("id"), turn.alias("t"))
             .groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("id")).where("id IS NOT NULL").distinct()
        convs = convs.join(ids, "id", "full")
    path = F.coalesce(F.col("t.digest"), F.array().cast("array<binary>"))
    convs = materialize(convs.select("id", path.alias("path"), F.coalesce(F.col("t.tokens"), F.array().cast("array<int>")).alias("tokens"))
                        .withColumn("key", F.md5(F.concat_ws("", F.transform("path", F.hex)))))
    total = convs.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(math.ceil(total / SHARD_NODES), min(tasks, math.ceil(total / TASK_NODES)), 1)

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            yield shard_nodes(pd.concat(parts, ignore_index=True)).drop(columns="parent_slot")

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        edges = pd.concat(parts, ignore_index=True)
        table = SlotTable(_as_keys(list(edges["digest"])))
        edges = edges.iloc[np.argsort(table.find(_as_keys(list(edges["digest"]))))].reset_index(drop=True)
        inner = edges["depth"].to_numpy() > 0
        parent = np.full(len(edges), -1)
        parent[inner] = table.find(_as_keys(list(edges["parent"][inner])))
        above = pd.Series(edges["conv_id"].to_numpy()[parent]).where(inner).astype("Int64")
        yield add_up(edges.assign(parent_slot=parent, edge=False, parent_conv_id=above)).drop(columns="parent_slot")

    found = materialize(convs.drop("key").join(_with_ends(convs, max(shards, tasks)), "id")
                        .repartitionByRange(shards, "path").sortWithinPartitions("path").mapInPandas(nodes, NODE_SCHEMA))
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    edges = materialize(found.where("edge").groupBy("digest", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *sums,
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
        .repartition(1).mapInPandas(merged, NODE_SCHEMA))
    above = edges.select(F.col("digest").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    whole = found.where("NOT edge")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = (whole.where("parent_conv_id IS NULL").drop("parent_conv_id").join(above, "parent")
             .withColumnRenamed("edge_conv_id", "parent_conv_id"))
    return edges.select(columns).unionByName(whole.where("parent_conv_id IS NOT NULL").select(columns)).unionByName(below.select(columns))
