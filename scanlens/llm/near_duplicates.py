"""Near-duplicate texts by min-max hashing of their word shingles.

Each permutation of the shingle hashes yields two signature values, its minimum
and its maximum, so 60 permutations fill 120 values. Their 24 bands of 5 find a
pair of similarity 0.8 with a chance of over 0.9999. Every link is then confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import components, documents, with_group_stats
from scanlens.llm.shingles import shingle_hashes
from scanlens.session import materialize

PERMUTATIONS = 60
BAND_ROWS = 5
CHUNK = 1 << 14
#: Sets that the unjoined sets around a pivot meet in each round.
DRAWN = 8
_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _RANDOM.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of a non-empty set under every permutation, 2 * ``PERMUTATIONS`` values."""
    low = high = None
    for start in range(0, len(shingles), CHUNK):
        values = (shingles[start:start + CHUNK] * FACTORS + OFFSETS) >> np.uint64(32)
        least, most = values.min(axis=1), values.max(axis=1)
        low = least if low is None else np.minimum(low, least)
        high = most if high is None else np.maximum(high, most)
    return np.concatenate([low, high])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each band of the signature."""
    bands = min_max_signature(shingles).reshape(-1, BAND_ROWS)
    return np.array([xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(bands)],
                    np.uint64).view(np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles share at least
    ``percent`` % of their union; ``component_id`` is the smallest id reachable over
    links, and only that row is kept. Texts without words and null texts have no
    shingles and no links. Ids are unique integers; an empty table gives an empty
    result; other columns are ignored, whatever their names.

    Equal sets count as one. In each band bucket all sets are compared with one
    pivot, so the work on a large group of copies is linear in its size. Pairs of a
    bucket that this leaves in different components are then checked too, first
    against a few drawn sets, unless what the pivot's comparison told rules a link out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                found = shingle_hashes(text, words)
                out.append((key, len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(found))
                           if len(found) else (key, 0, b"no words %d" % key, None))
            yield pd.DataFrame(out, columns=["id", "n", "digest", "bands"])

    def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"],
                                "shingles": [shingle_hashes(t, words).view(np.int64) for t in batch["text"]]})

    sets = materialize(rows.mapInPandas(signatures, "id long, n long, digest binary, bands array<long>"))
    postings = (sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
                .select("id", F.explode("bands").alias("key")))
    # Most keys belong to one set alone: the second condition drops them before the groups' results are sent back.
    stars = (with_group_stats(postings, ["key"], "id", pivot=("min", F.col("id")), last=("max", F.col("id")))
             .where("id <> pivot").where("last > pivot")
             .select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
    stars = materialize(stars)
    involved = stars.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    candidates = materialize(rows.join(involved, "id").mapInPandas(shingle_sets, "id long, shingles array<long>"))

    compared = materialize(_compared(stars, candidates))
    roots = _with_missed_links(compared, candidates, components(compared.where(_alike(percent))), percent)

    reached = (sets.select("id", "n", "digest").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    return (with_group_stats(reached, ["digest"], "id", component_id=("min", F.col("root")))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the sizes of their full sets and of what they share, and what only one of them has."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
                    F.array_except("of_a", "of_b").alias("extra"), F.array_except("of_b", "of_a").alias("lacks"))
            .withColumn("both", F.col("n_a") - F.size("extra")))


def _alike(percent: int, both: str = "both") -> Column:
    return F.expr(f"100 * {both} >= {percent} * (n_a + n_b - {both})")


def _with_missed_links(compared: DataFrame, sets: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) after adding the links between sets that met the same pivot but are not yet joined.

    What each set has more and less than the pivot gives the exact similarity of two
    sets, so no full set is sent again. Shingles that no other candidate has are in no
    intersection; sets with too many drop out first. Around each pivot the sets outside
    the largest component meet a few drawn ones, inside and outside of it, again and
    again as long as many of them find a link. Only small groups are then left apart,
    and the sets outside the largest component meet all others.
    """
    own = (sets.select("id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id"))
           .where("holders = 1").groupBy("id").agg(F.count("*").alias("own")))
    around = compared.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.col("n_a").alias("n"), F.col("both").alias("core"), "extra", "lacks")
    pivots = compared.select(F.col("b").alias("id"), F.col("b").alias("pivot"), F.col("n_b").alias("n"), F.col("n_b").alias("core")).distinct()
    nothing = F.array().cast("array<bigint>")
    pivots = pivots.withColumn("extra", nothing).withColumn("lacks", nothing)
    members = materialize(around.unionByName(pivots).join(own, "id", "left").select(
        "id", "pivot", "n", "core", "extra", "lacks", F.greatest(F.lit(0), F.expr("n - core - coalesce(own, 0)")).alias("rest"))
        .where(100 * (F.col("core") + F.col("rest")) >= percent * F.col("n")))
    most = "(least(core_a, core_b) + least(rest_a, rest_b))"
    both = "(core_a - size(lacks_b) + size(array_intersect(lacks_a, lacks_b)) + size(array_intersect(extra_a, extra_b)))"

    def links(some: DataFrame, others: DataFrame) -> DataFrame:
        a, b = (members.join(side.select("id", "pivot", "root"), ["id", "pivot"]).select(
            "pivot", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "root", "n", "core", "rest", "extra", "lacks")])
            for side, name in ((some, "a"), (others, "b")))
        return (a.join(b, "pivot").where((F.col("root_a") != F.col("root_b")) & _alike(percent, most) & _alike(percent, both))
                .select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b"), F.col("id_a").alias("of")).distinct())

    step = 0
    while True:
        # Groups are judged by ids alone; the sets' differences only travel where they are compared.
        placed = (members.select("id", "pivot").join(linked.withColumnRenamed("node", "id"), "id", "left")
                  .withColumn("root", F.coalesce("root", "id")))
        placed = with_group_stats(placed, ["pivot", "root"], "id", size=("sum", F.lit(1)))
        placed = materialize(with_group_stats(placed, ["pivot"], "id", top=("max", F.struct("size", "root")))
                             .select("id", "pivot", "root", (F.col("root") != F.col("top.root")).alias("outside")))
        outside = placed.where("outside")
        around_others = placed.join(outside.select("pivot").distinct(), "pivot", "left_semi")
        draw = F.xxhash64("id", F.lit(step))
        drawn = (around_others.groupBy("pivot", "outside", F.pmod(draw, F.lit(DRAWN)).alias("slot"))
                 .agg(F.min_by(F.struct("id", "root"), draw).alias("m")).select("pivot", "m.*"))
        found = materialize(links(outside, drawn))
        joined = linked.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found.select("a", "b"))
        linking, apart = (part.agg(F.approx_count_distinct(c)).first()[0] for part, c in ((found, "of"), (outside, "id")))
        if linking * DRAWN <= apart:
            return components(joined.unionByName(links(outside, around_others).select("a", "b")))
        linked, step = components(joined), step + 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 85 % of the 3-word shingles in common."""
    return near_duplicates(documents(spark, data_dir, "doc_id", "text"), words=3, percent=85)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component (five words, 0.8), its columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti")
