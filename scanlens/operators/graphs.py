"""Group statistics and connected components that never gather a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.session import materialize

SALTS = 64


def with_group_stats(rows: DataFrame, keys: list[str], spread_by: str, **stats: tuple[str, Column]) -> DataFrame:
    """Add aggregates of each row's group to the row.

    ``stats`` maps a new column to ("min" | "max" | "sum", value). A group is cut
    into ``SALTS`` parts by a hash of ``spread_by``; the parts are reduced first,
    their at most ``SALTS`` results are combined, and each part gets the total
    back. So a key that holds a third of all rows still spreads over many tasks.
    Rows with a null key are dropped, as they belong to no group.
    """
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    parts = salted.groupBy(*keys, "_part").agg(
        *[getattr(F, how)(value).alias(name) for name, (how, value) in stats.items()])
    whole = Window.partitionBy(*keys)
    totals = parts.select(*keys, "_part", *[getattr(F, how)(name).over(whole).alias(name)
                                            for name, (how, _) in stats.items()])
    return salted.join(totals, [*keys, "_part"]).drop("_part")


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (a, b): rows (node, root), root the smallest node.

    Alternates two steps until the links are stars: every node's larger neighbours
    are attached to its smallest neighbour, then its smaller ones are. Both keep the
    components and flatten them to stars in a logarithmic number of rounds. Links stay
    distributed and are checkpointed each round; the driver only learns whether they
    are stars. Nodes without links do not appear.
    """
    edges = materialize(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        low = with_group_stats(both, ["a"], "b", low=("min", F.col("b")))
        edges = (low.where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = with_group_stats(edges, ["a"], "b", low=("min", F.col("b")))
        edges = materialize(low.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                         F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                       .alias("e")).select("e.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of the distinct ``edges`` (a > b) has one smaller neighbour or none, which itself has none."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("upper")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("lower"), F.lit(1).alias("upper")))))
    nodes = ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("upper").alias("upper"))
    return not nodes.agg(F.count_if(F.expr("lower > 1 or (lower = 1 and upper = 1)"))).first()[0]
