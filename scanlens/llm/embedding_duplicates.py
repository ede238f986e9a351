"""Near-duplicate embeddings: every pair of a label whose cosine reaches a threshold.

Vectors are turned into their principal axes, so the first coordinates hold most of
what tells two vectors apart. Tiles of vectors are compared by matrix products over
the leading coordinates first. What the other coordinates can still add to a product
is at most the product of the two suffix norms, so a tile is left as soon as none of
its pairs can reach the threshold. Tiles follow the first axis; two tiles that lie
too far apart on it never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import components, with_group_stats
from scanlens.session import materialize, share_package

TILE = 16_384
BLOCK = 512
STEPS = 4
SLACK = 1e-9


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of finite numbers as rows of length 1, filled up with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of all ``v``, the one with the largest second moment first.

    Each task adds up the products of its own vectors; ``width`` squared sums reach the driver.
    """
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(batch["v"], width)
            total += rows.T @ rows
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "moment": total[i, j]})

    matrix = np.zeros((width, width))
    for i, j, moment in (vectors.select("v").mapInPandas(moments, "i int, j int, moment double")
                         .groupBy("i", "j").agg(F.sum("moment")).collect()):
        matrix[i, j] = moment
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def cosines(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray | None:
    """Cosines of all rows of ``a`` with all rows of ``b`` (unit length, leading axes first).

    None as soon as the coordinates added up so far show that no pair can reach ``least``.
    """
    width = a.shape[1]
    edges = [width * step // STEPS for step in range(STEPS + 1)]
    product = np.zeros((len(a), len(b)))
    for start, stop in zip(edges, edges[1:]):
        product += a[:, start:stop] @ b[:, start:stop].T
        rest = np.outer(np.linalg.norm(a[:, stop:], axis=1), np.linalg.norm(b[:, stop:], axis=1))
        if (product + rest).max() < least - SLACK:
            return None
    return product


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each node's smallest known relative) after linking nodes ``a`` with nodes ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        root[high] = np.minimum(root[high], low)
        while (root != root[root]).any():
            root = root[root]


def _spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links that keep the components of a 0/1 matrix: (row, row) pairs and (column, row) pairs."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part, none = linked[np.ix_(rows, columns)], len(linked)
    first = rows.copy()
    while True:
        of_column = np.where(part, first[:, None], none).min(axis=0)
        lower = np.where(part, of_column, none).min(axis=1)
        if (lower == first).all():
            return rows, first, columns, of_column
        first = lower


def compare_tiles(tile: pd.DataFrame, first: int, axes: np.ndarray, cosine: float) -> pd.DataFrame:
    """Links within tile ``first`` if ``tile`` holds no other, else those between it and the other tile.

    One row (id, n_links, root) for each linked vector; each vector counts as many links
    as its partners have copies, and joining ids with roots gives the same components.
    """
    tile = tile.sort_values("lead", kind="stable")
    plain = unit_rows(tile["v"], len(axes))
    turned, lead = plain @ axes, tile["lead"].to_numpy()
    copies, own = tile["copies"].to_numpy(), (tile["tile"] == first).to_numpy()
    left, right = np.flatnonzero(own), np.flatnonzero(~own)
    alone = not len(right)
    right = left if alone else right
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    count, root = np.zeros(len(tile), np.int64), np.arange(len(tile))
    for i in range(0, len(left), BLOCK):
        a = left[i:i + BLOCK]
        for j in range(i if alone else 0, len(right), BLOCK):
            b = right[j:j + BLOCK]
            if lead[b[0]] - lead[a[-1]] > reach:
                break
            if lead[a[0]] - lead[b[-1]] > reach:
                continue
            product = cosines(turned[a], turned[b], cosine)
            if product is None:
                continue
            for x, y in np.argwhere(np.abs(product - cosine) < SLACK):
                product[x, y] = plain[a[x]] @ plain[b[y]]
            linked = product >= cosine
            if alone and i == j:
                np.fill_diagonal(linked, False)
            else:
                count[b] += copies[a] @ linked
            count[a] += linked @ copies[b]
            if linked.any():
                rows, of_rows, columns, of_columns = _spanning_links(linked)
                root = _join(root, np.concatenate([a[rows], b[columns]]), np.concatenate([a[of_rows], a[of_columns]]))
    ids, found = tile["id"].to_numpy(), np.flatnonzero(count)
    return pd.DataFrame({"id": ids[found], "n_links": count[found], "root": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", *, cosine: float = 0.98) -> DataFrame:
    """One row (id, n_links, component_id, kept) for each row of ``vectors``.

    Two vectors of the same label and length are linked when their cosine is at least
    ``cosine`` (above 0). ``n_links`` counts a vector's direct links, ``component_id``
    is the smallest id reachable over links, and only that row is kept. Vectors that are
    null, empty or zero, or hold a null or a non-finite number, and those with a null
    label have no links. Ids are unique integers; an empty table gives an empty result;
    other columns are ignored, whatever their names.

    Equal vectors are compared once, and a task returns links as counts and a spanning
    forest, so a large group of near copies never becomes a list of its pairs. All tiles
    of one label that lie close on the first axis do meet: the comparison is exact, and
    its work grows with the square of a label's distinct vectors.
    """
    share_package(vectors.sparkSession)
    v = F.col("v")
    usable = (F.col("label").isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("digest", F.when(usable, F.md5(F.concat_ws(" ", "label", v.cast("array<string>"))))
                           .otherwise(F.concat(F.lit("alone "), "id")))
    distinct = materialize(rows.where(usable).groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("v").alias("v")))
    size, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    axes = principal_axes(distinct, width)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(lead=unit_rows(batch["v"], width) @ axes[:, 0])

    def compare(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return compare_tiles(tile, key[0], axes, cosine)

    group = ["label", "length"]
    kinds = dict(distinct.dtypes)
    placed = (distinct.select("id", "copies", "label", F.size("v").alias("length"), "v")
              .mapInPandas(place, f"id long, copies long, label {kinds['label']}, length int, v array<double>, lead double"))
    tiled = materialize(placed.repartitionByRange(max(1, math.ceil(size / TILE)), *group, "lead", "id")
                        .withColumn("tile", F.spark_partition_id()))
    spans = tiled.groupBy(*group, "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    one, other = (spans.select(*group, *[F.col(c).alias(f"{c}_{side}") for c in ("tile", "low", "high")]) for side in "ab")
    meetings = (one.join(other, group).where("tile_a <= tile_b")
                .where(F.col("low_b") - F.col("high_a") <= math.sqrt(2 - 2 * cosine) + SLACK)
                .select(*group, "tile_a", "tile_b", F.explode(F.array_distinct(F.array("tile_a", "tile_b"))).alias("tile")))
    keys = ["tile_a", "tile_b", *group]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(tiled.join(meetings, [*group, "tile"]).repartition(tasks, *keys)
                        .groupBy(*keys).applyInPandas(compare, "id long, n_links long, root long"))

    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    reached = (rows.select("id", "digest").join(links, "id", "left").join(roots, "id", "left")
               .withColumn("root", F.coalesce("root", "id")).withColumn("others", F.coalesce("others", F.lit(0))))
    return (with_group_stats(reached, ["digest"], "id", component_id=("min", F.col("root")),
                             copies=("sum", F.lit(1)), linked=("max", F.col("others")))
            .select(F.col("id").alias(id_col), (F.col("linked") + F.col("copies") - 1).alias("n_links"), "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every vector: a cosine of 0.98 or more within its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
