"""Balanced shards by sampled splitters."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanlens.llm.groups import documents
from scanlens.session import materialize

RANGES = 1024
DRAWS = 1 << 17


def range_shards(rows: DataFrame, shards: int = 8, *, id_col: str = "id", key_col: str = "key",
                 size_col: str = "size") -> DataFrame:
    """Assign every row to one of ``shards`` of nearly equal total size: rows (id, shard, slot).

    Splitters are quantiles of about ``DRAWS`` keys drawn with a chance in
    proportion to row size; they cut the key space into at most ``RANGES`` ranges.
    Runs of neighbouring ranges form the shards. A range larger than a shard is
    subdivided by a hash of the id, and single ranges of the fullest shard move to
    the emptiest while that evens them out. Rows of equal key share a shard unless
    their range had to be subdivided. ``slot`` numbers the rows of a shard from 0
    without gaps; ranges are numbered in parallel, so no task sorts a shard.

    Keys are integers below 2**53, sizes positive integers, ids unique. An empty
    table gives an empty result. Only one row for each range reaches the driver.
    """
    rows = materialize(rows.select(F.col(id_col).alias("id"), F.col(key_col).cast("double").alias("key"),
                                   F.col(size_col).cast("long").alias("size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    cuts = _splitters(rows, total)
    ranged = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="key", outputCol="range").transform(rows)
    fill = max(1, 2 * total // RANGES)
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / fill).cast("int").alias("parts"))
    pieces = materialize(ranged.join(F.broadcast(parts), "range")
                         .select("id", "size", "range", F.pmod(F.xxhash64("id"), "parts").alias("part")))
    totals = pieces.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    placed = rows.sparkSession.createDataFrame(_place(totals, total, shards),
                                               "range double, part long, shard int, first long")
    order = Window.partitionBy("range", "part").orderBy("id")
    return (pieces.withColumn("nth", F.row_number().over(order)).join(F.broadcast(placed), ["range", "part"])
            .select(F.col("id").alias(id_col), "shard", (F.col("first") + F.col("nth") - 1).alias("slot")))


def _splitters(rows: DataFrame, total: int) -> list[float]:
    """Distinct inner boundaries of the ranges: quantiles of a size-weighted sample of keys."""
    if not total:
        return [0.0]
    draws = F.col("size") * (DRAWS / total)
    luck = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.select("key", F.floor(draws + luck).cast("long").alias("times")).where("times > 0")
    at = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    return sorted(set(sample.agg(F.percentile("key", at, F.col("times"))).first()[0] or [0.0]))


def _place(totals: list, total: int, shards: int) -> list[tuple]:
    """Shard and first slot of each (range, part)."""
    by_range: dict = {}
    for t in sorted(totals, key=lambda t: (t["range"], t["part"])):
        by_range.setdefault(t["range"], []).append(t)
    units = []
    for parts in by_range.values():
        whole = sum(t["size"] for t in parts) * shards <= total
        units += [parts] if whole else [[t] for t in parts]
    sizes = [sum(t["size"] for t in unit) for unit in units]
    members: list[list[int]] = [[] for _ in range(shards)]
    before = 0
    for i, size in enumerate(sizes):
        members[min(shards - 1, int((before + size / 2) * shards / total))].append(i)
        before += size
    load = [sum(sizes[i] for i in m) for m in members]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        best = min((i for i in members[full] if sizes[i] < gap), key=lambda i: abs(gap - 2 * sizes[i]), default=None)
        if best is None:
            break
        members[full].remove(best)
        members[empty].append(best)
        load[full] -= sizes[best]
        load[empty] += sizes[best]
    placed = []
    for shard, own in enumerate(members):
        first = 0
        for t in (t for i in own for t in units[i]):
            placed.append((t["range"], t["part"], shard, first))
            first += t["rows"]
    return placed


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    sized = materialize(documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 12).alias("key")))
    return (sized.join(range_shards(sized, 8, id_col="doc_id"), "doc_id")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
