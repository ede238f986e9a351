"""Raw scan export files: a seeded sample of whole files and line-numbered reading.

``read_scan_files`` yields the same (file_name, line_no, line) rows as the
scan-line table, so everything in ``scan_lines`` runs on export files unchanged.
Large files are split across tasks; a line belongs to the split it starts in,
each row takes its position inside its split from
``monotonically_increasing_id``, the rows are checkpointed so those positions
are fixed, and a table of per-split line counts (one row per split) turns them
into 1-based line numbers within the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlens.operators.splits import hash_rank
from scanlens.session import materialize


def list_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Paths of the files directly in ``folder`` matching ``pattern`` (contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "false").load(folder).select("path"))


def sample_file_paths(spark: SparkSession, folder: str, pct: float = 5.0, seed: int = 42,
                      pattern: str = "*.json") -> list[str]:
    """A seeded choice of ``max(1, floor(pct/100 * n))`` whole files of ``folder``.

    The choice depends only on the file names and the seed. Only the chosen
    paths (a few percent of a file listing) reach the driver.
    """
    files = list_files(spark, folder, pattern).withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    ranked = hash_rank(files, ["file_name"], seed)
    keep = F.greatest(F.lit(1), F.floor(F.col("_n").cast("decimal(20,0)") * F.lit(pct / 100.0).cast("decimal(12,9)")))
    return sorted(r["path"] for r in ranked.where(F.col("_rank") <= keep).select("path").collect())


def read_scan_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """(file_name, line_no, line) for every line of the given text files."""
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths))
    rows = materialize(raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    ))
    blocks = rows.groupBy("file_name", "block").agg(F.min("mid").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", "first",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(offsets, ["file_name", "block"])
    return numbered.select("file_name",
                           (F.col("before") + F.col("mid") - F.col("first") + 1).cast("int").alias("line_no"),
                           "line")
