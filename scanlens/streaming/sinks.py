"""Idempotent batch writers used by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COPIES = "through long, copy string"


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch.

    Earlier batches are never touched, so a stop in the middle of a write loses
    nothing: the restarted stream writes the same batch again.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write the newest row of each key to a copy of its own, which readers use from then on.

    The copy counts only once the list of finished copies names it, so a stop in the
    middle loses nothing. Nothing is deleted: batches and older copies may be
    removed by whoever keeps the storage.
    """
    changes = spark.read.parquet(path)
    last = changes.agg(F.max("batch_id")).first()[0]
    done = _compacted(spark, path)
    if last is None or done and done["through"] == last:
        return
    copy = f"{path}_compact/{uuid.uuid4().hex}"
    read_latest(spark, path, keys).write.parquet(copy)
    spark.createDataFrame([(last, copy)], COPIES).write.mode("append").parquet(f"{path}_compact_done")


def _compacted(spark: SparkSession, path: str) -> Row | None:
    """The newest finished copy and the last batch that it holds."""
    try:
        return spark.read.schema(COPIES).parquet(f"{path}_compact_done").agg(F.max(F.struct("through", "copy"))).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key of a table of changed rows: its newest copy and the batches since."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    done = _compacted(spark, path)
    if done:
        copy = spark.read.parquet(done["copy"]).withColumn("batch_id", F.lit(done["through"]))
        changes = changes.where(F.col("batch_id") > done["through"]).unionByName(copy.select(*changes.columns))
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return newest.select(*keys, "row.*")
