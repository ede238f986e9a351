"""The documents table, and the group helpers of the library under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scanlens.operators.graphs import components, with_group_stats
from scanlens.session import share_package

__all__ = ["components", "documents", "with_group_stats"]


def documents(spark, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a folder, reduced to the named columns."""
    share_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)
