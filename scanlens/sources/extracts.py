"""CSV files: result extracts with a header row and trial logs kept as CSV.

Both are read with a declared schema (never inferred) and with ``"`` as the
escape character, which keeps JSON text inside a quoted field in one column
(the default backslash escape splits it). Text such as ``NA`` stays text:
no value is treated as null except an empty field.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scanlens.sources.tables import TRIAL_LOG

# Column order of the trial log as written to CSV: the sweep id is not part of a
# single sweep's file and is supplied by the caller.
TRIAL_LOG_CSV = T.StructType([f for f in TRIAL_LOG.fields if f.name != "sweep_id"])


def read_extract_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV extract with a header row, typed by ``schema``."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "PERMISSIVE").csv(path))


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row and the same quoting rules."""
    df.write.option("header", True).option("escape", '"').csv(path)


def read_trial_log_csv(spark: SparkSession, path: str, sweep_id: int) -> DataFrame:
    """One sweep's CSV trial log as a trial-log table; a missing file is an empty table."""
    from pyspark.sql import functions as F
    try:
        log = read_extract_csv(spark, path, TRIAL_LOG_CSV)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], TRIAL_LOG)
        raise
    return log.select(F.lit(sweep_id).cast("long").alias("sweep_id"), *[f.name for f in TRIAL_LOG_CSV.fields])
