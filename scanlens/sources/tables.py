"""Declared schemas of the scan tables and a reader that applies them.

Every table is read with an explicit schema, so a file with drifted types fails
loudly instead of being silently re-typed, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERVICE_OBSERVATIONS = T.StructType([
    T.StructField("host_ip", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("service", T.StringType()),
    T.StructField("transport", T.StringType()),
    T.StructField("scan_date", T.DateType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("os_name", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("whois_network", T.StringType()),
    T.StructField("asn", T.LongType()),
    T.StructField("country_code", T.StringType()),
])

HOST_SNAPSHOTS = T.StructType([
    T.StructField("host_ip", T.StringType()),
    T.StructField("autonomous_system", T.StructType([T.StructField("asn", T.LongType())])),
    T.StructField("location", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ])),
    T.StructField("snapshot_date", T.TimestampType()),
    T.StructField("service_names_list", T.ArrayType(T.StringType())),
])

SCAN_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRIAL_LOG = T.StructType([
    T.StructField("sweep_id", T.LongType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("config_hash", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("log_loss", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

PROBABILITIES = T.ArrayType(T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
]))

SERVICE_PREDICTIONS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probabilities", PROBABILITIES),
])

BUCKET_PREDICTIONS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
])

CODE_MAPS = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "service_observations": SERVICE_OBSERVATIONS,
    "host_snapshots": HOST_SNAPSHOTS,
    "scan_lines": SCAN_LINES,
    "trial_log": TRIAL_LOG,
    "service_predictions": SERVICE_PREDICTIONS,
    "bucket_predictions": BUCKET_PREDICTIONS,
    "code_maps": CODE_MAPS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the scan tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

