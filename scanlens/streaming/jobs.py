"""Streaming jobs: scan-line ingest, scan-week host profiles, sweep heartbeat,
and first superhost crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlens.functions.trials import trial_timestamp
from scanlens.operators import profiles as P
from scanlens.session import checkpoint_root, work_path
from scanlens.sources import scan_lines as SL
from scanlens.sources.tables import SCHEMAS
from scanlens.streaming.sinks import compact, read_latest, write_batch_folder


BYTES_PER_BATCH = 4 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A table in ``data_dir``, one Parquet file or a folder of them, read as a stream with the declared schema.

    Micro-batches are limited by bytes, so many small files are read in parallel.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def follow(aggregate: DataFrame, table: str, base: str) -> None:
    """Append the rows of a streaming aggregate that each batch changes to ``table``, up to the end of the input."""
    run_to_end(aggregate.writeStream.outputMode("update")
               .foreachBatch(lambda batch, batch_id: write_batch_folder(batch, table, batch_id))
               .option("checkpointLocation", f"{base}/checkpoint")
               .trigger(availableNow=True).start())


def start_scan_ingest(lines: DataFrame, base: str):
    """Stream lines into ``base``/flat (loaded records) and ``base``/quarantine (rejects).

    Each micro-batch is parsed once and written to per-batch folders, so a
    replayed batch overwrites its own earlier attempt.
    """
    flat_path, quarantine_path = f"{base}/flat", f"{base}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = SL.parse_scan_lines(batch).checkpoint(eager=True)
        loaded = parsed.where(F.col("status") == F.lit(SL.LOADED))
        write_batch_folder(loaded.select(*SL.FLAT_HOST_COLUMNS), flat_path, batch_id)
        rejected = parsed.where(F.col("status") != F.lit(SL.LOADED))
        write_batch_folder(rejected.select("file_name", "line_no", F.col("status").alias("reason"), "line"),
                           quarantine_path, batch_id)

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True).start())


def streaming_scan_ingest(spark: SparkSession, data_dir: str, base: str | None = None,
                          bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Ingest scan lines as a stream; returns the flat host table it produced.

    The quarantine table sits beside it in ``<base>/quarantine``. Running the job
    again on the same ``base`` resumes from its checkpoint and adds nothing.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checkpoint_root(spark)
    base = base or work_path(spark, "stream_ingest")
    run_to_end(start_scan_ingest(table_stream(spark, data_dir, "scan_lines", bytes_per_batch), base))
    return spark.read.parquet(f"{base}/flat").select(*SL.FLAT_HOST_COLUMNS)


def profile_state(obs: DataFrame) -> DataFrame:
    """Per host: the sets of distinct ports and services and the UNKNOWN row count.

    Sets make the aggregate insensitive to repeated and late rows; a host's port
    set has at most 65,535 entries.
    """
    return P.scan_window(obs).groupBy("host_ip").agg(
        F.collect_set("port").alias("ports"),
        F.collect_set("service").alias("services"),
        F.count_if(F.col("service") == F.lit("UNKNOWN")).alias("unknown_service_count"),
    )


def profiles_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "host_ip", F.size("ports").cast("long").alias("open_port_count"),
        F.size("services").cast("long").alias("service_diversity"), "unknown_service_count",
        P.safe_ratio(F.size("services"), F.size("ports")).alias("service_to_port_ratio"))


def streaming_host_profiles(spark: SparkSession, data_dir: str, base: str | None = None,
                            bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Keep scan-week host profiles up to date as observations stream in.

    No watermark is set, so late rows (days behind) still update their host;
    each batch appends the profiles it changes, and at the end of the input the table
    is compacted to one row a host. Returns the newest profile of each
    host; running the job again on the same ``base`` continues with new files.
    """
    checkpoint_root(spark)
    base = base or work_path(spark, "stream_profiles")
    table = f"{base}/profiles"

    observations = table_stream(spark, data_dir, "service_observations", bytes_per_batch)
    follow(profiles_from_state(profile_state(observations)), table, base)
    compact(spark, table, ["host_ip"])
    return read_latest(spark, table, ["host_ip"]).select("host_ip", "open_port_count", "service_diversity",
                                              "unknown_service_count", "service_to_port_ratio")


def heartbeat_windows(log: DataFrame, hours: int = 4) -> DataFrame:
    """Trials and best score per sweep and ``hours``-long window aligned to 00:00 UTC."""
    timed = log.withColumn("finished_at", trial_timestamp(F.col("timestamp"))).where(F.col("finished_at").isNotNull())
    return (timed.groupBy("sweep_id", F.window("finished_at", f"{hours} hours").alias("w"))
            .agg(F.count(F.lit(1)).alias("trials"), F.max("score").alias("best_score"))
            .select("sweep_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "trials", "best_score"))


def with_running_best(windows: DataFrame) -> DataFrame:
    """Add the sweep's best score over all windows ending no later than this one."""
    w = Window.partitionBy("sweep_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return windows.select("sweep_id", "window_start", "trials", "best_score",
                          F.max("best_score").over(w).alias("running_best"))


def trial_heartbeat_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                           bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Follow sweeps as log rows arrive: per sweep and 4-hour window, trials, best
    score and running best. Out-of-order rows still count (no watermark)."""
    checkpoint_root(spark)
    base = base or work_path(spark, "stream_heartbeat")
    table = f"{base}/windows"

    follow(heartbeat_windows(table_stream(spark, data_dir, "trial_log", bytes_per_batch)), table, base)
    return with_running_best(read_latest(spark, table, ["sweep_id", "window_start"]))


def first_seen_state(obs: DataFrame) -> DataFrame:
    """First observation time of every (host, port) of the scan week."""
    return (P.scan_window(obs).where(F.col("port").isNotNull())
            .groupBy("host_ip", "port").agg(F.min("observed_at").alias("first_seen")))


def streaming_first_crossing(spark: SparkSession, data_dir: str, base: str | None = None,
                             bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Superhost first crossings from a stream: first sightings per (host, port) are
    kept up to date (a late row can move one earlier), and the crossing is read
    from them."""
    checkpoint_root(spark)
    base = base or work_path(spark, "stream_crossing")
    table = f"{base}/first_seen"

    follow(first_seen_state(table_stream(spark, data_dir, "service_observations", bytes_per_batch)), table, base)
    return P.crossing_from_first_seen(read_latest(spark, table, ["host_ip", "port"]))
