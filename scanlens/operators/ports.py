"""Per-record port features and port analytics over flat host records.

Flat host records come from ``scanlens.sources.scan_lines.flat_hosts`` and are
keyed by (file_name, line_no); a repeated line is a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlens.functions.ports import (
    bucket_count, bucketize_ports, port_class, port_entropy, port_set, zip_ports_transports,
)
from scanlens.functions.services import count_service, udp_ratio, unique_services
from scanlens.session import materialize

RECORD_KEY = ("file_name", "line_no")


FEATURE_COLUMNS = ("port_set", "num_ports_active", "port_entropy", "buckets",
                   "udp_ratio", "unique_services", "num_svr")


def with_port_features(flat: DataFrame, bucket_size: int = 100) -> DataFrame:
    """Flat records with the port and service features appended."""
    with_set = flat.withColumn("port_set", port_set(F.col("ports")))
    return with_set.select(
        "*",
        F.size("port_set").alias("num_ports_active"),
        port_entropy(F.col("port_set")).alias("port_entropy"),
        bucketize_ports(F.col("port_set"), bucket_size).alias("buckets"),
        udp_ratio(F.col("transports")).alias("udp_ratio"),
        unique_services(F.col("service_names")).alias("unique_services"),
        count_service(F.col("service_names"), "SVR").alias("num_svr"),
    )


def host_port_features(flat: DataFrame, bucket_size: int = 100) -> DataFrame:
    """Port set, port count, residue entropy, buckets, UDP share, distinct services, SVR count."""
    return with_port_features(flat, bucket_size).select(*RECORD_KEY, *FEATURE_COLUMNS)


def hosts_with_transport(flat: DataFrame, name: str = "UDP") -> DataFrame:
    """Records whose transports contain ``name`` exactly."""
    return flat.where(F.array_contains("transports", name)).select(*RECORD_KEY, "ip")


def port_totals(features: DataFrame) -> DataFrame:
    """Records exposing each port (one count per record and port)."""
    return (features.select(F.explode("port_set").alias("port"))
            .groupBy("port").agg(F.count(F.lit(1)).alias("host_count")))


def port_class_share(spark: SparkSession, totals: DataFrame) -> DataFrame:
    """Record-port pairs per port class and their percentage; all three classes appear.

    The percentage divides by the sum over the three class rows (a window over
    a three-row table).
    """
    classes = spark.createDataFrame([("System",), ("User",), ("Dynamic/Private",)], "port_class string")
    sums = (totals.groupBy(port_class(F.col("port")).alias("port_class"))
            .agg(F.sum("host_count").alias("host_port_count")))
    filled = classes.join(F.broadcast(sums), "port_class", "left").select(
        "port_class", F.coalesce(F.col("host_port_count"), F.lit(0)).cast("long").alias("host_port_count"))
    total = F.sum("host_port_count").over(Window.partitionBy())
    return filled.select(
        "port_class", "host_port_count",
        F.try_divide(F.lit(100.0) * F.col("host_port_count").cast("double"), total.cast("double")).alias("percentage"))


def protocol_by_port_range(spark: SparkSession, flat: DataFrame, width: int = 1000, ranges: int = 66) -> DataFrame:
    """TCP and UDP counts of positional (port, transport) pairs in zero-filled port ranges."""
    pairs = flat.select(F.explode(zip_ports_transports(F.col("ports"), F.col("transports"))).alias("pair"))
    port, transport = F.col("pair.port"), F.col("pair.transport")
    r = F.floor(port / F.lit(width)).cast("int")
    counts = (pairs.where((port >= 0) & (port < width * ranges))
              .groupBy(r.alias("r"))
              .agg(F.count_if(transport == F.lit("TCP")).alias("tcp"),
                   F.count_if(transport == F.lit("UDP")).alias("udp")))
    grid = spark.range(ranges).select(F.col("id").cast("int").alias("r"))
    start = F.col("r") * width
    return grid.join(F.broadcast(counts), "r", "left").select(
        F.format_string("%d-%d", start, start + (width - 1)).alias("port_range"),
        start.cast("int").alias("range_start"),
        F.coalesce("tcp", F.lit(0)).cast("long").alias("tcp"),
        F.coalesce("udp", F.lit(0)).cast("long").alias("udp"),
    )


def service_port_ratios(flat: DataFrame, top_n: int = 50) -> DataFrame:
    """Per record and service: occurrences over the raw port-list length, for the
    ``top_n`` services present on most records (ties: name ascending).

    A record's names are sorted, and the length of each run of equal names is its
    count, so nothing is shuffled to count them. Records without ports get no runs
    instead of being filtered out: a filter would parse each port list a second time.
    """
    records = flat.select(*RECORD_KEY, F.size("ports").alias("n_ports"), F.sort_array(F.array_compact("service_names")).alias("names"))
    runs = F.filter(F.transform("names", lambda name, i: F.struct(name.alias("service_name"), i.alias("last"))),
                    lambda e: ~e["service_name"].eqNullSafe(F.get("names", e["last"] + 1)))
    ends = F.when(F.col("n_ports") > 0, runs)
    counted = records.withColumn("ends", ends).select(*RECORD_KEY, "n_ports", F.inline(F.transform(
        "ends", lambda e, i: F.struct(e["service_name"], (e["last"] - F.coalesce(F.get("ends", i - 1)["last"], F.lit(-1)))
                                      .alias("occurrences")))))
    per_name = materialize(counted)
    top = (per_name.groupBy("service_name").agg(F.count(F.lit(1)).alias("records"))
           .orderBy(F.col("records").desc(), F.col("service_name").asc()).limit(top_n))
    kept = per_name.join(F.broadcast(top.select("service_name")), "service_name", "left_semi")
    return kept.select(*RECORD_KEY, "service_name",
                       (F.col("occurrences").cast("double") / F.col("n_ports").cast("double")).alias("ratio"))


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of ``value`` per ``by``.

    Exact interpolated quartiles are one aggregate per group. Whiskers and
    outliers need the fences, so the rows meet a one-row-per-group table of
    fences (the join strategy is left to adaptive execution, which broadcasts
    it when it is small). A value is an outlier exactly when it lies outside
    the fences, since the whiskers are the extreme values inside them.
    """
    qs = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(value, [0.25, 0.5, 0.75]).alias("qs"),
    ).select(by, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("*", (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))
    v = F.col(value)
    return (df.select(by, value).join(fences, by)
            .groupBy(by, "n", "q1", "median", "q3")
            .agg(F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
                 F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("outliers"))
            .select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def ports_per_host_stats(records: DataFrame) -> DataFrame:
    """Records, distinct addresses and mean, sample deviation, min, max of port counts.

    ``records`` are flat records with features (``with_port_features``).
    """
    n = F.col("num_ports_active")
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.avg(n.cast("double")).alias("mean_ports"),
        F.stddev_samp(n.cast("double")).alias("stddev_ports"),
        F.min(n).alias("min_ports"),
        F.max(n).alias("max_ports"),
    )


def ports_per_host_histogram(spark: SparkSession, features: DataFrame, bins: int = 99) -> DataFrame:
    """Record counts over ``bins`` log-spaced bins from 1 to the largest port count + 1.

    Edge ``i`` is ``10 ** (i * log10(m + 1) / bins)``. The records are read once
    and reduced to a count per distinct port count (at most 65,536 rows); the
    maximum, the bin of each count and the zero-filled grid of bins are all
    computed on that small table. A count that lands exactly on an edge goes to
    the upper bin.
    """
    del spark
    n = F.col("num_ports_active")
    by_n = (features.where(n > 0).groupBy(n.alias("n")).agg(F.count(F.lit(1)).alias("records"))
            .checkpoint(eager=True))

    def step_of(m: Column) -> Column:
        return F.log10(m.cast("double") + F.lit(1.0)) / F.lit(float(bins))

    def edge(i: Column, step: Column) -> Column:
        return F.pow(F.lit(10.0), i.cast("double") * step)

    top = by_n.agg(F.coalesce(F.max("n"), F.lit(0)).alias("m")).select(step_of(F.col("m")).alias("step"))
    grid = top.select("step", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    with_step = by_n.withColumn("step", step_of(F.max("n").over(Window.partitionBy())))
    x = F.col("n").cast("double")
    guess = F.floor(F.try_divide(F.log10(x), F.col("step"))).cast("int") + 1
    b = (F.when(x < edge(guess - 1, F.col("step")), guess - 1)
         .when(x >= edge(guess, F.col("step")), guess + 1)
         .otherwise(guess))
    counts = (with_step.select(b.alias("bin"), "records").where(F.col("bin").between(1, bins))
              .groupBy("bin").agg(F.sum("records").alias("host_count")))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), edge(F.col("bin") - 1, F.col("step")).alias("lower"),
        edge(F.col("bin"), F.col("step")).alias("upper"),
        F.coalesce("host_count", F.lit(0)).cast("long").alias("host_count"))


def bucket_support_by_transport(spark: SparkSession, records: DataFrame, size: int = 100) -> DataFrame:
    """Per bucket: active records offering any TCP and any UDP service (zero-filled).

    ``records`` are flat records with features (``with_port_features``).
    """
    active = records.select(F.explode("buckets").alias("bucket"),
                            F.array_contains("transports", "TCP").alias("tcp"),
                            F.array_contains("transports", "UDP").alias("udp"))
    counts = (active.groupBy("bucket")
              .agg(F.count_if(F.col("tcp")).alias("tcp_hosts"), F.count_if(F.col("udp")).alias("udp_hosts")))
    grid = spark.range(bucket_count(size)).select(F.col("id").cast("int").alias("bucket"))
    return grid.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("tcp_hosts", F.lit(0)).cast("long").alias("tcp_hosts"),
        F.coalesce("udp_hosts", F.lit(0)).cast("long").alias("udp_hosts"))
