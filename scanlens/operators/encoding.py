"""Category codes and code dictionaries.

Two encodings are used:

* ``category_codes``: 0-based rank of a value among a column's distinct non-null
  values in code-point order, null giving -1 (host features of the port models).
* code dictionaries (``fit_dictionary``): code 0 for the missing value, 1 for
  ``OTHER`` (rare values), and frequent values numbered from 2 in code-point
  order (features and labels of the service classifier).

Ranking distinct values needs a global order. It is computed without a
single-task window: the distinct values are range-partitioned and sorted, each
row takes a partition-local position from ``monotonically_increasing_id``, the
table is checkpointed so those positions are fixed, and a table of per-partition
counts (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlens.functions.network import ipv4_to_long
from scanlens.functions.ports import COMMON_PORTS
from scanlens.session import checkpoint_root

# Dictionary fields of the service classifier and their source columns in the observations.
DICTIONARY_FIELDS = {
    "service_names": "service",
    "location_country_code": "country_code",
    "whois_organization": "organization_name",
    "whois_network": "whois_network",
}
MISSING_VALUE = {"service_names": "NOT_OPEN"}
OTHER = "OTHER"
RESERVED = ("OTHER", "NOT_OPEN")

_LOCAL_BITS = 33


def ordered_ranks(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row in ``order_cols`` order
    within its group. Rows are expected to be distinct on group and order columns."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [*group_cols, *order_cols]
    ordered = (df.orderBy(*[F.col(c).asc_nulls_first() for c in keys])
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    positioned = (ordered.withColumn("_part", part).withColumn("_local", local)
                  .join(F.broadcast(offsets), "_part")
                  .withColumn("_global", F.col("_offset") + F.col("_local")))
    if not group_cols:
        return positioned.withColumn("_rank", F.col("_global")).drop("_mid", "_part", "_local", "_offset", "_global")
    firsts = positioned.groupBy(*group_cols).agg(F.min("_global").alias("_first"))
    return (positioned.join(firsts, list(group_cols))
            .withColumn("_rank", F.col("_global") - F.col("_first"))
            .drop("_mid", "_part", "_local", "_offset", "_global", "_first"))


def with_category_codes(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add, for each source column in ``columns`` (source -> output name), its
    0-based code-point-order rank among the column's distinct non-null values;
    null gives -1. The value -> code tables are joined on the value (their size
    is the vocabulary; adaptive execution broadcasts them when small)."""
    out = df
    for src, name in columns.items():
        values = df.where(F.col(src).isNotNull()).select(src).distinct()
        codes = ordered_ranks(values, [src]).select(F.col(src).alias("_v"), F.col("_rank").cast("int").alias(name))
        out = (out.join(codes, out[src] == codes["_v"], "left").drop("_v")
               .withColumn(name, F.coalesce(F.col(name), F.lit(-1))))
    return out


def category_codes(df: DataFrame, key_cols: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Key columns plus the code of each column in ``columns`` (see ``with_category_codes``)."""
    return with_category_codes(df, columns).select(*key_cols, *columns.values())


def field_values(obs: DataFrame, fields: Mapping[str, str] = DICTIONARY_FIELDS) -> DataFrame:
    """Unpivot the dictionary fields into (field, value) rows, one per observation and field."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in fields.items()])
    return obs.select(F.inline(pairs))


def value_counts(obs: DataFrame, fields: Mapping[str, str] = DICTIONARY_FIELDS) -> DataFrame:
    """Rows per (field, value) for non-null, non-empty values (repeats count)."""
    v = F.col("value")
    return (field_values(obs, fields).where(v.isNotNull() & (v != F.lit("")))
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("row_count")))


def fit_dictionary(obs: DataFrame, min_count: int, fields: Mapping[str, str] = DICTIONARY_FIELDS) -> DataFrame:
    """(field, value, code): 0 for the missing value, 1 for OTHER, kept values from 2.

    A value is kept when it has at least ``min_count`` rows; the literal texts
    OTHER and NOT_OPEN are never kept. Values are case-sensitive and untrimmed.
    """
    spark = obs.sparkSession
    counts = value_counts(obs, fields)
    kept = counts.where((F.col("row_count") >= min_count) & ~F.col("value").isin(*RESERVED))
    ranked = ordered_ranks(kept.select("field", "value"), ["value"], ["field"])
    codes = ranked.select("field", "value", (F.col("_rank") + 2).cast("int").alias("code"))
    reserved = spark.createDataFrame(
        [(f, MISSING_VALUE.get(f, ""), 0) for f in fields] + [(f, OTHER, 1) for f in fields],
        "field string, value string, code int")
    return reserved.unionByName(codes)


def folded_values(obs: DataFrame, min_count: int, fields: Mapping[str, str] = DICTIONARY_FIELDS) -> DataFrame:
    """Values folded into OTHER: below ``min_count`` rows, or the reserved texts."""
    counts = value_counts(obs, fields)
    return counts.where((F.col("row_count") < min_count) | F.col("value").isin(*RESERVED))


def with_codes(df: DataFrame, code_maps: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add the dictionary code of source columns: field -> (source, output name).

    A null or empty value gives 0, a listed one its code, any other 1. Values folded
    into OTHER have code 1 anyway, so only the kept ones are joined; adaptive
    execution broadcasts them when they are few.
    """
    for field, (source, name) in columns.items():
        kept = code_maps.where((F.col("field") == F.lit(field)) & (F.col("code") != 1)).select(
            F.col("value").alias("_value"), F.col("code").alias("_code"))
        value = F.col(source)
        df = (df.join(kept, value == F.col("_value"), "left")
              .withColumn(name, F.when(value.isNull() | (value == F.lit("")), F.lit(0)).otherwise(F.coalesce("_code", F.lit(1))))
              .drop("_value", "_code"))
    return df


CATEGORY_CODES = {
    "location_country_code": ("country_code", "location_country_code_encoded"),
    "whois_organization": ("organization_name", "whois_organization_encoded"),
    "whois_network": ("whois_network", "whois_network_encoded"),
}


def apply_dictionaries(obs: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Encode service, country, organisation and network of every observation."""
    coded = with_codes(obs, code_maps, {"service_names": ("service", "service_code"), **CATEGORY_CODES})
    return coded.select("host_ip", "port", "scan_date", "service_code", *[name for _, name in CATEGORY_CODES.values()])


TRAINING_COLUMNS = ("host_ip", "location_country_code_encoded", "whois_organization_encoded",
                    "whois_network_encoded", "port", "ipv4", "label")
FEATURE_COLUMNS = ("location_country_code_encoded", "whois_organization_encoded",
                   "whois_network_encoded", "port", "ipv4")


def service_training_table(obs: DataFrame, code_maps: DataFrame) -> DataFrame:
    """One row per (host, port): encoded categories, port, numeric address, service label.

    Each attribute is the smallest non-null value among the pair's rows. The
    aggregate is keyed by (host, port), so even a host seen on every port
    spreads over many tasks.
    """
    pairs = obs.where(F.col("port").isNotNull()).groupBy("host_ip", "port").agg(
        F.min("service").alias("service"),
        F.min("country_code").alias("country_code"),
        F.min("organization_name").alias("organization_name"),
        F.min("whois_network").alias("whois_network"),
    )
    coded = with_codes(pairs, code_maps, {**CATEGORY_CODES, "service_names": ("service", "label")})
    return coded.withColumn("ipv4", ipv4_to_long(F.col("host_ip"))).select(*TRAINING_COLUMNS)


def padded_service_training_table(obs: DataFrame, code_maps: DataFrame,
                                  ports: Sequence[int] = COMMON_PORTS) -> DataFrame:
    """The training table plus a NOT_OPEN (label 0) row for each common port a host lacks.

    Per host, the set of common ports it has (at most ``len(ports)`` values) and
    its smallest attributes come from one aggregation; the missing ports are an
    ``array_except`` exploded in place, so no join or cross product is needed.
    """
    rows = obs.where(F.col("port").isNotNull())
    common = F.array(*[F.lit(p) for p in ports])
    hosts = rows.groupBy("host_ip").agg(
        F.collect_set(F.when(F.col("port").isin(list(ports)), F.col("port"))).alias("have"),
        F.min("country_code").alias("country_code"),
        F.min("organization_name").alias("organization_name"),
        F.min("whois_network").alias("whois_network"),
    )
    padding = (with_codes(hosts, code_maps, CATEGORY_CODES).withColumn("port", F.explode(F.array_except(common, F.col("have"))))
               .withColumn("ipv4", ipv4_to_long(F.col("host_ip"))).withColumn("label", F.lit(0)).select(*TRAINING_COLUMNS))
    return service_training_table(obs, code_maps).unionByName(padding)
