"""Summaries of nested host snapshots: networks, places, spin-up times, services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_asns(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` autonomous systems with most snapshot rows (ties: smaller number first)."""
    asn = F.col("autonomous_system.asn")
    return (snapshots.where(asn.isNotNull())
            .groupBy(asn.alias("asn_number")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("asn_number").asc()).limit(n))


def top_countries(snapshots: DataFrame, n: int = 32) -> DataFrame:
    """The ``n`` country names with most snapshot rows (ties: name ascending)."""
    country = F.col("location.country")
    return (snapshots.where(country.isNotNull())
            .groupBy(country.alias("country")).agg(F.count(F.lit(1)).alias("host_count"))
            .orderBy(F.col("host_count").desc(), F.col("country").asc()).limit(n))


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_days(ts: Column) -> Column:
    """Whole days since 1970-01-01 in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    return F.date_from_unix_date(utc_days(ts))


def utc_day_of_week(ts: Column) -> Column:
    """Day of week in UTC, Sunday = 1 to Saturday = 7 (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_days(ts) + F.lit(4), F.lit(7)) + 1).cast("int")


def spinup_by_hour_weekday(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows per UTC hour of day and day of week (Sunday = 1)."""
    ts = F.col("snapshot_date")
    return (snapshots.where(ts.isNotNull())
            .groupBy(utc_hour(ts).alias("hour_of_day"), utc_day_of_week(ts).alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("spinup_count")))


def spinup_by_timezone_date(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows per time-zone label and UTC date; the label is only a key."""
    ts, tz = F.col("snapshot_date"), F.col("location.timezone")
    return (snapshots.where(ts.isNotNull() & tz.isNotNull())
            .groupBy(tz.alias("time_zone"), utc_date(ts).alias("spinup_date"))
            .agg(F.count(F.lit(1)).alias("host_count")))


def explode_services(snapshots: DataFrame) -> DataFrame:
    """One row per element of service_names_list; empty and null arrays give none."""
    return snapshots.select("host_ip", F.explode("service_names_list").alias("service_name"))


def clean_service_names(services: DataFrame, deny: Sequence[str] = ("%filtered%",)) -> DataFrame:
    """Drops null, empty and deny-listed (case-sensitive LIKE) service names."""
    cond = F.col("service_name").isNotNull() & (F.col("service_name") != F.lit(""))
    for pattern in deny:
        cond = cond & ~F.col("service_name").like(pattern)
    return services.where(cond)


def service_prevalence(snapshots: DataFrame, min_count: int = 5) -> DataFrame:
    """Occurrences, distinct hosts and percentage of all snapshot rows per service name.

    The denominator is the number of snapshot rows, so the percentage can exceed
    100 when a name repeats inside arrays. It is a one-row aggregate read as a
    scalar subquery.
    """
    total_rows = snapshots.select(F.count(F.lit(1))).scalar()
    names = clean_service_names(explode_services(snapshots))
    counts = names.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("host_count"),
        F.count_distinct("host_ip").alias("distinct_hosts"),
    ).where(F.col("host_count") >= min_count)
    pct = F.round(F.lit(100.0) * F.col("host_count").cast("double") / total_rows.cast("double"), 2)
    return counts.select("service_name", "host_count", "distinct_hosts", pct.alias("percentage_of_superhosts"))
