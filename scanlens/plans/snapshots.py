"""Jobs over nested host snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlens.operators import snapshots as S
from scanlens.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_snapshots")


def top_asns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 autonomous systems with most snapshots."""
    return S.top_asns(_snapshots(spark, data_dir))


TOP_ASNS_SQL = """
SELECT autonomous_system.asn AS asn_number, count(*) AS count FROM host_snapshots
WHERE autonomous_system.asn IS NOT NULL GROUP BY 1 ORDER BY count DESC, asn_number LIMIT 20
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 countries with most snapshots."""
    return S.top_countries(_snapshots(spark, data_dir))


TOP_COUNTRIES_SQL = """
SELECT location.country AS country, count(*) AS host_count FROM host_snapshots
WHERE location.country IS NOT NULL GROUP BY 1 ORDER BY host_count DESC, country COLLATE "C" LIMIT 32
"""


def spinup_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots per hour of day and day of week."""
    return S.spinup_by_hour_weekday(_snapshots(spark, data_dir))


SPINUP_BY_HOUR_WEEKDAY_SQL = """
SELECT CAST(hour(snapshot_date AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(dayofweek(snapshot_date AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       count(*) AS spinup_count
FROM host_snapshots WHERE snapshot_date IS NOT NULL GROUP BY 1, 2
"""


def spinup_by_timezone_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots per time-zone label and date."""
    return S.spinup_by_timezone_date(_snapshots(spark, data_dir))


SPINUP_BY_TIMEZONE_DATE_SQL = """
SELECT location.timezone AS time_zone, CAST(snapshot_date AT TIME ZONE 'UTC' AS DATE) AS spinup_date,
       count(*) AS host_count
FROM host_snapshots WHERE snapshot_date IS NOT NULL AND location.timezone IS NOT NULL GROUP BY 1, 2
"""


def service_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct hosts per service name in snapshots."""
    return S.service_prevalence(_snapshots(spark, data_dir))


SERVICE_PREVALENCE_SQL = """
WITH e AS (SELECT host_ip, unnest(service_names_list) AS service_name FROM host_snapshots),
c AS (SELECT service_name, count(*) AS host_count, count(DISTINCT host_ip) AS distinct_hosts FROM e
      WHERE service_name IS NOT NULL AND service_name <> '' AND service_name NOT LIKE '%filtered%'
      GROUP BY service_name)
SELECT service_name, host_count, distinct_hosts,
       round(100.0 * CAST(host_count AS DOUBLE) / (SELECT count(*) FROM host_snapshots), 2) AS percentage_of_superhosts
FROM c WHERE host_count >= 5
"""
