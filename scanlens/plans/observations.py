"""Jobs over the service observation table: host profiles and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.functions.ports import COMMON_PORTS
from scanlens.operators import profiles as P
from scanlens.sources.tables import read_table

SCAN_WEEK_SQL = "scan_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-07'"

_PROFILE_SQL = """
    count(DISTINCT port) AS open_port_count,
    count(DISTINCT service) AS service_diversity,
    CAST(count(*) FILTER (WHERE service = 'UNKNOWN') AS BIGINT) AS unknown_service_count,
    CAST(count(DISTINCT service) AS DOUBLE) / nullif(count(DISTINCT port), 0) AS service_to_port_ratio"""


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_observations")


def host_profiles(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Scan-week profile of every host."""
    return P.host_profile(P.scan_window(observations(spark, data_dir), *week))


HOST_PROFILES_SQL = f"""
SELECT host_ip, {_PROFILE_SQL}
FROM service_observations WHERE {SCAN_WEEK_SQL}
GROUP BY host_ip
"""


def superhost_diversity(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Superhosts flagged for a service-to-port ratio above the 80th percentile."""
    return P.superhost_diversity(observations(spark, data_dir), week=week)


SUPERHOST_DIVERSITY_SQL = f"""
WITH prof AS (
  SELECT host_ip, {_PROFILE_SQL}
  FROM service_observations WHERE {SCAN_WEEK_SQL}
  GROUP BY host_ip),
sup AS (SELECT * FROM prof WHERE open_port_count >= 50),
thr AS (SELECT quantile_cont(service_to_port_ratio, 0.8) AS t FROM sup)
SELECT host_ip, open_port_count, service_diversity, service_to_port_ratio,
       CASE WHEN service_to_port_ratio > t THEN 1 ELSE 0 END AS high_diversity
FROM sup, thr
"""


def deployment_profiles(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Containerized and Non-Containerized (host, OS, organisation) groups."""
    return P.deployment_profiles(observations(spark, data_dir), week=week).select(
        "host_ip", "os_name", "organization_name", "open_port_count", "service_diversity",
        "unknown_service_count", "service_to_port_ratio", "deployment_type")


_GROUP_PROFILES_SQL = f"""
  SELECT host_ip, os_name, organization_name, {_PROFILE_SQL}
  FROM service_observations WHERE {SCAN_WEEK_SQL}
  GROUP BY host_ip, os_name, organization_name"""

_DEPLOYMENT_SQL = f"""
WITH g AS ({_GROUP_PROFILES_SQL}),
d AS (
  SELECT *, CASE
      WHEN open_port_count >= 35 AND service_diversity <= 2 THEN 'Containerized'
      WHEN open_port_count BETWEEN 15 AND 25 AND service_diversity >= 8 THEN 'Non-Containerized'
      ELSE 'Other' END AS deployment_type
  FROM g)"""

DEPLOYMENT_PROFILES_SQL = _DEPLOYMENT_SQL + """
SELECT host_ip, os_name, organization_name, open_port_count, service_diversity,
       unknown_service_count, service_to_port_ratio, deployment_type
FROM d WHERE deployment_type <> 'Other'
"""


def deployment_type_means(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Mean profile measures per deployment type."""
    return P.profile_means(P.deployment_profiles(observations(spark, data_dir), week=week), "deployment_type")


_MEANS_SQL = """count(*) AS profiles,
       avg(CAST(open_port_count AS DOUBLE)) AS avg_open_port_count,
       avg(CAST(service_diversity AS DOUBLE)) AS avg_service_diversity,
       avg(CAST(unknown_service_count AS DOUBLE)) AS avg_unknown_service_count"""

DEPLOYMENT_TYPE_MEANS_SQL = _DEPLOYMENT_SQL + f"""
SELECT deployment_type, {_MEANS_SQL}
FROM d WHERE deployment_type <> 'Other' GROUP BY deployment_type
"""


def deployment_fallback_means(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Means per class of the 120-port rule, for profiles without a label."""
    prof = P.host_profile(P.scan_window(observations(spark, data_dir), *week),
                          ("host_ip", "os_name", "organization_name"))
    return P.fallback_means(prof)


DEPLOYMENT_FALLBACK_MEANS_SQL = f"""
WITH g AS ({_GROUP_PROFILES_SQL}),
d AS (SELECT *, CASE WHEN open_port_count >= 120 AND service_diversity <= 2
                     THEN 'Containerized' ELSE 'Non-Containerized' END AS deployment_type FROM g)
SELECT deployment_type, {_MEANS_SQL} FROM d GROUP BY deployment_type
"""


def country_profile_means(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Mean profile measures of classified groups per host country."""
    obs = observations(spark, data_dir)
    profiles = P.deployment_profiles(obs, week=week)
    countries = P.host_country(P.scan_window(obs, *week))
    return P.profile_means(profiles.join(countries, "host_ip"), "geo_country")


COUNTRY_PROFILE_MEANS_SQL = _DEPLOYMENT_SQL + f""",
cc AS (
  SELECT host_ip, country_code, count(*) AS n FROM service_observations
  WHERE {SCAN_WEEK_SQL} AND country_code IS NOT NULL GROUP BY host_ip, country_code),
geo AS (
  SELECT host_ip, country_code AS geo_country FROM (
    SELECT *, row_number() OVER (PARTITION BY host_ip ORDER BY n DESC, country_code) AS rn FROM cc)
  WHERE rn = 1)
SELECT geo_country, {_MEANS_SQL}
FROM d JOIN geo USING (host_ip) WHERE deployment_type <> 'Other' GROUP BY geo_country
"""


def common_port_diversity(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Service diversity on the 40 common ports for hosts exposing 20 or more of them."""
    return P.common_port_diversity(observations(spark, data_dir), week=week)


_COMMON_PORTS_SQL = ", ".join(map(str, COMMON_PORTS))

_COMMON_DIVERSITY_CTE = f"""
WITH r AS (SELECT * FROM service_observations WHERE {SCAN_WEEK_SQL} AND port IN ({_COMMON_PORTS_SQL})),
e AS (SELECT host_ip FROM r GROUP BY host_ip HAVING count(DISTINCT port) >= 20),
c AS (
  SELECT host_ip, organization_name, count(DISTINCT service) AS service_diversity,
         CAST(count(DISTINCT service) AS DOUBLE) / count(DISTINCT port) AS service_to_port_ratio
  FROM r WHERE host_ip IN (SELECT host_ip FROM e) GROUP BY host_ip, organization_name)"""

COMMON_PORT_DIVERSITY_SQL = _COMMON_DIVERSITY_CTE + """
SELECT host_ip, organization_name, service_diversity, service_to_port_ratio FROM c
"""


def common_port_split_counts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Label common-port groups at the 80th percentile, split 70/15/15 per label, count."""
    from scanlens.operators.splits import exact_split
    labelled = P.label_above_quantile(P.common_port_diversity(observations(spark, data_dir)),
                                      "service_to_port_ratio")
    split = exact_split(labelled, ["host_ip", "organization_name"], seed=seed, strata=["high_diversity"])
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("high_diversity") == 1).alias("positives"),
        F.count_if(F.col("high_diversity") == 0).alias("negatives"),
    )


COMMON_PORT_SPLIT_COUNTS_SQL = _COMMON_DIVERSITY_CTE + """,
l AS (SELECT *, CASE WHEN service_to_port_ratio >
        (SELECT quantile_cont(service_to_port_ratio, 0.8) FROM c) THEN 1 ELSE 0 END AS high_diversity FROM c),
n AS (SELECT high_diversity, count(*) AS n, CAST(ceil(0.3 * count(*)) AS BIGINT) AS h FROM l GROUP BY high_diversity),
s AS (
  SELECT 'train' AS split, n - h AS rows, high_diversity FROM n
  UNION ALL SELECT 'validation', h // 2, high_diversity FROM n
  UNION ALL SELECT 'test', h - h // 2, high_diversity FROM n)
SELECT split, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN high_diversity = 1 THEN rows ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN high_diversity = 0 THEN rows ELSE 0 END) AS BIGINT) AS negatives
FROM s GROUP BY split
"""


def superhost_service_ports(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """First 30 superhost observations with their service-port pair and cloud type."""
    return P.superhost_service_ports(observations(spark, data_dir), week=week)


_SUPERHOST_ROWS_SQL = f"""
WITH w AS (SELECT * FROM service_observations WHERE {SCAN_WEEK_SQL}),
s AS (SELECT host_ip FROM w GROUP BY host_ip HAVING count(DISTINCT port) >= 50),
r AS (
  SELECT host_ip, port, service, service || '-' || CAST(port AS VARCHAR) AS service_port_pair,
         CASE WHEN regexp_matches(organization_name, 'aws|amazon|azure|microsoft|google|cloud', 'i')
              THEN 'Cloud' ELSE 'Non-Cloud' END AS asn_type
  FROM w WHERE host_ip IN (SELECT host_ip FROM s))"""

SUPERHOST_SERVICE_PORTS_SQL = _SUPERHOST_ROWS_SQL + """
SELECT * FROM r ORDER BY host_ip NULLS LAST, port NULLS LAST, service NULLS LAST, asn_type NULLS LAST LIMIT 30
"""


def service_port_crosstab(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Superhost observations per service-port pair, cloud against non-cloud."""
    return P.service_port_crosstab(observations(spark, data_dir), week=week)


SERVICE_PORT_CROSSTAB_SQL = _SUPERHOST_ROWS_SQL + """
SELECT service_port_pair,
       CAST(count(*) FILTER (WHERE asn_type = 'Cloud') AS BIGINT) AS cloud_rows,
       CAST(count(*) FILTER (WHERE asn_type = 'Non-Cloud') AS BIGINT) AS non_cloud_rows
FROM r WHERE service_port_pair IS NOT NULL GROUP BY service_port_pair
"""


def superhost_first_crossing(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """When each scan-week superhost first reached 50 distinct ports, by event time."""
    return P.superhost_first_crossing(observations(spark, data_dir), week=week)


SUPERHOST_FIRST_CROSSING_SQL = f"""
WITH f AS (
  SELECT host_ip, port, min(observed_at) AS first_seen FROM service_observations
  WHERE {SCAN_WEEK_SQL} AND port IS NOT NULL GROUP BY host_ip, port),
r AS (
  SELECT *, row_number() OVER (PARTITION BY host_ip ORDER BY first_seen, port) AS rn,
         count(*) OVER (PARTITION BY host_ip) AS final_port_count FROM f)
SELECT host_ip, first_seen AS crossed_at, final_port_count FROM r WHERE rn = 50
"""


def approx_ratio_threshold(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Approximate 80th-percentile superhost ratio with the count above it."""
    return P.approx_ratio_threshold(observations(spark, data_dir), week=week)


def approx_distinct_ports(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Sketch-based distinct-port estimate per scan-week host."""
    return P.approx_distinct_ports(observations(spark, data_dir), week=week)


def observation_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Load the observations into the date-partitioned store and return the stored
    table. A rerun replaces the written days instead of appending to them."""
    from scanlens.session import work_path
    from scanlens.sources.store import read_observations, write_observations
    path = store_path or work_path(spark, "observation_store")
    write_observations(observations(spark, data_dir), path)
    return read_observations(spark, path)


OBSERVATION_STORE_SQL = """
SELECT host_ip, port, service, transport, scan_date, observed_at, os_name, organization_name, whois_network, asn,
       country_code
FROM service_observations
"""


def host_daily_port_churn(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """How each host's open ports change from one scan day to its next."""
    return P.host_daily_port_churn(observations(spark, data_dir), week=week)


HOST_DAILY_PORT_CHURN_SQL = f"""
WITH d AS (
  SELECT host_ip, scan_date, list(DISTINCT port) AS today FROM service_observations
  WHERE {SCAN_WEEK_SQL} AND port IS NOT NULL GROUP BY host_ip, scan_date),
l AS (SELECT *, coalesce(lag(today) OVER (PARTITION BY host_ip ORDER BY scan_date), []) AS prev FROM d)
SELECT host_ip, scan_date, CAST(len(today) AS BIGINT) AS ports,
       CAST(len(list_filter(today, lambda x: NOT list_contains(prev, x))) AS BIGINT) AS new_ports,
       CAST(len(list_filter(prev, lambda x: NOT list_contains(today, x))) AS BIGINT) AS gone_ports,
       CAST(len(list_filter(today, lambda x: list_contains(prev, x))) AS BIGINT) AS kept_ports
FROM l
"""


def superhost_network_summary(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK) -> DataFrame:
    """Which operators run many-port hosts: superhosts and their observations per network and ASN."""
    return P.superhost_network_summary(observations(spark, data_dir), week=week)


SUPERHOST_NETWORK_SUMMARY_SQL = f"""
WITH w AS (SELECT * FROM service_observations WHERE {SCAN_WEEK_SQL}),
s AS (SELECT host_ip FROM w GROUP BY host_ip HAVING count(DISTINCT port) >= 50),
n AS (SELECT whois_network, asn, count(DISTINCT w.host_ip) AS hosts, count(DISTINCT s.host_ip) AS superhosts,
             count(s.host_ip) AS observations
      FROM w LEFT JOIN s ON w.host_ip = s.host_ip GROUP BY whois_network, asn)
SELECT whois_network, asn, hosts, superhosts, CAST(superhosts AS DOUBLE) / hosts AS superhost_share, observations,
       CAST(observations AS DOUBLE) / (SELECT sum(observations) FROM n) AS observation_share
FROM n WHERE superhosts > 0
"""


def superhost_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the superhost population changes from one seven-day window to the next."""
    return P.superhost_week_trend(observations(spark, data_dir))


SUPERHOST_WEEK_TREND_SQL = """
WITH d AS (SELECT DISTINCT scan_date AS window_start FROM service_observations
           WHERE scan_date + 6 <= (SELECT max(scan_date) FROM service_observations)),
h AS (SELECT window_start, host_ip, count(DISTINCT port) AS ports, count(DISTINCT service) AS services
      FROM d JOIN service_observations ON scan_date BETWEEN window_start AND window_start + 6 GROUP BY ALL),
s AS (SELECT *, services::DOUBLE / ports AS ratio FROM h WHERE ports >= 50),
t AS (SELECT window_start, quantile_cont(ratio, 0.8) AS ratio_threshold FROM s GROUP BY ALL),
w AS (SELECT window_start, lag(window_start) OVER (ORDER BY window_start) AS previous FROM d),
j AS (SELECT w.window_start, s.host_ip FROM w JOIN s USING (window_start)),
p AS (SELECT w.window_start, s.host_ip FROM w JOIN s ON s.window_start = w.previous)
SELECT w.window_start, w.window_start + 6 AS window_end,
  (SELECT count(*) FROM h WHERE h.window_start = w.window_start) AS hosts,
  (SELECT count(*) FROM s WHERE s.window_start = w.window_start) AS superhosts,
  CASE WHEN previous IS NOT NULL THEN (SELECT count(*) FROM (FROM j EXCEPT FROM p) x WHERE x.window_start = w.window_start) END AS joined,
  CASE WHEN previous IS NOT NULL THEN (SELECT count(*) FROM (FROM p EXCEPT FROM j) x WHERE x.window_start = w.window_start) END AS left_hosts,
  ratio_threshold,
  (SELECT count(*) FROM s WHERE s.window_start = w.window_start AND ratio > t.ratio_threshold) AS high_diversity_hosts
FROM w LEFT JOIN t USING (window_start)
"""
