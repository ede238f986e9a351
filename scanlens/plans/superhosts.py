"""Jobs that bring the sources about superhosts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.functions.ports import port_set
from scanlens.operators import profiles as P
from scanlens.operators.port_groups import host_groups
from scanlens.plans.observations import SCAN_WEEK_SQL, observations
from scanlens.plans.scans import _FEATURES_SQL, flat_hosts
from scanlens.session import materialize, work_path
from scanlens.sources.tables import read_table


def superhost_inventory(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK, out_path: str | None = None) -> DataFrame:
    """Each superhost's scan-week ports with its place and its raw export, and how far the port sources agree.

    Ports are compared as rows of distinct (host, port), so a host with very many
    records is spread over tasks. Writes the inventory and returns it.
    """
    scanned = materialize(P.superhost_rows(P.scan_window(observations(spark, data_dir), *week))
                          .where("port IS NOT NULL").select("host_ip", "port").distinct())
    hosts = scanned.groupBy("host_ip").agg(F.count("*").alias("open_port_count"))
    date, country = F.col("snapshot_date"), F.col("location.country")
    latest = F.min(F.when(date.isNotNull() & country.isNotNull(), F.struct(-F.unix_micros(date), country.alias("country"))))
    places = read_table(spark, data_dir, "host_snapshots").groupBy("host_ip").agg(
        F.max(date).alias("last_snapshot"), latest["country"].alias("country"))
    exported = materialize(flat_hosts(spark, data_dir).withColumnRenamed("ip", "host_ip").join(hosts.select("host_ip"), "host_ip", "left_semi")
                           .select("host_ip", "has_reverse_dns", port_set(F.col("ports")).alias("ports")))
    records = exported.groupBy("host_ip").agg(F.count("*").alias("export_records"), F.max("has_reverse_dns").alias("has_reverse_dns"))
    ports = (exported.select("host_ip", F.explode("ports").alias("port")).distinct()
             .join(scanned.withColumn("shared", F.lit(1)), ["host_ip", "port"], "left")
             .groupBy("host_ip").agg(F.count("*").alias("exported_port_count"), F.count("shared").alias("shared_port_count")))
    counts = ["export_records", "exported_port_count", "shared_port_count"]
    joined = hosts.join(places, "host_ip", "left").join(records, "host_ip", "left").join(ports, "host_ip", "left").fillna(0, counts)
    path = out_path or work_path(spark, "superhost_inventory")
    joined.select("host_ip", "open_port_count", "last_snapshot", "country", "export_records", "has_reverse_dns", *counts[1:]).write.parquet(path)
    return spark.read.parquet(path)


SUPERHOST_INVENTORY_SQL = _FEATURES_SQL + f""",
week AS (SELECT DISTINCT host_ip, port FROM service_observations WHERE {SCAN_WEEK_SQL} AND port IS NOT NULL),
sup AS (SELECT host_ip, count(*) AS open_port_count FROM week GROUP BY host_ip HAVING count(*) >= 50),
latest AS (SELECT host_ip, max(snapshot_date) AS last_snapshot FROM host_snapshots GROUP BY host_ip),
place AS (SELECT host_ip, location.country AS country,
                 row_number() OVER (PARTITION BY host_ip ORDER BY snapshot_date DESC, location.country COLLATE "C") AS r
          FROM host_snapshots WHERE snapshot_date IS NOT NULL AND location.country IS NOT NULL),
rec AS (SELECT ip, count(*) AS n, max(has_reverse_dns) AS dns FROM feat GROUP BY ip),
ex AS (SELECT e.ip, count(*) AS n, count(w.port) AS shared
       FROM (SELECT DISTINCT ip, unnest(port_set) AS port FROM feat) AS e
       LEFT JOIN week AS w ON w.host_ip = e.ip AND w.port = e.port GROUP BY e.ip)
SELECT sup.host_ip, open_port_count, last_snapshot, country, coalesce(rec.n, 0) AS export_records, dns AS has_reverse_dns,
       coalesce(ex.n, 0) AS exported_port_count, coalesce(ex.shared, 0) AS shared_port_count
FROM sup LEFT JOIN latest USING (host_ip) LEFT JOIN place ON place.host_ip = sup.host_ip AND place.r = 1
LEFT JOIN rec ON rec.ip = sup.host_ip LEFT JOIN ex ON ex.ip = sup.host_ip
"""


def superhost_groups(spark: SparkSession, data_dir: str, week: P.Week = P.SCAN_WEEK, bucket_size: int = 100) -> DataFrame:
    """Superhosts grouped by nearly equal port ranges: fleets of like devices, or honeypots."""
    return host_groups(P.superhost_rows(P.scan_window(observations(spark, data_dir), *week)), bucket_size)


SUPERHOST_GROUPS_SQL = f"""
WITH RECURSIVE week AS (SELECT DISTINCT host_ip, port FROM service_observations WHERE {SCAN_WEEK_SQL} AND port IS NOT NULL),
sup AS (SELECT host_ip FROM week GROUP BY host_ip HAVING count(*) >= 50),
own AS (SELECT DISTINCT host_ip, port // 100 AS bucket FROM week SEMI JOIN sup USING (host_ip)),
size AS (SELECT host_ip, count(*) AS n FROM own GROUP BY host_ip),
link AS (SELECT a.host_ip AS a, b.host_ip AS b FROM own AS a JOIN own AS b USING (bucket)
         JOIN size AS m ON m.host_ip = a.host_ip JOIN size AS n ON n.host_ip = b.host_ip
         GROUP BY a.host_ip, b.host_ip, m.n, n.n HAVING 5 * count(*) >= 4 * (m.n + n.n - count(*))),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach AS r JOIN link AS l ON l.a = r.b),
grouped AS (SELECT a AS host_ip, min(b COLLATE "C") AS group_id, count(*) AS group_size FROM reach GROUP BY a)
SELECT host_ip, group_id, group_size, (SELECT count(*) - 1 FROM link WHERE a = host_ip) AS alike_hosts FROM grouped
"""
