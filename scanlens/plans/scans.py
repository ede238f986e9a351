"""Jobs over raw JSON scan lines: ingest, audit, quarantine, sampling and the
per-record port analytics built on the flat host table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.operators import ports as PO
from scanlens.operators.splits import exact_split, hash_rank
from scanlens.session import materialize, work_path
from scanlens.sources import scan_lines as SL
from scanlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, data_dir, "scan_lines")


def flat_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat host records of all loaded lines (not written)."""
    return SL.flat_hosts(_lines(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.host_port_features(flat_hosts(spark, data_dir))


def write_flat_hosts(flat: DataFrame, path: str) -> None:
    """Store the flat host table as Parquet, port arrays kept as arrays."""
    flat.write.mode("errorifexists").parquet(path)


def scan_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse, flatten and store the scan lines; returns the stored table.

    The lines are parsed once and materialised; the loaded records go to the
    flat host table at ``out_path`` and the per-file loaded, malformed and no_ip
    counts to ``<out_path>_counts``.
    """
    path = out_path or work_path(spark, "flat_hosts")
    parsed = materialize(SL.parse_scan_lines(_lines(spark, data_dir)).drop("line"))
    write_flat_hosts(parsed.where(F.col("status") == F.lit(SL.LOADED)).select(*SL.FLAT_HOST_COLUMNS), path)
    SL.status_counts(parsed).write.parquet(f"{path}_counts")
    return spark.read.parquet(path).select(*SL.FLAT_HOST_COLUMNS)


def scan_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines loaded, malformed and without an address."""
    return SL.ingest_audit(_lines(spark, data_dir))


def scan_line_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every rejected line with its reason to a quarantine table and return it."""
    path = out_path or work_path(spark, "quarantine")
    SL.quarantine(_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason", "line")


def sample_files(lines: DataFrame, pct: float = 5.0, seed: int = 42) -> DataFrame:
    """Seeded choice of ``max(1, floor(pct/100 * n))`` whole files: (file_name, lines).

    Files are ranked by a seeded hash of the name, so the choice depends only on
    the names and the seed.
    """
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    ranked = hash_rank(files, ["file_name"], seed)
    keep = F.greatest(F.lit(1), F.floor(F.col("_n").cast("decimal(20,0)") * F.lit(pct / 100.0).cast("decimal(12,9)")))
    return ranked.where(F.col("_rank") <= keep).select("file_name", "lines")


def scan_file_sample(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """A seeded 5% sample of whole export files with their line counts.

    The lines of the chosen files are ingested like any others; their flat host
    table is stored at ``out_path``.
    """
    lines = _lines(spark, data_dir)
    chosen = materialize(sample_files(lines))
    write_flat_hosts(SL.flat_hosts(lines.join(chosen, "file_name", "left_semi")), out_path or work_path(spark, "sampled_hosts"))
    return chosen


def host_port_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port set, count, entropy, buckets, UDP share and service counts per record."""
    return features(spark, data_dir)


def hosts_with_udp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records offering at least one UDP service."""
    return PO.hosts_with_transport(flat_hosts(spark, data_dir), "UDP")


def host_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point-order codes of organisation, country code and province per record."""
    from scanlens.operators.encoding import category_codes
    flat = materialize(flat_hosts(spark, data_dir).select("file_name", "line_no", "org_name", "country_code",
                                                          "province"))
    return category_codes(flat, ["file_name", "line_no"],
                          {"org_name": "org_code", "country_code": "country_code_code", "province": "province_code"})


def host_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact-size seeded 70/15/15 split of the records."""
    flat = flat_hosts(spark, data_dir).select("file_name", "line_no")
    return exact_split(flat, ["file_name", "line_no"], seed=seed).select("file_name", "line_no", "split")


def port_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records exposing each port."""
    return PO.port_totals(features(spark, data_dir))


def port_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of record-port pairs per port class."""
    return PO.port_class_share(spark, PO.port_totals(features(spark, data_dir)))


def protocol_by_port_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP and UDP pairs per 1000-port range."""
    return PO.protocol_by_port_range(spark, flat_hosts(spark, data_dir))


def service_port_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service occurrences over port-list length for the 50 most widespread services."""
    return PO.service_port_ratios(flat_hosts(spark, data_dir))


def service_ratio_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the service ratios per service."""
    return PO.box_stats(PO.service_port_ratios(flat_hosts(spark, data_dir)), "service_name", "ratio")


def ports_per_host_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of open ports per record."""
    return PO.ports_per_host_stats(PO.with_port_features(flat_hosts(spark, data_dir)))


def ports_per_host_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-spaced histogram of open ports per record."""
    return PO.ports_per_host_histogram(spark, features(spark, data_dir))


def bucket_support_by_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 100-port bucket, active records with TCP and with UDP services."""
    return PO.bucket_support_by_transport(spark, PO.with_port_features(flat_hosts(spark, data_dir)))


# Reference SQL for the scan-line jobs. ``_PARSED_SQL`` classifies each line and
# ``_FLAT_SQL`` flattens the loaded ones; the feature CTE derives the per-record
# port features.
_PARSED_SQL = """
WITH p AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j
  FROM scan_lines),
s AS (
  SELECT *, CASE WHEN j IS NULL THEN 'malformed'
                 WHEN json_type(j, '$.host_identifier.ipv4') = 'VARCHAR'
                      AND json_extract_string(j, '$.host_identifier.ipv4') <> '' THEN 'loaded'
                 ELSE 'no_ip' END AS status
  FROM p)"""

_FLAT_SQL = _PARSED_SQL + """,
flat AS (
  SELECT file_name, line_no, json_extract_string(j, '$.host_identifier.ipv4') AS ip,
    CASE WHEN json_type(j, '$.ports_list') = 'ARRAY' THEN list_filter(
      [TRY_CAST(json_extract_string(x, '$') AS INTEGER) FOR x IN CAST(json_extract(j, '$.ports_list') AS JSON[])
       IF json_type(x) = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$'), '[0-9]+')],
      lambda p: p IS NOT NULL) ELSE [] END AS ports,
    CASE WHEN json_type(j, '$.services') = 'ARRAY' THEN
      [json_extract_string(x, '$.transport') FOR x IN CAST(json_extract(j, '$.services') AS JSON[])
       IF json_type(x) = 'OBJECT'] ELSE [] END AS transports,
    CASE WHEN json_type(j, '$.services') = 'ARRAY' THEN
      [json_extract_string(x, '$.service_name') FOR x IN CAST(json_extract(j, '$.services') AS JSON[])
       IF json_type(x) = 'OBJECT'] ELSE [] END AS service_names,
    json_extract_string(j, '$.whois.organization.name') AS org_name,
    CASE WHEN json_type(j, '$.autonomous_system.asn') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.autonomous_system.asn') AS BIGINT)
         WHEN json_type(j, '$.autonomous_system.asn') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.autonomous_system.asn'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.autonomous_system.asn') AS BIGINT) END AS asn,
    json_extract_string(j, '$.location.country_code') AS country_code,
    json_extract_string(j, '$.location.province') AS province,
    CASE WHEN json_type(j, '$.dns.reverse_dns.names') = 'ARRAY'
              AND json_array_length(j, '$.dns.reverse_dns.names') > 0 THEN 1 ELSE 0 END AS has_reverse_dns
  FROM s WHERE status = 'loaded')"""

_FEATURES_SQL = _FLAT_SQL + """,
fs AS (
  SELECT *, list_sort(list_distinct(list_filter(ports, lambda p: p BETWEEN 1 AND 65535))) AS port_set FROM flat),
res AS (
  SELECT file_name, line_no, sum(c * log2(c)) AS sc, sum(c) AS n FROM (
    SELECT file_name, line_no, p % 1000 AS r, count(*) AS c
    FROM (SELECT file_name, line_no, unnest(port_set) AS p FROM fs) GROUP BY ALL) GROUP BY ALL),
feat AS (
  SELECT fs.*, CAST(len(port_set) AS INTEGER) AS num_ports_active,
    CASE WHEN res.n > 0 THEN greatest(0.0, log2(res.n) - res.sc / res.n) ELSE 0.0 END AS port_entropy,
    list_sort(list_distinct([p // 100 FOR p IN port_set])) AS buckets,
    CASE WHEN len(transports) = 0 THEN 0.0
         ELSE CAST(len(list_filter(transports, lambda t: t = 'UDP')) AS DOUBLE) / len(transports) END AS udp_ratio,
    CAST(len(list_distinct(service_names))
         + CASE WHEN len(list_filter(service_names, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END AS INTEGER) AS unique_services,
    CAST(len(list_filter(service_names, lambda x: x = 'SVR')) AS INTEGER) AS num_svr
  FROM fs LEFT JOIN res USING (file_name, line_no))"""

SCAN_INGEST_SQL = _FLAT_SQL + "\nSELECT * FROM flat\n"

SCAN_INGEST_AUDIT_SQL = _PARSED_SQL + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'no_ip') AS no_ip
FROM s GROUP BY file_name
"""

SCAN_LINE_QUARANTINE_SQL = _PARSED_SQL + """
SELECT file_name, line_no, status AS reason, line FROM s WHERE status <> 'loaded'
"""

HOST_PORT_FEATURES_SQL = _FEATURES_SQL + """
SELECT file_name, line_no, port_set, num_ports_active, port_entropy, buckets, udp_ratio, unique_services, num_svr
FROM feat
"""

HOSTS_WITH_UDP_SQL = _FLAT_SQL + """
SELECT file_name, line_no, ip FROM flat WHERE list_contains(transports, 'UDP')
"""

HOST_CATEGORY_CODES_SQL = _FLAT_SQL + """,
o AS (SELECT DISTINCT org_name AS v FROM flat WHERE org_name IS NOT NULL),
c AS (SELECT DISTINCT country_code AS v FROM flat WHERE country_code IS NOT NULL),
pr AS (SELECT DISTINCT province AS v FROM flat WHERE province IS NOT NULL)
SELECT file_name, line_no,
  CAST(CASE WHEN org_name IS NULL THEN -1 ELSE (SELECT count(*) FROM o WHERE o.v COLLATE "C" < flat.org_name COLLATE "C") END AS INTEGER) AS org_code,
  CAST(CASE WHEN country_code IS NULL THEN -1 ELSE (SELECT count(*) FROM c WHERE c.v COLLATE "C" < flat.country_code COLLATE "C") END AS INTEGER) AS country_code_code,
  CAST(CASE WHEN province IS NULL THEN -1 ELSE (SELECT count(*) FROM pr WHERE pr.v COLLATE "C" < flat.province COLLATE "C") END AS INTEGER) AS province_code
FROM flat
"""

PORT_TOTALS_SQL = _FEATURES_SQL + """
SELECT p AS port, count(*) AS host_count FROM (SELECT unnest(port_set) AS p FROM feat) GROUP BY p
"""

PORT_CLASS_SHARE_SQL = _FEATURES_SQL + """,
t AS (SELECT CASE WHEN p <= 1023 THEN 'System' WHEN p <= 49151 THEN 'User' ELSE 'Dynamic/Private' END AS port_class,
             count(*) AS n FROM (SELECT unnest(port_set) AS p FROM feat) GROUP BY 1),
k AS (SELECT * FROM (VALUES ('System'), ('User'), ('Dynamic/Private')) v(port_class))
SELECT port_class, CAST(coalesce(n, 0) AS BIGINT) AS host_port_count,
       100.0 * coalesce(n, 0) / nullif((SELECT sum(n) FROM t), 0) AS percentage
FROM k LEFT JOIN t USING (port_class)
"""

PROTOCOL_BY_PORT_RANGE_SQL = _FLAT_SQL + """,
pairs AS (
  SELECT ports[i] AS port, transports[i] AS transport
  FROM (SELECT ports, transports, unnest(range(1, least(len(ports), len(transports)) + 1)) AS i FROM flat)),
c AS (SELECT port // 1000 AS r, count(*) FILTER (WHERE transport = 'TCP') AS tcp,
             count(*) FILTER (WHERE transport = 'UDP') AS udp
      FROM pairs WHERE port >= 0 AND port < 66000 GROUP BY 1),
g AS (SELECT range AS r FROM range(66))
SELECT CAST(g.r * 1000 AS VARCHAR) || '-' || CAST(g.r * 1000 + 999 AS VARCHAR) AS port_range,
       CAST(g.r * 1000 AS INTEGER) AS range_start,
       CAST(coalesce(tcp, 0) AS BIGINT) AS tcp, CAST(coalesce(udp, 0) AS BIGINT) AS udp
FROM g LEFT JOIN c USING (r)
"""

_RATIOS_SQL = _FLAT_SQL + """,
e AS (SELECT file_name, line_no, len(ports) AS n_ports, unnest(service_names) AS service_name
      FROM flat WHERE len(ports) > 0),
per AS (SELECT file_name, line_no, service_name, n_ports, count(*) AS occ FROM e
        WHERE service_name IS NOT NULL GROUP BY ALL),
top AS (SELECT service_name FROM per GROUP BY service_name
        ORDER BY count(*) DESC, service_name COLLATE "C" LIMIT 50),
ratios AS (SELECT file_name, line_no, service_name, CAST(occ AS DOUBLE) / n_ports AS ratio
           FROM per WHERE service_name IN (SELECT service_name FROM top))"""

SERVICE_PORT_RATIOS_SQL = _RATIOS_SQL + "\nSELECT * FROM ratios\n"

SERVICE_RATIO_BOX_STATS_SQL = _RATIOS_SQL + """,
q AS (SELECT service_name, count(*) AS n, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.5) AS median,
             quantile_cont(ratio, 0.75) AS q3 FROM ratios GROUP BY service_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.service_name, n, q1, median, q3,
       min(ratio) FILTER (WHERE ratio >= lo) AS whisker_low,
       max(ratio) FILTER (WHERE ratio <= hi) AS whisker_high,
       count(*) FILTER (WHERE ratio < lo OR ratio > hi) AS outliers
FROM f JOIN ratios USING (service_name) GROUP BY f.service_name, n, q1, median, q3
"""

PORTS_PER_HOST_STATS_SQL = _FEATURES_SQL + """
SELECT count(*) AS records, count(DISTINCT ip) AS distinct_ips,
       avg(CAST(num_ports_active AS DOUBLE)) AS mean_ports, stddev_samp(num_ports_active) AS stddev_ports,
       min(num_ports_active) AS min_ports, max(num_ports_active) AS max_ports
FROM feat
"""

PORTS_PER_HOST_HISTOGRAM_SQL = _FEATURES_SQL + """,
m AS (SELECT log10(max(num_ports_active) + 1.0) / 99 AS step FROM feat),
edges AS (SELECT b AS bin, pow(10.0, (b - 1) * step) AS lower, pow(10.0, b * step) AS upper
          FROM m, (SELECT range AS b FROM range(1, 100)))
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       CAST((SELECT count(*) FROM feat WHERE num_ports_active > 0
             AND num_ports_active >= lower AND num_ports_active < upper) AS BIGINT) AS host_count
FROM edges
"""

BUCKET_SUPPORT_BY_TRANSPORT_SQL = _FEATURES_SQL + """,
a AS (SELECT unnest(buckets) AS bucket, list_contains(transports, 'TCP') AS tcp,
             list_contains(transports, 'UDP') AS udp FROM feat),
c AS (SELECT bucket, count(*) FILTER (WHERE tcp) AS tcp_hosts, count(*) FILTER (WHERE udp) AS udp_hosts
      FROM a GROUP BY bucket)
SELECT CAST(g.range AS INTEGER) AS bucket, CAST(coalesce(tcp_hosts, 0) AS BIGINT) AS tcp_hosts,
       CAST(coalesce(udp_hosts, 0) AS BIGINT) AS udp_hosts
FROM range(656) g LEFT JOIN c ON c.bucket = g.range
"""
