"""Host profiles over service observations and the classifications built on them.

All aggregations here are keyed by host. A single address can hold a large
share of all observations, so distinct counts are left to Spark's two-phase
distinct aggregation: rows are first de-duplicated on (host, port) or
(host, service) with a shuffle on those pairs, and only one partial row per
host and task reaches the final per-host merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.functions.ports import COMMON_PORTS
from scanlens.functions.services import classify_cloud, service_port_pair
from scanlens.session import materialize

Week = tuple[str, str]
SCAN_WEEK: Week = ("2025-04-01", "2025-04-07")
SUPERHOST_MIN_PORTS = 50


def scan_window(obs: DataFrame, start: str = SCAN_WEEK[0], end: str = SCAN_WEEK[1]) -> DataFrame:
    """Observations whose scan_date lies in the inclusive window (pushed to the scan)."""
    return obs.where(F.col("scan_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Float division that gives null for a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def host_profile(obs: DataFrame, keys: Sequence[str] = ("host_ip",)) -> DataFrame:
    """Distinct ports, distinct services, UNKNOWN rows and service-to-port ratio per key.

    Null keys form their own group; null ports and services are not counted;
    repeated rows add to ``unknown_service_count`` only.
    """
    prof = obs.groupBy(*keys).agg(
        F.count_distinct("port").alias("open_port_count"),
        F.count_distinct("service").alias("service_diversity"),
        F.count_if(F.col("service") == F.lit("UNKNOWN")).alias("unknown_service_count"),
    )
    return prof.withColumn("service_to_port_ratio",
                           safe_ratio(F.col("service_diversity"), F.col("open_port_count")))


def with_default_columns(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add constant columns only where they are absent; existing nulls stay."""
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def classify_deployment(open_ports: Column, diversity: Column) -> Column:
    """Containerized at >= 35 ports and <= 2 services; Non-Containerized at 15..25
    ports and >= 8 services; otherwise Other."""
    return (F.when((open_ports >= 35) & (diversity <= 2), F.lit("Containerized"))
            .when(open_ports.between(15, 25) & (diversity >= 8), F.lit("Non-Containerized"))
            .otherwise(F.lit("Other")))


def classify_deployment_fallback(open_ports: Column, diversity: Column) -> Column:
    """The 120-port rule used when profiles carry no label: every group gets one of two."""
    return (F.when((open_ports >= 120) & (diversity <= 2), F.lit("Containerized"))
            .otherwise(F.lit("Non-Containerized")))


def deployment_profiles(obs: DataFrame, week: Week = SCAN_WEEK) -> DataFrame:
    """Scan-week profiles per (host, OS, organisation), kept when classified."""
    prof = host_profile(scan_window(obs, *week), ("host_ip", "os_name", "organization_name"))
    labelled = prof.withColumn("deployment_type",
                               classify_deployment(F.col("open_port_count"), F.col("service_diversity")))
    return labelled.where(F.col("deployment_type") != F.lit("Other"))


PROFILE_MEASURES = ("open_port_count", "service_diversity", "unknown_service_count")


def profile_means(profiles: DataFrame, by: str) -> DataFrame:
    """Number of profiles and mean port count, diversity and UNKNOWN count per value of ``by``."""
    return profiles.groupBy(by).agg(
        F.count(F.lit(1)).alias("profiles"),
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in PROFILE_MEASURES],
    )


def fallback_means(profiles: DataFrame) -> DataFrame:
    """Classify by the 120-port rule, then average per class; fills a missing
    ``unknown_service_count`` with 0."""
    prof = with_default_columns(profiles, {"unknown_service_count": 0})
    labelled = prof.withColumn("deployment_type",
                               classify_deployment_fallback(F.col("open_port_count"), F.col("service_diversity")))
    return profile_means(labelled, "deployment_type")


def host_country(obs: DataFrame) -> DataFrame:
    """Most frequent non-null country_code per host (ties: smallest code)."""
    counts = (obs.where(F.col("country_code").isNotNull())
              .groupBy("host_ip", "country_code").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("host_ip").agg(
        F.min_by("country_code", F.struct((-F.col("n")).alias("neg_n"), F.col("country_code"))).alias("geo_country"))


def superhosts(obs_window: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS) -> DataFrame:
    """Hosts with at least ``min_ports`` distinct non-null ports (one column, host_ip)."""
    return (obs_window.groupBy("host_ip").agg(F.count_distinct("port").alias("n"))
            .where(F.col("n") >= min_ports).select("host_ip"))


def superhost_rows(obs_window: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS) -> DataFrame:
    """All observations of superhosts (a semi join on host_ip).

    A task looks its rows up in a table of its superhosts. A sorting join would keep all
    rows of a host in one task's memory, and one address can hold a large share of them.
    """
    return obs_window.join(superhosts(obs_window, min_ports).hint("shuffle_hash"), "host_ip", "left_semi")


def superhost_diversity(obs: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS, q: float = 0.8, week: Week = SCAN_WEEK) -> DataFrame:
    """Superhosts of the scan week, flagged when their service-to-port ratio is
    strictly above the exact ``q`` quantile over all superhosts.

    The threshold is one aggregate row evaluated as a scalar subquery, so each
    host appears exactly once and no join is needed.
    """
    prof = host_profile(scan_window(obs, *week)).where(F.col("open_port_count") >= min_ports)
    threshold = prof.select(F.percentile("service_to_port_ratio", q)).scalar()
    return prof.select(
        "host_ip", "open_port_count", "service_diversity", "service_to_port_ratio",
        F.when(F.col("service_to_port_ratio") > threshold, F.lit(1)).otherwise(F.lit(0)).alias("high_diversity"),
    )


def approx_ratio_threshold(obs: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS, q: float = 0.8,
                           accuracy: int = 10000, week: Week = SCAN_WEEK) -> DataFrame:
    """Approximate ``q`` quantile of the superhost ratio (rank error about 1/accuracy)."""
    prof = host_profile(scan_window(obs, *week)).where(F.col("open_port_count") >= min_ports)
    threshold = prof.select(F.percentile_approx("service_to_port_ratio", q, accuracy)).scalar()
    counts = prof.agg(
        F.count(F.lit(1)).alias("superhosts"),
        F.count_if(F.col("service_to_port_ratio") > threshold).alias("high_count"),
    )
    return counts.select("superhosts", threshold.alias("threshold"), "high_count")


def approx_distinct_ports(obs: DataFrame, sketch_bits: int = 12, week: Week = SCAN_WEEK) -> DataFrame:
    """Estimate of distinct ports per host in the scan week, from sketches that stay small for small hosts."""
    return (scan_window(obs, *week).groupBy("host_ip")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("port", F.lit(sketch_bits))).cast("long").alias("approx_port_count")))


def common_port_diversity(obs: DataFrame, min_ports: int = 20,
                          ports: Sequence[int] = COMMON_PORTS, week: Week = SCAN_WEEK) -> DataFrame:
    """Service diversity on the common ports per (host, organisation) for hosts
    exposing at least ``min_ports`` distinct common ports across organisations.

    Each (host, organisation) group keeps its set of common ports (at most
    ``len(ports)`` values); host eligibility is the union of those small sets
    over the host's groups, so the observation table is aggregated once and
    never joined back.
    """
    rows = scan_window(obs, *week).where(F.col("port").isin(list(ports)))
    groups = rows.groupBy("host_ip", "organization_name").agg(
        F.collect_set("port").alias("group_ports"),
        F.count_distinct("service").alias("service_diversity"),
    )
    by_host = Window.partitionBy("host_ip")
    host_ports = F.size(F.array_distinct(F.flatten(F.collect_list("group_ports").over(by_host))))
    return (groups.withColumn("host_ports", host_ports)
            .where(F.col("host_ports") >= min_ports)
            .select("host_ip", "organization_name", "service_diversity",
                    safe_ratio(F.col("service_diversity"), F.size("group_ports")).alias("service_to_port_ratio")))


def label_above_quantile(df: DataFrame, col: str, q: float = 0.8, out: str = "high_diversity") -> DataFrame:
    """1 when ``col`` is strictly above its exact ``q`` quantile over all rows, else 0 (null gives 0)."""
    threshold = df.select(F.percentile(col, q)).scalar()
    return df.withColumn(out, F.when(F.col(col) > threshold, F.lit(1)).otherwise(F.lit(0)))


def with_pair_and_cloud(rows: DataFrame) -> DataFrame:
    return rows.select(
        "host_ip", "port", "service",
        service_port_pair(F.col("service"), F.col("port")).alias("service_port_pair"),
        classify_cloud(F.col("organization_name")).alias("asn_type"),
    )


def superhost_service_ports(obs: DataFrame, limit: int = 30, min_ports: int = SUPERHOST_MIN_PORTS, week: Week = SCAN_WEEK) -> DataFrame:
    """First ``limit`` scan-week superhost observations by host, port, service and type."""
    rows = with_pair_and_cloud(superhost_rows(scan_window(obs, *week), min_ports))
    order = [F.col(c).asc_nulls_last() for c in ("host_ip", "port", "service", "asn_type")]
    return rows.orderBy(*order).limit(limit)


def service_port_crosstab(obs: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS, week: Week = SCAN_WEEK) -> DataFrame:
    """Superhost rows per service-port pair, split by cloud and non-cloud organisation."""
    rows = with_pair_and_cloud(superhost_rows(scan_window(obs, *week), min_ports))
    return (rows.where(F.col("service_port_pair").isNotNull())
            .groupBy("service_port_pair")
            .agg(F.count_if(F.col("asn_type") == F.lit("Cloud")).alias("cloud_rows"),
                 F.count_if(F.col("asn_type") == F.lit("Non-Cloud")).alias("non_cloud_rows")))


def superhost_first_crossing(obs: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS, week: Week = SCAN_WEEK) -> DataFrame:
    """Event time at which each host first held ``min_ports`` distinct ports.

    The first sighting of each (host, port) is an aggregate that de-duplicates
    before the shuffle; the crossing is the ``min_ports``-th smallest first
    sighting. A host's window holds at most 65,535 rows, one per port.
    """
    first_seen = (scan_window(obs, *week).where(F.col("port").isNotNull())
                  .groupBy("host_ip", "port").agg(F.min("observed_at").alias("first_seen")))
    return crossing_from_first_seen(first_seen, min_ports)


def crossing_from_first_seen(first_seen: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS) -> DataFrame:
    """(host_ip, port, first_seen) -> (host_ip, crossed_at, final_port_count)."""
    w = Window.partitionBy("host_ip").orderBy("first_seen", "port")
    ranked = first_seen.select(
        "host_ip", "first_seen",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("host_ip")).alias("final_port_count"),
    )
    return ranked.where(F.col("rn") == min_ports).select(
        "host_ip", F.col("first_seen").alias("crossed_at"), "final_port_count")


def host_daily_port_churn(obs: DataFrame, week: Week = SCAN_WEEK) -> DataFrame:
    """Per host and scan day of the week: distinct ports, and ports new, gone and
    kept relative to the host's previous scan day with observations.

    Each (host, day) keeps its port set (at most 65,535 values, merged map-side),
    and a host's days (at most a handful) are compared in a window per host.
    """
    days = (scan_window(obs, *week).where(F.col("port").isNotNull())
            .groupBy("host_ip", "scan_date").agg(F.collect_set("port").alias("day_ports")))
    prev = F.coalesce(F.lag("day_ports").over(Window.partitionBy("host_ip").orderBy("scan_date")),
                      F.array().cast("array<int>"))
    staged = days.withColumn("prev_ports", prev)
    today, before = F.col("day_ports"), F.col("prev_ports")
    return staged.select(
        "host_ip", "scan_date",
        F.size(today).cast("long").alias("ports"),
        F.size(F.array_except(today, before)).cast("long").alias("new_ports"),
        F.size(F.array_except(before, today)).cast("long").alias("gone_ports"),
        F.size(F.array_intersect(today, before)).cast("long").alias("kept_ports"),
    )


def superhost_network_summary(obs: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS, week: Week = SCAN_WEEK) -> DataFrame:
    """Hosts, superhosts and superhost observations of each (whois_network, asn) that has a superhost row.

    Rows are first counted per host and network, so a hot network or host adds few
    rows to the second step. A host counts in every network it was seen in.
    """
    rows = scan_window(obs, *week)
    marked = superhosts(rows, min_ports).withColumn("is_super", F.lit(1))
    seen = rows.groupBy("host_ip", "whois_network", "asn").agg(F.count("*").alias("rows")).join(marked, "host_ip", "left")
    networks = seen.groupBy("whois_network", "asn").agg(
        F.count("*").alias("hosts"), F.count("is_super").alias("superhosts"),
        F.sum(F.when(F.col("is_super") == 1, F.col("rows"))).alias("observations")).where("superhosts > 0")
    total = networks.select(F.sum("observations")).scalar()
    return networks.select("whois_network", "asn", "hosts", "superhosts",
                           safe_ratio(F.col("superhosts"), F.col("hosts")).alias("superhost_share"), "observations",
                           safe_ratio(F.col("observations"), total).alias("observation_share"))


def window_changes(obs: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """From which ``window_start`` on the windows of ``days`` scan days hold a value of ``keys`` (``change`` 1) or no longer do (-1).

    A value that is seen again within ``days`` days stays in all windows between, so regular
    sightings give two rows, however many days and windows there are.
    """
    day, by_value = F.col("scan_date"), Window.partitionBy(*keys).orderBy("scan_date")
    seen = obs.select(*keys, "scan_date").distinct().select(
        *keys, "scan_date", F.lag(day).over(by_value).alias("before"), F.lead(day).over(by_value).alias("after"))
    enters = F.col("before").isNull() | (F.date_diff(day, "before") > days)
    leaves = F.col("after").isNull() | (F.date_diff("after", day) > days)
    return seen.select(*keys, F.inline(F.array(
        F.struct(F.when(enters, F.date_sub(day, days - 1)).alias("window_start"), F.lit(1).alias("change")),
        F.struct(F.when(leaves, F.date_add(day, 1)).alias("window_start"), F.lit(-1).alias("change")),
    ))).where(F.col("window_start").isNotNull())


def superhost_week_trend(obs: DataFrame, min_ports: int = SUPERHOST_MIN_PORTS, q: float = 0.8, days: int = 7) -> DataFrame:
    """Superhosts in every window of ``days`` scan days: how many, who joined or left, and the diversity threshold.

    Windows start on each scan day that leaves room for a whole one. A host's ports and
    services are counted where they enter or leave the windows, and the counts summed up
    from window to window, so no observation is repeated for each window it lies in.
    """
    order, by_host = Window.orderBy("window_start"), Window.partitionBy("host_ip").orderBy("window_start")
    scan_days = materialize(obs.select(F.col("scan_date").alias("window_start")).distinct())
    last_start = F.date_sub(scan_days.select(F.max("window_start")).scalar(), days - 1)
    starts = scan_days.where(F.col("window_start") <= last_start).select(
        "window_start", F.date_add("window_start", days - 1).alias("window_end"), F.lag("window_start").over(order).alias("previous"))
    changes = window_changes(obs.where(F.col("port").isNotNull()), ["host_ip", "port"], days).unionByName(
        window_changes(obs.where(F.col("service").isNotNull()), ["host_ip", "service"], days), allowMissingColumns=True)
    changed = host_profile(changes.where(F.col("window_start") <= last_start), ("host_ip", "window_start", "change"))
    # Both changes of one window_start get the same sums; the later one has the days up to the next change.
    held = changed.select(
        "host_ip", "window_start", F.coalesce(F.lead("window_start").over(by_host), F.date_add(last_start, 1)).alias("until"),
        F.sum(F.col("change") * F.col("open_port_count")).over(by_host).alias("open_port_count"),
        F.sum(F.col("change") * F.col("service_diversity")).over(by_host).alias("service_diversity"))
    supers = materialize(
        held.where((F.col("open_port_count") >= min_ports) & (F.col("until") > F.col("window_start")))
        .select("host_ip", safe_ratio(F.col("service_diversity"), F.col("open_port_count")).alias("service_to_port_ratio"),
                F.explode(F.sequence("window_start", F.date_sub("until", 1))).alias("window_start"))
        .join(starts.select("window_start", "previous"), "window_start"))
    limits = supers.groupBy("window_start").agg(F.percentile("service_to_port_ratio", q).alias("ratio_threshold"))
    flagged = supers.join(limits, "window_start").groupBy("window_start", "ratio_threshold").agg(
        F.count("*").alias("superhosts"), F.count_if(F.col("service_to_port_ratio") > F.col("ratio_threshold")).alias("high"))
    moved = window_changes(obs, ["host_ip"], days).groupBy("window_start").agg(F.sum("change").alias("moved"))
    windows = starts.join(moved, "window_start", "full").withColumn("hosts", F.sum("moved").over(order)).where(F.col("window_end").isNotNull())
    earlier = supers.select("host_ip", F.col("window_start").alias("previous"))
    stayed = supers.join(earlier, ["host_ip", "previous"]).groupBy("window_start").agg(F.count("*").alias("stayed"))
    counted = windows.join(flagged, "window_start", "left").join(stayed, "window_start", "left").fillna(0, ["superhosts", "high", "stayed"])
    changed = F.col("previous").isNotNull()
    return counted.select(
        "window_start", "window_end", "hosts", "superhosts",
        F.when(changed, F.col("superhosts") - F.col("stayed")).alias("joined"),
        F.when(changed, F.lag("superhosts").over(order) - F.col("stayed")).alias("left_hosts"),
        "ratio_threshold", F.col("high").alias("high_diversity_hosts"))
