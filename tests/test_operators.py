"""Hand-computed cases for thresholds, decisions and formulas, on small made-up rows."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from scanlens.functions.ports import bucketize_ports, port_class, port_entropy, port_set, zip_ports_transports
from scanlens.functions.services import classify_cloud, count_service, service_port_pair, udp_ratio, unique_services
from scanlens.operators import encoding as E
from scanlens.operators import ports as PO
from scanlens.operators import profiles as P
from scanlens.operators import snapshots as S
from scanlens.sources import scan_lines as SL
from scanlens.sources.scan_lines import parse_scan_lines


def one(spark, ddl, value, expr):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_scan_line_audit_counts(spark):
    # Made-up scan lines: two valid hosts, three malformed lines and one object without an address.
    lines = ['{"host_identifier": {"ipv4": "10.0.0.1"}, "ports_list": ["80"]}', '{x', '', '[1]', '{}',
             '{"host_identifier": {"ipv4": "10.0.0.2"}}']
    df = spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    audit = SL.ingest_audit(df).first()
    assert (audit["lines"], audit["loaded"], audit["malformed"], audit["no_ip"]) == (6, 2, 3, 1)
    assert SL.flat_hosts(df).count() == 2
    reasons = {r["line_no"]: r["reason"] for r in SL.quarantine(df).collect()}
    assert reasons == {2: "malformed", 3: "malformed", 4: "malformed", 5: "no_ip"}


def test_scan_line_fields(spark):
    line = ('{"host_identifier": {"ipv4": "10.1.2.3"}, "ports_list": ["80", 443, "x", null, "-1", "007"],'
            ' "services": [{"transport": "TCP", "service_name": "HTTP"}, "junk", {"port": 1}],'
            ' "whois": "plain text", "autonomous_system": {"asn": "64512"},'
            ' "location": {"country_code": "NA", "province": " Kanto"}, "dns": {"reverse_dns": {"names": []}}}')
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    r = SL.flat_hosts(df).first()
    assert r["ports"] == [80, 7]
    assert r["transports"] == ["TCP", None] and r["service_names"] == ["HTTP", None]
    assert r["org_name"] is None and r["asn"] == 64512
    assert r["country_code"] == "NA" and r["province"] == " Kanto"
    assert r["has_reverse_dns"] == 0


@pytest.mark.parametrize("asn,expected", [("64512", 64512), ('"64512"', 64512), ('"AS64512"', None), ("null", None)])
def test_asn_forms(spark, asn, expected):
    line = '{"host_identifier": {"ipv4": "10.1.2.3"}, "autonomous_system": {"asn": %s}}' % asn
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    assert SL.flat_hosts(df).first()["asn"] == expected


def test_port_functions(spark):
    assert one(spark, "p array<int>", [0, 80, 80, 65535, 70000], port_set(F.col("p"))) == [80, 65535]
    assert one(spark, "p array<int>", [99, 100, 65535], bucketize_ports(F.col("p"))) == [0, 1, 655]
    for ports, h in (([], 0.0), ([80, 1080], 0.0), ([80, 443], 1.0), ([22, 80, 443, 1080], 1.5)):
        assert one(spark, "p array<int>", ports, port_entropy(F.col("p"))) == pytest.approx(h)
    classes = spark.createDataFrame([(p,) for p in (1023, 1024, 49151, 49152)], "p int") \
        .select(port_class(F.col("p"))).collect()
    assert [r[0] for r in classes] == ["System", "User", "User", "Dynamic/Private"]
    pairs = spark.createDataFrame([([80, 53], ["TCP"])], "p array<int>, t array<string>") \
        .select(zip_ports_transports(F.col("p"), F.col("t")).alias("z")).first()["z"]
    assert [(x["port"], x["transport"]) for x in pairs] == [(80, "TCP")]


def test_service_functions(spark):
    assert one(spark, "t array<string>", ["UDP", "TCP", None, "udp"], udp_ratio(F.col("t"))) == 0.25
    assert one(spark, "t array<string>", [], udp_ratio(F.col("t"))) == 0.0
    assert one(spark, "s array<string>", ["SVR", "SVR", None, "HTTP"], unique_services(F.col("s"))) == 3
    assert one(spark, "s array<string>", ["SVR", "SVR", None, "HTTP"], count_service(F.col("s"))) == 2
    orgs = spark.createDataFrame([("Lawson Example",), ("Example Telecom",), (None,)], "o string") \
        .select(classify_cloud(F.col("o"))).collect()
    assert [r[0] for r in orgs] == ["Cloud", "Non-Cloud", "Non-Cloud"]
    pair = spark.createDataFrame([("HTTP", 80), (None, 80), ("SSH", None)], "s string, p int") \
        .select(service_port_pair(F.col("s"), F.col("p"))).collect()
    assert [r[0] for r in pair] == ["HTTP-80", None, None]


def test_deployment_rules(spark):
    df = spark.createDataFrame([(35, 2), (34, 2), (15, 8), (25, 8), (26, 8)], "o long, s long")
    got = [r[0] for r in df.select(P.classify_deployment(F.col("o"), F.col("s"))).collect()]
    assert got == ["Containerized", "Other", "Non-Containerized", "Non-Containerized", "Other"]
    df2 = spark.createDataFrame([(120, 2), (119, 2)], "o long, s long")
    got2 = [r[0] for r in df2.select(P.classify_deployment_fallback(F.col("o"), F.col("s"))).collect()]
    assert got2 == ["Containerized", "Non-Containerized"]


def test_fallback_fills_missing_unknown_count(spark):
    prof = spark.createDataFrame([("h", 130, 1)], "host_ip string, open_port_count long, service_diversity long")
    r = P.fallback_means(prof).first()
    assert r["deployment_type"] == "Containerized" and r["avg_unknown_service_count"] == 0.0


def test_quantile_label(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.7,), (0.9,)], "r double")
    rows = P.label_above_quantile(df, "r").orderBy("r").collect()
    assert len(rows) == 4 and [r["high_diversity"] for r in rows] == [0, 0, 0, 1]
    assert df.select(F.percentile("r", 0.8)).first()[0] == pytest.approx(0.78)


def test_service_prevalence_can_exceed_100(spark):
    snaps = spark.createDataFrame([("a", ["HTTP"] * 3), ("b", ["HTTP"] * 3)], "host_ip string, service_names_list array<string>")
    r = S.service_prevalence(snaps, min_count=5).first()
    assert (r["host_count"], r["distinct_hosts"], r["percentage_of_superhosts"]) == (6, 2, 300.0)


def test_category_codes(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "B")], "k int, v string")
    codes = {r["k"]: r["c"] for r in E.category_codes(df, ["k"], {"v": "c"}).collect()}
    assert codes == {1: 2, 2: -1, 3: 1, 4: 0}


def test_dictionary_fit_and_apply(spark):
    obs = spark.createDataFrame([("US",)] * 3 + [("DE",)] * 2 + [("IS",), ("",)], "country_code string")
    d = E.fit_dictionary(obs, 2, {"location_country_code": "country_code"})
    codes = {r["value"]: r["code"] for r in d.collect()}
    assert codes == {"": 0, "OTHER": 1, "DE": 2, "US": 3}
    enc = E.with_codes(obs.distinct(), d, {"location_country_code": ("country_code", "c")}).collect()
    assert {r["country_code"]: r["c"] for r in enc} == {"US": 3, "DE": 2, "IS": 1, "": 0}


def test_entropy_bounds(spark):
    df = spark.createDataFrame([([1, 2, 3, 1001, 2001],), (list(range(1, 3000, 7)),)], "p array<int>")
    for r in df.select(F.size("p").alias("n"), port_entropy(F.col("p")).alias("h")).collect():
        assert 0 <= r["h"] <= math.log2(min(r["n"], 1000)) + 1e-9


def test_daily_port_churn(spark):
    import datetime as dt
    d1, d2 = dt.date(2025, 4, 2), dt.date(2025, 4, 3)
    rows = [("h", p, d1) for p in (1, 2, 3, 3)] + [("h", p, d2) for p in (2, 3, 4)] + [("h", None, d2)]
    obs = spark.createDataFrame(rows, "host_ip string, port int, scan_date date")
    got = {r["scan_date"]: (r["ports"], r["new_ports"], r["gone_ports"], r["kept_ports"])
           for r in P.host_daily_port_churn(obs).collect()}
    assert got == {d1: (3, 3, 0, 0), d2: (3, 1, 1, 2)}


def test_torn_scan_lines_are_malformed(spark):
    """Made-up export lines: two objects on one line, text after an object, digits before a line break."""
    good = '{"host_identifier": {"ipv4": "10.0.0.1"}, "ports_list": ["80", "443\\n", "22"], "autonomous_system": {"asn": "5\\n"}}'
    lines = [good, good + good, good + "," + good, good + " junk}", good + "]", "[" + good, "  " + good + " \t", ""]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    rows = parse_scan_lines(df).orderBy("line_no").collect()
    assert [r["status"] for r in rows] == ["loaded", *["malformed"] * 5, "loaded", "malformed"]
    assert rows[0]["ports"] == [80, 22] and rows[0]["asn"] is None


def test_superhost_rows_are_looked_up_without_sorting(spark):
    """One made-up host holds most rows; sorting them for a join would take memory for all of them at once."""
    rows = spark.range(400).selectExpr("if(id < 300, 'a', 'b') AS host_ip", "CAST(if(id < 300, id % 60, id % 20) AS int) AS port")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = P.superhost_rows(rows)
        assert {(r["host_ip"], r["count"]) for r in found.groupBy("host_ip").count().collect()} == {("a", 300)}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_regular_sightings_enter_and_leave_the_windows_once(spark):
    days = [date(2025, 3, 1) + timedelta(d) for d in (*range(20), 27, 60)]
    obs = spark.createDataFrame([("10.0.0.1", 80, d) for d in days * 2], "host_ip string, port int, scan_date date")
    got = sorted((r["window_start"], r["change"]) for r in P.window_changes(obs, ["host_ip", "port"], 7).collect())
    # Twenty days in a row, then a gap of eight days, which one window fits into, and a long one.
    assert got == [(date(2025, 2, 23), 1), (date(2025, 3, 21), -1), (date(2025, 3, 22), 1), (date(2025, 3, 29), -1),
                   (date(2025, 4, 24), 1), (date(2025, 5, 1), -1)]


def test_week_trend_on_gaps_repeats_and_missing_values(spark):
    draw = random.Random(5)
    days = [date(2025, 3, 1) + timedelta(d) for d in (0, 1, 2, 3, 5, 9, 10, 11, 18, 19, 20, 21, 30, 31, 32, 40)]
    rows = [(draw.choice(["a", "b", "c", "d", "e"]), draw.choice([None, *range(9)]), draw.choice([None, "HTTP", "SSH", "UNKNOWN", "DNS"]),
             draw.choice([*days, None])) for _ in range(260)]
    rows += [*rows[:40], ("f", None, None, days[4]), ("g", 1, None, days[0]), ("g", 2, None, days[-1])]
    obs = spark.createDataFrame(rows, "host_ip string, port int, service string, scan_date date")
    want, before = [], None
    for start in days[:-1]:
        end = start + timedelta(6)
        if end > days[-1]:
            continue
        held = [r for r in rows if r[3] and start <= r[3] <= end]
        ports = {h: {r[1] for r in held if r[0] == h} - {None} for h in {r[0] for r in held}}
        ratios = {h: len({r[2] for r in held if r[0] == h} - {None}) / len(p) for h, p in ports.items() if len(p) >= 4}
        limit = float(np.percentile([*ratios.values()], 80)) if ratios else None
        want.append((start, end, len(ports), len(ratios), None if before is None else len(ratios.keys() - before),
                     None if before is None else len(before - ratios.keys()), limit and pytest.approx(limit),
                     sum(x > limit + 1e-12 for x in ratios.values())))
        before = ratios.keys()
    assert [tuple(r) for r in P.superhost_week_trend(obs, min_ports=4).orderBy("window_start").collect()] == want
    assert {w[3] for w in want} > {0}


def test_service_ratios_parse_each_port_list_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(PO, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    names = [["SSH", None, "HTTP", "SSH", ""], ["SSH"], [None, None], [], None, ["http", "HTTP"]]
    ports = ["22,80", "", "22", "22", "22", None]
    lines = spark.createDataFrame([("f", i, p, n) for i, (p, n) in enumerate(zip(ports, names))],
                                  "file_name string, line_no int, text string, service_names array<string>").repartition(2)
    flat = lines.select("file_name", "line_no", "service_names", F.expr("filter(split(text, ','), p -> p <> '')").alias("ports"))
    got = {(r["line_no"], r["service_name"]): r["ratio"] for r in PO.service_port_ratios(flat).collect()}
    assert got == {(0, "SSH"): 1.0, (0, "HTTP"): 0.5, (0, ""): 0.5}
    assert plans[0].count("split(") == 1
