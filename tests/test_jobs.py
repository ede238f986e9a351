"""Laws of the jobs whose exact output is open: approximate estimates, seeded
splits and samples, streaming restarts, trial-log merges and plan shapes."""

from __future__ import annotations

import glob
import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from scanlens.operators.ports import ports_per_host_histogram
from scanlens.plans import observations, scans
from scanlens.streaming import jobs as streams
from scanlens.streaming.sinks import read_latest, write_batch_folder
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_ports_within_bounds(spark, sf):
    approx = {r["host_ip"]: r["approx_port_count"] for r in observations.approx_distinct_ports(spark, sf).collect()}
    exact = {r["host_ip"]: r["open_port_count"] for r in observations.host_profiles(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[h] - exact[h]) / exact[h] for h in exact if exact[h] > 0]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_approx_threshold_rank_error(spark, sf):
    r = observations.approx_ratio_threshold(spark, sf).first()
    ratios = sorted(x["service_to_port_ratio"] for x in observations.superhost_diversity(spark, sf).collect())
    n = len(ratios)
    assert r["superhosts"] == n and r["threshold"] in ratios
    pos, slack = math.ceil(0.8 * n), math.ceil(0.01 * n)
    lo, hi = max(1, pos - slack), min(n, pos + slack)
    assert ratios[lo - 1] <= r["threshold"] <= ratios[hi - 1]
    assert r["high_count"] == sum(x > r["threshold"] for x in ratios)


def test_host_split_sizes(spark, sf):
    split = scans.host_split(spark, sf)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    n = sum(counts.values())
    holdout = math.ceil(0.3 * n)
    assert counts == {"train": n - holdout, "validation": holdout // 2, "test": holdout - holdout // 2}
    assert split.select("file_name", "line_no").distinct().count() == n


def test_file_sample_size_and_counts(spark, sf):
    sample = scans.scan_file_sample(spark, sf).collect()
    con = duck(sf)
    files = dict(con.execute("SELECT file_name, count(*) FROM scan_lines GROUP BY 1").fetchall())
    assert len(sample) == max(1, math.floor(0.05 * len(files)))
    assert all(files[r["file_name"]] == r["lines"] for r in sample)


@pytest.fixture()
def growing(spark, sf, tmp_path):
    """A folder whose tables are folders of part files, and a function that adds the second half of the parts."""
    parts = {name: spark.read.parquet(f"{sf}/{name}.parquet").repartition(6) for name in ("service_observations", "scan_lines")}
    for name, rows in parts.items():
        rows.write.parquet(str(tmp_path / "all" / f"{name}.parquet"))
        os.makedirs(tmp_path / "seen" / f"{name}.parquet")

    def add(first, last):
        for name in parts:
            for file in sorted(glob.glob(str(tmp_path / "all" / f"{name}.parquet" / "part-*")))[first:last]:
                shutil.copy(file, tmp_path / "seen" / f"{name}.parquet")
    add(0, 3)
    return str(tmp_path / "seen"), lambda: add(3, 6)


@pytest.mark.parametrize("stream,batch", [
    (streams.streaming_scan_ingest, scans.flat_hosts),
    (streams.streaming_host_profiles, observations.host_profiles),
    (streams.streaming_first_crossing, observations.superhost_first_crossing),
])
def test_streams_follow_a_growing_table(spark, growing, tmp_path, stream, batch):
    """One file in each batch, rows of all days in each file, a stop, and new files before the restart."""
    folder, add_files = growing
    base = str(tmp_path / "stream")
    for step in range(3):
        got, want = stream(spark, folder, base, bytes_per_batch=1), batch(spark, folder)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
        if step == 0:
            add_files()
    assert len(os.listdir(f"{base}/checkpoint/commits")) >= 6


def test_an_interrupted_batch_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("b", 2)]]):
        write_batch_folder(spark.createDataFrame(rows, "k string, v int"), path, batch_id)
    shutil.rmtree(f"{path}/batch_id=1")
    assert {tuple(r) for r in read_latest(spark, path, ["k"]).collect()} == {("a", 1), ("b", 1)}
    write_batch_folder(spark.createDataFrame([("b", 2)], "k string, v int"), path, 1)
    assert {tuple(r) for r in read_latest(spark, path, ["k"]).collect()} == {("a", 1), ("b", 2)}


def test_another_scan_week(spark, sf):
    days = ("2025-03-30", "2025-04-01")
    got = observations.host_profiles(spark, sf, days)
    want = duck(sf).execute(observations.HOST_PROFILES_SQL.replace("2025-04-01", "x").replace("2025-04-07", days[1]).replace("x", days[0]))
    assert got.count() == len(want.fetchall()) > 0
    assert observations.superhost_diversity(spark, sf, ("2024-01-01", "2024-01-02")).count() == 0


def test_histogram_without_ports_has_edges(spark):
    empty = spark.createDataFrame([(0,)], "num_ports_active int")
    rows = ports_per_host_histogram(spark, empty).collect()
    assert len(rows) == 99 and all((r["lower"], r["upper"], r["host_count"]) == (1.0, 1.0, 0) for r in rows)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    observations.superhost_diversity, observations.host_profiles, observations.common_port_diversity,
    observations.service_port_crosstab, observations.superhost_first_crossing, scans.host_port_features,
    scans.protocol_by_port_range, scans.bucket_support_by_transport,
    
])
def test_plans_have_no_products_or_row_udfs(spark, sf, job):
    plan = executed_plan(job(spark, sf))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_scan_prunes_columns_and_pushes_the_window(spark, sf):
    plan = executed_plan(observations.superhost_diversity(spark, sf))
    assert "PushedFilters: [IsNotNull(scan_date), GreaterThanOrEqual(scan_date" in plan
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "organization_name" not in read and "observed_at" not in read


def test_read_scan_files_numbers_lines(spark):
    from scanlens.sources import scan_lines as SL
    from scanlens.sources.scan_files import read_scan_files, sample_file_paths
    folder = tempfile.mkdtemp(prefix="exports-")
    # Made-up export files: one large enough to be read in several splits, one small.
    big = [f'{{"host_identifier": {{"ipv4": "10.0.{i // 256}.{i % 256}"}}, "ports_list": ["{i % 65535 + 1}"]}}'
           for i in range(20000)]
    with open(os.path.join(folder, "p000-00000.json"), "w") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "p000-00001.json"), "w") as fh:
        fh.write('{"host_identifier": {"ipv4": "10.9.9.9"}}\n{x\n\n[1]\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_scan_files(spark, folder)
        rows = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20004
    assert all(rows[("p000-00000.json", i + 1)] == big[i] for i in range(20000))
    assert rows[("p000-00001.json", 2)] == "{x" and rows[("p000-00001.json", 3)] == ""
    audit = {r["file_name"].rsplit("/", 1)[-1]: r for r in SL.ingest_audit(read_scan_files(spark, folder)).collect()}
    small = audit["p000-00001.json"]
    assert (small["loaded"], small["malformed"], small["no_ip"]) == (1, 3, 0)
    chosen = sample_file_paths(spark, folder)
    assert len(chosen) == 1 and chosen == sample_file_paths(spark, folder)


def test_csv_extract_keeps_na_text(spark):
    from scanlens.sources.extracts import read_extract_csv, write_extract_csv
    df = spark.createDataFrame([("10.0.0.1", "NA", 3), ("10.0.0.2", "US", 1)], "host_ip string, geo_country string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extract")
    write_extract_csv(df, path)
    back = read_extract_csv(spark, path, "host_ip string, geo_country string, n int")
    assert sorted(tuple(r) for r in back.collect()) == [("10.0.0.1", "NA", 3), ("10.0.0.2", "US", 1)]


def test_snapshot_times_do_not_depend_on_session_zone(spark, sf):
    utc = sorted(tuple(r) for r in snapshots_mod().spinup_by_hour_weekday(spark, sf).collect())
    dates = sorted(tuple(r) for r in snapshots_mod().spinup_by_timezone_date(spark, sf).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(tuple(r) for r in snapshots_mod().spinup_by_hour_weekday(spark, sf).collect()) == utc
        assert sorted(tuple(r) for r in snapshots_mod().spinup_by_timezone_date(spark, sf).collect()) == dates
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def snapshots_mod():
    from scanlens.plans import snapshots
    return snapshots


def test_scan_ingest_writes_counts(spark, sf):
    path = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "flat")
    flat = scans.scan_ingest(spark, sf, path)
    counts = spark.read.parquet(f"{path}_counts")
    audit = scans.scan_ingest_audit(spark, sf)
    assert counts.exceptAll(audit).count() == 0 and audit.exceptAll(counts).count() == 0
    assert flat.count() == counts.agg(F.sum("loaded")).first()[0]
