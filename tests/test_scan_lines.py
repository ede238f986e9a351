"""Torn and joined scan lines, and the number of times a line is parsed. All lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanlens.functions.json import single_json_value
from scanlens.sources.scan_lines import flat_hosts, line_status

HOST = '{"host_identifier": {"ipv4": "10.0.0.1"}, "ports_list": ["80"]}'


@pytest.mark.parametrize("line, status", [
    (HOST, "loaded"), (f" {HOST}\t", "loaded"), (f"{HOST}] {HOST}", "malformed"), (f'{HOST}],{{"x": 1}}', "malformed"),
    (f"{HOST}, {HOST}", "malformed"), (f"{HOST} {HOST}", "malformed"), (f"{HOST}]", "malformed"), (HOST[:-1], "malformed"),
    ("", "malformed"), ("{}", "no_ip")])
def test_a_line_holds_exactly_one_object(spark, line, status):
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    assert line_status(lines).first()["status"] == status


def test_parameters_with_text_behind_them_are_invalid(spark):
    texts = spark.createDataFrame([('{"depth": 4}',), ('{"depth": 4}] {"depth": 5}',)], "t string")
    assert [r[0] for r in texts.select(single_json_value(F.col("t")).isNull()).collect()] == [False, True]


def test_each_line_is_parsed_once(spark):
    lines = spark.range(3).select(F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no"), F.col("id").cast("string").alias("line"))
    plan = flat_hosts(lines)._jdf.queryExecution().optimizedPlan().toString().lower()
    steps = [line.strip(" +-:") for line in plan.splitlines() if "parsejson" in line or "parse_json" in line]
    assert len(steps) == 1 and not steps[0].startswith("filter")
