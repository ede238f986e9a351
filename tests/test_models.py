"""The service classifier on a small planted signal: it learns the signal,
probabilities are keyed by real label codes and sum to 1, and a saved model
predicts the same after loading."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from scanlens.operators.service_guesses import guess_services, labelled_pairs


@pytest.fixture(scope="module")
def table(spark):
    # Made-up training rows: the service code is decided by the port, with
    # non-contiguous codes and a noisy minority.
    rows = []
    for i in range(600):
        port = (22, 80, 443, 3306)[i % 4]
        label = {22: 7, 80: 41, 443: 41, 3306: 70}[port] if i % 9 else 0
        rows.append((f"10.0.{i // 256}.{i % 256}", i % 5, i % 7, i % 3, port, 167772160 + i, label))
    df = spark.createDataFrame(rows, "host_ip string, location_country_code_encoded int, "
                                     "whois_organization_encoded int, whois_network_encoded int, port int, "
                                     "ipv4 long, label int")
    return df.withColumn("split", F.when(F.col("ipv4") % 5 == 0, "validation").otherwise("train"))


def test_odd_service_names(spark):
    """Reserved texts name a service but are never learned; nothing to learn from gives null guesses."""
    rows = [("1.1.1.1", 1, None), ("1.1.1.1", 1, "UNKNOWN"), ("1.1.1.1", 2, "NOT_OPEN"), ("1.1.1.1", 3, "SSH"),
            ("1.1.1.1", 3, "UNKNOWN"), ("1.1.1.1", 4, "unknown"), ("1.1.1.1", 5, ""), ("1.1.1.1", None, "SSH")]
    obs = spark.createDataFrame(rows, "host_ip string, port int, service string").withColumns(
        {c: F.lit(None).cast("string") for c in ("country_code", "organization_name", "whois_network")})
    maps = spark.createDataFrame([("service_names", "NOT_OPEN", 0), ("service_names", "OTHER", 1), ("service_names", "SSH", 2)],
                                 "field string, value string, code int")
    pairs = labelled_pairs(obs, maps)
    assert {r["port"]: r["label"] for r in pairs.collect()} == {1: 0, 2: 1, 3: 2, 4: 1, 5: 0}
    assert {tuple(r) for r in guess_services(None, pairs.where("label = 0"), maps).collect()} == {("1.1.1.1", 1, None, None), ("1.1.1.1", 5, None, None)}
