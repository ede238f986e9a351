"""Service-name arrays, the service-port pair and the cloud-organisation test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark an organisation name as a cloud provider, matched in any letter case.
CLOUD_MARKERS = ("aws", "amazon", "azure", "microsoft", "google", "cloud")


def classify_cloud(org: Column, markers: tuple[str, ...] = CLOUD_MARKERS) -> Column:
    """'Cloud' when the name contains a marker as a substring in any case, else 'Non-Cloud'.

    A substring test, so a name like 'Lawsonia' is Cloud; a null name is Non-Cloud.
    """
    pattern = "(?i)(" + "|".join(markers) + ")"
    return F.when(org.rlike(pattern), F.lit("Cloud")).otherwise(F.lit("Non-Cloud"))


def service_port_pair(service: Column, port: Column) -> Column:
    """Text such as ``HTTP-80``; null when either part is null."""
    return F.concat(service, F.lit("-"), port.cast("string"))


def udp_ratio(transports: Column) -> Column:
    """Share of entries equal to 'UDP', nulls counted in the denominator; 0 when empty."""
    hits = F.size(F.filter(transports, lambda t: t == F.lit("UDP"))).cast("double")
    return F.coalesce(F.try_divide(hits, F.size(transports).cast("double")), F.lit(0.0))


def unique_services(names: Column) -> Column:
    """Distinct entries of a service-name array, a null entry counting as one value."""
    return F.size(F.array_distinct(names))


def count_service(names: Column, name: str = "SVR") -> Column:
    """Occurrences of one service name in an array."""
    return F.size(F.filter(names, lambda s: s == F.lit(name)))
