"""Port arrays: membership sets, buckets, residue entropy, port classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PORT = 65535

# The 40 well-known ports that the common-port analyses restrict to.
COMMON_PORTS = (
    21, 22, 23, 25, 53, 80, 110, 111, 135, 139, 143, 161, 389, 443, 445, 465, 514, 993, 995,
    1025, 1080, 1194, 1433, 1521, 1723, 1900, 2049, 3306, 3389, 5060, 5432, 5900, 5985, 5986,
    8000, 8080, 8443, 8888, 9200, 10000,
)


def port_set(ports: Column) -> Column:
    """Distinct ports within 1..65535, ascending (the multi-hot membership of a host)."""
    return F.array_sort(F.array_distinct(F.filter(ports, lambda p: p.between(1, MAX_PORT))))


def port_entropy(ports: Column, modulus: int = 1000) -> Column:
    """Shannon entropy, in bits, of ``port % modulus`` over an array of distinct ports.

    Computed in one pass over the sorted residues as
    ``log2(n) - sum(c * log2(c)) / n`` where ``c`` are the run lengths; 0 for an
    empty array.
    """
    residues = F.array_sort(F.transform(ports, lambda p: p % modulus))
    n = F.size(ports)

    def run_term(run: Column) -> Column:
        return F.when(run > 1, run * F.log2(run)).otherwise(F.lit(0.0))

    zero = F.struct(F.lit(-1).alias("prev"), F.lit(0).alias("run"), F.lit(0.0).alias("acc"))
    total = F.aggregate(
        residues,
        zero,
        lambda a, x: F.when(
            x == a["prev"],
            F.struct(a["prev"].alias("prev"), (a["run"] + 1).alias("run"), a["acc"].alias("acc")),
        ).otherwise(
            F.struct(x.alias("prev"), F.lit(1).alias("run"), (a["acc"] + run_term(a["run"])).alias("acc"))
        ),
        lambda a: a["acc"] + run_term(a["run"]),
    )
    return F.when(n > 0, F.greatest(F.lit(0.0), F.log2(n) - total / n)).otherwise(F.lit(0.0))


def bucketize_ports(ports: Column, size: int = 100) -> Column:
    """Distinct ``floor(port / size)`` values; ascending when ``ports`` is ascending."""
    return F.array_distinct(F.transform(ports, lambda p: F.floor(p / F.lit(size)).cast("int")))


def bucket_count(size: int = 100) -> int:
    """Number of buckets covering ports 0..65535 at the given size (656 at size 100)."""
    return MAX_PORT // size + 1


def port_class(port: Column) -> Column:
    """IANA port class: System up to 1023, User up to 49151, else Dynamic/Private."""
    return (F.when(port <= 1023, F.lit("System"))
            .when(port <= 49151, F.lit("User"))
            .otherwise(F.lit("Dynamic/Private")))


def zip_ports_transports(ports: Column, transports: Column) -> Column:
    """Positional (port, transport) pairs, cut to the shorter of the two arrays."""
    shorter = F.least(F.size(ports), F.size(transports))
    return F.slice(F.arrays_zip(ports.alias("port"), transports.alias("transport")), 1, shorter)
