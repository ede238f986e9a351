"""Raw JSON scan lines: classification, flattening, quarantine and file sampling.

Each line is parsed once into a ``VARIANT`` (``try_parse_json``), which keeps the
JSON type of every value, so a port given as the string "443" can be told apart
from the number 443. A line never stops its file: unparsable text and non-object
JSON are ``malformed``, objects without a usable address are ``no_ip``.

A line is parsed inside brackets with a mark behind it and has to give exactly one
element before the mark, so text, brackets or a second object after the first one
make it malformed instead of being ignored.
Known parser difference, accepted: Spark rejects ``NaN`` literals.
Duplicate keys are accepted (last one wins) when
``spark.sql.variant.allowDuplicateKeys`` is on, which the ingest jobs set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlens.functions.json import single_json_value

LOADED, MALFORMED, NO_IP = "loaded", "malformed", "no_ip"

FLAT_HOST_COLUMNS = ("file_name", "line_no", "ip", "ports", "transports", "service_names",
                     "org_name", "asn", "country_code", "province", "has_reverse_dns")

_JSON_WS = "[ \\t\\r\\n]*"
_DIGITS = r"\A[0-9]+\z"
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _is_string(x: Column) -> Column:
    return F.schema_of_variant(x) == F.lit("STRING")


def parse_ports(ports_list: Column) -> Column:
    """Elements that are strings of ASCII digits, as int; order and repeats kept.

    JSON numbers, other text and nulls are dropped; 0 and values above 65535 stay;
    a missing or non-array list gives an empty array.
    """
    elems = F.coalesce(F.try_variant_get(ports_list, "$", "array<variant>"), F.array().cast("array<variant>"))
    digits = F.filter(elems, lambda x: _is_string(x) & F.try_variant_get(x, "$", "string").rlike(_DIGITS))
    as_int = F.transform(digits, lambda x: F.try_variant_get(x, "$", "string").try_cast("int"))
    return F.filter(as_int, lambda p: p.isNotNull())


SERVICE_STRUCT = "struct<transport:string,service_name:string>"


def service_entries(services: Column) -> Column:
    """(transport, service_name) of each object element of a services array, null
    where a field is absent; non-object elements are skipped and a non-array gives
    an empty array. Casting an element to a struct succeeds exactly for objects."""
    elems = F.coalesce(F.try_variant_get(services, "$", "array<variant>"), F.array().cast("array<variant>"))
    as_struct = F.transform(elems, lambda x: F.try_variant_get(x, "$", SERVICE_STRUCT))
    return F.filter(as_struct, lambda e: e.isNotNull())


def service_field(services: Column, field: str) -> Column:
    """``field`` of each object element of a services array (see ``service_entries``)."""
    return F.transform(service_entries(services), lambda e: e[field])


def parse_asn(asn: Column) -> Column:
    """An integral JSON number or a string of ASCII digits as bigint, else null."""
    kind = F.schema_of_variant(asn)
    integral = kind.isin(*_INTEGRAL_TYPES) | (kind.startswith("DECIMAL") & kind.endswith(",0)"))
    text = F.try_variant_get(asn, "$", "string")
    return (F.when(integral, F.try_variant_get(asn, "$", "bigint"))
            .when((kind == F.lit("STRING")) & text.rlike(_DIGITS), text.try_cast("bigint")))


def parse_scan_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (loaded, malformed, no_ip) and the flat host fields to each line.

    Filters are not pushed below ``explode``, so one on ``status`` does not parse the line again.
    """
    parsed = lines.select("file_name", "line_no", "line", F.explode(F.array(single_json_value(F.col("line")))).alias("v"))
    v = F.col("v")
    looks_like_object = F.col("line").rlike("^" + _JSON_WS + "\\{") & F.col("line").rlike("\\}" + _JSON_WS + "$")
    is_object = v.isNotNull() & looks_like_object
    ipv4 = _get(v, "$.host_identifier.ipv4")
    ip = F.when(_is_string(ipv4), F.try_variant_get(ipv4, "$", "string"))
    status = (F.when(~is_object, F.lit(MALFORMED))
              .when(ip.isNull() | (ip == F.lit("")), F.lit(NO_IP))
              .otherwise(F.lit(LOADED)))
    names = _get(v, "$.dns.reverse_dns.names", "array<variant>")
    staged = parsed.select("file_name", "line_no", "line", "v",
                           service_entries(_get(v, "$.services")).alias("svc"))
    return staged.select(
        "file_name", "line_no", "line", status.alias("status"),
        ip.alias("ip"),
        parse_ports(_get(v, "$.ports_list")).alias("ports"),
        F.transform("svc", lambda e: e["transport"]).alias("transports"),
        F.transform("svc", lambda e: e["service_name"]).alias("service_names"),
        _get(v, "$.whois.organization.name", "string").alias("org_name"),
        parse_asn(_get(v, "$.autonomous_system.asn")).alias("asn"),
        _get(v, "$.location.country_code", "string").alias("country_code"),
        _get(v, "$.location.province", "string").alias("province"),
        F.when(F.coalesce(F.size(names), F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0)).alias("has_reverse_dns"),
    )


def flat_hosts(lines: DataFrame) -> DataFrame:
    """One flat host record per loaded line, keyed by (file_name, line_no)."""
    return parse_scan_lines(lines).where(F.col("status") == F.lit(LOADED)).select(*FLAT_HOST_COLUMNS)


def line_status(lines: DataFrame) -> DataFrame:
    """Only the classification of each line (no field extraction)."""
    return parse_scan_lines(lines).select("file_name", "line_no", "line", "status")


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, loaded, malformed and no_ip counts (they add up to lines)."""
    return status_counts(line_status(lines))


def status_counts(classified: DataFrame) -> DataFrame:
    """Per-file counts from lines that already carry their ``status``."""
    status = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == F.lit(LOADED)).alias("loaded"),
        F.count_if(status == F.lit(MALFORMED)).alias("malformed"),
        F.count_if(status == F.lit(NO_IP)).alias("no_ip"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line that was not loaded, with its reason and original text."""
    return (line_status(lines).where(F.col("status") != F.lit(LOADED))
            .select("file_name", "line_no", F.col("status").alias("reason"), "line"))
