"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import documents, with_group_stats
from scanlens.session import materialize

PREFIX_CHARS = 256
FILTER_WORDS = 1 << 20


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, keep_id, group_size, kept) for each row of ``docs``; of equal texts the largest id stays.

    Only rows that share their length, then also the hash of their first
    ``PREFIX_CHARS`` characters, have their whole text hashed (SHA-256). The scan
    that hashes finds them with a bitmap of surviving groups. It has at most
    ``FILTER_WORDS`` 64-bit words, so its broadcast is bounded and no text is
    shuffled; when it fills up, some texts are hashed in vain and nothing else
    changes. Null counts as empty text, ids are unique, and an empty table gives
    an empty result. Other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    group = [F.octet_length("text").alias("size"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("head")]
    heads = rows.select("id", *group)
    alike = _repeated(heads, ["size"])
    alike = materialize(_repeated(alike, ["size", "head"]).select("id", "size", "head"))

    slot = F.pmod(F.xxhash64("size", "head"), F.lit(FILTER_WORDS * 64))
    bitmap = (alike.select("size", "head").distinct().select(slot.alias("slot"))
              .groupBy(F.shiftright("slot", 6).alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")))
    full = (rows.select("id", "text", *group).withColumn("slot", slot)
            .withColumn("word", F.shiftright("slot", 6))
            .join(F.broadcast(bitmap), "word")
            .where("getbit(bits, cast(slot & 63 as int)) = 1")
            .select("id", "size", "head", F.sha2("text", 256).alias("digest")))
    same = with_group_stats(full, ["size", "head", "digest"], "id",
                            keep_id=("max", F.col("id")), group_size=("sum", F.lit(1)))
    return (rows.select("id").join(same.where("group_size > 1").select("id", "keep_id", "group_size"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept")))


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    counted = with_group_stats(rows, keys, "id", n=("sum", F.lit(1)))
    return counted.where("n > 1").drop("n")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each document text stays, with the size of its group and the text's SHA-256."""
    docs = documents(spark, data_dir, "doc_id", "text")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, its columns unchanged."""
    kept = exact_duplicates(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(kept, id_col, "left_anti")
