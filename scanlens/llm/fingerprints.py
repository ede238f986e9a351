"""Short document fingerprints by one-permutation MinHash, written with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanlens.llm.groups import documents
from scanlens.session import materialize

BIN_BITS = 7
BINS = 1 << BIN_BITS
WORDS = 5


def with_fingerprint(rows: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the fingerprint of a text: an array of ``BINS`` bytes, empty for a text without words.

    Every run of ``WORDS`` lower-cased words (a shorter text: all its words) is
    hashed once. The leading bits of the hash choose a bin, and each bin keeps its
    smallest hash. An empty bin copies the filled bin that comes first in an order
    drawn for that bin alone, which is optimal densification. Of each bin only the
    lowest eight bits are stored, as a signed byte. Null counts as empty text.
    """
    names = ["_words", "_hashes", "_least", "_bins"]
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    step = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    runs = F.transform(F.sequence(F.lit(0), F.size("_words") - WORDS),
                       lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WORDS)]))
    step = step.withColumn("_hashes", F.sort_array(
        F.when(F.size("_words") >= WORDS, runs)
        .when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))))
    step = step.withColumn("_least", F.filter("_hashes", lambda h, i: (i == 0) | (_bin(F.get("_hashes", i - 1)) != _bin(h))))
    step = step.withColumn("_bins", F.transform("_least", _bin))

    def value(i: Column) -> Column:
        at = F.array_position("_bins", i)
        drawn = F.array_min(F.transform("_least", lambda h: F.shiftleft(F.hash(i, _bin(h)).cast("long"), 8).bitwiseOR(_low(h))))
        return F.when(at > 0, _low(F.get("_least", (at - 1).cast("int")))).otherwise(_low(drawn))

    full = F.when(F.size("_bins") > 0, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: (value(i) - 128).cast("tinyint")))
    return step.withColumn(out_col, F.coalesce(full, F.array().cast("array<tinyint>"))).drop(*names)


def _bin(h: Column) -> Column:
    return F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2


def _low(h: Column) -> Column:
    return h.bitwiseAND(F.lit(255))


def similarity(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns, 0 to 1.

    Different hashes agree in their lowest eight bits once in 256 times; the share
    of agreeing bins is corrected for that. Two empty fingerprints are alike, an
    empty and a filled one are not.
    """
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda z: z)) / F.lit(float(BINS))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same - 1 / 256) / (1 - 1 / 256))))


def as_text(fingerprint: str) -> Column:
    """The packed bytes of a fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v.cast("int") + 128), 2, "0")), "")


def successors(ids: DataFrame, id_col: str) -> DataFrame:
    """Rows (id, next_id) in ascending order of a unique id; the last is followed by the first.

    The ids are range-partitioned and each range is ordered on its own; only the
    first id of every range is looked at together.
    """
    ranged = materialize(ids.select(F.col(id_col).alias("id")).repartitionByRange("id")
                         .withColumn("part", F.spark_partition_id()))
    firsts = ranged.groupBy("part").agg(F.min("id").alias("first"))
    order = Window.orderBy("part")
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias("after"))
    own = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return (ranged.withColumn("own", own).join(F.broadcast(after), "part")
            .select("id", F.coalesce("own", "after").alias("next_id")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy ends in the beginning of the next document instead of its own
    last quarter, so the result shows how far fingerprints follow a known edit.
    """
    docs = documents(spark, data_dir, "doc_id", "text").select(
        F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    lengths = docs.select("id", F.char_length("text").cast("long").alias("n_chars"))
    follows = materialize(successors(lengths, "id").join(lengths, "id")
                          .withColumn("cut", F.floor(F.col("n_chars") / 4).cast("int")))
    heads = docs.join(follows.select(F.col("id").alias("of"), F.col("next_id").alias("id"), "cut"), "id").select(
        F.col("of").alias("id"), F.substring("text", F.lit(1), F.col("cut")).alias("head"))
    edited = (docs.join(heads, "id").join(follows, "id")
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), "head")))
    printed = with_fingerprint(with_fingerprint(edited, "text", "f"), "edited", "e")
    printed = materialize(printed.select("id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "f", "e"))
    following = printed.select(F.col("id").alias("next_id"), F.col("f").alias("g"))
    return printed.join(following, "next_id").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", as_text("f").alias("fingerprint"),
        as_text("e").alias("edited_fingerprint"), similarity("f", "e").alias("near_edited"), similarity("f", "g").alias("near_next"))
