"""Text quality by compression: does good or bad labelled text help more to compress a document?"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import documents

SAMPLE_PER_CLASS = 3000
DICTIONARY_BYTES = 1_000_000
LEVEL = 7
BLOCK_BYTES = 1 << 12
SMOOTHING = 32
KEEP_FROM = 0.3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def saving(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes that the good dictionary saves over the bad one for each byte of text.

    ``SMOOTHING`` bytes are added to the length, as a few bytes say little about a
    very short text; an empty one gives 0. Every block of ``BLOCK_BYTES`` is compressed
    on its own, as a long text would otherwise serve as its own dictionary.
    """
    raw = (text or "").encode()
    if not raw:
        return 0.0
    blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
    saved = sum(len(_compressor(bad).compress(block)) - len(_compressor(good).compress(block)) for block in blocks)
    return saved / (len(raw) + SMOOTHING)


def _dictionary(texts: list[str], size: int) -> bytes:
    """Equal shares of the texts, taken from their middle, up to ``size`` bytes."""
    share = max(1, size // max(1, len(texts)))
    parts = []
    for raw in (t.encode() for t in texts):
        start = max(0, (len(raw) - share) // 2)
        parts.append(raw[start:start + share])
    return b"".join(parts)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one standardised value, by Newton steps."""
    scale = x.std() or 1.0
    inputs, beta = np.column_stack([np.clip(x / scale, -5, 5), np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ beta))
        curvature = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        beta += np.linalg.solve(curvature, inputs.T @ (weight * (y - p)) - 1e-3 * beta)
    return beta[0] / scale, beta[1]


def with_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", score_col: str = "score", dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """Add a score from 0 to 1: how likely a text has label 1. A column named ``score_col`` is replaced.

    ``labelled`` (id, label 0 or 1) names the rows to learn from; null labels and ids
    without a document do not count. Of each label at most ``SAMPLE_PER_CLASS`` rows,
    chosen by a hash of the id, are fetched: two thirds fill the two dictionaries,
    the rest calibrates the score with the shares of all labels. A dictionary holds at
    most ``dictionary_bytes``, an equal share from the middle of each of its texts. If a label has
    fewer than three texts, every score is 0.5. Null and empty texts get the score
    of a text that neither dictionary helps.
    """
    spark = docs.sparkSession
    known = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text <> ''")
    found = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id").orderBy(F.xxhash64("id"), "id").collect()
    sample = [[r["text"] for r in found if r["label"] == label] for label in (0, 1)]
    if min(map(len, sample)) < 3:
        return docs.withColumn(score_col, F.lit(0.5))
    bad, good = (_dictionary([t for i, t in enumerate(own) if i % 3], dictionary_bytes) for own in sample)
    rest = [own[::3] for own in sample]
    x = np.array([saving(t, good, bad) for own in rest for t in own])
    y = np.repeat([0.0, 1.0], [len(own) for own in rest])
    weight = np.repeat([counts[label] / sum(counts.values()) * len(x) / len(rest[label]) for label in (0, 1)],
                       [len(own) for own in rest])
    slope, offset = _calibrate(x, y, weight)
    model = spark.sparkContext.broadcast((good, bad))

    @F.pandas_udf("double")
    def savings(column: pd.Series) -> pd.Series:
        return column.map(lambda text: saving(text, *model.value)).astype(float)

    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), savings(F.coalesce(text_col, F.lit("")))))
    return docs.withColumn(score_col, 1 / (1 + F.exp(-(value * slope + offset))))


def _fold(id_col: str) -> Column:
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 5


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    scored = with_quality(documents(spark, data_dir, "doc_id", "text"), _labels(spark, data_dir).where(_fold("doc_id") != 0))
    return scored.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the texts that score below ``KEEP_FROM``, columns unchanged."""
    name = "_".join(["score", *docs.columns])
    return with_quality(docs, _labels(docs.sparkSession, data_dir), score_col=name).where(F.col(name) >= KEEP_FROM).select(*docs.columns)
