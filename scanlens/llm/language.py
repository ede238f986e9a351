"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams they contain, for n from 1
to 4 together (a blended spectrum of presence). The kernel against a few landmark
texts (Nyström) feeds one ridge regression for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlens.llm.groups import documents

LONGEST = 4
SLOT_BITS = 14
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 240
RIDGE = 0.1
BATCH = 256
BLOCK = 4096
GROUPS = 64


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits, fractions and number forms such as a Roman numeral sign are none."""
    return any(map(str.isalpha, text or ""))


def blocks(text: str) -> list[str]:
    """A text in equal parts of at most ``BLOCK`` characters, as all n-grams occur in a text that is long enough."""
    count = max(1, -(-len(text) // BLOCK))
    ends = [len(text) * i // count for i in range(count + 1)]
    return [text[a:b] for a, b in zip(ends, ends[1:])]


def presence(texts: list[str]) -> np.ndarray:
    """One row for each text: the mean over its blocks of 1 in the hash slot of each n-gram, scaled to unit length."""
    rows = np.zeros((len(texts), 1 << SLOT_BITS), np.float32)
    for row, text in zip(rows, texts):
        parts = blocks(text.lower())
        for part in parts:
            raw = np.frombuffer(part.encode(), np.uint8).astype(np.uint32)
            marks = np.zeros(len(row), bool)
            grams = np.zeros(len(raw) + 1, np.uint32)
            for n in range(1, min(LONGEST, len(raw)) + 1):
                grams = grams[:-1] * np.uint32(257) + raw[n - 1:] + np.uint32(1)
                marks[(grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)] = True
            row[marks] += 1 / (len(parts) * np.sqrt(max(1, marks.sum())))
    return rows


def fit(texts: list[str], languages: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Names, landmark rows and regression weights of the classifier."""
    names = sorted(set(languages))
    features = presence(texts)
    landmarks = features[:: max(1, len(texts) // LANDMARKS)]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    strong = values > 1e-4 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    mapped = np.column_stack([(features @ landmarks.T) @ whiten, np.ones(len(texts))])
    answers = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    share = np.array([languages.count(name) for name in names]) / len(languages)
    balance = 1 / share[np.searchsorted(names, languages)][:, None]
    solved = np.linalg.solve((mapped * balance).T @ mapped + RIDGE * np.eye(mapped.shape[1]), (mapped * balance).T @ answers)
    return names, landmarks.T.copy(), np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32)


def with_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Rows (id, lang_pred, score) for all of ``docs``, learned from ``labelled`` (id, text, language).

    The model is fitted on at most ``TEXTS_PER_LANGUAGE`` labelled texts of each
    language, chosen by a hash of the id; null languages and texts without letters
    do not count. Whole texts are scored, from 0 to 1, in blocks of ``BLOCK``
    characters. A text that is null or has no letter is ``und`` with score 0, as is
    every text if nothing was learned. An empty table gives no rows, and other
    columns are not looked at.
    """
    named = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("lang is not null")
    chosen = named.withColumn("hash", F.xxhash64("id")).withColumn("part", F.pmod("hash", F.lit(GROUPS)))
    # The first rows of each part, then of all parts together: no task gets the candidates of all others.
    for keys in (["lang", "part"], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy("hash", "id"))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= TEXTS_PER_LANGUAGE)
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [r for r in texts.join(F.broadcast(chosen), "id").orderBy("hash", "id").collect() if has_letter(r["text"])]
    model = docs.sparkSession.sparkContext.broadcast(fit([r["text"] for r in found], [r["lang"] for r in found]) if found else None)

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                batch = whole.iloc[start:start + BATCH]
                lettered = np.array([model.value is not None and has_letter(t) for t in batch["text"]])
                out = pd.DataFrame({"id": batch["id"].to_numpy(), "lang_pred": "und", "score": 0.0})
                if lettered.any():
                    names, landmarks, weights = model.value
                    values = presence(batch["text"][lettered].tolist()) @ landmarks @ weights[:-1] + weights[-1]
                    out.loc[lettered, "lang_pred"] = np.array(names, object)[values.argmax(axis=1)]
                    out.loc[lettered, "score"] = np.clip((values.max(axis=1) + 1) / 2, 0, 1).astype(float)
                yield out

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(classify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    return with_language(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
