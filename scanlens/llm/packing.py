"""Pack tokenised documents into training sequences by vector best-fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.bpe import SPLIT, default_tokenizer, shared_file, vocabulary
from scanlens.llm.groups import documents
from scanlens.session import materialize

GROUP_PIECES = 8192
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def vector_best_fit(demands: np.ndarray, capacity: np.ndarray, rule: str = "norm",
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Bin number of each row of ``demands``; no bin exceeds ``capacity`` in any column.

    Items are placed from the largest to the smallest, each into the open bin that
    has room in every dimension and, by ``rule``, either leaves the smallest
    weighted ``norm`` of what remains or has the largest weighted ``dot`` product of
    demand and room. A new bin opens only if none has room.
    """
    share = demands / capacity
    weights = np.ones(len(capacity)) if weights is None else weights
    bins = np.full(len(share), -1)
    room, numbers, opened, least = np.empty((0, len(capacity))), np.empty(0, int), 0, share.min(axis=0, initial=1)
    spare = 1e-12
    for step, i in enumerate(np.argsort(-share.max(axis=1), kind="stable")):
        fits = np.flatnonzero((room + spare >= share[i]).all(axis=1))
        if len(fits):
            rest = room[fits]
            score = ((rest - share[i]) ** 2) @ weights if rule == "norm" else -(rest * share[i]) @ weights
            at = fits[score.argmin()]
        else:
            room, numbers = np.vstack([room, np.ones(len(capacity))]), np.append(numbers, opened)
            at, opened = len(room) - 1, opened + 1
        room[at] -= share[i]
        bins[i] = numbers[at]
        if (room[at] + spare < least).any() or step % 256 == 0:
            usable = (room + spare >= least).all(axis=1)
            room, numbers = room[usable], numbers[usable]
    return bins


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    known = vocabulary(content)
    ranks = {token: i for i, token in known.tokens.items() if i not in known.special.values()}
    return tiktoken.Encoding("corpus", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=known.special)


def _token_ids(text: str, content: bytes) -> np.ndarray:
    """Ids of a text; the slower encoder takes those whose runs of white space exhaust the stack of the fast one."""
    try:
        return _encoding(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(vocabulary(content).encode([text])[0], "<u4")


def cut_documents(docs: DataFrame, tokenizer_path: str, tokens: int) -> DataFrame:
    """Tokenise (id, text) and end every document with id 0; rows (id, piece, start, length, ids_crc32).

    Only a document of more than ``tokens`` ids is cut: into full pieces, with what
    is left over as the first piece.
    """
    content = shared_file(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.append(_token_ids(text or "", content.value), 0).astype("<u4")
                edges = [0, *range(len(ids) % tokens or tokens, len(ids), tokens), len(ids)]
                out += [(key, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                   tokens: int = 2048, max_documents: int | None = None, max_attention: int | None = None,
                   rule: str = "norm") -> DataFrame:
    """Place all documents into sequences: one row for each piece with its ``sequence_id`` and ``offset``.

    A sequence holds at most ``tokens`` ids, ``max_documents`` pieces and
    ``max_attention`` as the sum of squared piece lengths (default: no further limit
    than ``tokens`` implies). If a piece of ``tokens`` ids would exceed that sum,
    documents are cut into pieces of its square root.
    Pieces are dealt by hash into groups of about ``GROUP_PIECES`` that are packed in
    parallel, which costs a sequence or so in thousands. Null and empty texts are a
    single id. Ids are unique integers; an empty table gives an empty result.
    """
    if max_attention is not None and max_attention < 1:
        raise ValueError("max_attention must be at least 1")
    attention = max_attention or tokens**2
    capacity = np.array([tokens, max_documents or tokens, attention], float)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = materialize(cut_documents(rows, tokenizer_path, min(tokens, math.isqrt(attention))))
    groups = pieces.count() // GROUP_PIECES + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece"], ignore_index=True)
        length = group["length"].to_numpy()
        group["bin"] = vector_best_fit(np.column_stack([length, np.ones(len(length)), length**2]), capacity, rule)
        group["offset"] = group.groupby("bin")["length"].cumsum() - length
        group["sequence_id"] = group["group"] * 2**32 + group["bin"]
        return group[["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return (pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as best-fit finds."""
    return pack_documents(documents(spark, data_dir, "doc_id", "text"), tokenizer_path or default_tokenizer())
