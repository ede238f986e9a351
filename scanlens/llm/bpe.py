"""Byte-level byte-pair encoding and decoding with a given vocabulary.

The splitting and merging here is a per-task helper: Spark hands it Arrow batches
of whole texts and gets packed token ids back.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import documents

#: The pre-tokenisation pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT_BYTES = 64
BATCH_CHARS = 1 << 22
CACHED_WORDS = 1_000_000
NO_RANK = np.iinfo(np.int64).max


class Vocabulary:
    """Tokens, merge ranks and special tokens of a tokenizer file, with a cache of encoded words."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        char_bytes = _bytes_of_chars()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens: dict[int, bytes] = {i: bytes(char_bytes[c] for c in token)
                                         for token, i in ids.items() if token not in self.special}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = np.array([i for _, i in sorted((t[0], i) for i, t in self.tokens.items() if len(t) == 1)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.width = max(self.tokens) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring parts, ``NO_RANK`` if they do not merge."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = [self._words(text) for text in texts]
        new = set(chain.from_iterable(split)) - self.cache.keys()
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache = {text: np.uint32(i).tobytes() for text, i in self.special.items()}
            new = set(chain.from_iterable(split)) - self.cache.keys()
        by_length: dict[int, list[str]] = {}
        for word in new:
            by_length.setdefault(len(word.encode()), []).append(word)
        for length, words in by_length.items():
            raw = np.frombuffer("".join(words).encode(), np.uint8).reshape(-1, length)
            encoded = self._merge_short(raw) if length <= SHORT_BYTES else [self._merge_long(r) for r in raw]
            self.cache.update(zip(words, encoded))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def _words(self, text: str) -> list[str]:
        if not self.special or not any(s in text for s in self.special):
            return SPLIT.findall(text)
        parts = self.specials.split(text)
        for i in range(1, len(parts), 2):
            self.cache[parts[i]] = np.uint32(self.special[parts[i]]).tobytes()
        return list(chain.from_iterable([p] if i % 2 else SPLIT.findall(p) for i, p in enumerate(parts)))

    def _merge_short(self, raw: np.ndarray) -> list[bytes]:
        """Encode words of equal length together.

        Each row holds the parts of one word and the ranks between neighbours. In
        every step each row merges at its smallest rank: the boundary goes, the
        rest moves up, and the ranks on both sides are looked up anew.
        """
        parts = self.byte_ids[raw]
        ranks = np.pad(self.ranks(parts[:, :-1], parts[:, 1:]), ((0, 0), (0, 1)), constant_values=NO_RANK)
        out: list[bytes] = [b""] * len(parts)
        live, width = np.arange(len(parts)), parts.shape[1]
        while len(live):
            rows, at = np.arange(len(live)), ranks.argmin(axis=1)
            best = ranks[rows, at]
            done = best == NO_RANK
            for row, word in zip(live[done], parts[done, :width].astype("<u4")):
                out[row] = word.tobytes()
            live, parts, ranks, at, best = live[~done], parts[~done], ranks[~done], at[~done], best[~done]
            if not len(live):
                break
            rows = np.arange(len(live))
            parts[rows, at] = self.merged[best]
            columns = np.arange(width - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            width -= 1
            inner = at < width - 1
            ranks[rows, at] = NO_RANK
            ranks[rows[inner], at[inner]] = self.ranks(parts[rows[inner], at[inner]], parts[rows[inner], at[inner] + 1])
            inner = at > 0
            ranks[rows[inner], at[inner] - 1] = self.ranks(parts[rows[inner], at[inner] - 1], parts[rows[inner], at[inner]])
        return out

    def _merge_long(self, raw: np.ndarray) -> bytes:
        """Encode one long word with a heap, as scanning it for every merge would take quadratic time."""
        parts = self.byte_ids[raw].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:]))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first.tolist()) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts):
                    new = int(self.ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if new != NO_RANK:
                        heapq.heappush(heap, (new, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _bytes_of_chars() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, by rule:
    visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_file(spark: SparkSession, path: str):
    """The content of a driver-side file as a broadcast variable; a vocabulary has a few MB, whatever the data."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """Add the token ids of whole texts, packed as little-endian unsigned 32-bit integers.

    Null counts as empty text and gives no ids. Special tokens are only produced
    where the text itself spells them.
    """
    content = shared_file(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        known, out, start, chars = vocabulary(content.value), [], 0, 0
        values = texts.fillna("").tolist()
        for i, text in enumerate(values, 1):
            chars += len(text)
            if chars > BATCH_CHARS or i == len(values):
                out += known.encode(values[start:i])
                start, chars = i, 0
        return pd.Series(out, dtype=object)

    return docs.withColumn(out_col, encode(text_col))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the text of packed token ids, special tokens included; null ids give an empty text."""
    content = shared_file(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        known = vocabulary(content.value)
        return pd.Series([known.decode(packed or b"") for packed in ids], dtype=object)

    return docs.withColumn(out_col, decode(ids_col))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path or default_tokenizer()
    coded = decode_ids(encode_texts(documents(spark, data_dir, "doc_id", "text"), path), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
