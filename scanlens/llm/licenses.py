"""Find licence notices in texts: winnowed fingerprints choose candidates, banded alignment measures them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import documents
from scanlens.llm.license_texts import BODIES, NOTICES

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
GRAM = 3
WINDOW = 3
LEAST_COVERAGE = 0.8
#: An alignment may drift by one word in this many words of the notice, and by ``LEAST_BAND`` words at least.
DRIFT = 8
LEAST_BAND = 8
#: Share of a notice's fingerprints that must lie together before it is aligned.
LEAST_HITS = 0.1
#: One of the words that name a licence may be missing for this many words of the notice.
WORDS_A_MISS = 400
#: Words that tell a licence from its relatives: numbers, and these.
NAMING = re.compile(r"v?\d+(?:\.\d+)*|mit|apache|affero|lesser|library|mozilla|eclipse|cc0?|by(?:-[a-z]{2})+|attribution.*")


def _words(text: str) -> np.ndarray:
    """Hashes of the words; version 3.0 equals version 3."""
    words = [w[:-2] if w.endswith(".0") else w for w in WORD.findall(text.lower())]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _grams(words: np.ndarray) -> np.ndarray:
    mixed = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(mixed)]
    return mixed


def winnow(grams: np.ndarray) -> list[int]:
    """Positions of the smallest hash of every ``WINDOW`` neighbouring word groups."""
    last = max(1, len(grams) - WINDOW + 1)
    return sorted({start + int(grams[start:start + WINDOW].argmin()) for start in range(last)}) if len(grams) else []


class NoticeIndex:
    """Inverted index from the winnowed fingerprints of notices to their places."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.words = [_words(text) for _, text in notices]
        self.naming = [set(_words(" ".join(w for w in WORD.findall(text.lower()) if NAMING.fullmatch(w))).tolist()) for _, text in notices]
        postings, self.least = [np.zeros((0, 3), np.uint64)], []
        for n, words in enumerate(self.words):
            grams = _grams(words)
            places = np.array(winnow(grams), int)
            keys, first, count = np.unique(grams[places], return_index=True, return_counts=True)
            once = count == 1
            postings.append(np.column_stack([keys[once], np.full(once.sum(), n, np.uint64), places[first[once]].astype(np.uint64)]))
            self.least.append(max(1, round(LEAST_HITS * int(once.sum()))))
        table = np.concatenate(postings)
        table = table[np.argsort(table[:, 0], kind="stable")]
        self.keys, self.notice, self.place = table[:, 0], table[:, 1].astype(int), table[:, 2].astype(int)

    def search(self, text: str) -> list[tuple[str, float, int, int]]:
        """Matches (name, coverage, start, end) in text order, in characters; of overlapping ones the longest."""
        words = _words(text)
        found = []
        for notice, begin in self._candidates(_grams(words)):
            own = self.words[notice]
            matched, first, last = align(own, words, begin, band(len(own)))
            if matched >= LEAST_COVERAGE * len(own):
                missing = self.naming[notice] - set(words[first:last + 1].tolist())
                if len(missing) <= len(own) // WORDS_A_MISS:
                    found.append((matched, first, last, notice))
        spans = [m.span() for m in WORD.finditer(text.lower())] if found else []
        taken, out = np.zeros(len(words), bool), []
        for matched, first, last, notice in sorted(found, key=lambda f: (-f[0], len(self.words[f[3]]), f[1], f[3])):
            if not taken[first:last + 1].any():
                taken[first:last + 1] = True
                out.append((self.names[notice], matched / len(self.words[notice]), spans[first][0], spans[last][1]))
        return sorted(out, key=lambda o: o[2])

    def _candidates(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """(notice, word where it would begin) wherever enough of a notice's fingerprints lie as they do in the notice."""
        low, high = np.searchsorted(self.keys, grams), np.searchsorted(self.keys, grams, side="right")
        counts = high - low
        hits = np.repeat(np.arange(len(grams)), counts)
        posting = np.arange(len(hits)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        notices, begins = self.notice[posting], hits - self.place[posting]
        for notice in np.unique(notices).tolist():
            own = np.sort(begins[notices == notice])
            together = np.searchsorted(own, own + band(len(self.words[notice])), side="right") - np.arange(len(own))
            dense = np.flatnonzero(together >= self.least[notice])
            at = 0
            while (n := int(np.searchsorted(dense, at))) < len(dense):
                start = int(dense[n])
                best = start + int(together[start:start + together[start]].argmax())
                at = best + int(together[best])
                yield notice, int(own[(best + at) // 2])


def band(size: int) -> int:
    """How many words a match may lie off its expected place in a notice of ``size`` words."""
    return max(LEAST_BAND, size // DRIFT)


def align(notice: np.ndarray, words: np.ndarray, begin: int, width: int) -> tuple[int, int, int]:
    """Longest common subsequence of a notice and the words from ``begin`` on: (matched, first, last word).

    Only words at most ``width`` positions off the expected one are compared. A row of
    the alignment is one integer with a bit for each word of the notice.
    """

    def ends(a: list[int], b: list[int], expected: int) -> tuple[int, int]:
        masks: dict[int, int] = {}
        for i, word in enumerate(a):
            masks[word] = masks.get(word, 0) | 1 << i
        row = full = (1 << len(a)) - 1
        near = (1 << 2 * width + 1) - 1
        most, end = 0, -1
        for at, word in enumerate(b):
            if mask := masks.get(word):
                shift = expected + at - width
                both = row & mask & (near << shift if shift >= 0 else near >> -shift)
                if both:
                    row = (row + both | row - both) & full
                    if (matched := len(a) - row.bit_count()) > most:
                        most, end = matched, at
        return most, end

    low = max(0, begin - width)
    a, b = notice.tolist(), words[low:max(0, begin + len(notice) + width)].tolist()
    matched, last = ends(a, b, low - begin)
    if not matched:
        return 0, -1, -1
    back = ends(a[::-1], b[last::-1], len(a) - 1 - (low + last - begin))[1]
    return matched, low + last - back, low + last


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (id, license, coverage, start, end) for each notice found in a text.

    ``coverage`` is the share of the notice's words found in order, at least
    ``LEAST_COVERAGE``; ``start`` and ``end`` count characters. Case, punctuation
    and white space do not matter. A text may hold any number of notices; where
    they overlap the longest counts. A notice only counts with the words and numbers
    that name its licence, of which a long one may lack a few. Null and empty texts, and texts without a
    notice, give no row, and other columns are not looked at. The notices are a short list that each task indexes.
    """
    wanted = NOTICES + BODIES if notices is None else notices
    kind = dict(docs.dtypes)[id_col]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(wanted)
        for batch in batches:
            out = [(key, *match) for key, text in zip(batch["id"], batch["text"]) for match in index.search(text or "")]
            yield pd.DataFrame(out, columns=["id", "license", "coverage", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, f"id {kind}, license string, coverage double, start long, end long").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their coverage and place."""
    return find_notices(documents(spark, data_dir, "doc_id", "text"))
