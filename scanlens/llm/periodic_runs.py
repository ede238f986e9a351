"""Periodic runs of words: passages that repeat themselves at once, and texts without the repeats.

A run is a longest stretch of words with a smallest period, at least twice as long as
the period. Periods are searched at dyadic scales. At a scale of ``size`` words a run
with a period of 2 * size - 1 to 4 * size - 2 holds a whole aligned block that occurs
again one period further on. The sums of squared differences between a block and all
windows at these distances come from one exact convolution with a number-theoretic
transform; a sum of zero is an occurrence, and its distance is the seed of a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlens.session import share_package

PRIME = np.uint64(998_244_353)
GENERATOR = 3
BASES = (123_456_791, 692_287_529)
GROUP_WORDS = 1 << 19
CHUNK = 1 << 16
RUN = "struct<start:long,length:long,period:long>"


@cache
def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo the prime; ``count`` is a power of two."""
    table = np.ones(1, np.uint64)
    while len(table) < count:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), int(PRIME))) % PRIME])
    return table


def _reduced(products: np.ndarray) -> np.ndarray:
    """Products modulo the prime; dividing by a constant is faster than taking the remainder."""
    return products - products // PRIME * PRIME


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two residues; below the prime the difference wraps around to a huge number."""
    total = a + b
    return np.minimum(total, total - PRIME)


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order; the length is a power of two."""
    count, length = rows.shape
    half = length // 2
    while half:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        turn = _powers(pow(GENERATOR, int(PRIME - 1) // (2 * half), int(PRIME)), half)
        rows = np.stack([_sum(low, high), _reduced((low + PRIME - high) * turn)], axis=2).reshape(count, length)
        half //= 2
    return rows


def _inverse(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    count, length = rows.shape
    half = 1
    while half < length:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        high = _reduced(high * _powers(pow(GENERATOR, -(int(PRIME - 1) // (2 * half)), int(PRIME)), half))
        rows = np.stack([_sum(low, high), _sum(low, PRIME - high)], axis=2).reshape(count, length)
        half *= 2
    return _reduced(rows * np.uint64(pow(length, -1, int(PRIME))))


def block_matches(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each block of ``size`` values: does it occur again 2 * size - 1 + t places further on, t = 0 .. 2 * size - 1?

    ``values`` are below the prime and go on for 5 * size places after each start. A
    sum of squares that the prime divides counts as zero, so a match may be false, but none is missed.
    """
    blocks = values[starts[:, None] + np.arange(size)]
    windows = values[starts[:, None] + np.arange(2 * size - 1, 5 * size - 2)]
    padded = np.zeros((2, len(starts), 4 * size), np.uint64)
    padded[0, :, :size], padded[1, :, :3 * size - 1] = blocks[:, ::-1], windows
    products = _inverse(_reduced(_transform(padded[0]) * _transform(padded[1])))[:, size - 1:3 * size - 1]
    squares = np.cumsum(np.pad(_reduced(windows * windows), ((0, 0), (1, 0))), axis=1)
    both = _reduced(blocks * blocks).sum(axis=1, keepdims=True) + squares[:, size:] - squares[:, :-size]
    return both % PRIME == 2 * products % PRIME


class _Extender:
    """How far two places of a sequence agree, by hashes of stretches and a binary search."""

    def __init__(self, values: np.ndarray, longest: int):
        self.longest = longest
        self.powers = [_powers(base, 1 << int(len(values)).bit_length()) for base in BASES]
        mixed = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(35)
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * p[:len(values)] % PRIME) % PRIME])
                     for p in self.powers]

    def _equal(self, a: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), bool)
        for powers, sums in zip(self.powers, self.sums):
            one = (sums[a + length] + PRIME - sums[a]) % PRIME * powers[distance] % PRIME
            same &= one == (sums[a + distance + length] + PRIME - sums[a + distance]) % PRIME
        return same

    def reach(self, a: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
        """Number of places from ``a`` on, or before ``a``, that equal those ``distance`` further on."""
        room = np.minimum(self.longest, len(self.sums[0]) - 1 - a - distance if forward else a)
        length = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(int(room.max(initial=0)).bit_length())[::-1]:
            more = length + step
            open_ = np.flatnonzero(more <= room)
            start = a[open_] if forward else a[open_] - more[open_]
            length[open_[self._equal(start, distance[open_], more[open_])]] += step
        return length


def find_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """All runs of a sequence of word numbers as rows (start, length, period), by start, then period.

    A run is at least ``least`` words long. No run is longer than ``longest``; words
    that occur once may separate texts in the sequence.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(count, count)
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    again[order[same]] = order[same + 1] - order[same]
    values, extend, found = None, None, []
    size = 1
    while 2 * (2 * size - 1) <= longest:
        # A block can only occur again at these distances if each of its words does within them.
        near = again[:count // size * size].reshape(-1, size).max(axis=1) <= 4 * size - 2
        blocks = np.flatnonzero(near)
        if len(blocks) and values is None:
            extend, reserve = _Extender(words.astype(np.uint64), longest), 5 * longest
            values = np.concatenate([words, np.zeros(reserve, words.dtype)]).astype(np.uint64)
        step = max(1, CHUNK // (4 * size))
        before, last = None, -2
        for part in (blocks[i:i + step] for i in range(0, len(blocks), step)):
            hits = block_matches(values, part * size, size)
            # Neighbouring blocks that match at the same distance lie in the same run.
            above = np.vstack([hits[:1] & False if before is None else before, hits[:-1]])
            follows = np.diff(part, prepend=last) == 1
            rows, lags = np.nonzero(hits & ~(above & follows[:, None]))
            before, last = hits[-1:], part[-1]
            starts, periods = part[rows] * size, lags + 2 * size - 1
            inside = starts + periods + size <= count
            starts, periods = starts[inside], periods[inside]
            left, right = extend.reach(starts, periods, False), extend.reach(starts, periods, True)
            lengths = left + right + periods
            keep = (lengths >= np.maximum(least, 2 * periods)) & (right > 0)
            found.append(np.column_stack([starts - left, lengths, periods])[keep])
        size *= 2
    runs = np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0)
    # The same stretch also has the multiples of its smallest period.
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)] if len(runs) else runs


def text_runs(texts: list[str | None], least: int = 12) -> list[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs (start, length, period) and its words without the repeats of runs."""
    words = [(text or "").encode().split() for text in texts]
    numbers: dict[bytes, int] = {}
    ids = [[numbers.setdefault(word, len(numbers)) for word in of_text] for of_text in words]
    ends = np.cumsum([len(of_text) + 1 for of_text in words])
    sequence = np.concatenate([np.array([*of_text, len(numbers) + i]) for i, of_text in enumerate(ids)])
    runs = find_runs(sequence, max(map(len, words)), least)
    dropped = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    first = np.searchsorted(runs[:, 0], [0, *ends])
    out = []
    for i, of_text in enumerate(words):
        start = ends[i] - len(of_text) - 1
        own = runs[first[i]:first[i + 1]] - [start, 0, 0]
        if len(own):
            of_text = [of_text[k] for k in np.flatnonzero(~dropped[start:ends[i] - 1])]
        out.append((list(map(tuple, own.tolist())), b" ".join(of_text).decode()))
    return out


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, least: int = 12) -> DataFrame:
    """One row (id, runs, collapsed) for each row of ``docs``.

    ``runs`` are all stretches of words with a smallest period that are at least
    ``least`` words and two periods long and cannot be extended, by start, then period;
    words count from 0 and are separated by ASCII white space. ``collapsed`` holds the
    words that remain when every run keeps its first period only, joined by one space.
    Null and empty texts have no runs and an empty ``collapsed``. Ids are kept as they
    are, null and repeated ones too; other columns are ignored, whatever their names.
    """
    share_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.cumsum([len(text or "") for text in batch["text"]]) // (4 * GROUP_WORDS)
            for _, part in batch.groupby(sizes):
                runs, collapsed = zip(*text_runs(part["text"].tolist(), least))
                yield pd.DataFrame({"id": part["id"].to_numpy(), "collapsed": collapsed,
                                    "runs": [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]})

    return (rows.mapInPandas(search, f"id {dict(rows.dtypes)['id']}, runs array<{RUN}>, collapsed string")
            .withColumnRenamed("id", id_col))


def longest_run(runs: Column) -> Column:
    """The run of the greatest length (then smallest start, then period) of an array of runs; null if it is empty."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"),
                                                  r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)
