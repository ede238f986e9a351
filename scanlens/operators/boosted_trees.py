"""Boosted trees for many yes/no questions about the same records, one model for each question.

Models are fitted side by side, each by one task, on a bounded sample of records that
all tasks share. A tree asks one question on each level (feature above threshold), so a
model is a few small arrays and a record's leaf is a binary number. That lets one pass
over any number of records score all models together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CUTS = 31
NEVER = np.inf
NEAR = 1e-9


@dataclass(frozen=True)
class Settings:
    """``patience`` rounds without a lower validation loss end the growth; ``l2`` holds back small leaves."""

    rounds: int = 300
    rate: float = 0.1
    depth: int = 6
    patience: int = 30
    l2: float = 1.0


@dataclass
class Trees:
    """``base`` is the log odds before the first tree; (tree, level) arrays hold the questions, (tree, leaf) the values.

    ``gains`` is the total loss reduction of each feature's questions in the trees kept.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        if not len(self.leaves):
            return np.full(len(rows), self.base)
        above = rows[:, self.features] > self.thresholds
        leaf = above @ (1 << np.arange(self.features.shape[1])[::-1])
        return self.base + self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)


def cut_points(values: np.ndarray) -> np.ndarray:
    """At most ``CUTS`` thresholds that split the values evenly."""
    distinct = np.unique(values)
    if len(distinct) > CUTS + 1:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, CUTS + 1), method="nearest"))
    return (distinct[:-1] + distinct[1:]) / 2


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Mean loss of a model; 0 without records."""
    wrong = np.where(labels, -log_odds, log_odds)
    return float((np.maximum(wrong, 0) + np.log1p(np.exp(-np.abs(wrong)))).sum() / max(1, len(labels)))


def _ask(rows: np.ndarray, held_rows: np.ndarray, places: np.ndarray, cuts: np.ndarray, slope: np.ndarray, bend: np.ndarray,
         settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The questions of one tree: feature, threshold and gain of each level, and the leaves of both kinds of records.

    ``places`` numbers the cell (feature, bin) of each value of a record. When a leaf is
    split, only the records of its smaller part are summed; the other part is the rest.
    That rounds differently, so all records are summed where several questions are about as good.
    A question that gains nothing splits no leaf, so later levels would find the same
    one and are not searched.
    """
    width, step = cuts.shape

    def sums(chosen: np.ndarray | slice, row: np.ndarray, count: int) -> np.ndarray:
        cell = (places[chosen] + row[chosen, None] * (width * step)).ravel()
        return np.stack([np.bincount(cell, np.repeat(v[chosen], width), count * width * step).reshape(count, width, step)
                         for v in (slope, bend)])

    def all_gains(cells: np.ndarray) -> np.ndarray:
        below, weight = cells.cumsum(axis=3)
        whole, heavy = below[..., -1:], weight[..., -1:]
        return (below**2 / (weight + settings.l2) + (whole - below)**2 / (heavy - weight + settings.l2)
                - whole**2 / (heavy + settings.l2)).reshape(len(below), -1).sum(axis=0)

    # Only leaves that hold records have a row of sums.
    leaf, held_leaf, row = np.zeros(len(slope), np.int64), np.zeros(held_rows.shape[1], np.int64), np.zeros(len(slope), np.int64)
    cells = sums(slice(None), row, 1)
    features, thresholds, gains = np.zeros(settings.depth, int), np.full(settings.depth, NEVER), np.zeros(settings.depth)
    for level in range(settings.depth):
        gain = all_gains(cells)
        if level and (gain > gain.max() * (1 - NEAR)).sum() > 1:
            cells = sums(slice(None), row, cells.shape[1])
            gain = all_gains(cells)
        feature, cut = divmod(int(gain.argmax()), step)
        if not (gain.max() > 1e-9 and cuts[feature, cut] < NEVER):
            features[level:] = feature
            return features, thresholds, gains, leaf << (settings.depth - level), held_leaf << (settings.depth - level)
        features[level], thresholds[level], gains[level] = feature, cuts[feature, cut], gain.max()
        above = rows[feature] > thresholds[level]
        leaf, held_leaf = 2 * leaf + above, 2 * held_leaf + (held_rows[feature] > thresholds[level])
        if level + 1 < settings.depth:
            count = cells.shape[1]
            sizes = np.bincount(2 * row + above, minlength=2 * count).reshape(count, 2)
            smaller = sizes.argmin(axis=1)
            part = sums(np.flatnonzero(above == smaller[row]), row, count)
            both = np.stack([cells - part, part], axis=2)
            both[:, smaller == 0] = both[:, smaller == 0, ::-1]
            used = sizes.ravel() > 0
            cells = both.reshape(2, 2 * count, width, step)[:, used]
            row = (np.cumsum(used) - 1)[2 * row + above]
    return features, thresholds, gains, leaf, held_leaf


def _fit(rows: np.ndarray, labels: np.ndarray, held_rows: np.ndarray, held_labels: np.ndarray, settings: Settings) -> Trees:
    """Fit one model; rows are (record, feature)."""
    depth, width, step = settings.depth, rows.shape[1], CUTS + 1
    share = labels.mean() if len(labels) else 0.0
    with np.errstate(divide="ignore"):
        base = float(np.log(share) - np.log1p(-share))
    model = Trees(base, np.zeros((0, depth), int), np.zeros((0, depth)), np.zeros((0, 2**depth)), np.zeros(width))
    if not np.isfinite(base):
        return model
    rows, held_rows = np.ascontiguousarray(rows.T), np.ascontiguousarray(held_rows.T)
    cuts, places = np.full((width, step), NEVER), np.zeros(rows.T.shape, np.int64)
    for f in range(width):
        found = cut_points(rows[f])
        cuts[f, :len(found)] = found
        places[:, f] = np.searchsorted(found, rows[f]) + f * step
    odds, held_odds = np.full(len(labels), base), np.full(len(held_labels), base)
    best, kept, grown = _log_loss(held_odds, held_labels), 0, []
    for done in range(1, settings.rounds + 1):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = chance - labels, chance * (1 - chance)
        features, thresholds, gains, leaf, held_leaf = _ask(rows, held_rows, places, cuts, slope, bend, settings)
        values = -settings.rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + settings.l2)
        odds += values[leaf]
        held_odds += values[held_leaf]
        grown.append((features, thresholds, values, np.bincount(features, gains, width)))
        loss = _log_loss(held_odds, held_labels) if len(held_labels) else best - 1
        if loss < best:
            kept, best = done, loss
        if done - kept >= settings.patience:
            break
    if not kept:
        return model
    parts = [np.array(part) for part in zip(*grown[:kept])]
    return Trees(base, *parts[:3], parts[3].sum(axis=0))


def fit_trees(rows: np.ndarray, labels: np.ndarray, held_rows: np.ndarray, held_labels: np.ndarray,
              settings: Settings = Settings()) -> list[Trees]:
    """Fit one model for each first index of ``rows`` (model, record, feature) and 0/1 ``labels`` (model, record).

    One model is fitted after the other, so that what a round reads stays in the
    processor's cache. Each ends by its own held-out loss and keeps its best number of
    trees. Labels of one kind need no tree: their model always gives that answer.
    Without held-out rows all rounds are kept.
    """
    return [_fit(*parts, settings) for parts in zip(rows, labels, held_rows, held_labels)]
