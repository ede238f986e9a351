"""Boosted trees, the models of the port buckets, and the jobs built on them."""

from __future__ import annotations

import numpy as np
import pytest
from scanlens.operators.boosted_trees import Settings, fit_trees
from scanlens.plans import superhosts
from tests.conftest import data_root, duck, same_rows


def test_models_grown_together_equal_single_ones():
    """A planted rule with noise, labels of one kind, and pure noise, which keeps few trees."""
    pick = np.random.default_rng(4)
    rows = pick.normal(size=(4, 500, 5))
    rule = (rows[0, :, 0] > 0) ^ (rows[0, :, 3] > 0.5) ^ (pick.random(500) < 0.05)
    labels = np.array([rule, np.zeros(500), np.ones(500), pick.random(500) < 0.5]).astype(int)
    train, held = slice(0, 400), slice(400, 500)
    models = fit_trees(rows[:, train], labels[:, train], rows[:, held], labels[:, held])
    right = [((m.log_odds(x) > 0) == y).mean() for m, x, y in zip(models, rows[:, held], labels[:, held])]
    assert right[0] > 0.85 and right[1] == right[2] == 1
    assert set(np.argsort(models[0].gains)[-2:]) == {0, 3} and len(models[3].leaves) < len(models[0].leaves)
    for k, model in enumerate(models):
        alone = fit_trees(rows[k:k + 1, train], labels[k:k + 1, train], rows[k:k + 1, held], labels[k:k + 1, held])[0]
        assert np.allclose(alone.log_odds(rows[k]), model.log_odds(rows[k])) or not np.isfinite(model.base)


def test_without_records_or_held_out_records():
    none = np.zeros((1, 0, 2))
    assert fit_trees(none, none[:, :, 0], none, none[:, :, 0])[0].log_odds(np.zeros((3, 2))).max() == -np.inf
    rows, labels = np.arange(20.0).reshape(1, 10, 2), np.array([[0] * 5 + [1] * 5])
    assert len(fit_trees(rows, labels, none, none[:, :, 0], Settings(rounds=7))[0].leaves) == 7


def test_trees_sum_only_the_records_they_have_to(monkeypatch):
    """A rare kind of record is split off first; later levels sum the smaller part of each leaf, or nothing if no question helps."""
    pick = np.random.default_rng(5)
    rare = pick.random(2000) < 0.05
    rows, labels = np.stack([rare, pick.random(2000)], axis=1)[None].astype(float), rare[None].astype(int)
    summed, real = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, weights=None, minlength=0: summed.append(len(x)) or real(x, weights, minlength))
    settings = Settings(rounds=5)
    model = fit_trees(rows, labels, rows, labels, settings)[0]
    assert len(model.leaves) == 5 and model.gains[0] > 0
    assert sum(summed) < settings.rounds * settings.depth * rows.size


@pytest.mark.parametrize("job, sql", [
    (superhosts.superhost_inventory, superhosts.SUPERHOST_INVENTORY_SQL),
    (superhosts.superhost_groups, superhosts.SUPERHOST_GROUPS_SQL),
    ])
def test_jobs_equal_their_sql(spark, job, sql):
    data_dir = f"{data_root()}/sf0.01"
    assert same_rows(job(spark, data_dir), duck(data_dir), sql)
