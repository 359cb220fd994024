"""Feedback modes, recency backtest, published changes and folded-in members."""

import datetime as dt
import random

import numpy as np
import pytest

from playrank.operators import changes, foldin, model as fm
from playrank.operators.prepare import encode_ids


def _ratings(spark, n_users=40, n_games=12):
    rng = random.Random(1)
    rows = [(u, g, 2.0 + (u + g) % 3) for u in range(n_users) for g in range(n_games) if (u + g) % 2 == 0 and rng.random() < 0.8]
    return spark.createDataFrame(rows, "user_idx int, game_idx int, log_hours double")


def test_published_changes_replay_onto_the_old_lists(spark, tmp_path):
    log = spark.createDataFrame([(f"u{u}", f"g{g}" if g else None) for u in range(9) for g in range(15)], "user_id string, game_name string")
    dicts = encode_ids(log)
    rng = np.random.default_rng(5)

    def model(users, games):
        table = lambda ids: spark.createDataFrame([(i, rng.random(3).tolist()) for i in ids], "id int, features array<float>")
        return fm.FactorModel(table(users), table(games))

    published, lists = [], []
    for users, games in ((range(0, 6), range(12)), (range(2, 9), range(3, 15))):
        published.append(changes.publish_changes(model(users, games), dicts, str(tmp_path)))
        note = changes.read_note(spark, f"{tmp_path}/published/{len(published):012d}")
        lists.append(spark.read.parquet(note["lists"]).select("user_id", "game_name", "rank"))
    shown = lambda df: sorted(map(str, df.collect()))
    assert {r.change for r in published[0].collect()} == {"added"} and published[0].count() == lists[0].count()
    assert {r.change for r in published[1].collect()} == {"added", "removed", "moved"}
    assert published[1].where("old_rank <=> new_rank").count() == 0
    assert shown(changes.apply_changes(lists[0], published[1])) == shown(lists[1])


def test_folded_in_members_solve_their_own_problem(spark):
    rng = np.random.default_rng(6)
    games = rng.random((30, 4)) * [1, 1, 1, 0.1]
    rows = [(u, int(g), float(r)) for u in range(50) for g, r in zip(rng.integers(0, 31, 6), rng.random(6) * 4)]
    rows += [(0, 1, 1.0), (0, 1, 1.0), (60, 1, 0.0), (61, 1, None), (62, 99, 2.0)]
    factors = spark.createDataFrame([(i, g.tolist()) for i, g in enumerate(games)], "id int, features array<double>")
    found = foldin.fold_in_members(spark.createDataFrame(rows, "user_idx int, game_idx int, log_hours double"), factors).collect()
    assert {r.id for r in found} == set(range(50))
    for row in found:
        x, own = np.array(row.features), [(g, r) for u, g, r in rows if u == row.id and g < 30 and r]
        a = games.T @ games + sum(r * np.outer(games[g], games[g]) for g, r in own) + 0.1 * len(own) * np.eye(4)
        slope = a @ x - sum((1 + r) * games[g] for g, r in own)
        # At the minimum nothing pulls, except against the bound at 0.
        assert (x >= 0).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6 and (slope[x == 0] > -1e-6).all()
