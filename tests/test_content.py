import numpy as np
import pytest

from playrank.operators import content
from playrank.operators.model import FactorModel


def test_hybrid_scores_match_brute_force(spark):
    rng = np.random.default_rng(4)
    names = [f"G{i}" for i in range(12)]
    genres = ["action", "rpg", "indie", "puzzle"]
    cat_rows = [(100 + i, n, [g for g in genres if rng.random() < 0.4]) for i, n in enumerate(names)]
    catalog = spark.createDataFrame(cat_rows, "game_id long, game_name string, genres array<string>")
    users = [f"u{i}" for i in range(9)]
    user_labels = spark.createDataFrame(list(enumerate(users)), "user_idx int, user_id string")
    game_labels = spark.createDataFrame(list(enumerate(names[:8])), "game_idx int, game_name string")
    uf = {i: rng.random(3) for i in range(7)}               # members 7 and 8 have no factors
    gf = {i: rng.random(3) for i in range(8)}               # games 8..11 have no factors
    model = FactorModel(
        spark.createDataFrame([(i, v.tolist()) for i, v in uf.items()], "id int, features array<float>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in gf.items()], "id int, features array<float>"),
        {"rank": 3})
    shares = {(u, g): float(rng.random()) for u in users[2:] for g in genres if rng.random() < 0.6}
    profiles = spark.createDataFrame([(u, g, 1.0, s) for (u, g), s in shares.items()],
                                     "user_id string, genre string, hours double, share double")
    got = content.hybrid_content_scores(model, user_labels, game_labels, profiles, catalog, k=4,
                                        model_weight=0.7).collect()
    vocab = sorted({g for _, _, gs in cat_rows for g in gs})

    def unit(v):
        n = np.linalg.norm(v)
        return v / n if n > 0 else v

    expected = {}
    for ui, u in enumerate(users):
        p = unit(np.array([shares.get((u, g), 0.0) for g in vocab]))
        if ui not in uf and not p.any():
            continue
        scored = []
        for gi, (gid, name, gs) in enumerate(cat_rows):
            c = unit(np.array([1.0 if g in gs else 0.0 for g in vocab]))
            x = uf.get(ui, np.zeros(3)).astype(np.float32).astype(np.float64)
            y = gf.get(gi, np.zeros(3)).astype(np.float32).astype(np.float64)
            scored.append((-(0.7 * x @ y + 0.3 * p @ c), gid))
        scored.sort()
        expected[u] = [gid for _, gid in scored[:4]]
    got_lists = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        got_lists.setdefault(r.user_id, []).append(r.game_id)
    assert got_lists.keys() == expected.keys()
    for u in expected:
        assert got_lists[u] == expected[u], u
