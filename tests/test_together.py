from collections import Counter
from itertools import combinations

import numpy as np

from playrank.operators import together


def test_pairs_match_counting_baskets(spark, monkeypatch):
    monkeypatch.setattr(together, "TITLES_PER_TILE", 5)    # several tiles
    monkeypatch.setattr(together, "MEMBERS_PER_PRODUCT", 7)
    rng = np.random.default_rng(4)
    baskets = {f"m{i}": sorted({f"g{int(x):02d}" for x in rng.gamma(2, 4, rng.integers(1, 9))}) for i in range(90)}
    baskets["all"] = [f"g{i:02d}" for i in range(40)]      # one member owns everything
    rows = [(m, g, "purchase", 1.0) for m, games in baskets.items() for g in games]
    rows += rows[:20] + [("m1", "g00", "play", 2.0), (None, "g00", "purchase", 1.0), ("m2", None, "purchase", 1.0)]
    log = spark.createDataFrame(rows, "user_id string, game_name string, behaviour string, value float")
    owners = Counter(g for games in baskets.values() for g in games)
    both = Counter(p for games in baskets.values() for p in combinations(games, 2))
    want = {p: (owners[p[0]], owners[p[1]], n) for p, n in both.items() if 100 * n >= 5 * len(baskets)}
    got = together.games_bought_together(log, 5).collect()
    assert {(r.game_a, r.game_b): (r.owners_a, r.owners_b, r.owners_both) for r in got} == want
    assert len(got) == len(want) > 5
    assert all(abs(r.lift - r.owners_both * 91 / (r.owners_a * r.owners_b)) < 1e-12 for r in got)


def test_no_purchases(spark):
    log = spark.createDataFrame([], "user_id string, game_name string, behaviour string, value float")
    assert together.games_bought_together(log).count() == 0
