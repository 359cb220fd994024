"""Active players from stored summaries against exact counts."""

import datetime as dt
import random

from playrank.operators import activity

SCHEMA = "user_id string, game_id long, started_at timestamp_ntz"


def test_counts_hold_however_the_rows_arrive(spark):
    rng = random.Random(4)
    t0 = dt.datetime(2016, 2, 20)
    rows = [(f"u{rng.randrange(3000)}", rng.choice([1, 1, 1, 2]), t0 + dt.timedelta(days=rng.choice([0, 1, 5, 29, 30, 31]), hours=rng.randrange(24)))
            for _ in range(6000)] + [(None, 1, t0), ("solo", 3, t0)]
    rng.shuffle(rows)
    parts = [rows[:100], rows[100:3000], rows[3000:] + rows[:500]]
    stored = None
    for part in parts:
        summary = activity.summarise_players(spark.createDataFrame(part, SCHEMA))
        stored = summary if stored is None else stored.unionByName(summary)
    got = {(r.day, r.game_id): (r.players_day, r.players_30d) for r in activity.active_players(stored).collect()}
    seen = {}
    for user, game, at in rows:
        if user:
            seen.setdefault((at.date(), game), set()).add(user)
    assert set(got) == set(seen)
    for (day, game), players in seen.items():
        recent = set().union(*(p for (d, g), p in seen.items() if g == game and 0 <= (day - d).days < 30))
        for estimate, exact in zip(got[day, game], (len(players), len(recent))):
            assert abs(estimate - exact) <= 0.05 * exact + 2
