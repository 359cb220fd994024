"""Histories as they were known when a list was requested."""

import random
from datetime import datetime, timedelta

from playrank.operators.history import member_history_at_requests

START = datetime(2024, 1, 1)
SESSIONS = ("session_id bigint, user_id string, game_id bigint, started_at timestamp_ntz, minutes_played int, platform string, "
            "received_at timestamp_ntz")
REQUESTS = "request_id bigint, user_id string, requested_at timestamp_ntz, max_items int"


def _expected(requests, sessions):
    for request_id, user, at, _ in requests:
        if user is None:
            continue
        known = {}
        for row in sorted((s for s in sessions if s[6] <= at), key=lambda s: s[6]):
            known[row[0]] = row
        mine = [s for s in known.values() if s[1] == user]
        last = max(mine, key=lambda s: (s[3], s[0]), default=None)
        yield (request_id, user, len(mine), len({s[2] for s in mine}), sum(s[4] or 0 for s in mine),
               last and last[2], last and last[3])


def test_history_equals_a_replay_with_corrections_ties_and_a_busy_member(spark):
    rng = random.Random(3)
    moment = lambda: START + timedelta(minutes=rng.randrange(60))
    members = ["busy"] * 6 + ["a", "b", " b", ""]
    sessions, stamps = [], set()
    for _ in range(400):
        row = (rng.randrange(150), rng.choice(members), rng.randrange(8), moment(), rng.choice([None, 0, 5, 60]), None, moment())
        if (row[0], row[6]) not in stamps:
            stamps.add((row[0], row[6]))
            sessions += [row] * rng.choice([1, 1, 3])  # some deliveries come in copies
    requests = [(i, rng.choice(members + [None, "stranger"]), moment(), 10) for i in range(200)]
    got = member_history_at_requests(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(sessions, SESSIONS))
    assert sorted(map(tuple, got.collect())) == sorted(_expected(requests, sessions))


def test_history_of_empty_tables(spark):
    none, asked = spark.createDataFrame([], SESSIONS), spark.createDataFrame([(1, "a", START, None)], REQUESTS)
    assert [tuple(r) for r in member_history_at_requests(asked, none).collect()] == [(1, "a", 0, 0, 0, None, None)]
    assert member_history_at_requests(asked.limit(0), none).collect() == []
