import numpy as np

from playrank.operators import topk


def _factors(spark, ids, vecs):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)],
                                 "id int, features array<float>")


def _brute(q_ids, q, c_ids, c, k, excl=frozenset()):
    out = {}
    for qi, qv in zip(q_ids, q):
        scored = [(-(float(np.dot(qv.astype(np.float64), cv.astype(np.float64)))), int(ci))
                  for ci, cv in zip(c_ids, c) if (int(qi), int(ci)) not in excl]
        scored.sort()
        out[int(qi)] = [(ci, -s) for s, ci in scored[:k]]
    return out


def _got(df):
    got = {}
    for r in df.orderBy("q_id", "rank").collect():
        got.setdefault(r.q_id, []).append((r.c_id, r.score))
    return got


def test_matches_brute_force_with_ties(spark, monkeypatch):
    rng = np.random.default_rng(7)
    q_ids = rng.permutation(300)[:120] + 5
    c_ids = rng.permutation(500)[:90]
    # Small integer vectors produce many exact ties.
    q = rng.integers(0, 3, (len(q_ids), 4)).astype(np.float32)
    c = rng.integers(0, 3, (len(c_ids), 4)).astype(np.float32)
    monkeypatch.setattr(topk, "SMALL_BLOCK", 16)      # several candidate blocks
    monkeypatch.setattr(topk, "STREAM_BLOCK", 32)
    got = _got(topk.top_k_dot(_factors(spark, q_ids, q), _factors(spark, c_ids, c), 10))
    assert got == _brute(q_ids, q, c_ids, c, 10)


def test_small_query_side_streams_candidates(spark):
    rng = np.random.default_rng(3)
    q_ids, c_ids = np.arange(3), np.arange(400)
    q = rng.integers(0, 4, (3, 5)).astype(np.float32)
    c = rng.integers(0, 4, (400, 5)).astype(np.float32)
    got = _got(topk.top_k_dot(_factors(spark, q_ids, q), _factors(spark, c_ids, c), 7))
    assert got == _brute(q_ids, q, c_ids, c, 7)


def test_exclusions_and_short_lists(spark):
    rng = np.random.default_rng(5)
    q_ids, c_ids = np.arange(40), np.arange(12)
    q = rng.random((40, 3)).astype(np.float32)
    c = rng.random((12, 3)).astype(np.float32)
    excl = {(int(u), int(i)) for u in q_ids for i in c_ids if (u + i) % 3 == 0}
    excl |= {(0, int(i)) for i in c_ids}               # member 0 has played everything
    ex_df = spark.createDataFrame(sorted(excl), "q_id int, c_id int")
    got = _got(topk.top_k_dot(_factors(spark, q_ids, q), _factors(spark, c_ids, c), 10,
                              exclude=ex_df))
    expected = {k: v for k, v in _brute(q_ids, q, c_ids, c, 10, excl).items() if v}
    assert 0 not in got
    assert got.keys() == expected.keys()
    for key in got:
        assert [c for c, _ in got[key]] == [c for c, _ in expected[key]]
        assert np.allclose([s for _, s in got[key]], [s for _, s in expected[key]])


def test_empty_sides(spark):
    empty = spark.createDataFrame([], "id int, features array<float>")
    one = _factors(spark, [1], [[1.0, 2.0]])
    assert topk.top_k_dot(empty, one, 5).count() == 0
    assert topk.top_k_dot(one, empty, 5).count() == 0


def test_nested_lists_flatten_back(spark):
    from playrank.operators import model as fm
    from playrank.operators import recommend
    rng = np.random.default_rng(9)
    m = fm.FactorModel(_factors(spark, range(30), rng.random((30, 4))),
                       _factors(spark, range(20), rng.random((20, 4))))
    nested = recommend.recommend_for_all_users(m, 5)
    assert nested.schema.simpleString() == (
        "struct<user_idx:int,recommendations:array<struct<game_idx:int,rating:float>>>")
    flat = recommend.flatten_recommendations(nested, "user_idx", "game_idx")
    direct = recommend.user_top_k(m, 5)
    key = ["user_idx", "game_idx", "rank", "predicted_score"]
    assert sorted(tuple(r) for r in flat.select(*key).collect()) == \
        sorted(tuple(r) for r in direct.select(*key).collect())


def test_lists_finish_where_they_are_scored(spark):
    """With the games broadcast, members' lists need no shuffle after scoring."""
    members, games = _factors(spark, range(300), np.ones((300, 2))), _factors(spark, range(20), np.ones((20, 2)))
    plan = topk.top_k_lists(members, games, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[plan.index("MapInArrow"):] and "Exchange" not in plan[:plan.index("MapInArrow")]


def test_lists_as_long_as_asked_for(spark):
    q = spark.createDataFrame([(i, [1.0, float(i)], 1 + i % 3) for i in range(50)], "id int, features array<float>, want int")
    c = _factors(spark, range(30), [[i, 1] for i in range(30)])
    got = _got(topk.top_k_dot(q, c, 3, size_col="want"))
    assert all([c for c, _ in got[i]][:1 + i % 3] == [29, 28, 27][:1 + i % 3] for i in range(50))


def test_far_candidates_are_not_scored(monkeypatch):
    """The scored pairs grow far slower than queries times candidates, and the lists stay exact."""
    rng = np.random.default_rng(4)
    queries, scored = rng.gamma(0.5, 1, (500, 5)), []
    enter = topk._Queries._enter

    def count(self, g, k, vectors, runs, *rest):
        scored.append(len(vectors) * len(runs) * topk.RUN)
        enter(self, g, k, vectors, runs, *rest)
    monkeypatch.setattr(topk._Queries, "_enter", count)
    shares = []
    for n in (4_000, 64_000):
        vectors = rng.gamma(0.5, 1, (n, 5))
        order = topk.neighbour_order(vectors, topk.RUN)
        scored.clear()
        block = topk._Queries(np.arange(500), queries, None, (np.zeros(0, int), np.zeros(0, int)), 10, vectors.std(axis=0))
        block.score(topk._Candidates(order, vectors[order]), None)
        got = {r["q_id"]: [e["c_id"] for e in r["best"]] for batch in block.lists() for r in batch.to_pylist()}
        assert all(got[i] == list(np.argsort(-(vectors @ queries[i]), kind="stable")[:10]) for i in range(500))
        shares.append(sum(scored) / (500 * n))
    assert shares[1] < shares[0] / 4


def test_first_runs_are_taken_unseen_and_full_lists_let_few_in(monkeypatch):
    """Runs are compared with the queries one by one only once all lists are full, and the lists stay exact, ties included."""
    rng = np.random.default_rng(6)
    queries, vectors = rng.integers(-2, 3, (300, 4)).astype(float), rng.integers(-2, 3, (9_000, 4)).astype(float)
    possible = topk._Queries._possible

    def count(own, slack, floor, *rest):
        assert np.isfinite(floor).all()
        return possible(own, slack, floor, *rest)
    monkeypatch.setattr(topk._Queries, "_possible", staticmethod(count))
    for shift in (0, 2):                               # with and without negative numbers
        q, c = queries + shift, vectors + shift
        order = topk.neighbour_order(c, topk.RUN)
        block = topk._Queries(np.arange(300), q, None, (np.zeros(0, int), np.zeros(0, int)), 10, c.std(axis=0))
        for half in (order[:5_000], order[5_000:]):
            block.score(topk._Candidates(half, c[half]), None)
        got = {r["q_id"]: [e["c_id"] for e in r["best"]] for batch in block.lists() for r in batch.to_pylist()}
        assert all(got[i] == list(np.argsort(-(c @ q[i]), kind="stable")[:10]) for i in range(300))


def test_later_candidates_are_ruled_out_by_whole_groups(monkeypatch):
    """Smaller candidates aren't compared with single queries, however far queries differ in a column that all candidates share."""
    rng = np.random.default_rng(8)
    queries = np.hstack((rng.uniform(1, 2, (512, 3)), rng.uniform(0, 1e6, (512, 1))))
    large, small = (np.hstack((rng.uniform(low, low + 1, (6_400, 3)), np.ones((6_400, 1)))) for low in (4, 0))
    vectors, compared, possible = np.vstack((large, small)), [], topk._Queries._possible

    def count(own, added, floor, last, corners, first_id, left, *rest):
        compared.append(len(left))
        return possible(own, added, floor, last, corners, first_id, left, *rest)
    monkeypatch.setattr(topk._Queries, "_possible", staticmethod(count))
    block = topk._Queries(np.arange(512), queries, None, (np.zeros(0, int), np.zeros(0, int)), 10, vectors.std(axis=0))
    block.score(topk._Candidates(np.arange(6_400), large), None)
    compared.clear()
    block.score(topk._Candidates(np.arange(6_400, 12_800), small), None)
    assert not compared
    got = {r["q_id"]: [e["c_id"] for e in r["best"]] for batch in block.lists() for r in batch.to_pylist()}
    assert all(got[i] == list(np.argsort(-(vectors @ queries[i]), kind="stable")[:10]) for i in range(512))


def test_largest_candidates_come_first_and_equal_ones_are_spread(spark):
    vectors = np.vstack((np.full((600, 2), 3.0), np.random.default_rng(9).uniform(-9, 9, (600, 2))))
    rows = _factors(spark, range(1200), vectors).withColumnRenamed("features", "f")
    blocks = [[] for _ in range(6)]
    for r in rows.select("f", topk._by_size(rows, 6, [1.0, 2.0]).alias("b")).collect():
        blocks[r.b].append(abs(r.f[0]) + 2 * abs(r.f[1]))
    assert all(min(a) >= max(b) for a, b in zip(blocks, blocks[1:]))
    assert max(map(len, blocks)) <= 300
