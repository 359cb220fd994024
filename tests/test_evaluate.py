import math

import pytest

from playrank.operators import evaluate, model as fm, recommend
from playrank.operators.prepare import encode_ids


def _lists(spark, data):
    return spark.createDataFrame(data, "user_idx int, game_idx int, rank int, predicted_score float")


def test_precision_and_ndcg_by_hand(spark):
    lists = _lists(spark, [(0, 5, 1, 9.0), (0, 6, 2, 8.0), (0, 7, 3, 7.0),
                           (1, 5, 1, 9.0), (1, 8, 2, 8.0), (2, 9, 1, 1.0)])
    test = spark.createDataFrame([(0, 6), (0, 7), (0, 7), (1, 1), (3, 5)], "user_idx int, game_idx int")
    trained = spark.createDataFrame([(0,), (1,), (2,)], "id int")
    p = evaluate.precision_at_k(lists, test, trained, 10).first()
    assert (p.k, p.users) == (10, 2)
    assert p.precision_at_k == pytest.approx((2 / 10 + 0 / 10) / 2)
    n = evaluate.ndcg_at_k(lists, test, trained, 10).first()
    dcg0 = 1 / math.log2(3) + 1 / math.log2(4)
    idcg0 = 1 / math.log2(2) + 1 / math.log2(3)
    assert n.users == 2 and n.ndcg_at_k == pytest.approx((dcg0 / idcg0 + 0.0) / 2)


def test_no_evaluated_users_gives_null(spark):
    lists = _lists(spark, [(0, 5, 1, 9.0)])
    test = spark.createDataFrame([(7, 5)], "user_idx int, game_idx int")
    trained = spark.createDataFrame([(0,)], "id int")
    assert evaluate.precision_at_k(lists, test, trained).first().precision_at_k is None
    assert evaluate.ndcg_at_k(lists, test, trained).first().users == 0


def test_rmse_comparison_and_baseline(spark):
    train = spark.createDataFrame([(0, 0, 1.0), (1, 0, 3.0), (1, 1, None)],
                                  "user_idx int, game_idx int, log_hours double")
    test = spark.createDataFrame([(0, 0, 2.0), (5, 0, 4.0), (0, 0, None)],
                                 "user_idx int, game_idx int, log_hours double")
    base = evaluate.mean_baseline_rmse(train, test).first()
    assert base.train_mean == 2.0 and base.scored_rows == 2
    assert base.rmse == pytest.approx(math.sqrt((0 + 4) / 2))
    uf = spark.createDataFrame([(0, [1.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(0, [2.5])], "id int, features array<float>")
    m = fm.FactorModel(uf, itf)
    cmp = {r.model: r for r in evaluate.compare_rmse(
        evaluate.mean_baseline_rmse(train, test), {"m": evaluate.model_rmse(m, test)}).collect()}
    assert cmp["m"].scored_rows == 1 and cmp["m"].rmse == pytest.approx(0.5)
    assert cmp["mean_baseline"].improvement_pct == 0.0
    assert cmp["m"].improvement_pct == pytest.approx(100 * (math.sqrt(2) - 0.5) / math.sqrt(2))


def test_empty_test_set_gives_nulls(spark):
    train = spark.createDataFrame([(0, 0, 1.0)], "user_idx int, game_idx int, log_hours double")
    test = spark.createDataFrame([], "user_idx int, game_idx int, log_hours double")
    base = evaluate.mean_baseline_rmse(train, test).first()
    assert base.rmse is None and base.scored_rows == 0


def test_serving_and_fallback(spark):
    log = spark.createDataFrame(
        [("a", "x", "play", 5.0), ("b", "y", "play", 9.0), ("b", "z", "play", 1.0)],
        "user_id string, game_name string, behaviour string, value float")
    dicts = encode_ids(log)
    users = {r.label: r.idx for r in dicts.users.table.collect()}
    games = {r.label: r.idx for r in dicts.games.table.collect()}
    uf = spark.createDataFrame([(users["a"], [1.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(games["x"], [1.0]), (games["y"], [3.0]), (games["z"], [2.0])],
                                "id int, features array<float>")
    m = fm.FactorModel(uf, itf)
    # Requests made up for the test.
    req = spark.createDataFrame([(1, "a", 2), (2, "b", None), (3, None, 1), (4, "a", 0)],
                                "request_id long, user_id string, max_items int")
    answers, rejected = recommend.serve_recommendation_requests(
        req, m, dicts, recommend.popular_games(log))
    got = sorted((r.request_id, r.rank, r.game_name, r.source) for r in answers.collect())
    assert got == [(1, 1, "y", "model"), (1, 2, "z", "model"),
                   (2, 1, "y", "popular"), (2, 2, "x", "popular"), (2, 3, "z", "popular"),
                   (3, 1, "y", "popular")]
    assert [r.request_id for r in rejected.collect()] == [4]


def test_error_ranges_match_plain_resampling(spark):
    import numpy as np
    from playrank.operators.model import FactorModel
    rng = np.random.default_rng(3)
    truth, guess = rng.random(400) * 3, rng.random(20) * 2
    # Every member scores as its one factor; members 20 and above are cold.
    rows = [(i % 25, 0, float(x)) for i, x in enumerate(truth)] + [(1, 0, None)]
    test = spark.createDataFrame(rows, "user_idx int, game_idx int, log_hours double").repartition(3)
    train = spark.createDataFrame([(1, 0, 1.0), (1, 0, 2.0)], test.schema)
    model = FactorModel(spark.createDataFrame([(i, [float(g)]) for i, g in enumerate(guess)], "id int, features array<double>"),
                        spark.createDataFrame([(0, [1.0])], "id int, features array<double>"))
    got = {r.metric: (r.estimate, r.lower, r.upper) for r in evaluate.rmse_error_ranges(model, train, test).collect()}

    base, warm = (truth - 1.5) ** 2, np.arange(400) % 25 < 20
    fitted = np.where(warm, (truth - np.append(guess, np.zeros(5))[np.arange(400) % 25]) ** 2, 0)

    def metrics(i):
        b, m = np.sqrt(base[i].mean()), np.sqrt(fitted[i].sum() / warm[i].sum())
        return b, m, 100 * (b - m) / b

    drawn = np.array([metrics(rng.integers(0, 400, 400)) for _ in range(20_000)])
    for j, metric in enumerate(("mean_baseline_rmse", "model_rmse", "improvement_pct")):
        low, high = np.quantile(drawn[:, j], (0.025, 0.975))
        assert np.allclose(got[metric], (metrics(np.arange(400))[j], low, high), rtol=0, atol=0.1 * (high - low))
        assert abs(got[metric][0] - metrics(np.arange(400))[j]) < 1e-4
    none = evaluate.rmse_error_ranges(model, train, test.limit(0)).collect()
    assert {tuple(r)[1:] for r in none} == {(None, None, None)} and len(none) == 3
