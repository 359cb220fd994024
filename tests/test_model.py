import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.operators import model as fm
from playrank.operators import prepare, recommend
from playrank.operators.prepare import IdDictionaries
from playrank.runtime import free_unused


def _ratings(spark):
    rng = np.random.default_rng(11)
    data = []
    for u in range(40):
        for i in rng.choice(25, size=rng.integers(2, 10), replace=False):
            data.append((u, int(i), float(np.log1p(rng.choice([0.0, 0.5, 3.0, 40.0])))))
    data.append((3, 4, 0.0))          # repeated pair with a zero rating
    return spark.createDataFrame(data, "user_idx int, game_idx int, log_hours double")


def test_als_factors_solve_their_subproblems(spark):
    ratings = _ratings(spark)
    m = fm.fit_implicit_als(ratings, rank=5, reg_param=0.1, max_iter=10, num_blocks=2)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in m.user_factors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in m.item_factors.collect()}
    rows = ratings.collect()
    assert set(users) == {r.user_idx for r in rows}
    assert set(items) == {r.game_idx for r in rows}
    assert all(len(v) == 5 and (v >= 0).all() for v in list(users.values()) + list(items.values()))
    Y = np.stack([items[i] for i in sorted(items)])
    yty = Y.T @ Y
    for u, x in users.items():
        mine = [r for r in rows if r.user_idx == u]
        a = yty.copy()
        b = np.zeros(5)
        positives = 0
        for r in mine:
            y = items[r.game_idx]
            c1 = abs(r.log_hours)
            a += c1 * np.outer(y, y)
            if r.log_hours > 0:
                b += (1.0 + c1) * y
                positives += 1
        a += 0.1 * positives * np.eye(5)
        residual = np.minimum(x, a @ x - b)
        assert np.abs(residual).max() < 1e-4


def test_predict_drops_cold_rows(spark):
    uf = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(0, [3.0, 1.0])], "id int, features array<float>")
    m = fm.FactorModel(uf, itf)
    pairs = spark.createDataFrame([(0, 0), (1, 0), (2, 0), (0, 9), (0, 0)], "user_idx int, game_idx int")
    got = sorted((r.user_idx, r.prediction) for r in fm.predict(m, pairs).collect())
    assert got == [(0, 5.0), (0, 5.0), (1, 1.5)]


def test_bundle_round_trip_and_overwrite_guard(spark, tmp_path):
    log = spark.createDataFrame([("a", "x", "play", 2.0), ("b", "y", "play", 1.0)],
                                "user_id string, game_name string, behaviour string, value float")
    dicts = prepare.encode_ids(log)
    uf = spark.createDataFrame([(0, [1.0, 2.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(1, [3.0, 1.0])], "id int, features array<float>")
    m = fm.FactorModel(uf, itf, {"rank": 2})
    path = f"{tmp_path}/bundle"
    fm.save_bundle(m, dicts, path)
    with pytest.raises(FileExistsError):
        fm.save_bundle(m, dicts, path)
    fm.save_bundle(m, dicts, path, overwrite=True)
    loaded, ld = fm.load_bundle(spark, path)
    assert isinstance(ld, IdDictionaries) and ld.users.size == 2 and loaded.params["rank"] == 2
    pairs = spark.createDataFrame([(0, 1)], "user_idx int, game_idx int")
    assert fm.predict(loaded, pairs).first().prediction == 5.0


def test_grid_search_reports_every_config(spark):
    ratings = _ratings(spark)
    grid = {"rank": [2, 3], "reg_param": [0.1], "max_iter": [3]}
    best, report = fm.tune_als_grid(ratings, grid, num_folds=2, num_blocks=2)
    rows = report.collect()
    assert len(rows) == 2 and sum(r.is_best for r in rows) == 1
    best_row = [r for r in rows if r.is_best][0]
    assert best_row.mean_rmse == min(r.mean_rmse for r in rows)
    assert best.user_factors.select(F.size("features")).first()[0] == best_row.rank
    with pytest.raises(ValueError):
        fm.tune_als_grid(ratings, {"rank": [2]})


def test_grid_search_does_not_keep_every_model_cached(spark):
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    free_unused(spark)
    time.sleep(2)
    before = cached()
    best, _ = fm.tune_als_grid(_ratings(spark), {"rank": [2, 3], "reg_param": [0.1, 1.0], "max_iter": [1]}, num_folds=2, num_blocks=2)
    # Two tables each of the best model and, at most, of the last one scored.  Spark frees in the background.
    until = time.time() + 20
    while len(cached() - before) > 4 and time.time() < until:
        time.sleep(0.5)
    assert len(cached() - before) <= 4 and best.user_factors.count()


def test_summing_repeated_pairs_equals_fitting_the_sums(spark):
    rows = [(0, 0, 1.0), (0, 0, 2.0), (0, 1, 0.5), (1, 1, 2.0), (1, 0, 1.0), (2, 1, 1.5)]
    df = spark.createDataFrame(rows, "user_idx int, game_idx int, log_hours double")
    summed = spark.createDataFrame([(0, 0, 3.0), (0, 1, 0.5), (1, 1, 2.0), (1, 0, 1.0), (2, 1, 1.5)],
                                   "user_idx int, game_idx int, log_hours double")
    a = fm.fit_implicit_als(df, rank=2, max_iter=5, num_blocks=1, sum_pairs=True)
    b = fm.fit_implicit_als(summed, rank=2, max_iter=5, num_blocks=1)
    fa = {r.id: r.features for r in a.user_factors.collect()}
    fb = {r.id: r.features for r in b.user_factors.collect()}
    assert fa.keys() == fb.keys()
    assert all(np.allclose(fa[i], fb[i], atol=1e-5) for i in fa)


def test_folds_and_blocks_do_not_depend_on_partitions(spark):
    rows = spark.range(200).selectExpr("int(id % 20) user_idx", "int(id % 17) game_idx", "double(id) log_hours")
    fold = fm.seeded_fold(3, 42, "user_idx", "game_idx", "log_hours").alias("fold")
    one, many = (sorted(tuple(r) for r in rows.repartition(n).select("*", fold).collect()) for n in (1, 7))
    assert one == many and {r[3] for r in one} == {0, 1, 2}
    model = fm.fit_implicit_als(rows.repartition(7), rank=2, max_iter=2)
    assert model.params["num_blocks"] == fm.NUM_BLOCKS == fm.build_als().getNumUserBlocks()


def test_saved_mllib_model_scores_new_rows(spark, tmp_path):
    # Made-up members and games; the last new row's member is unknown to the model.
    log = spark.createDataFrame(
        [(f"u{u}", f"g{i}", "play", float(u + i)) for u in range(6) for i in range(4)],
        "user_id string, game_name string, behaviour string, value float")
    rows, dicts = prepare.prepare_play_training_set(log)
    als = fm.build_als(rank=3, max_iter=2, num_blocks=2).fit(rows)
    als.save(f"{tmp_path}/plain")
    model = fm.load_factor_folder(spark, f"{tmp_path}/plain")
    assert model.params["rank"] == 3
    assert {(r.side, r.label) for r in fm.label_factors(model, dicts).collect()} == (
        {("user", f"u{u}") for u in range(6)} | {("game", f"g{i}") for i in range(4)})
    fm.save_bundle(model, dicts, f"{tmp_path}/complete")
    new = spark.createDataFrame([("u1", "g2", 3.0), ("u1", "g2", None), ("new", "g2", 1.0)],
                                "user_id string, game_name string, value float")
    got = recommend.score_new_rows(new, f"{tmp_path}/complete").collect()
    expected = {(r.user_id, r.game_name): r.prediction for r in als.transform(rows).collect()}
    assert len(got) == 2 and {r.log_hours for r in got} == {float(np.log(4.0)), None}
    assert all(r.prediction == pytest.approx(expected["u1", "g2"], rel=1e-5) for r in got)


def test_every_iteration_frees_its_shuffle_files(spark):
    from playrank.operators import model
    assert model.build_als().getCheckpointInterval() == 1
