"""Physical-plan checks and the restartable batch job."""

import os

from playrank.operators import prepare, quality
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _log(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "interaction_log.parquet"))


def test_filters_push_down_and_columns_are_pruned(spark):
    plan = _plan(prepare.filter_play(_log(spark)).select("game_name"))
    assert "PushedFilters: [IsNotNull(behaviour), EqualTo(behaviour,play)]" in plan
    assert "ReadSchema: struct<game_name:string,behaviour:string>" in plan


def test_score_blocks_spread_and_catalogue_side_broadcast(spark):
    import numpy as np

    from playrank.operators import topk
    rng = np.random.default_rng(2)
    users = spark.createDataFrame([(i, rng.random(4).tolist()) for i in range(500)],
                                  "id int, features array<float>")
    games = spark.createDataFrame([(i, rng.random(4).tolist()) for i in range(40)],
                                  "id int, features array<float>")
    plan = _plan(topk.top_k_dot(users, games, 5))
    assert "REPARTITION_BY_NUM" in plan              # one score block per task
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan
    assert "MapInPandas" in plan


def test_dictionary_lookups_are_broadcast(spark):
    prepared, _ = prepare.prepare_play_training_set(_log(spark))
    plan = _plan(prepared)
    assert plan.count("BroadcastHashJoin") >= 2      # member and game lookups
    assert "SortMergeJoin" not in plan
