import math
import os

from pyspark.sql import functions as F

from playrank.operators import approx, quality
from tests.conftest import data_root


def _log(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "interaction_log.parquet"))


def test_approx_distinct_within_bounds(spark):
    log = _log(spark)
    est = {r.game_name: r.players_estimate for r in approx.approx_distinct_players_per_game(log).collect()}
    exact = {r.game_name: r.n for r in log.where("behaviour = 'play' AND game_name IS NOT NULL")
             .groupBy("game_name").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] + 2 for g in exact)


def test_approx_quantiles_within_rank_bounds(spark):
    log = _log(spark)
    got = {r.game_name: r for r in approx.approx_play_hours_quantiles(log).collect()}
    values = {}
    for r in log.where("behaviour = 'play' AND game_name IS NOT NULL AND value IS NOT NULL").collect():
        values.setdefault(r.game_name, []).append(float(r.value))
    assert got.keys() == values.keys()
    for g, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[g].rows == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = got[g][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (g, q, v, target, lo, hi)


def test_heavy_hitters(spark):
    log = _log(spark)
    play = log.where("behaviour = 'play'")
    n = play.count()
    exact = {r.game_name: r["count"] for r in play.where("game_name IS NOT NULL").groupBy("game_name").count().collect()}
    got = {r.game_name: r.rows_estimate for r in approx.approx_heavy_hitter_games(log).collect()}
    assert {g for g, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[g] >= 0.009 * n and abs(got[g] - exact[g]) <= 0.001 * n for g in got)


def test_titles_fold_by_unicode_rules(spark):
    # Made-up titles: a final sigma, a dotted capital I, no-break and ideographic spaces.
    names = "game_id bigint, game_name string"
    catalog = spark.createDataFrame([(1, "οδοσ"), (2, "οδος"), (3, "izmir")], names)
    log = spark.createDataFrame([("u", t, "play", 1.0) for t in ("ΟΔΟΣ", " İzmir　")],
                                "user_id string, game_name string, behaviour string, value float")
    got = {r.game_name: r.near_match_game_id for r in quality.unknown_catalog_titles(log, catalog).collect()}
    assert got == {"ΟΔΟΣ": 1, " İzmir　": 3}
    rules = {r.rule: r.violations for r in quality.validate_interaction_log(log).collect()}
    assert rules["untrimmed_text"] == 1
