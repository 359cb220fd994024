"""Approximate per-game aggregates for very large logs.

* distinct players per game: HyperLogLog++ (``approx_count_distinct``), which avoids shuffling
  every distinct (game, member) pair;
* hours quantiles per game: Greenwald-Khanna summaries (``percentile_approx``), merged from
  per-partition partial summaries;
* heavy-hitter games: a partial-aggregated count per title followed by the share threshold.
  Titles come from a bounded catalogue, so exact per-title counters are as small as any
  sketch and give zero count error; the hot title is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.columns import PLAY, behaviour_is


def approx_distinct_players_per_game(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-null title of the play rows: exact rows and estimated distinct players."""
    play = df.where(behaviour_is(PLAY) & F.col("game_name").isNotNull())
    return play.groupBy("game_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("players_estimate"))


def approx_play_hours_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                accuracy: int = 1000) -> DataFrame:
    """Per title with a non-null play value: count and approximate quantiles of the hours.

    ``accuracy`` bounds the rank error by ``rows / accuracy``.
    """
    play = df.where(behaviour_is(PLAY) & F.col("game_name").isNotNull()
                    & F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), list(quantiles), accuracy)
    out = play.groupBy("game_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("game_name", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_heavy_hitter_games(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all play rows, with their row counts."""
    play = df.where(behaviour_is(PLAY))
    counts = (play.where(F.col("game_name").isNotNull())
              .groupBy("game_name").agg(F.count(F.lit(1)).alias("rows_estimate")))
    total = play.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one-row total
            .where(F.col("rows_estimate") >= F.col("_total") * F.lit(share))
            .select("game_name", "rows_estimate"))
