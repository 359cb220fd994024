"""Active players per game and day from stored, mergeable summaries.

Each delivery of sessions becomes one small distinct-count sketch per day and game.  Sketches of later
deliveries are merged when read, so new and late rows never make older ones be read again, and
repeated rows add no players.  The relative error of a count is about 0.8 %; counts up to some dozens are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOG_BUCKETS = 14


def summarise_players(sessions: DataFrame) -> DataFrame:
    """One summary per day of ``started_at`` and game: (day, game_id, players)."""
    return (sessions.groupBy(F.to_date("started_at").alias("day"), "game_id")
            .agg(F.hll_sketch_agg("user_id", LOG_BUCKETS).alias("players")))


def stream_player_summaries(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the summaries of every delivery below ``folder``; a replayed delivery replaces itself."""
    def store(batch: DataFrame, batch_id: int) -> None:
        summarise_players(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def active_players(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, game_id, players_day, players_<days>d) for every day and game with play; the second number covers the
    ``days`` calendar days that end with the day, each player once."""
    daily = summaries.groupBy("day", "game_id").agg(F.hll_union_agg("players").alias("players"))
    # A day's summary counts for itself and for the following days on which the game was played.
    ahead = daily.select("game_id", "players", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    recent = (ahead.join(daily.select("day", "game_id"), ["day", "game_id"], "left_semi").groupBy("day", "game_id")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias(f"players_{days}d")))
    return (daily.select("day", "game_id", F.hll_sketch_estimate("players").alias("players_day")).join(recent, ["day", "game_id"])
            .select("day", "game_id", "players_day", f"players_{days}d"))


def stored_active_players(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """:func:`active_players` of all summaries stored below ``folder``."""
    return active_players(spark.read.parquet(folder).drop("batch_id"), days)
