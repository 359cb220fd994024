"""Batch operators over play-session telemetry.

Telemetry is delivered more than once: exact repeats, later corrections of a session (the
latest ``received_at`` holds) and late arrivals.  The current state of a session is its row
with the latest ``received_at``; rows with the same session id and arrival time are identical,
so which of them is kept does not matter.  All reductions are keyed by session id (never hot)
or by (member, game) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.columns import plus_minutes, seconds_between
from playrank.runtime import broadcast_if_small

SESSION_COLS = ("session_id", "user_id", "game_id", "started_at", "minutes_played", "platform",
                "received_at")


def current_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session id: its latest delivery."""
    cols = [c for c in SESSION_COLS if c != "session_id"]
    latest = sessions.groupBy("session_id").agg(
        F.max_by(F.struct(*cols), "received_at").alias("_r"))
    return latest.select("session_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def first_deliveries(sessions: DataFrame) -> DataFrame:
    """One row per session id: its earliest delivery."""
    cols = [c for c in SESSION_COLS if c != "session_id"]
    first = sessions.groupBy("session_id").agg(
        F.min_by(F.struct(*cols), "received_at").alias("_r"))
    return first.select("session_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def sessions_to_play_hours(sessions: DataFrame, catalog: DataFrame):
    """Interaction-log play rows from telemetry: hours per (member, game).

    Current sessions with a known length and a catalogue game are summed per (user_id,
    game_id); ``value`` is total minutes / 60.  Returns ``(play_rows, left_out)`` where
    ``left_out`` lists the current sessions whose game id is not in the catalogue.
    """
    current = current_sessions(sessions)
    names = broadcast_if_small(catalog.select("game_id", "game_name"))
    known = current.join(names, "game_id", "inner")
    play = (known.where(F.col("minutes_played").isNotNull())
            .groupBy("user_id", "game_id")
            .agg(F.first("game_name").alias("game_name"),
                 F.sum("minutes_played").alias("_minutes"))
            .select("user_id", "game_id", "game_name", F.lit("play").alias("behaviour"),
                    (F.col("_minutes") / F.lit(60.0)).cast("float").alias("value")))
    left_out = current.join(names.select("game_id"), "game_id", "left_anti")
    return play, left_out


def late_session_audit(sessions: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Sessions whose first delivery came more than ``max_delay_hours`` after the session ended."""
    first = first_deliveries(sessions)
    end = plus_minutes("started_at", F.coalesce(F.col("minutes_played"), F.lit(0)))
    delay = seconds_between(end, F.col("received_at")) / F.lit(3600.0)
    return (first.select("session_id", "user_id", "game_id", "started_at",
                         F.col("received_at").alias("first_received_at"),
                         delay.cast("double").alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(max_delay_hours)))


def time_decayed_preferences(sessions: DataFrame, half_life_days: float = 30.0) -> DataFrame:
    """Per (member, game): hours weighted by 0.5 ** (age / half-life), beside raw hours.

    Age is measured back from the latest session start of the whole input.
    """
    t0 = sessions.agg(F.max("started_at").alias("_t0"))
    current = current_sessions(sessions).where(F.col("minutes_played").isNotNull())
    age_days = seconds_between("started_at", "_t0") / F.lit(86_400.0)
    hours = F.col("minutes_played") / F.lit(60.0)
    weighted = current.crossJoin(F.broadcast(t0)).select(  # one-row reference time
        "user_id", "game_id", hours.alias("h"),
        (hours * F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days)))).alias("w"))
    return weighted.groupBy("user_id", "game_id").agg(
        F.sum("w").alias("decayed_hours"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("h").alias("hours"))
