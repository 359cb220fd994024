"""Streaming jobs over play-session telemetry.

Telemetry arrives in ``received_at`` order with repeats, corrections (a later delivery of the
same session replaces the earlier one) and late rows.

The session table and its totals are maintained by merging every micro-batch into a
:class:`~playrank.streaming.session_table.SessionTable`.  The stream itself keeps no state: a batch
looks up the sessions that it touches, and a replayed batch is recognised and left out.

The daily minutes keep each session's latest delivery in the state store, as a built-in streaming
aggregate keyed by session id (JVM-side, never a hot key), until its day is closed.  Every micro-batch writes the
sessions it changed into its own ``batch_id=<n>`` partition of an append-only change log; a
replayed batch overwrites only its own partition, so no row is ever counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playrank.functions.columns import seconds_between
from playrank.runtime import path_exists
from playrank.streaming.session_table import SessionTable


def change_log_writer(path: str):
    """A foreachBatch sink appending each micro-batch to ``path/batch_id=<n>`` idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{path}/batch_id={batch_id}"))
    return write


def latest_changes(spark: SparkSession, path: str, key_cols, schema) -> DataFrame:
    """The current table of a change log: each key's row received last, wherever it stands."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*key_cols).orderBy(F.desc("received_at"))
    return (spark.read.schema(schema).parquet(path).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def _start(df: DataFrame, output_mode: str, sink: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    w = (df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(change_log_writer(sink)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------------------------------------
# Current-state session table and its totals
# ---------------------------------------------------------------------------------------------

def upsert_session_corrections(stream: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Merge telemetry into the session table at ``table`` by session id, the latest delivery of
    each session winning; every ``compact_every`` batches the table is compacted.

    Read it with :func:`current_session_table` and :func:`session_totals`.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        target = SessionTable(batch.sparkSession, table, stream.schema)
        target.merge(batch, checkpoint, batch_id)
        if len(target.state()[1]) >= compact_every:
            target.compact()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def current_session_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Current sessions: per session id the row with the latest ``received_at``."""
    return SessionTable(spark, table, schema).read()


def stream_session_totals(stream: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain the per-(member, game) totals of the session table at ``table``: each batch adds its
    sessions and takes off the versions they replace.  Read them with :func:`session_totals`."""
    return upsert_session_corrections(stream, table, checkpoint, available_now)


def session_totals(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """(user_id, game_id, sessions, open_sessions, minutes) over the current sessions."""
    return SessionTable(spark, table, schema).totals()


# ---------------------------------------------------------------------------------------------
# Daily minutes per game with a lateness bound
# ---------------------------------------------------------------------------------------------

DAILY_SCHEMA = ("session_id bigint, game_id bigint, day date, minutes int, "
                "received_at timestamp_ntz")


def stream_daily_game_minutes(stream: DataFrame, sink: str, checkpoint: str,
                              max_delay_days: int = 35,
                              available_now: bool = True) -> StreamingQuery:
    """Current minutes of every session by (day, game), accepting late rows.

    Rows received more than ``max_delay_days`` after their session started are left out.  The
    state holds each session's latest delivery, keyed by session and its start time; the
    watermark trails the newest start by ``max_delay_days + 1`` days, so a day's sessions are
    finalised and their state dropped that long after the day.  Read the daily totals with
    :func:`daily_game_minutes`.
    """
    hold = max_delay_days + 1
    # The delay is measured on the wall-clock values themselves, independent of any time zone.
    delay = seconds_between("started_at", "received_at")
    rows = (stream
            .where(delay <= F.lit(float(max_delay_days * 86_400)))
            .withColumn("_event", F.col("started_at").cast("timestamp"))
            .withWatermark("_event", f"{hold} days"))
    latest = (rows.groupBy("session_id", "game_id", F.to_date("started_at").alias("day"), "_event")
              .agg(F.max(F.struct("received_at", "minutes_played")).alias("_r"))
              .select("session_id", "game_id", "day", F.col("_r.minutes_played").alias("minutes"),
                      "_r.received_at"))
    return _start(latest, "update", sink, checkpoint, available_now)


def daily_game_minutes(spark: SparkSession, sink: str) -> DataFrame:
    """(day, game_id, sessions, minutes) over the sessions' current minutes.

    A correction may move a session to another game or day; the delivery received last holds.
    """
    current = latest_changes(spark, sink, ["session_id"], StructType.fromDDL(DAILY_SCHEMA))
    return current.groupBy("day", "game_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"))
