"""What the store knew of a member's play at a moment in the past.

Telemetry is corrected after the fact, so a history that is read today holds facts that nobody knew
when a list was requested.  Each delivery of a session is therefore taken as known from its arrival
until the next delivery of that session.

Requests are numbered by member and time, which turns that span into a range of request numbers.  A range
is split into aligned blocks of 1, 2, 4, ... requests, figures are added up by block, and a request
adds up the few blocks that hold it.  So the work doesn't grow with requests times sessions, and a member
who holds much of the data is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.runtime import broadcast_if_small, materialize


def _requests_before(events: DataFrame) -> DataFrame:
    """``events`` with ``number``: how many requests stand before each one by member and time.

    At the same moment deliveries come before requests.  The sorted events are written once, then counted
    within each range and shifted by the requests in earlier ranges.
    """
    ordered = events.orderBy("user_id", F.asc_nulls_last("at"), "is_request").select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    ordered = materialize(ordered, "ordered-events")
    is_request = F.col("is_request").cast("int")
    # One row per range, so this running sum may use one task.
    earlier = ordered.groupBy("_part").agg(F.sum(is_request).alias("_n")).select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_earlier"))
    within = F.sum(is_request).over(Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0))
    return (ordered.withColumn("_within", within - is_request).join(F.broadcast(earlier), "_part")
            .withColumn("number", F.col("_earlier") + F.col("_within")).drop("_part", "_row", "_within", "_earlier"))


def _blocks(first: str, end: str) -> Column:
    """The aligned blocks (level, block) that make up the numbers from ``first`` to before ``end``.

    On each level at most one block is cut off at either side; what is left continues on the next.
    """
    low, high = f"shiftright({first} + shiftleft(1L, k) - 1, k)", f"shiftright({end}, k)"
    return F.expr(f"""flatten(transform(sequence(0, length(bin({end} - {first}))), k -> array_compact(array(
        if({low} < {high} AND {low} % 2 = 1, struct(k AS level, {low} AS block), NULL),
        if({low} < {high} AND {high} % 2 = 1, struct(k AS level, {high} - 1 AS block), NULL)))))""")


def member_history_at_requests(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per request with a member and a time: the member's sessions as they were known at that moment.

    Returns (request_id, user_id, sessions, games, minutes, last_game_id, last_started_at).  Deliveries up to and including
    ``requested_at`` are known, and the latest one of a session tells its member, game and length.  Open sessions
    count without minutes.  The last game is that of the latest start, of several the largest session id.  Without
    known sessions the numbers are 0 and the last game is null.
    """
    asked = requests.where("user_id IS NOT NULL AND requested_at IS NOT NULL").select("request_id", "user_id", "requested_at")
    members = asked.groupBy("user_id").agg(F.count(F.lit(1)).alias("asked"))
    replaced = F.lead("received_at").over(Window.partitionBy("session_id").orderBy("received_at"))
    known = (sessions.where("received_at IS NOT NULL")
             .select("session_id", "received_at", "user_id", "game_id", "started_at", "minutes_played", replaced.alias("replaced_at"))
             .join(broadcast_if_small(members.select("user_id")), "user_id", "left_semi"))
    # A delivery is two events, its arrival and its replacement (never: after all requests of the member).
    session = F.struct("started_at", "session_id", "game_id", "minutes_played")
    nothing = F.lit(None).cast("bigint")
    events = known.select("user_id", F.explode(F.array(
        F.struct(F.col("received_at").alias("at"), F.lit(False).alias("is_end")),
        F.struct(F.col("replaced_at").alias("at"), F.lit(True).alias("is_end")))).alias("e"), "session_id", "received_at", session.alias("session")).select(
        "user_id", "e.at", F.lit(False).alias("is_request"), "e.is_end", "session_id", "received_at",
        F.when(~F.col("e.is_end"), F.col("session")).alias("session"), nothing.alias("request_id"))
    numbered = _requests_before(events.unionByName(asked.select(
        "user_id", F.col("requested_at").alias("at"), F.lit(True).alias("is_request"), "request_id"), allowMissingColumns=True))

    # Copies of a delivery share their key; the last of them has the range.
    spans = numbered.where("NOT is_request").groupBy("user_id", "session_id", "received_at").agg(
        F.min(F.when(~F.col("is_end"), F.col("number"))).alias("first"), F.max(F.when(F.col("is_end"), F.col("number"))).alias("end"),
        F.max("session").alias("session")).where("first < end")
    # A game counts once, so each of its sessions adds only the requests that no earlier one reaches.
    reached = F.max("end").over(Window.partitionBy("user_id", "session.game_id").orderBy("first", "end")
                                .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("first_new", F.greatest("first", F.coalesce(reached, "first")))
    figures = spans.select(F.explode(_blocks("first", "end")).alias("b"), F.lit(1).alias("sessions"), F.lit(0).alias("games"), "session").unionByName(
        spans.where("first_new < end AND session.game_id IS NOT NULL")
        .select(F.explode(_blocks("first_new", "end")).alias("b"), F.lit(0).alias("sessions"), F.lit(1).alias("games")), allowMissingColumns=True)
    by_block = figures.groupBy("b.level", "b.block").agg(
        F.sum("sessions").alias("sessions"), F.sum("games").alias("games"), F.sum("session.minutes_played").alias("minutes"), F.max("session").alias("last"))

    level = F.explode(F.expr("sequence(0, length(bin(asked)))")).alias("level")
    places = (numbered.where("is_request").select("request_id", "user_id", "number").join(broadcast_if_small(members), "user_id")
              .select("request_id", "user_id", "number", level).withColumn("block", F.expr("shiftright(number, level)")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return places.join(by_block, ["level", "block"], "left").groupBy("number", "request_id", "user_id").agg(
        total("sessions"), total("games"), total("minutes"), F.max("last").alias("last")).select(
        "request_id", "user_id", "sessions", "games", "minutes", F.col("last.game_id").alias("last_game_id"),
        F.col("last.started_at").alias("last_started_at"))
