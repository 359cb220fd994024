"""The session table: current sessions and their totals, kept by merging batches of telemetry.

A table folder holds data folders, which are never changed once written, and small notes that say
which of them count:

``batches/<n>``      the sessions that the n-th batch changed, each with the version it replaced
``snapshots/<n>``    the whole table and its totals after the n-th batch

Readers take the newest snapshot and the batches after it.  A note appears in one step and only when
its data is complete, so a merge or compaction that is stopped halfway, or still runs, changes
nothing that readers see.  Totals follow from the changes alone: a batch adds the new versions
of its sessions and takes off the replaced ones.

One stream at a time merges into a table; compactions may run beside it.  Old snapshots and batches
stay where they are until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playrank.operators.sessions import SESSION_COLS, current_sessions
from playrank.runtime import broadcast_if_small, names_in, read_note, write_note

TOTALS = "user_id string, game_id bigint, sessions bigint, open_sessions bigint, minutes bigint"
REPLACED = "struct<user_id:string, game_id:bigint, minutes_played:int>"


def _counted(version: str, sign: int) -> Column:
    """What one version of a session adds to the totals of its member and game."""
    minutes = F.col(f"{version}minutes_played")
    return F.struct(F.col(f"{version}user_id").alias("user_id"), F.col(f"{version}game_id").alias("game_id"),
                    F.lit(sign).cast("bigint").alias("sessions"), (F.lit(sign) * minutes.isNull().cast("int")).cast("bigint").alias("open_sessions"),
                    (F.lit(sign) * F.coalesce(minutes, F.lit(0))).cast("bigint").alias("minutes"))


class SessionTable:
    """The session table in ``folder``; ``schema`` names the types of its columns."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = StructType([schema[c] for c in SESSION_COLS])

    def state(self) -> tuple[dict, list[dict]]:
        """The newest snapshot's note and those of the batches after it."""
        newest = max(names_in(self.spark, f"{self.folder}/snapshots"), default=None)
        snapshot = read_note(self.spark, f"{self.folder}/snapshots/{newest}") if newest else {"batch": 0, "seen": {}}
        batches, n = [], snapshot["batch"] + 1
        while (note := read_note(self.spark, self._batch(n))) is not None:
            batches.append(note)
            n += 1
        return snapshot, batches

    def _batch(self, n: int) -> str:
        return f"{self.folder}/batches/{n:012d}"

    def _data(self) -> str:
        return f"{self.folder}/data/{uuid.uuid4().hex}"

    def _changes(self, batches: list[dict]) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add("replaced", StructType.fromDDL(REPLACED[7:-1]))
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(b["changes"] for b in batches))

    def _versions(self, snapshot: dict, batches: list[dict]) -> DataFrame:
        changes = self._changes(batches).select(*SESSION_COLS)
        return self.spark.read.schema(self.schema).parquet(snapshot["sessions"]).unionAll(changes) if "sessions" in snapshot else changes

    def merge(self, rows: DataFrame, source: str, number: int) -> None:
        """Merge delivery ``number`` of ``source``: of each session the version received last holds.  A
        delivery that was merged before is left out."""
        snapshot, batches = self.state()
        seen = dict(snapshot["seen"], **{b["source"]: b["number"] for b in batches})
        if seen.get(source, -1) >= number:
            return
        latest = current_sessions(rows)
        # Look up the sessions at hand only: the stored table isn't shuffled for a small delivery.
        wanted = broadcast_if_small(latest.select(F.col("session_id").alias("wanted")))
        stored = current_sessions(self._versions(snapshot, batches).join(wanted, F.col("session_id").eqNullSafe(F.col("wanted")), "left_semi"))
        stored = stored.select(F.col("session_id").alias("old_id"), F.col("received_at").alias("old_time"),
                               F.struct("user_id", "game_id", "minutes_played").alias("replaced"))
        changed = (latest.join(stored, F.col("session_id").eqNullSafe(F.col("old_id")), "left")
                   .where("replaced IS NULL OR received_at > old_time").select(*SESSION_COLS, "replaced"))
        data = self._data()
        changed.write.parquet(data)
        write_note(self.spark, self._batch(snapshot["batch"] + len(batches) + 1), {"changes": data, "source": source, "number": number})

    def compact(self) -> None:
        """Write the current sessions and totals as a new snapshot, one row per session."""
        snapshot, batches = self.state()
        if not batches:
            return
        data = self._data()
        current_sessions(self._versions(snapshot, batches)).write.parquet(f"{data}/sessions")
        self._totals(snapshot, batches).write.parquet(f"{data}/totals")
        last = snapshot["batch"] + len(batches)
        write_note(self.spark, f"{self.folder}/snapshots/{last:012d}", {
            "batch": last, "sessions": f"{data}/sessions", "totals": f"{data}/totals",
            "seen": dict(snapshot["seen"], **{b["source"]: b["number"] for b in batches})})

    def read(self) -> DataFrame:
        """The current sessions."""
        snapshot, batches = self.state()
        versions = self._versions(snapshot, batches)
        return current_sessions(versions) if batches else versions

    def totals(self) -> DataFrame:
        """(user_id, game_id, sessions, open_sessions, minutes) over the current sessions."""
        return self._totals(*self.state())

    def _totals(self, snapshot: dict, batches: list[dict]) -> DataFrame:
        kept = self.spark.read.schema(TOTALS).parquet(snapshot["totals"]) if "totals" in snapshot else self.spark.createDataFrame([], TOTALS)
        if not batches:
            return kept
        changes = F.array(_counted("", 1), F.when(F.col("replaced").isNotNull(), _counted("replaced.", -1)))
        moved = self._changes(batches).select(F.explode(changes).alias("c")).where("c IS NOT NULL").select("c.*")
        return (kept.unionByName(moved).groupBy("user_id", "game_id")
                .agg(*(F.sum(c).alias(c) for c in ("sessions", "open_sessions", "minutes"))).where("sessions > 0"))
