"""Streaming jobs over the interaction export and the interaction log.

* :func:`incremental_interaction_append` parses newly exported lines into the interaction
  table.  The Parquet file sink records every committed micro-batch in its own metadata log and
  the checkpoint records source progress, so across runs and restarts each line is written
  exactly once and committed files are never rewritten.
* :func:`stream_behaviour_breakdown` keeps the behaviour breakdown current.  Distinct counts are
  not streaming aggregates, so member and game counts come from a de-duplicated
  (behaviour, kind, id) stream whose state holds each pair once; one complete-mode aggregate
  (a few rows per behaviour value) is written whole at every micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playrank.runtime import names_in, read_note, write_note
from playrank.sources.interactions import parse_interaction_lines


def incremental_interaction_append(lines: DataFrame, table: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Append parsed export lines (streaming ``line_no``, ``line``) to the table at ``table``."""
    parsed = parse_interaction_lines(lines)
    w = (parsed.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(table)


def _publish(folder: str):
    """Write each batch's counts to a folder of their own, then name it in a note: readers never see half a table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        data = f"{folder}/counts/{uuid.uuid4().hex}"
        batch.write.parquet(data)
        write_note(batch.sparkSession, f"{folder}/versions/{batch_id:012d}", {"counts": data})
    return write


def stream_behaviour_breakdown(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> list:
    """Start the query maintaining rows, members and games per behaviour value.

    One query reads the source once per micro-batch: the raw rows feed the row counts, and a
    de-duplicated stream of (behaviour, kind, id) entries - whose state holds each pair once -
    feeds the distinct member and game counts.  The complete result (one row per behaviour and
    kind) is written as a new version at every micro-batch.
    """
    ids = (stream.select("behaviour", F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key")),
        F.struct(F.lit("game").alias("kind"), F.col("game_name").alias("key")))).alias("e"))
        .select("behaviour", "e.kind", "e.key").where(F.col("key").isNotNull())
        .dropDuplicates(["behaviour", "kind", "key"]))
    rows = stream.select("behaviour", F.lit("rows").alias("kind"),
                         F.lit(None).cast("string").alias("key"))
    counts = (ids.unionByName(rows).groupBy("behaviour", "kind")
              .agg(F.count(F.lit(1)).alias("n")))
    w = (counts.writeStream.outputMode("complete")
         .option("checkpointLocation", f"{checkpoint_dir}/counts")
         .foreachBatch(_publish(out_dir)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return [w.start()]


def behaviour_breakdown_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current breakdown: (behaviour, row_count, unique_users, unique_games).  Empty before the first batch."""
    newest = max(names_in(spark, f"{out_dir}/versions"), default=None)
    counts = (spark.createDataFrame([], "behaviour string, kind string, n bigint") if newest is None
              else spark.read.parquet(read_note(spark, f"{out_dir}/versions/{newest}")["counts"]))

    def of(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")

    return (counts.groupBy("behaviour")
            .agg(of("rows").alias("row_count"), of("user").alias("unique_users"),
                 of("game").alias("unique_games"))
            .where(F.col("row_count") > 0))
