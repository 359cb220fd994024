"""What a retraining changed in the members' lists, for stores that keep the lists elsewhere."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.operators.model import FactorModel
from playrank.operators.prepare import IdDictionaries
from playrank.operators.recommend import publish_user_recommendations
from playrank.runtime import names_in, read_note, write_note

#: A list entry is known by its labels, as indices change when dictionaries are fitted anew.
ENTRY = ("user_id", "game_name")


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The entries whose rank differs between two sets of decoded lists (user_idx, user_id, game_idx, game_name, rank):
    ``change`` is 'added', 'removed' or 'moved', with ``old_rank`` and ``new_rank``.  Indices are the
    new lists' where an entry is in both."""
    side = lambda lists, name: lists.select(*ENTRY, F.struct(F.lit(name == "new").alias("new"), "user_idx", "game_idx").alias("ids"),
                                            *(F.when(F.lit(name == n), F.col("rank")).alias(f"{n}_rank") for n in ("old", "new")))
    # One aggregate compares both, with null labels as equals.
    both = side(old, "old").unionByName(side(new, "new")).groupBy(*ENTRY).agg(
        F.max("ids").alias("ids"), F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
    change = F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "removed").otherwise("moved")
    return both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).select(
        "ids.user_idx", "user_id", "ids.game_idx", "game_name", change.alias("change"), "old_rank", "new_rank")


def apply_changes(lists: DataFrame, changes: DataFrame) -> DataFrame:
    """Lists (user_id, game_name, rank) with published changes applied to them."""
    entries = lists.select(*ENTRY, "rank", F.lit(False).alias("newer")).unionByName(
        changes.select(*ENTRY, F.col("new_rank").alias("rank"), F.lit(True).alias("newer")))
    return entries.groupBy(*ENTRY).agg(F.max_by("rank", "newer").alias("rank")).where("rank IS NOT NULL")


def publish_changes(model: FactorModel, dicts: IdDictionaries, folder: str, k: int = 10) -> DataFrame:
    """Write the top-``k`` lists of a retrained model below ``folder`` and what changed in them since the last
    call; returns the changes.  Against an empty folder every entry is 'added'.  A call that stops halfway leaves
    the last published lists in force."""
    spark = model.user_factors.sparkSession
    data = f"{folder.rstrip('/')}/data/{uuid.uuid4().hex}"
    publish_user_recommendations(model, dicts, k=k).write.parquet(f"{data}/lists")
    new = spark.read.parquet(f"{data}/lists")
    number = max(names_in(spark, f"{folder}/published"), default="0")
    last = read_note(spark, f"{folder}/published/{number}")
    old = spark.read.parquet(last["lists"]) if last else new.limit(0)
    recommendation_changes(old, new).write.parquet(f"{data}/changes")
    write_note(spark, f"{folder}/published/{int(number) + 1:012d}", {"lists": f"{data}/lists", "changes": f"{data}/changes"})
    return spark.read.parquet(f"{data}/changes")
