"""Data-quality checks of the interaction log.

The log is dirty by nature (nulls, case and space variants of behaviours, repeated rows, plays
without purchases).  These operators count, separate, deduplicate and reconcile such rows; all
of them are single aggregates or equi-joins on (member, game) pairs, so a hot game never
concentrates in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.columns import PLAY, PURCHASE, behaviour_is
from playrank.runtime import broadcast_if_small

VALIDATION_RULES = (
    "null_user_id", "null_game_name", "null_behaviour", "null_value", "unknown_behaviour",
    "negative_value", "purchase_value_not_one", "untrimmed_text", "repeated_row",
    "play_without_purchase",
)

# Log rows that one task groups, which bounds its memory whatever the size of the log or of its files.
ROWS_PER_TASK = 500_000

# Leading or trailing white space, no-break and ideographic spaces included.
_UNTRIMMED = r"(?U)^\s|\s\z"


def _purchase_pairs(df: DataFrame) -> DataFrame:
    return (df.where(behaviour_is(PURCHASE) & F.col("user_id").isNotNull()
                     & F.col("game_name").isNotNull())
            .select("user_id", "game_name").distinct())


def orphan_play_rows(df: DataFrame) -> DataFrame:
    """Play rows (non-null member and game) with no purchase row of the same exact pair."""
    play = df.where(behaviour_is(PLAY) & F.col("user_id").isNotNull()
                    & F.col("game_name").isNotNull())
    return (play.join(_purchase_pairs(df), ["user_id", "game_name"], "left_anti")
            .select("user_id", "game_name", "value"))


def validate_interaction_log(df: DataFrame) -> DataFrame:
    """Per rule, the rows breaking it, beside the total row count; every rule is listed."""
    b = F.col("behaviour")
    v = F.col("value")

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    simple = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        flag(F.col("user_id").isNull()).alias("null_user_id"),
        flag(F.col("game_name").isNull()).alias("null_game_name"),
        flag(b.isNull()).alias("null_behaviour"),
        flag(v.isNull()).alias("null_value"),
        flag(b.isNotNull() & ~b.isin(PURCHASE, PLAY)).alias("unknown_behaviour"),
        flag(v < 0).alias("negative_value"),
        flag(behaviour_is(PURCHASE) & v.isNotNull() & (v != 1)).alias("purchase_value_not_one"),
        flag(F.col("user_id").rlike(_UNTRIMMED) | F.col("game_name").rlike(_UNTRIMMED))
        .alias("untrimmed_text"))
    # All rows of a (member, game) pair meet in one task, so both counts need a single shuffle.
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
    pair = ["user_id", "game_name"]
    by_pair = (df.select(*pair, "behaviour", "value").repartition(tasks, *pair)
               .groupBy(*pair, "behaviour", "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*pair).agg(F.sum(F.col("n") - 1).alias("copies"),
                                   F.sum(F.when(behaviour_is(PLAY), F.col("n"))).alias("plays"),
                                   F.count_if(behaviour_is(PURCHASE)).alias("purchases")))
    orphan = F.col("user_id").isNotNull() & F.col("game_name").isNotNull() & (F.col("purchases") == 0)
    grouped = by_pair.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("repeated_row"),
        F.coalesce(F.sum(F.when(orphan, F.col("plays"))), F.lit(0)).cast("long").alias("play_without_purchase"))
    wide = simple.crossJoin(grouped)  # two one-row aggregates
    stacked = wide.unpivot(["total_rows"], list(VALIDATION_RULES), "rule", "violations")
    return stacked.select("rule", F.col("violations").cast("long"), "total_rows")


def quarantine_reason() -> F.Column:
    """The first failed check of a row, or null for a clean row."""
    b = F.col("behaviour")
    v = F.col("value")
    return (F.when(F.col("user_id").isNull(), "null_user_id")
            .when(F.col("game_name").isNull(), "null_game_name")
            .when(v.isNull(), "null_value")
            .when(b.isNull() | ~b.isin(PURCHASE, PLAY), "bad_behaviour")
            .when(v < 0, "negative_value")
            .when((b == PURCHASE) & (v != 1), "purchase_value_not_one"))


def quarantine_invalid_interactions(df: DataFrame, out_dir: str | None = None,
                                    overwrite: bool = False):
    """Split the log into (clean, quarantined); quarantined rows carry a ``reason``.

    With ``out_dir`` both sides are written in one pass over the input, partitioned by
    ``status``: the clean log under ``out_dir/status=clean`` and the quarantine (with reasons)
    under ``out_dir/status=quarantined``; an existing ``out_dir`` is refused unless
    ``overwrite``.  Returns the two sides as DataFrames.
    """
    cols = ["user_id", "game_name", "behaviour", "value"]
    tagged = df.select(*cols, quarantine_reason().alias("reason"))
    if out_dir is not None:
        status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
        (tagged.withColumn("status", status).write
         .mode("overwrite" if overwrite else "errorifexists")
         .partitionBy("status").parquet(out_dir))
        tagged = df.sparkSession.read.parquet(out_dir)
    return (tagged.where(F.col("reason").isNull()).select(*cols),
            tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"))


def deduplicate_play_pairs(df: DataFrame) -> DataFrame:
    """One row per (member, game) of the play rows: identical rows once, hours summed."""
    play = df.where(behaviour_is(PLAY) & F.col("user_id").isNotNull()
                    & F.col("game_name").isNotNull() & F.col("value").isNotNull())
    distinct_rows = play.groupBy("user_id", "game_name", "value").agg(
        F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("user_id", "game_name").agg(
        F.sum(F.col("value").cast("double")).alias("hours"),
        F.count(F.lit(1)).alias("source_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("dropped_repeats"))


def trim_text(c: F.Column) -> F.Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def _fold(c: F.Column) -> F.Column:
    """Trim Unicode white space at both ends and lower-case each character by itself.

    ``lower`` treats two capitals specially: a sigma by its place in the word, and a dotted I as two
    characters.  They are replaced first.
    """
    return F.lower(F.translate(trim_text(c), "\u03a3\u0130", "\u03c3i"))


def unknown_catalog_titles(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Logged titles with no exact catalogue match, with the nearest catalogue id, if any.

    The near match is the smallest ``game_id`` whose name equals the title after trimming and
    lower-casing both.  Both catalogue lookups are broadcast when the catalogue's size allows.
    """
    titles = (log.where(F.col("game_name").isNotNull())
              .groupBy("game_name").agg(F.count(F.lit(1)).alias("rows")))
    names = catalog.select(F.col("game_name").alias("_name")).distinct()
    unknown = titles.join(broadcast_if_small(names), titles.game_name == names._name, "left_anti")
    folded = (catalog.groupBy(_fold(F.col("game_name")).alias("_key"))
              .agg(F.min("game_id").alias("near_match_game_id")))
    return (unknown.join(broadcast_if_small(folded), _fold(unknown.game_name) == folded._key, "left")
            .select("game_name", "rows", "near_match_game_id"))


def repair_interaction_log(log: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write the log with repaired ids, titles and behaviours to ``path``; returns the stored table.

    Member ids are trimmed, behaviours trimmed and lower-cased.  A title that isn't in the catalogue becomes
    the catalogue's title that equals it once both are trimmed and lower-cased (of several, that with the
    smallest ``game_id``); without one it stays.  Every row stays, nulls stay null, and ``repaired`` tells
    whether any text changed.  Repairing the result again changes nothing.
    """
    names = catalog.where(F.col("game_name").isNotNull())
    exact = names.select(F.col("game_name").alias("_exact")).distinct()
    close = names.groupBy(_fold(F.col("game_name")).alias("_key")).agg(F.min_by("game_name", "game_id").alias("_close"))
    found = (log.join(broadcast_if_small(exact), F.col("game_name") == F.col("_exact"), "left")
             .join(broadcast_if_small(close), _fold(F.col("game_name")) == F.col("_key"), "left"))
    texts = {"user_id": trim_text(F.col("user_id")), "game_name": F.coalesce("_exact", "_close", "game_name"),
             "behaviour": _fold(F.col("behaviour"))}
    same = [F.col(name).eqNullSafe(new) for name, new in texts.items()]
    found.select(*(new.alias(name) for name, new in texts.items()), "value",
                 (~(same[0] & same[1] & same[2])).alias("repaired")).write.parquet(path)
    return log.sparkSession.read.parquet(path)


def purchase_play_conversion(df: DataFrame) -> DataFrame:
    """Per game: buyers, players, buyers who also played and the conversion percentage."""
    rows = df.where(F.col("user_id").isNotNull() & F.col("game_name").isNotNull()
                    & F.col("behaviour").isin(PURCHASE, PLAY))
    per_member = rows.groupBy("game_name", "user_id").agg(
        F.max(behaviour_is(PURCHASE).cast("int")).alias("bought"),
        F.max(behaviour_is(PLAY).cast("int")).alias("played"))
    per_game = per_member.groupBy("game_name").agg(
        F.sum("bought").cast("long").alias("buyers"),
        F.sum("played").cast("long").alias("players"),
        F.sum(F.col("bought") * F.col("played")).cast("long").alias("played_buyers"))
    return per_game.withColumn(
        "conversion_pct",
        F.try_divide(F.col("played_buyers") * 100.0, F.col("buyers").cast("double")))


def cold_start_requests_report(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests by member status ('anonymous', 'known' to the log, else 'cold').

    ``invalid_size`` counts requests asking for fewer than one item (null means the default).
    """
    known = log.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_known")).distinct()
    tagged = requests.join(known, requests.user_id == known._known, "left")
    status = (F.when(F.col("user_id").isNull(), "anonymous")
              .when(F.col("_known").isNotNull(), "known").otherwise("cold"))
    return (tagged.groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("max_items") < 1, 1).otherwise(0)).cast("long")
                 .alias("invalid_size")))
