"""Preparation of interaction rows for factor-model training.

Filters, the log-scaled rating, capping, frequency-ordered id dictionaries, dictionary lookups
and the reproducible train/test split.

Id dictionaries are tables, not driver-side vocabularies: labels are counted with a partial
aggregate, globally sorted by (count desc, label asc) with a range-partitioned sort, and given
dense indices from per-partition row positions plus partition offsets.  Only the offsets (one
row per partition) are small enough to broadcast, so the dictionaries scale with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.functions.columns import (
    PLAY,
    PURCHASE,
    behaviour_is,
    cap_above,
    ln_one_plus,
    split_label,
)
from playrank.runtime import BROADCAST_MAX_ROWS, materialize

BASE_COLS = ("user_id", "game_name", "value")


def filter_behaviour(df: DataFrame, behaviour: str, cols=BASE_COLS,
                     behaviour_col: str = "behaviour") -> DataFrame:
    """Rows whose behaviour equals ``behaviour`` exactly, projected to ``cols``."""
    return df.where(behaviour_is(behaviour, behaviour_col)).select(*cols)


def filter_play(df: DataFrame, cols=BASE_COLS) -> DataFrame:
    """The play rows (behaviour exactly 'play'): member, game and hours."""
    return filter_behaviour(df, PLAY, cols)


def filter_purchase(df: DataFrame, cols=BASE_COLS) -> DataFrame:
    """The purchase rows (behaviour exactly 'purchase'), the input of binary feedback."""
    return filter_behaviour(df, PURCHASE, cols)


def log_transform(df: DataFrame, col: str = "value", out: str = "log_hours") -> DataFrame:
    """Add ``out = ln(1 + col)`` as double (null for null or values at most -1)."""
    return df.withColumn(out, ln_one_plus(col))


def cap_values(df: DataFrame, col: str = "value", cap: float = 200.0,
               out: str = "value_capped") -> DataFrame:
    """Add ``out``, the smaller of ``col`` and ``cap`` as double; null stays null."""
    return df.withColumn(out, cap_above(col, cap))


# ---------------------------------------------------------------------------------------------
# Id dictionaries
# ---------------------------------------------------------------------------------------------

@dataclass
class Dictionary:
    """A dense label dictionary: ``table`` has (label, idx, row_count); ``size`` labels.

    Index ``size`` is reserved for null and unseen labels.
    """

    table: DataFrame
    size: int

    def labels(self, idx_col: str, label_col: str) -> DataFrame:
        return self.table.select(F.col("idx").alias(idx_col), F.col("label").alias(label_col))


@dataclass
class IdDictionaries:
    """The member and game dictionaries fitted on one set of rows."""

    users: Dictionary
    games: Dictionary


def dense_rank_table(counts: DataFrame, order_cols, idx_col: str = "idx",
                     with_size: bool = False):
    """Give the rows of ``counts`` dense 0-based positions in ``order_cols`` order.

    The global sort range-partitions the rows; each row's position is its partition's offset
    plus its place in the partition.  The sorted rows, with their partition and position
    columns, are written once as a table in the run folder, so positions and offsets come from
    exactly the same partitioning however often the result is read.
    With ``with_size`` returns ``(table, number_of_rows)``.
    """
    ordered = counts.orderBy(*order_cols).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    ordered = materialize(ordered, "ranked")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so the running sum may use one task.
    offsets = sizes.select(
        "_part", "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    in_part = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    table = (ordered.join(F.broadcast(offsets.drop("_n")), "_part")
             .withColumn(idx_col, (F.col("_offset") + in_part).cast("int"))
             .drop("_part", "_mid", "_offset"))
    if not with_size:
        return table
    size = offsets.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    return table, int(size)


def build_dictionary(df: DataFrame, label_col: str) -> Dictionary:
    """Frequency-ordered dictionary of the non-null values of ``label_col``.

    More rows first; equal counts by ascending code-point order of the label (Spark compares
    strings by their UTF-8 bytes, which is code-point order).
    """
    counts = (df.where(F.col(label_col).isNotNull())
              .groupBy(F.col(label_col).alias("label"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    table, size = dense_rank_table(counts, [F.desc("row_count"), F.asc("label")], with_size=True)
    return Dictionary(table.select("label", "idx", "row_count"), size)


def encode_ids(df: DataFrame, user_col: str = "user_id",
               game_col: str = "game_name") -> IdDictionaries:
    """Fit the member and game dictionaries on ``df`` (usually the play rows).

    Both are built from one scan and one ranking pass: every row contributes a (kind, label)
    entry per id, the entries are counted with a partial aggregate and ranked by
    (kind, count desc, label), and each kind's indices start at 0.
    """
    entries = df.select(F.explode(F.array(
        F.struct(F.lit("game").alias("kind"), F.col(game_col).alias("label")),
        F.struct(F.lit("user").alias("kind"), F.col(user_col).alias("label")))).alias("e"))
    counts = (entries.select("e.kind", "e.label").where(F.col("label").isNotNull())
              .groupBy("kind", "label").agg(F.count(F.lit(1)).alias("row_count")))
    ranked = dense_rank_table(counts, [F.asc("kind"), F.desc("row_count"), F.asc("label")],
                              "_pos")
    sizes = {r["kind"]: int(r["n"]) for r in ranked.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n_games, n_users = sizes.get("game", 0), sizes.get("user", 0)

    def part(kind, start):
        return (ranked.where(F.col("kind") == kind)
                .select("label", (F.col("_pos") - F.lit(start)).cast("int").alias("idx"),
                        "row_count"))

    return IdDictionaries(Dictionary(part("user", n_games), n_users),
                          Dictionary(part("game", 0), n_games))


def dictionary_rows(dicts: IdDictionaries) -> DataFrame:
    """Both dictionaries as one table (kind, label, idx, row_count)."""
    return (dicts.users.table.select(F.lit("user").alias("kind"), "label", "idx", "row_count")
            .unionByName(
                dicts.games.table.select(F.lit("game").alias("kind"), "label", "idx", "row_count")))


def lookup_index(df: DataFrame, dictionary: Dictionary, label_col: str,
                 idx_col: str) -> DataFrame:
    """Add ``idx_col``: the dictionary index of ``label_col``; null and unseen get ``size``.

    A dictionary of bounded size is broadcast, so a hot label (one game may hold a large share
    of all rows) never concentrates in one shuffle partition; a larger one is joined with a
    shuffle, where adaptive execution splits skewed partitions.
    """
    lookup = dictionary.table.select(F.col("label").alias("_label"), F.col("idx").alias("_idx"))
    if dictionary.size <= BROADCAST_MAX_ROWS:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, df[label_col] == lookup["_label"], "left")
    return (joined.withColumn(idx_col, F.coalesce(F.col("_idx"), F.lit(dictionary.size)).cast("int"))
            .drop("_label", "_idx"))


def apply_encoding(df: DataFrame, dicts: IdDictionaries, user_col: str = "user_id",
                   game_col: str = "game_name", user_idx: str = "user_idx",
                   game_idx: str = "game_idx") -> DataFrame:
    """Add ``user_idx`` and ``game_idx`` from fitted dictionaries (reserved index if unseen)."""
    out = lookup_index(df, dicts.users, user_col, user_idx)
    return lookup_index(out, dicts.games, game_col, game_idx)


def extract_labels(encoded: DataFrame, user_col: str = "user_id", game_col: str = "game_name",
                   user_idx: str = "user_idx", game_idx: str = "game_idx") -> DataFrame:
    """Index-to-label lookups of encoded rows as one table (kind, idx, label).

    The reserved index appears, with a null label, only when a null id occurs.
    """
    users = encoded.select(F.lit("user").alias("kind"), F.col(user_idx).alias("idx"),
                           F.col(user_col).alias("label")).distinct()
    games = encoded.select(F.lit("game").alias("kind"), F.col(game_idx).alias("idx"),
                           F.col(game_col).alias("label")).distinct()
    return users.unionByName(games)


# ---------------------------------------------------------------------------------------------
# Splitting
# ---------------------------------------------------------------------------------------------

def train_test_split(df: DataFrame, train_ratio: float = 0.8, seed: int = 42,
                     method: str = "hash", user_col: str = "user_id",
                     game_col: str = "game_name", split_col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test'.

    ``method="hash"`` (default) uses the portable md5 bucket of the (user, game) pair: the split
    is reproducible across engines and partitionings and keeps repeated pairs together.
    ``method="random"`` uses a seeded per-row uniform draw, whose membership depends on the
    input partitioning (as ``randomSplit`` does).
    """
    if method == "hash":
        label = split_label(user_col, game_col, seed, int(round(train_ratio * 100)))
    elif method == "random":
        label = F.when(F.rand(seed) < F.lit(train_ratio), F.lit("train")).otherwise(F.lit("test"))
    else:
        raise ValueError(f"unknown split method {method!r}")
    return df.withColumn(split_col, label)


def split_sides(df: DataFrame, split_col: str = "split"):
    """The (train, test) DataFrames of a split-labelled table."""
    return (df.where(F.col(split_col) == "train").drop(split_col),
            df.where(F.col(split_col) == "test").drop(split_col))


# ---------------------------------------------------------------------------------------------
# The whole preparation step
# ---------------------------------------------------------------------------------------------

def split_play_rows(interactions: DataFrame, seed: int = 42, train_ratio: float = 0.8) -> DataFrame:
    """Log-scaled play rows with their side of the split, for uses that need no indices."""
    return train_test_split(log_transform(filter_play(interactions)), train_ratio, seed)


PREPARED_COLS = ("user_id", "game_name", "value", "log_hours", "user_idx", "game_idx", "split")


def prepare_play_training_set(interactions: DataFrame, out_dir: str | None = None,
                              overwrite: bool = False, seed: int = 42,
                              train_ratio: float = 0.8, behaviour: str = PLAY):
    """Play rows -> log-scaled, encoded rows with a reproducible 80/20 split.

    Returns ``(prepared, dictionaries)``.  ``prepared`` has one row per input row of the given
    behaviour (repeats and nulls kept) with the columns of ``PREPARED_COLS``.  With ``out_dir``
    the train and test tables and both dictionaries are written below it
    (``train/``, ``test/``, ``user_dictionary/``, ``game_dictionary/``) and ``prepared`` is read
    back from the written tables, which also cuts the lineage.
    """
    rows = filter_behaviour(interactions, behaviour)
    dicts = encode_ids(rows)
    encoded = apply_encoding(log_transform(rows), dicts)
    prepared = train_test_split(encoded, train_ratio, seed).select(*PREPARED_COLS)
    if out_dir is None:
        return prepared, dicts
    mode = "overwrite" if overwrite else "errorifexists"
    # One pass writes both sides, partitioned by the split label.
    prepared.write.mode(mode).partitionBy("split").parquet(f"{out_dir}/encoded")
    dicts.users.table.write.mode(mode).parquet(f"{out_dir}/user_dictionary")
    dicts.games.table.write.mode(mode).parquet(f"{out_dir}/game_dictionary")
    spark = interactions.sparkSession
    # With its schema named, a table without any rows can be read too.
    stored = spark.read.schema(prepared.schema).parquet(f"{out_dir}/encoded").select(*PREPARED_COLS)
    users = spark.read.parquet(f"{out_dir}/user_dictionary")
    games = spark.read.parquet(f"{out_dir}/game_dictionary")
    return stored, IdDictionaries(Dictionary(users, dicts.users.size),
                                  Dictionary(games, dicts.games.size))
