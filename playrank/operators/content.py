"""Content features from the game catalogue: genre profiles and hybrid scoring.

The hybrid score blends a factor model with genre similarity:

    score(u, g) = w * (x_u . y_g) + (1 - w) * (p_u . c_g)

where ``x_u``, ``y_g`` are factor vectors, ``p_u`` is the member's unit-length genre profile
(share of hours per genre) and ``c_g`` the game's unit-length genre indicator.  That is one dot
product of concatenated vectors, so ranking reuses the exact blocked top-k scorer; catalogue
games without factors (never played in training) still score through their genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.columns import PLAY, behaviour_is
from playrank.operators.model import FactorModel
from playrank.operators.prepare import dense_rank_table
from playrank.operators.topk import top_k_dot
from playrank.runtime import broadcast_if_small, materialize


def catalogue_by_name(catalog: DataFrame) -> DataFrame:
    """One catalogue row per title: the one with the smallest game_id (game_name, game_id, genres)."""
    return catalog.groupBy("game_name").agg(
        F.min("game_id").alias("game_id"),
        F.min_by("genres", "game_id").alias("genres"))


def user_genre_profiles(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (member, genre): play hours and their share of the member's matched hours.

    Play rows with a member, positive hours and an exact catalogue title count; every distinct
    genre of the game receives the row's full hours, so a member's shares may exceed 1 in sum.
    """
    play = log.where(behaviour_is(PLAY) & F.col("user_id").isNotNull() & (F.col("value") > 0))
    games = catalogue_by_name(catalog)
    matched = play.join(broadcast_if_small(games), "game_name", "inner").select(
        "user_id", F.col("value").cast("double").alias("v"), "genres")
    totals = matched.groupBy("user_id").agg(F.sum("v").alias("_total"))
    per_genre = (matched.select("user_id", "v", F.explode(F.array_distinct("genres")).alias("genre"))
                 .where(F.col("genre").isNotNull())
                 .groupBy("user_id", "genre").agg(F.sum("v").alias("hours")))
    return (per_genre.join(totals, "user_id", "inner")
            .where(F.col("hours") > 0)
            .select("user_id", "genre", "hours", (F.col("hours") / F.col("_total")).alias("share")))


def _unit(rows: DataFrame, out: str, vec: F.Column) -> DataFrame:
    """Add ``vec`` scaled to length 1 as column ``out``; its length is computed once for a row."""
    norm = F.sqrt(F.aggregate(out, F.lit(0.0), lambda acc, x: acc + x * x))
    return (rows.withColumn(out, vec).withColumn("_norm", norm)
            .withColumn(out, F.when(F.col("_norm") > 0, F.transform(out, lambda x: x / F.col("_norm")))
                        .otherwise(F.col(out))).drop("_norm"))


def hybrid_content_scores(model: FactorModel, user_labels: DataFrame, game_labels: DataFrame,
                          profiles: DataFrame, catalog: DataFrame, k: int = 10,
                          model_weight: float = 0.5) -> DataFrame:
    """Top-``k`` catalogue games per member by the blended score.

    ``user_labels`` maps (user_idx, user_id) and ``game_labels`` (game_idx, game_name) for the
    model's indices (the dictionaries fitted on the play rows); ``profiles`` is
    :func:`user_genre_profiles`.  Members need factors or a genre profile; every catalogue
    title is a candidate.  Returns
    (user_id, rank, game_id, game_name, score).
    """
    games = catalogue_by_name(catalog)
    games = dense_rank_table(games, [F.asc("game_id")], "gpos")
    genres = (games.select(F.explode("genres").alias("g")).where(F.col("g").isNotNull())
              .distinct().orderBy("g"))
    vocab = [r["g"] for r in genres.collect()]
    # One constant for all genres, so the plan doesn't grow with them.
    places = F.lit(vocab) if vocab else F.array().cast("array<string>")
    rank = int(model.params.get("rank") or
               model.item_factors.select(F.size("features")).first()[0])
    wm, wc = float(model_weight) ** 0.5, float(1.0 - model_weight) ** 0.5
    zeros_f = F.array_repeat(F.lit(0.0), rank)
    zeros_g = F.array_repeat(F.lit(0.0), len(vocab))

    vectors = _unit(games, "_g", F.transform(places, lambda g: F.when(F.array_contains("genres", g), 1.0).otherwise(0.0)))
    item = (vectors.join(broadcast_if_small(game_labels), "game_name", "left")
            .join(broadcast_if_small(model.item_factors.withColumnRenamed("id", "game_idx")),
                  "game_idx", "left")
            .select(F.col("gpos").alias("id"),
                    F.concat(F.transform(F.coalesce(F.col("features").cast("array<double>"),
                                                    zeros_f), lambda x: x * wm),
                             F.transform(F.coalesce("_g", zeros_g), lambda x: x * wc))
                    .cast("array<float>").alias("features")))

    shares = profiles.groupBy("user_id").agg(F.map_from_entries(
        F.collect_list(F.struct("genre", "share"))).alias("_m"))
    shares = _unit(shares, "_g", F.transform(places, lambda g: F.coalesce(F.col("_m")[g], F.lit(0.0))))
    # Every member with factors or a genre profile has play rows, so the member dictionary
    # (user_labels) indexes them all; members with neither are left out.
    factors = model.user_factors.withColumnRenamed("id", "user_idx")
    members = (user_labels.join(factors, "user_idx", "left").join(shares, "user_id", "left")
               .where(F.col("features").isNotNull() | F.col("_m").isNotNull()))
    user = members.select(
        F.col("user_idx").alias("id"),
        F.concat(F.transform(F.coalesce(F.col("features").cast("array<double>"), zeros_f),
                             lambda x: x * wm),
                 F.transform(F.coalesce("_g", zeros_g), lambda x: x * wc))
        .cast("array<float>").alias("features"))
    # Both vector tables are written once: the scorer reads each several times, and the member
    # vectors come from a pass over the whole log.
    top = top_k_dot(materialize(user, "hybrid-members"), materialize(item, "hybrid-games"), k)
    return (top.join(user_labels.select(F.col("user_idx").alias("q_id"), "user_id"), "q_id")
            .join(broadcast_if_small(games.select(F.col("gpos").alias("c_id"), "game_id",
                                                  "game_name")), "c_id")
            .select("user_id", "rank", "game_id", "game_name", "score"))
