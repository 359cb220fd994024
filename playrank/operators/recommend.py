"""Top-N recommendation from a factor model: lists, audiences, lookups and diagnostics.

All-pairs scoring goes through :func:`playrank.operators.topk.top_k_dot`; single-member or
single-game lookups filter the factor table first, so only that key is scored.  Labels are
restored with joins to the id dictionaries; the reserved index (null and unseen ids) has no
dictionary row and decodes to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.functions.columns import PLAY, behaviour_is
from playrank.operators.model import FactorModel, load_bundle, predict
from playrank.operators.prepare import (
    Dictionary,
    IdDictionaries,
    apply_encoding,
    dense_rank_table,
    log_transform,
)
from playrank.operators.approx_topk import approx_top_k
from playrank.operators.topk import list_entries, top_k_dot, top_k_lists
from playrank.runtime import BROADCAST_MAX_ROWS, fits_broadcast, write_note


def _labels(d: Dictionary, idx_col: str, label_col: str) -> DataFrame:
    """Index-to-label lookup, broadcast when the dictionary's (known) size allows."""
    t = d.labels(idx_col, label_col)
    return F.broadcast(t) if d.size <= BROADCAST_MAX_ROWS else t


def user_top_k(model: FactorModel, k: int = 10, exclude: DataFrame | None = None) -> DataFrame:
    """Flat member lists: (user_idx, game_idx, rank, predicted_score float)."""
    top = top_k_dot(model.user_factors, model.item_factors, k, exclude=exclude,
                    exclude_query="user_idx", exclude_candidate="game_idx")
    return top.select(F.col("q_id").alias("user_idx"), F.col("c_id").alias("game_idx"),
                      "rank", F.col("score").cast("float").alias("predicted_score"))


def item_top_k(model: FactorModel, k: int = 10) -> DataFrame:
    """Flat game audiences: (game_idx, user_idx, rank, predicted_score float)."""
    top = top_k_dot(model.item_factors, model.user_factors, k)
    return top.select(F.col("q_id").alias("game_idx"), F.col("c_id").alias("user_idx"),
                      "rank", F.col("score").cast("float").alias("predicted_score"))


def _nested(query: DataFrame, candidates: DataFrame, k: int, key: str, other: str) -> DataFrame:
    return top_k_lists(query, candidates, k).select(
        F.col("q_id").alias(key), list_entries(other, "rating").alias("recommendations"))


def recommend_for_all_users(model: FactorModel, k: int = 10) -> DataFrame:
    """Nested lists per trained member: (user_idx, recommendations array<(game_idx, rating)>)."""
    return _nested(model.user_factors, model.item_factors, k, "user_idx", "game_idx")


def recommend_for_all_items(model: FactorModel, k: int = 10) -> DataFrame:
    """Nested audiences per trained game: (game_idx, recommendations array<(user_idx, rating)>)."""
    return _nested(model.item_factors, model.user_factors, k, "game_idx", "user_idx")


def approx_recommend_for_all_users(model: FactorModel, report_path: str, k: int = 10, share: float = 0.98) -> DataFrame:
    """Near-best lists per member, without scoring every game: (user_idx, rank, game_idx, predicted_score).

    The measured share of the true best games in them, at least ``share``, is written as JSON to ``report_path``.
    """
    top, report = approx_top_k(model.user_factors, model.item_factors, k, share)
    write_note(top.sparkSession, report_path, report)
    return top.select(F.col("q_id").alias("user_idx"), "rank", F.col("c_id").alias("game_idx"),
                      F.col("score").cast("float").alias("predicted_score"))


def similar_games(model: FactorModel, dicts: IdDictionaries, k: int = 10) -> DataFrame:
    """For each trained game the ``k`` others with the smallest angle to its vector.

    ``similarity`` is the cosine, rounded to 8 decimals; ties go to the smaller index.  A vector of zeros has
    the similarity 0 to all.  Returns (game_idx, game_name, rank, similar_game_idx, similar_game_name, similarity).
    """
    vectors = model.item_factors.select("id", F.col("features").cast("array<double>").alias("f"))
    length = F.sqrt(F.aggregate("f", F.lit(0.0), lambda total, x: total + x * x))
    unit = vectors.withColumn("l", length).select("id", F.transform("f", lambda x: F.when(F.col("l") > 0, x / F.col("l")).otherwise(0.0)).alias("features"))
    itself = unit.select(F.col("id").alias("q_id"), F.col("id").alias("c_id"))
    top = top_k_dot(unit, unit, k, exclude=itself, decimals=8)
    return (top.join(_labels(dicts.games, "q_id", "game_name"), "q_id", "left")
            .join(_labels(dicts.games, "c_id", "similar_game_name"), "c_id", "left")
            .select(F.col("q_id").alias("game_idx"), "game_name", "rank", F.col("c_id").alias("similar_game_idx"),
                    "similar_game_name", F.col("score").alias("similarity")))


def flatten_recommendations(nested: DataFrame, key: str, other: str) -> DataFrame:
    """One row per list entry with its 1-based rank; ``rating`` becomes ``predicted_score``."""
    return (nested.select(key, F.posexplode("recommendations").alias("pos", "e"))
            .select(key, F.col(f"e.{other}").alias(other), (F.col("pos") + 1).alias("rank"),
                    F.col("e.rating").alias("predicted_score")))


def decode(flat: DataFrame, dicts: IdDictionaries) -> DataFrame:
    """Add ``user_id`` and ``game_name`` labels to rows holding user_idx and game_idx."""
    return (flat.join(_labels(dicts.games, "game_idx", "game_name"), "game_idx", "left")
            .join(_labels(dicts.users, "user_idx", "user_id"), "user_idx", "left"))


# CSV dialect of exported lists: header row, '"' quoting with doubled quotes, text kept as is.
_CSV_EXPORT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read lists exported by :func:`publish_user_recommendations` or :func:`publish_game_audiences`."""
    return spark.read.schema(schema).options(**_CSV_EXPORT).csv(path)


def _write_csv(df: DataFrame, path: str, overwrite: bool) -> DataFrame:
    """Export ``df`` as CSV with a header; returns the export read back with ``df``'s schema."""
    df.write.mode("overwrite" if overwrite else "errorifexists").options(**_CSV_EXPORT).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema)


def publish_user_recommendations(model: FactorModel, dicts: IdDictionaries, path: str | None = None,
                                 k: int = 10, overwrite: bool = False) -> DataFrame:
    """Decoded top-``k`` lists per member, exported as CSV with a header when ``path`` is set."""
    out = decode(user_top_k(model, k), dicts).select(
        "user_idx", "user_id", "game_idx", "game_name", "rank", "predicted_score")
    if path is None:
        return out
    return _write_csv(out, path, overwrite)


def publish_game_audiences(model: FactorModel, dicts: IdDictionaries, path: str | None = None,
                           k: int = 10, overwrite: bool = False) -> DataFrame:
    """Decoded top-``k`` audiences per game, exported as CSV with a header when ``path`` is set."""
    out = decode(item_top_k(model, k), dicts).select(
        "game_idx", "game_name", "user_idx", "user_id", "rank", "predicted_score")
    if path is None:
        return out
    return _write_csv(out, path, overwrite)


def score_new_rows(rows: DataFrame, path: str) -> DataFrame:
    """Score play rows logged after training with the model and dictionaries saved at ``path``.

    Adds ``user_idx``, ``game_idx``, ``log_hours`` and ``prediction`` to rows with ``user_id``,
    ``game_name`` and ``value``.  Nothing is refitted, so a row's result does not depend on the
    other rows; rows whose member or game was not trained are dropped.
    """
    model, dicts = load_bundle(rows.sparkSession, path)
    return predict(model, log_transform(apply_encoding(rows, dicts)))


def recommendations_for_user(model: FactorModel, dicts: IdDictionaries, user_id: str,
                             k: int = 10) -> DataFrame:
    """One member's best games: (rank, game_name, predicted_score); unknown ids give no rows."""
    idx = dicts.users.table.where(F.col("label") == F.lit(user_id)).select(F.col("idx").alias("id"))
    one = model.user_factors.join(idx, "id", "left_semi")
    top = top_k_dot(one, model.item_factors, k)
    return (top.join(_labels(dicts.games, "c_id", "game_name"), "c_id", "left")
            .select("rank", "game_name", F.col("score").cast("float").alias("predicted_score")))


def audience_for_item(model: FactorModel, dicts: IdDictionaries, game_name: str,
                      k: int = 10) -> DataFrame:
    """One game's best members: (rank, user_id, predicted_score); unknown titles give no rows."""
    idx = dicts.games.table.where(F.col("label") == F.lit(game_name)).select(F.col("idx").alias("id"))
    one = model.item_factors.join(idx, "id", "left_semi")
    top = top_k_dot(one, model.user_factors, k)
    return (top.join(_labels(dicts.users, "c_id", "user_id"), "c_id", "left")
            .select("rank", "user_id", F.col("score").cast("float").alias("predicted_score")))


def most_recommended_items(flat_user_lists: DataFrame, dicts: IdDictionaries,
                           n: int = 15) -> DataFrame:
    """The ``n`` games in the most member lists: (rank, game_idx, game_name, times_recommended)."""
    counts = flat_user_lists.groupBy("game_idx").agg(F.count(F.lit(1)).alias("times_recommended"))
    order = [F.desc("times_recommended"), F.asc("game_idx")]
    top = counts.orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "game_idx", "times_recommended")
    # Only ``n`` rows need names: they are broadcast to the dictionary, and their names back to them.
    names = dicts.games.labels("game_idx", "game_name").join(F.broadcast(ranked), "game_idx", "left_semi")
    return (ranked.join(F.broadcast(names), "game_idx", "left")
            .select("rank", "game_idx", "game_name", "times_recommended"))


def recommend_unplayed_items(model: FactorModel, history: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` per member among games without a history row for that member.

    ``history`` holds (user_idx, game_idx) pairs, for example the training rows.
    Returns (user_idx, rank, game_idx, predicted_score).
    """
    played = history.select("user_idx", "game_idx").distinct()
    return user_top_k(model, k, exclude=played).select(
        "user_idx", "rank", "game_idx", "predicted_score")


# ---------------------------------------------------------------------------------------------
# Popularity fallback and request serving
# ---------------------------------------------------------------------------------------------

def popular_games(interactions: DataFrame) -> DataFrame:
    """Games of the play rows ranked by total hours: (rank, game_name).

    Each value is rounded to 2 decimals and summed exactly; ties by ascending title.  The
    ranking is the distributed sort-and-offsets ranking, so no task holds every title.
    """
    play = interactions.where(behaviour_is(PLAY) & F.col("game_name").isNotNull())
    totals = play.groupBy("game_name").agg(
        F.coalesce(F.sum(F.col("value").cast("decimal(20,2)")), F.lit(0)).alias("_total"))
    ranked = dense_rank_table(totals, [F.desc("_total"), F.asc("game_name")], "_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "game_name")


def _list_sizes(requests: DataFrame, default_items: int) -> DataFrame:
    return requests.withColumn("_n", F.coalesce(F.col("max_items"), F.lit(default_items)))


def _attach_popular(reqs: DataFrame, popular: DataFrame) -> DataFrame:
    """Give each request the first ``_n`` popular games, one row per rank."""
    sizes = reqs.agg(F.max("_n").alias("asked")).crossJoin(popular.agg(F.max("rank").alias("games"))).first()
    max_n = min(sizes["asked"] or 0, sizes["games"] or 0)
    head = popular.where(F.col("rank") <= max_n)
    if fits_broadcast(head, BROADCAST_MAX_ROWS):
        head = F.broadcast(head)
    # One row per place that both the request and the list have.
    places = F.slice(F.sequence(F.lit(1), F.greatest(F.least(F.col("_n"), F.lit(max_n)), F.lit(1))), 1, max_n)
    wanted = reqs.select("*", F.explode(places).alias("rank"))
    return wanted.join(head, "rank", "inner")


def popularity_fallback_for_cold_users(requests: DataFrame, known_users: DataFrame,
                                       popular: DataFrame, default_items: int = 10) -> DataFrame:
    """Popular lists for requests from members not in ``known_users`` (user_id column).

    Anonymous requests and requests for fewer than one item get no rows.
    Returns (request_id, user_id, rank, game_name).
    """
    known = known_users.select(F.col("user_id").alias("_k")).distinct()
    cold = (_list_sizes(requests, default_items)
            .where(F.col("user_id").isNotNull() & (F.col("_n") >= 1))
            .join(known, F.col("user_id") == known._k, "left_anti"))
    return _attach_popular(cold, popular).select("request_id", "user_id", "rank", "game_name")


def serve_recommendation_requests(requests: DataFrame, model: FactorModel, dicts: IdDictionaries,
                                  popular: DataFrame, default_items: int = 10,
                                  rejected_path: str | None = None, overwrite: bool = False):
    """Answer every request with a ranked list.

    Members with factors get their best games by model score (source 'model'); everyone else,
    anonymous requests included, gets the popular list (source 'popular', null score).
    Requests for fewer than one item are rejected with a reason, written to ``rejected_path``
    when set.  Returns ``(answers, rejected)``; answers have
    (request_id, rank, game_name, source, predicted_score).
    """
    sized = _list_sizes(requests, default_items)
    rejected = (sized.where(F.col("_n") < 1).drop("_n")
                .withColumn("reason", F.lit("max_items below 1")))
    valid = sized.where(F.col("_n") >= 1)
    users = _labels(dicts.users, "_uidx", "_label")
    trained = model.user_factors.select(F.col("id").alias("_uidx"))
    known = users.join(trained, "_uidx", "left_semi")
    tagged = valid.join(known, valid.user_id == known._label, "left")

    by_model = tagged.where(F.col("_uidx").isNotNull())
    max_n = by_model.agg(F.max("_n")).first()[0] or 0
    asking = by_model.groupBy(F.col("_uidx").alias("id")).agg(F.max("_n").alias("_longest"))
    answers = []
    if max_n > 0:
        # Each member's list is as long as the longest that they ask for.
        subset = model.user_factors.join(asking, "id")
        top = top_k_dot(subset, model.item_factors, int(max_n), size_col="_longest")
        scored = (by_model.join(top, by_model._uidx == top.q_id, "inner")
                  .where(F.col("rank") <= F.col("_n"))
                  .join(_labels(dicts.games, "c_id", "game_name"), "c_id", "left")
                  .select("request_id", "rank", "game_name", F.lit("model").alias("source"),
                          F.col("score").cast("float").alias("predicted_score")))
        answers.append(scored)
    fallback = _attach_popular(tagged.where(F.col("_uidx").isNull()), popular).select(
        "request_id", "rank", "game_name", F.lit("popular").alias("source"),
        F.lit(None).cast("float").alias("predicted_score"))
    answers.append(fallback)
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    if rejected_path is not None:
        rejected.write.mode("overwrite" if overwrite else "errorifexists").parquet(rejected_path)
        rejected = requests.sparkSession.read.parquet(rejected_path)
    return out, rejected
