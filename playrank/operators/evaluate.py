"""Held-out evaluation of factor models and of their top-N lists.

Every report is a one-row (or few-row) DataFrame.  Error metrics are single aggregates over the
scored rows; ranking metrics join each member's list entries to the member's held-out games by
(user_idx, game_idx), so no member's list or history is ever collected in one place.  Ratios
use ``try_divide`` and are null when their denominator is 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.columns import seconds_between
from playrank.operators.model import FactorModel, predict
from playrank.operators.sessions import current_sessions
from playrank.runtime import broadcast_if_small, materialize


def rmse_report(scored: DataFrame, label: str = "log_hours",
                prediction: str = "prediction") -> DataFrame:
    """(rmse, scored_rows) over rows with a non-null label; rmse null without rows."""
    rows = scored.where(F.col(label).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return rows.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                    F.count(F.lit(1)).alias("scored_rows"))


def model_rmse(model: FactorModel, test: DataFrame, label: str = "log_hours") -> DataFrame:
    """RMSE of the model over the test rows it can score (member and game both trained)."""
    return rmse_report(predict(model, test.where(F.col(label).isNotNull())), label)


def mean_baseline_rmse(train: DataFrame, test: DataFrame, label: str = "log_hours") -> DataFrame:
    """RMSE of predicting the mean training label for every labelled test row, cold rows included.

    Returns (train_mean, rmse, scored_rows).
    """
    mean = train.agg(F.avg(F.col(label).cast("double")).alias("train_mean"))
    rows = test.where(F.col(label).isNotNull())
    # The mean is a one-row aggregate, broadcast to every test row.
    joined = rows.crossJoin(F.broadcast(mean))
    err = F.col(label).cast("double") - F.col("train_mean")
    stats = joined.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                       F.count(F.lit(1)).alias("scored_rows"))
    return (mean.crossJoin(stats)
            .select("train_mean",
                    F.when(F.col("train_mean").isNotNull() & (F.col("scored_rows") > 0),
                           F.col("rmse")).alias("rmse"),
                    F.when(F.col("train_mean").isNotNull(), F.col("scored_rows"))
                    .otherwise(F.lit(0)).cast("long").alias("scored_rows")))


def compare_rmse(baseline: DataFrame, models: dict) -> DataFrame:
    """Baseline RMSE beside labelled model RMSEs, with each model's percentage improvement.

    ``baseline`` is the output of :func:`mean_baseline_rmse`; ``models`` maps a label to a
    :func:`rmse_report`.  Returns (model, rmse, scored_rows, improvement_pct): 0 for the
    baseline, null when either RMSE is null or the baseline RMSE is 0.
    """
    base = baseline.select(F.lit("mean_baseline").alias("model"), "rmse", "scored_rows")
    out = base
    for name, report in models.items():
        out = out.unionByName(report.select(F.lit(name).alias("model"), "rmse", "scored_rows"))
    b = baseline.select(F.col("rmse").alias("_b"))
    pct = F.try_divide((F.col("_b") - F.col("rmse")) * 100.0,
                       F.when(F.col("_b") != 0, F.col("_b")))
    return (out.crossJoin(b)  # one-row baseline
            .select("model", "rmse", F.col("scored_rows").cast("long").alias("scored_rows"),
                    F.when(F.col("model") == "mean_baseline",
                           F.when(F.col("_b").isNotNull() & (F.col("_b") != 0), F.lit(0.0)))
                    .otherwise(pct).alias("improvement_pct")))


#: Groups of test rows that are resampled together, and the number of resamples.
RESAMPLED_GROUPS, RESAMPLES = 1 << 16, 2000


def rmse_error_ranges(model: FactorModel, train: DataFrame, test: DataFrame, level: float = 0.95, seed: int = 42) -> DataFrame:
    """How far the two errors and the improvement of :func:`compare_rmse` could move by chance:
    (metric, estimate, lower, upper), with the ``level`` range over resamples of the test rows.

    The rows are read once and their squared errors summed in random groups, each row its own group in
    small tests.  A resample takes every group a Poisson-distributed number of times.  Without a value
    for a metric its three numbers are null.
    """
    mean = train.agg(F.avg("log_hours")).first()[0]
    labelled = materialize(test.where("log_hours IS NOT NULL").select("user_idx", "game_idx", "log_hours", F.monotonically_increasing_id().alias("row")), "labelled-rows")
    squared = lambda guess: F.pow(F.col("log_hours") - guess, F.lit(2.0))
    # Scored rows appear a second time with the model's error; the row number keeps them in one group.
    errors = labelled.select("row", F.lit(0).alias("side"), squared(F.lit(mean).cast("double")).alias("e")).unionByName(
        predict(model, labelled).select("row", F.lit(1).alias("side"), squared(F.col("prediction").cast("double")).alias("e")))
    of_side = lambda side, value: F.sum(F.when(F.col("side") == side, value).otherwise(0.0))
    groups = (errors.where("e IS NOT NULL").groupBy(F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(RESAMPLED_GROUPS)).alias("group"))
              .agg(*(of_side(i, v).alias(f"{n}{i}") for i in (0, 1) for n, v in (("n", F.lit(1.0)), ("e", F.col("e"))))))

    def resample(batches):
        sums = np.zeros((RESAMPLES + 1, 4))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                draws = np.random.default_rng([seed, int(part["group"].iloc[0])]).poisson(1.0, (RESAMPLES, len(part)))
                sums += np.vstack((np.ones(len(part)), draws)) @ part[["n0", "e0", "n1", "e1"]].to_numpy()
        yield pd.DataFrame(sums, columns=["n0", "e0", "n1", "e1"]).assign(resample=np.arange(RESAMPLES + 1))

    # The zeros stand for a test without any rows.
    zeros = train.sparkSession.range(RESAMPLES + 1).selectExpr("0D AS n0", "0D AS e0", "0D AS n1", "0D AS e1", "int(id) AS resample")
    sums = groups.mapInPandas(resample, zeros.schema).union(zeros).groupBy("resample").agg(
        *(F.sum(c).alias(c) for c in ("n0", "e0", "n1", "e1")))
    base, fitted = (F.sqrt(F.try_divide(f"e{i}", f"n{i}")) for i in (0, 1))
    metrics = {"mean_baseline_rmse": base, "model_rmse": fitted, "improvement_pct": F.try_divide((base - fitted) * 100.0, base)}
    values = sums.select("resample", F.explode(F.array(*(F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in metrics.items()))).alias("m"))
    drawn = F.when(F.col("resample") > 0, F.col("m.value"))
    edge = lambda share: F.percentile(drawn, F.lit(share))
    found = values.groupBy("m.metric").agg(F.max(F.when(F.col("resample") == 0, F.col("m.value"))).alias("estimate"),
                                           edge((1 - level) / 2).alias("lower"), edge((1 + level) / 2).alias("upper"))
    known = lambda c: F.when(F.col("estimate").isNotNull(), F.col(c)).alias(c)
    return found.select("metric", "estimate", known("lower"), known("upper"))


def coverage_report(prepared: DataFrame, flat_user_lists: DataFrame) -> DataFrame:
    """Catalogue and member coverage of the lists; denominators count all encoded play rows."""
    totals = prepared.agg(F.count_distinct(F.struct("game_idx")).alias("total_games"),
                          F.count_distinct(F.struct("user_idx")).alias("total_users"))
    covered = flat_user_lists.agg(F.count_distinct("game_idx").alias("recommended_games"),
                                  F.count_distinct("user_idx").alias("covered_users"))
    both = totals.crossJoin(covered)  # two one-row aggregates
    return both.select(
        "total_games", "recommended_games",
        F.try_divide(F.col("recommended_games") * 100.0, F.col("total_games").cast("double"))
        .alias("catalogue_coverage_pct"),
        "total_users", "covered_users",
        F.try_divide(F.col("covered_users") * 100.0, F.col("total_users").cast("double"))
        .alias("user_coverage_pct"))


def _relevant(test: DataFrame, trained_users: DataFrame) -> DataFrame:
    """Distinct held-out (user_idx, game_idx) of trained members."""
    return (test.select("user_idx", "game_idx").distinct()
            .join(trained_users.select(F.col("id").alias("user_idx")), "user_idx", "left_semi"))


def precision_at_k(flat_user_lists: DataFrame, test: DataFrame, trained_users: DataFrame,
                   k: int = 10) -> DataFrame:
    """Mean precision@k over trained members with at least one held-out game."""
    rel = _relevant(test, trained_users)
    users = rel.select("user_idx").distinct()
    hits = (flat_user_lists.where(F.col("rank") <= k).select("user_idx", "game_idx")
            .join(rel, ["user_idx", "game_idx"], "inner")
            .groupBy("user_idx").agg(F.count(F.lit(1)).alias("hits")))
    per_user = users.join(hits, "user_idx", "left").select(
        (F.coalesce("hits", F.lit(0)) / F.lit(float(k))).alias("p"))
    return per_user.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("users"),
                        F.avg("p").alias("precision_at_k"))


def ndcg_at_k(flat_user_lists: DataFrame, test: DataFrame, trained_users: DataFrame,
              k: int = 10) -> DataFrame:
    """Mean NDCG@k (binary relevance) over trained members with at least one held-out game."""
    rel = _relevant(test, trained_users)
    n_rel = rel.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n_rel"))
    gain = 1.0 / F.log2(F.col("rank").cast("double") + 1.0)
    dcg = (flat_user_lists.where(F.col("rank") <= k).select("user_idx", "game_idx", "rank")
           .join(rel, ["user_idx", "game_idx"], "inner")
           .groupBy("user_idx").agg(F.sum(gain).alias("dcg")))
    # IDCG of m relevant games: the sum of the first min(m, k) discounts, from a k-entry table.
    discounts = [sum(1.0 / math.log2(r + 1) for r in range(1, m + 1)) for m in range(0, k + 1)]
    idcg = F.element_at(F.array(*[F.lit(x) for x in discounts]),
                        F.least(F.col("n_rel"), F.lit(k)).cast("int") + 1)
    per_user = n_rel.join(dcg, "user_idx", "left").select(
        (F.coalesce("dcg", F.lit(0.0)) / idcg).alias("ndcg"))
    return per_user.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("users"),
                        F.avg("ndcg").alias("ndcg_at_k"))


def map_at_k(flat_user_lists: DataFrame, test: DataFrame, trained_users: DataFrame,
             k: int = 10) -> DataFrame:
    """Mean average precision@k over trained members with at least one held-out game."""
    rel = _relevant(test, trained_users)
    n_rel = rel.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n_rel"))
    # At most k places per member; the i-th hit at place r has precision i / r.
    hits = (flat_user_lists.where(F.col("rank") <= k).select("user_idx", "game_idx", "rank")
            .join(rel, ["user_idx", "game_idx"], "inner")
            .groupBy("user_idx").agg(F.sort_array(F.collect_list("rank")).alias("places")))
    precision = F.aggregate(F.transform("places", lambda r, i: (i + 1) / r), F.lit(0.0), lambda a, p: a + p)
    per_user = n_rel.join(hits, "user_idx", "left").select(
        (F.coalesce(precision, F.lit(0.0)) / F.least(F.col("n_rel"), F.lit(k))).alias("ap"))
    return per_user.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("users"), F.avg("ap").alias("map_at_k"))


def recommended_played_share(flat_user_lists: DataFrame, train: DataFrame) -> DataFrame:
    """How many list entries repeat a (member, game) pair of the training rows."""
    played = train.select("user_idx", "game_idx").distinct().withColumn("_played", F.lit(1))
    tagged = flat_user_lists.join(played, ["user_idx", "game_idx"], "left")
    return tagged.agg(F.count(F.lit(1)).alias("list_rows"),
                      F.count("_played").alias("played_rows")).select(
        "list_rows", "played_rows",
        F.try_divide(F.col("played_rows") * 100.0, F.col("list_rows").cast("double"))
        .alias("played_share_pct"))


def cold_start_test_rows(prepared: DataFrame) -> DataFrame:
    """Held-out rows whose member or game has no training row, with the reason."""
    train = prepared.where(F.col("split") == "train")
    tu = train.select(F.col("user_idx").alias("_tu")).distinct().withColumn("_u", F.lit(True))
    tg = train.select(F.col("game_idx").alias("_tg")).distinct().withColumn("_g", F.lit(True))
    test = prepared.where(F.col("split") == "test")
    tagged = (test.join(tu, test.user_idx == tu._tu, "left")
              .join(broadcast_if_small(tg), F.col("game_idx") == tg._tg, "left"))
    u_cold = F.col("_u").isNull()
    g_cold = F.col("_g").isNull()
    reason = (F.when(u_cold & g_cold, "both").when(u_cold, "user").when(g_cold, "game"))
    return (tagged.where(u_cold | g_cold)
            .select("user_id", "game_name", "user_idx", "game_idx", "log_hours",
                    reason.alias("reason")))


def measure_served_lists(lists: DataFrame, requests: DataFrame, sessions: DataFrame, catalog: DataFrame, days: int = 30) -> DataFrame:
    """How many served games members went on to play within ``days``, by source of the list and place in it.

    ``lists`` are the answers to ``requests`` (request_id, rank, game_name, source); those to anonymous requests
    don't count.  An entry is played if a session of the same member, in a game with that title, started after
    the request and at most ``days`` x 24 hours later.  Returns (source, rank, shown, played).
    """
    def period(time: str) -> F.Column:
        return F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time) / (86_400 * days))

    names = catalog.where(F.col("game_name").isNotNull()).select("game_id", F.col("game_name").alias("title"))
    # Such a session lies in the request's own period of ``days`` or in the next one.  It is there if the
    # first's last start comes after the request, or the next one's first start comes soon enough.
    starts = (current_sessions(sessions).join(broadcast_if_small(names), "game_id")
              .groupBy(F.col("user_id").alias("member"), "title", period("started_at").alias("period"))
              .agg(F.min("started_at").alias("first"), F.max("started_at").alias("last")))
    starts = starts.select("member", "title", F.explode(F.array(
        F.struct("period", "last", F.lit(None).cast("timestamp_ntz").alias("first")),
        F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast("timestamp_ntz").alias("last"), "first"))).alias("s"))
    starts = starts.groupBy("member", "title", "s.period").agg(F.max("s.last").alias("last"), F.min("s.first").alias("next"))
    asked = requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id", "requested_at", period("requested_at").alias("asked_in"))
    entries = lists.select("request_id", "rank", "game_name", "source").join(asked, "request_id")
    met = entries.join(starts, (F.col("user_id") == F.col("member")) & (F.col("game_name") == F.col("title")) & (F.col("asked_in") == F.col("period")), "left")
    soon = F.col("next") <= F.col("requested_at") + F.make_dt_interval(F.lit(days))
    return met.groupBy("source", "rank").agg(F.count("*").alias("shown"), F.count_if((F.col("last") > F.col("requested_at")) | soon).alias("played"))
