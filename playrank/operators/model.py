"""Implicit-feedback factor models: training, tuning, scoring and persistence.

Training is MLlib's ALS in implicit mode (Hu, Koren and Volinsky): preference 1 for a positive
rating, confidence ``1 + alpha * |rating|``, non-negative factors, regularisation scaled by each
member's or game's number of positive ratings.  Everything after training works on a :class:`FactorModel`, two factor
tables ``(id int, features array<float>)`` - MLlib's own layout - so models trained elsewhere or
loaded from a bundle are scored by the same code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import math

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators.prepare import Dictionary, IdDictionaries, dictionary_rows
from playrank.runtime import BROADCAST_MAX_ROWS, fits_broadcast, free_unused, path_exists

# The default model and the full tuning grid.
DEFAULT_PARAMS = {"rank": 10, "reg_param": 0.1, "max_iter": 10, "alpha": 1.0, "seed": 42}
#: ALS blocks per side.  The block count takes part in the result, so it is a setting of the model
#: and never derived from the data or the cluster.  A block should hold about a million ratings at
#: most: large logs are fitted with a larger ``num_blocks``.
NUM_BLOCKS = 8
#: Iterations between checkpoints.  A checkpoint also frees the shuffle files of the iterations before it, which
#: otherwise stay on disk for the whole fit.  It takes no part in the result.
CHECKPOINT_INTERVAL = 1
DEFAULT_GRID = {"rank": [10, 20, 50], "reg_param": [0.01, 0.1, 1.0], "max_iter": [10, 20]}


@dataclass
class FactorModel:
    """Member and game factor tables, each ``(id int, features array<float>)``."""

    user_factors: DataFrame
    item_factors: DataFrame
    params: dict = field(default_factory=dict)

    def factor_rows(self) -> DataFrame:
        """Both tables as one: (side 'user' | 'game', idx, features)."""
        return (self.user_factors.select(F.lit("user").alias("side"), F.col("id").alias("idx"),
                                         "features")
                .unionByName(self.item_factors.select(F.lit("game").alias("side"),
                                                      F.col("id").alias("idx"), "features")))


def tuning_parallelism(spark: SparkSession, cap: int = 8) -> int:
    """How many grid configs to fit at once: one per core, at most ``cap``."""
    return max(1, min(cap, spark.sparkContext.defaultParallelism))


def build_als(rank: int = 10, reg_param: float = 0.1, max_iter: int = 10, alpha: float = 1.0,
              seed: int = 42, user_col: str = "user_idx", item_col: str = "game_idx",
              rating_col: str = "log_hours", num_blocks: int = NUM_BLOCKS,
              checkpoint_interval: int = CHECKPOINT_INTERVAL, feedback: str = "implicit") -> ALS:
    """The non-negative ALS estimator; cold rows are dropped when scoring.

    With ``feedback="implicit"`` ratings are confidence in a preference; with ``"explicit"`` the
    ratings themselves are predicted.
    """
    if feedback not in ("implicit", "explicit"):
        raise ValueError(f"unknown feedback {feedback!r}")
    return ALS(rank=rank, regParam=reg_param, maxIter=max_iter, alpha=alpha, seed=seed,
               implicitPrefs=feedback == "implicit", nonnegative=True, coldStartStrategy="drop",
               userCol=user_col, itemCol=item_col, ratingCol=rating_col,
               checkpointInterval=checkpoint_interval, numUserBlocks=num_blocks,
               numItemBlocks=num_blocks)


def _rated(train: DataFrame, rating_col: str) -> DataFrame:
    # A null rating would abort the fit; such rows carry no feedback and are left out.
    return train.where(F.col(rating_col).isNotNull())


def fit_als(train: DataFrame, rank: int = 10, reg_param: float = 0.1,
            max_iter: int = 10, alpha: float = 1.0, seed: int = 42,
            user_col: str = "user_idx", item_col: str = "game_idx",
            rating_col: str = "log_hours", num_blocks: int = NUM_BLOCKS,
            sum_pairs: bool = False, checkpoint_interval: int = CHECKPOINT_INTERVAL,
            feedback: str = "implicit") -> FactorModel:
    """Fit ALS for ``"implicit"`` or ``"explicit"`` feedback on the rated training rows.

    By default each row is one observation, so a repeated (member, game) pair weighs more.
    ``sum_pairs`` first sums the ratings of each pair (a partial aggregate) so every pair is one
    observation.  Every ``checkpoint_interval`` iterations the factors are checkpointed to the
    shared checkpoint folder, so a lost executor costs at most that many iterations.
    """
    als = build_als(rank, reg_param, max_iter, alpha, seed, user_col, item_col, rating_col,
                    num_blocks, checkpoint_interval, feedback)
    rated = _rated(train, rating_col).select(user_col, item_col, rating_col)
    if sum_pairs:
        rated = rated.groupBy(user_col, item_col).agg(F.sum(rating_col).alias(rating_col))
    model = als.fit(rated)
    params = {"rank": rank, "reg_param": reg_param, "max_iter": max_iter, "alpha": alpha,
              "seed": seed, "num_blocks": num_blocks, "feedback": feedback}
    return FactorModel(model.userFactors, model.itemFactors, params)


def fit_implicit_als(train: DataFrame, **settings) -> FactorModel:
    """:func:`fit_als` for implicit feedback."""
    return fit_als(train, feedback="implicit", **settings)


def seeded_fold(num_folds: int, seed: int, *cols: str) -> F.Column:
    """The fold (from 0) of a row, from a hash of its values and the seed; equal rows share one."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(num_folds)).cast("int")


def with_folds(rated: DataFrame, num_folds: int, seed: int, *cols: str) -> tuple[DataFrame, int]:
    """``rated`` with its ``fold``, and the number of folds.  A fold that gets no row, as happens in
    very small logs, is left out and the others are numbered without a gap."""
    data = rated.withColumn("fold", seeded_fold(num_folds, seed, *cols))
    used = sorted(r["fold"] for r in data.select("fold").distinct().collect())
    if len(used) < num_folds:
        data = data.withColumn("fold", F.array_position(F.array(*map(F.lit, used)), F.col("fold")).cast("int") - 1)
    return data, len(used)


def tune_als_grid(train: DataFrame, grid: dict | None = None, num_folds: int = 3,
                  seed: int = 42, user_col: str = "user_idx", item_col: str = "game_idx",
                  rating_col: str = "log_hours", num_blocks: int = NUM_BLOCKS,
                  parallelism: int = 1, checkpoint_interval: int = CHECKPOINT_INTERVAL):
    """K-fold cross-validated grid search by RMSE; the best config is refitted on all rows.

    ``grid`` needs the keys ``rank``, ``reg_param`` and ``max_iter``.  Folds come from a
    seeded hash of each row, whatever its partition; each fold is scored only on rows whose member and game were trained
    on the other folds.  Returns ``(best_model, report)`` where ``report`` has one row per
    config: (rank, reg_param, max_iter, mean_rmse, is_best).
    """
    grid = grid or DEFAULT_GRID
    missing = {"rank", "reg_param", "max_iter"} - set(grid)
    if missing:
        raise ValueError(f"parameter grid lacks {sorted(missing)}")
    als = build_als(seed=seed, user_col=user_col, item_col=item_col, rating_col=rating_col,
                    num_blocks=num_blocks, checkpoint_interval=checkpoint_interval)
    maps = (ParamGridBuilder()
            .addGrid(als.rank, list(grid["rank"]))
            .addGrid(als.regParam, [float(x) for x in grid["reg_param"]])
            .addGrid(als.maxIter, list(grid["max_iter"]))
            .build())
    evaluator = HeldOutRmse(rating_col)
    data, folds = with_folds(_rated(train, rating_col).select(user_col, item_col, rating_col),
                             num_folds, seed, user_col, item_col, rating_col)
    if folds > 1:
        cv_model = CrossValidator(estimator=als, estimatorParamMaps=maps, evaluator=evaluator, numFolds=folds,
                                  seed=seed, parallelism=parallelism, foldCol="fold").fit(data)
        metrics, best = list(cv_model.avgMetrics), cv_model.bestModel
    else:
        # Nothing to validate on: no config has an error, and the first one is fitted.
        metrics, best = [math.inf] * len(maps), als.fit(data, maps[0])
    free_unused(train.sparkSession)
    best_i = min(range(len(metrics)), key=lambda i: metrics[i])
    # A config that could score no row of some fold has no mean RMSE (null in the report).
    rows = [(int(m[als.rank]), float(m[als.regParam]), int(m[als.maxIter]),
             float(metrics[i]) if math.isfinite(metrics[i]) else None, i == best_i)
            for i, m in enumerate(maps)]
    spark = train.sparkSession
    report = spark.createDataFrame(
        rows, "rank int, reg_param double, max_iter int, mean_rmse double, is_best boolean")
    best_params = {"rank": rows[best_i][0], "reg_param": rows[best_i][1],
                   "max_iter": rows[best_i][2], "alpha": 1.0, "seed": seed,
                   "num_blocks": num_blocks, "feedback": "implicit"}
    return FactorModel(best.userFactors, best.itemFactors, best_params), report


class HeldOutRmse(Evaluator):
    """RMSE between a label and the prediction over the rows that were scored.

    Unlike MLlib's ``RegressionEvaluator`` it accepts a fold in which no row could be scored
    (every member or game cold) and reports it as infinitely bad, so such a config is never
    chosen and the search goes on.
    """

    def __init__(self, label_col: str = "log_hours", prediction_col: str = "prediction"):
        super().__init__()
        self.label_col = label_col
        self.prediction_col = prediction_col

    def _evaluate(self, dataset: DataFrame) -> float:
        y = F.col(self.label_col).cast("double")
        p = F.col(self.prediction_col).cast("double")
        row = (dataset.where(y.isNotNull() & p.isNotNull() & ~F.isnan(p))
               .agg(F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"), F.count(F.lit(1)).alias("n"))
               .first())
        # A search fits many models, and Spark caches the factors of each: those scored before are freed here.
        free_unused(dataset.sparkSession)
        return float(row["rmse"]) if row["n"] else math.inf

    def isLargerBetter(self) -> bool:
        return False


def dot(a: F.Column, b: F.Column) -> F.Column:
    """Dot product of two float arrays, accumulated in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def predict(model: FactorModel, pairs: DataFrame, user_col: str = "user_idx",
            item_col: str = "game_idx", out: str = "prediction") -> DataFrame:
    """Score (member, game) rows; rows whose member or game has no factors are dropped.

    Game factors of a bounded catalogue are broadcast, so a hot game does not skew the join.
    """
    uf = model.user_factors.select(F.col("id").alias("_u"), F.col("features").alias("_uf"))
    itf = model.item_factors.select(F.col("id").alias("_i"), F.col("features").alias("_if"))
    if fits_broadcast(itf, BROADCAST_MAX_ROWS):
        itf = F.broadcast(itf)
    scored = (pairs.join(uf, pairs[user_col] == uf._u, "inner")
              .join(itf, F.col(item_col) == itf._i, "inner"))
    return (scored.withColumn(out, dot(F.col("_uf"), F.col("_if")).cast("float"))
            .drop("_u", "_uf", "_i", "_if"))


# ---------------------------------------------------------------------------------------------
# Persistence: one folder holding the factors, the parameters and both dictionaries
# ---------------------------------------------------------------------------------------------

def save_bundle(model: FactorModel, dicts: IdDictionaries, path: str,
                overwrite: bool = False) -> None:
    """Save factors, parameters and id dictionaries under ``path``.

    Refuses an existing folder unless ``overwrite`` is requested.
    """
    spark = model.user_factors.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"model folder {path} exists; pass overwrite=True to replace it")
    mode = "overwrite" if overwrite else "errorifexists"
    model.user_factors.select("id", "features").write.mode(mode).parquet(f"{path}/user_factors")
    model.item_factors.select("id", "features").write.mode(mode).parquet(f"{path}/item_factors")
    dicts.users.table.write.mode(mode).parquet(f"{path}/user_dictionary")
    dicts.games.table.write.mode(mode).parquet(f"{path}/game_dictionary")
    meta = dict(model.params, user_labels=dicts.users.size, game_labels=dicts.games.size)
    (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "params string")
     .coalesce(1).write.mode(mode).text(f"{path}/params"))


def load_factor_folder(spark: SparkSession, path: str) -> FactorModel:
    """Read a model folder as MLlib's ``ALSModel.save`` writes it, which holds no id dictionaries.

    Save it complete with :func:`save_bundle`, with the dictionaries that
    :func:`playrank.operators.prepare.encode_ids` gives for the log it was trained on.
    """
    params = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return FactorModel(spark.read.parquet(f"{path}/userFactors"),
                       spark.read.parquet(f"{path}/itemFactors"),
                       {"rank": params["rank"], **params.get("paramMap", {})})


def label_factors(model: FactorModel, dicts: IdDictionaries) -> DataFrame:
    """Every vector with its label: (side, idx, label, features); the reserved index has none."""
    labels = dictionary_rows(dicts).select(F.col("kind").alias("side"), "idx", "label")
    return model.factor_rows().join(labels, ["side", "idx"], "left").select("side", "idx", "label", "features")


def load_bundle(spark: SparkSession, path: str):
    """Load a bundle written by :func:`save_bundle`: ``(FactorModel, IdDictionaries)``."""
    meta = json.loads(spark.read.text(f"{path}/params").first()[0])
    users = spark.read.parquet(f"{path}/user_dictionary")
    games = spark.read.parquet(f"{path}/game_dictionary")
    dicts = IdDictionaries(Dictionary(users, int(meta.pop("user_labels"))),
                           Dictionary(games, int(meta.pop("game_labels"))))
    model = FactorModel(spark.read.parquet(f"{path}/user_factors"),
                        spark.read.parquet(f"{path}/item_factors"), meta)
    return model, dicts
