"""Retraining with new play, and serving the new model only if it ranks better.

A serving folder keeps every model bundle below ``models/`` and numbered notes below ``served/``; the highest
note names the model in service.  A note appears whole or not at all, so readers always find one complete
model, and a retraining that stops halfway changes nothing for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators import model as fm
from playrank.operators.evaluate import ndcg_at_k
from playrank.operators.prepare import IdDictionaries, filter_play, log_transform, prepare_play_training_set, train_test_split
from playrank.operators.recommend import publish_user_recommendations
from playrank.runtime import materialize, names_in, read_note, run_folder, write_note


class ServedModels:
    """The models of a serving folder and which of them is in service."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def save(self, model: fm.FactorModel, dicts: IdDictionaries) -> str:
        """Save a model with its parameters and dictionaries, not yet in service; returns its path."""
        path = f"{self.folder}/models/{uuid.uuid4().hex}"
        fm.save_bundle(model, dicts, path)
        return path

    def in_service(self) -> str | None:
        """The path of the model in service."""
        last = max(names_in(self.spark, f"{self.folder}/served"), default=None)
        return last and read_note(self.spark, f"{self.folder}/served/{last}")["model"]

    def switch_to(self, path: str) -> None:
        """Put a saved model into service."""
        last = max(names_in(self.spark, f"{self.folder}/served"), default="0")
        write_note(self.spark, f"{self.folder}/served/{int(last) + 1:012d}", {"model": path})


def _complete_play(log: DataFrame) -> DataFrame:
    """Play rows that can train or test a model, as rows of an interaction log."""
    rated = log_transform(filter_play(log, ("user_id", "game_name", "behaviour", "value")))
    return rated.where("user_id IS NOT NULL AND game_name IS NOT NULL AND log_hours IS NOT NULL").drop("log_hours")


def _fit(play: DataFrame, **settings) -> tuple[fm.FactorModel, IdDictionaries]:
    prepared, dicts = prepare_play_training_set(play, out_dir=run_folder(play.sparkSession, "prepared"))
    train = prepared.where("split = 'train'")
    if train.isEmpty():
        nobody = play.sparkSession.createDataFrame([], "id int, features array<float>")
        return fm.FactorModel(nobody, nobody, dict(settings)), dicts
    return fm.fit_implicit_als(train, **settings), dicts


def retrain_and_promote(log: DataFrame, new: DataFrame, folder: str, k: int = 10, **settings) -> DataFrame:
    """Fit a candidate on ``log`` and the ``new`` rows, and put it into service if it ranks new play better.

    The model in service below ``folder`` is the one to beat; without one, a model of ``log`` alone is fitted and served first.
    Both rank for the members that the served model knows and who have held-out new play; the games of that play are the relevant ones.
    Returns (model, users, ``ndcg_at_<k>``, in_service) for 'current' and 'candidate'.  The current model stays unless
    the candidate is strictly better; without such members both have no figure.  ``settings`` go to the fit.
    """
    models = ServedModels(log.sparkSession, folder)
    old, new = _complete_play(log), materialize(_complete_play(new), "new-play")
    if models.in_service() is None:
        models.switch_to(models.save(*_fit(old, **settings)))
    paths = {"current": models.in_service(), "candidate": models.save(*_fit(old.unionByName(new), **settings))}
    loaded = {name: fm.load_bundle(log.sparkSession, path) for name, path in paths.items()}

    def members(name: str) -> DataFrame:
        model, dicts = loaded[name]
        return model.user_factors.join(dicts.users.labels("id", "user_id"), "id")

    # Labels stand in for indices, as the two models number members and games differently.
    held = materialize(train_test_split(new).where("split = 'test'").select("user_id", "game_name").distinct()
                       .join(members("current").select("user_id"), "user_id", "left_semi"), "held-out-play")
    known = held.select(F.col("user_id").alias("id")).distinct()

    def quality(name: str):
        model, dicts = loaded[name]
        judged = members(name).join(known.withColumnRenamed("id", "user_id"), "user_id", "left_semi").select("id", "features")
        lists = publish_user_recommendations(fm.FactorModel(judged, model.item_factors), dicts, k=k).select(
            F.col("user_id").alias("user_idx"), F.col("game_name").alias("game_idx"), "rank")
        return ndcg_at_k(lists, held.toDF("user_idx", "game_idx"), known, k).first()

    found = {name: quality(name) for name in paths}
    better = found["current"]["users"] > 0 and found["candidate"]["ndcg_at_k"] > found["current"]["ndcg_at_k"]
    if better:
        models.switch_to(paths["candidate"])
    return log.sparkSession.createDataFrame(
        [(name, r["users"], r["ndcg_at_k"], (name == "candidate") == better) for name, r in found.items()],
        f"model string, users bigint, ndcg_at_{k} double, in_service boolean")
