"""Erasing members who asked for deletion from stored tables and a saved model.

Rows are erased by writing a store anew without them and then removing the version before, so readers always
find a complete store and no older file holds an erased row.  Nobody else's recommendations change: indices,
vectors and all other rows stay as they are, and an erased member is from then on unknown to the model.

:class:`MemberStores` removes only versions that it wrote itself.  A run that stops halfway may leave a version
in its folder (``folder``), which whoever runs the storage has to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators import model as fm
from playrank.operators.prepare import Dictionary, IdDictionaries
from playrank.operators.quality import trim_text
from playrank.runtime import broadcast_if_small, file_system, materialize, run_folder

REPORT = "store string, rows_before bigint, rows_erased bigint, rows_left bigint"


class MemberStores:
    """Stored tables with members in them, and a model, from which members can be erased."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = run_folder(spark, "member-stores")
        self._versions: dict[str, str] = {}
        self._members: dict[str, Column] = {}

    def add_table(self, name: str, rows: DataFrame, member: Column | str = "user_id") -> None:
        """Store a table; ``member`` gives the member that a row belongs to (null: nobody)."""
        self._members[name] = F.col(member) if isinstance(member, str) else member
        self._replace(name, rows.write.parquet)

    def add_model(self, model: fm.FactorModel, dicts: IdDictionaries) -> None:
        """Store a model with its dictionaries."""
        self._replace("model", lambda path: fm.save_bundle(model, dicts, path))

    def table(self, name: str) -> DataFrame:
        """A stored table as it is now."""
        return self.spark.read.parquet(self._versions[name])

    def model(self) -> tuple[fm.FactorModel, IdDictionaries]:
        """The stored model as it is now."""
        return fm.load_bundle(self.spark, self._versions["model"])

    def _replace(self, name: str, write: Callable[[str], None]) -> None:
        """Write a new version of a store, then remove the one that this object wrote before."""
        new = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        write(new)
        old, self._versions[name] = self._versions.get(name), new
        if old is not None:
            files, path = file_system(self.spark, old)
            files.delete(path, True)

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase the members in ``requests`` (user_id) from every store; returns one row per store:
        (store, rows_before, rows_erased, rows_left), with the model as 'user_dictionary' and 'user_factors'.

        Ids are compared without white space around them; null and empty ids are nobody's.  Erasing the same members
        again removes nothing.
        """
        listed = requests.select(trim_text(F.col("user_id")).alias("_erased")).where("_erased != ''").distinct()
        listed = broadcast_if_small(materialize(listed, "erased-members"))
        without = lambda rows, member: rows.join(listed, trim_text(member) == F.col("_erased"), "left_anti")
        report = []

        def count(store: str, before: int, left: int) -> None:
            report.append((store, before, before - left, left))

        for name, member in self._members.items():
            before = self.table(name).count()
            self._replace(name, without(self.table(name), member).write.parquet)
            count(name, before, self.table(name).count())
        if "model" in self._versions:
            model, dicts = self.model()
            before = dicts.users.table.count(), model.user_factors.count()
            gone = dicts.users.table.join(listed, trim_text(F.col("label")) == F.col("_erased"), "left_semi").select(F.col("idx").alias("id"))
            # The dictionary keeps its size, so the index of unknown members stays the same too.
            users = Dictionary(without(dicts.users.table, F.col("label")), dicts.users.size)
            kept = fm.FactorModel(model.user_factors.join(gone, "id", "left_anti"), model.item_factors, model.params)
            self.add_model(kept, IdDictionaries(users, dicts.games))
            model, dicts = self.model()
            count("user_dictionary", before[0], dicts.users.table.count())
            count("user_factors", before[1], model.user_factors.count())
        return self.spark.createDataFrame(report, REPORT)
