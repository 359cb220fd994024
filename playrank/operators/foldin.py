"""Vectors for members who joined after training, from their first plays and fixed game vectors.

A new member's vector is what one more half-step of the implicit-feedback fit would give: it minimises

    sum over all games (x.g)^2 + sum over ratings [(1 + alpha r)(1 - x.g)^2 - (x.g)^2] + reg n |x|^2

without negative numbers, for the member's n positive ratings r.  Members don't influence each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.runtime import broadcast_if_small


def solve_nonnegative(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-10, sweeps: int = 20_000) -> np.ndarray:
    """Minimise x.a.x - 2 b.x over x >= 0 for many systems at once, one coordinate after another."""
    x, diagonal = np.zeros_like(b), np.einsum("nii->ni", a)
    for _ in range(sweeps):
        moved = 0.0
        for j in range(b.shape[1]):
            step = (b[:, j] - np.einsum("ni,ni->n", a[:, j], x)) / np.maximum(diagonal[:, j], 1e-300)
            new = np.maximum(x[:, j] + step, 0)
            moved = max(moved, np.abs(new - x[:, j]).max(initial=0))
            x[:, j] = new
        if moved <= tolerance * max(np.abs(x).max(initial=0), 1e-300):
            break
    return x


def fold_in_members(ratings: DataFrame, item_factors: DataFrame, member_col: str = "user_idx", item_col: str = "game_idx",
                    rating_col: str = "log_hours", reg_param: float = 0.1, alpha: float = 1.0) -> DataFrame:
    """Vectors (id, features array<double>) of the members in ``ratings``, against fixed ``item_factors``.

    Ratings that are null or not above 0, and those of games without a vector, don't count; members without others get no row.
    """
    games = item_factors.select(F.col("id").alias("_game"), F.col("features").cast("array<double>").alias("_g"))
    pairs = games.select(F.posexplode("_g").alias("i", "x"), "_g").select("i", F.posexplode("_g").alias("j", "y"), "x")
    gram = {(r["i"], r["j"]): r["s"] for r in pairs.groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("s")).collect()}
    rank = 1 + max((i for i, _ in gram), default=-1)
    whole = np.array([[gram[i, j] for j in range(rank)] for i in range(rank)]).reshape(rank, rank)
    # Repeats are summed first, so a member has at most one row per game.
    rated = (ratings.where(F.col(rating_col) > 0).groupBy(F.col(member_col).alias("id"), F.col(item_col).alias("_game"))
             .agg(F.sum(rating_col).alias("r"), F.count("*").alias("n")))
    rows = rated.join(broadcast_if_small(games), "_game").select("id", "r", "n", "_g")

    def systems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Vectors of members whose rows follow one another; the last one of a batch may go on in the next."""
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            g, r, n = np.stack(batch["_g"]), alpha * batch["r"].to_numpy(), batch["n"].to_numpy()
            heads = np.flatnonzero(np.append(True, batch["id"].to_numpy()[1:] != batch["id"].to_numpy()[:-1]))
            ends = np.append(heads[1:], len(batch))
            a = np.stack([(g[i:j] * r[i:j, None]).T @ g[i:j] for i, j in zip(heads, ends)])
            b, count = np.add.reduceat(g * (n + r)[:, None], heads), np.add.reduceat(n, heads)
            ids = batch["id"].to_numpy()[heads]
            if rest is not None:
                if rest[0][0] == ids[0]:
                    a[0], b[0], count[0] = a[0] + rest[1][0], b[0] + rest[2][0], count[0] + rest[3][0]
                else:
                    yield vectors(*rest)
            yield vectors(ids[:-1], a[:-1], b[:-1], count[:-1])
            rest = ids[-1:], a[-1:], b[-1:], count[-1:]
        if rest is not None:
            yield vectors(*rest)

    def vectors(ids: np.ndarray, a: np.ndarray, b: np.ndarray, count: np.ndarray) -> pd.DataFrame:
        x = solve_nonnegative(a + whole + reg_param * count[:, None, None] * np.eye(rank), b)
        return pd.DataFrame({"id": ids, "features": list(x)})

    kind = ratings.schema[member_col].dataType.simpleString()
    return rows.repartition("id").sortWithinPartitions("id").mapInPandas(systems, f"id {kind}, features array<double>")
