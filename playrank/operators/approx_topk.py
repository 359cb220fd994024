"""Near-best lists by dot product for catalogues too large to score every pair.

The candidates are grouped into cells of similar vectors.  A query looks only into the cells whose bounding
box allows the highest scores, as many as are needed to find the wanted share of the true best candidates.
That number is measured: a sample of queries is ranked exactly, and each of its true entries shows how many
cells its query had to open to find it.  Scores of the lists are exact; only the choice is approximate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playrank.operators.topk import LIST_SCHEMA, flat_lists, gather_blocks, merge_lists, score_blocks, top_k_dot
from playrank.runtime import materialize

# The cells' boxes are held by every task, and the cells are fitted to a sample: both are bounded.
MAX_CELLS = 4096
FIT_SAMPLE = 200_000
MEASURED_QUERIES = 1000
# Limits (queries x cells) worked on at once, which bound a task's memory however many cells there are.
LIMITS_AT_ONCE = 1 << 19
# Queries and candidates in one block of a cell.
STREAM_BLOCK = 16384
SMALL_BLOCK = 8192


@dataclass
class Cells:
    """Candidates by cell (``cell``, ``id``, ``features``) with each cell's size and bounding box."""

    members: DataFrame
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def opened(self, features: str, cells: int, k: int) -> Column:
        """The first ``cells`` cells to open for a query vector, more if they hold fewer than ``k`` candidates."""
        sizes, low, high = self.sizes, self.low, self.high

        @arrow_udf("array<int>")
        def nearest(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.int32()))
            whole = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
            chosen, taken, step = [], [], max(1, LIMITS_AT_ONCE // len(sizes))
            for v in (whole[i:i + step] for i in range(0, len(whole), step)):
                # No candidate of a cell can score higher than the best corner of its box.
                order = np.argsort(-(np.maximum(v, 0) @ high.T + np.minimum(v, 0) @ low.T), axis=1, kind="stable")
                enough = (np.cumsum(sizes[order], axis=1) < k).sum(axis=1) + 1
                taken.append(np.minimum(np.maximum(enough, cells), len(sizes)))
                chosen.append(order[np.arange(len(sizes)) < taken[-1][:, None]].astype(np.int32))
            ends = np.append(0, np.cumsum(np.concatenate(taken)))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(chosen), pa.int32()))

        return nearest(features)


def group_into_cells(candidates: DataFrame, seed: int = 7) -> Cells:
    """Group ``candidates`` (id, features) into about the square root of their number of cells.

    The cell centres are fitted to at most about ``FIT_SAMPLE`` vectors; every candidate gets a cell.
    """
    rows = candidates.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<double>").alias("features"))
    spread = (rows.select(F.posexplode("features").alias("i", "x")).groupBy("i")
              .agg(F.count("*").alias("n"), F.stddev_pop("x").alias("s")).orderBy("i").collect())
    n = spread[0]["n"]
    # Every column counts alike, whatever its range.
    scale = F.array(*(F.lit(1 / r["s"] if r["s"] else 1.0) for r in spread))
    scaled = rows.withColumn("_v", array_to_vector(F.zip_with("features", scale, lambda x, y: x * y)))
    share = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < math.ceil(1e6 * min(1, FIT_SAMPLE / n))
    means = KMeans(k=max(2, min(MAX_CELLS, math.ceil(math.sqrt(n)))), featuresCol="_v", predictionCol="_cell", maxIter=10, initMode="random", seed=seed)
    members = materialize(means.fit(scaled.where(share).select("_v")).transform(scaled).select("_cell", "id", "features"), "cells")
    corners = [f(F.col("features")[i]) for f in (F.min, F.max) for i in range(len(spread))]
    boxes = members.groupBy("_cell").agg(F.count("*").alias("n"), F.array(*corners).alias("box")).orderBy("_cell").collect()
    # Cells without candidates are left out, and the others numbered from 0.
    numbers = F.create_map(*(F.lit(x) for i, r in enumerate(boxes) for x in (r["_cell"], i)))
    box = np.array([r["box"] for r in boxes])
    return Cells(members.select(numbers[F.col("_cell")].alias("cell"), "id", "features"),
                 np.array([r["n"] for r in boxes]), box[:, :len(spread)], box[:, len(spread):])


def cells_to_open(query: DataFrame, cells: Cells, k: int, share: float, seed: int = 7) -> tuple[int, float]:
    """The number of cells that finds ``share`` of the true best ``k`` candidates, and the share it found.

    Measured on about ``MEASURED_QUERIES`` queries, chosen by hash and ranked exactly.
    """
    n = query.count()
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000_000)) < math.ceil(1e9 * min(1, MEASURED_QUERIES / max(n, 1)))
    sample = materialize(query.where(drawn).select("id", "features"), "measured-queries")
    order = sample.select(F.col("id").alias("q_id"), cells.opened("features", len(cells.sizes), k).alias("order"))
    true = top_k_dot(sample, cells.members, k).join(cells.members.select(F.col("id").alias("c_id"), "cell"), "c_id")
    found = (true.join(order, "q_id").groupBy(F.array_position("order", F.col("cell")).alias("opened"))
             .count().orderBy("opened").collect())
    if not found:
        return len(cells.sizes), 1.0
    reached = np.cumsum([r["count"] for r in found]) / sum(r["count"] for r in found)
    enough = int(np.argmax(reached >= min(share, 1.0)))
    return int(found[enough]["opened"]), float(reached[enough])


def approx_top_k(query: DataFrame, candidates: DataFrame, k: int, share: float = 0.98) -> tuple[DataFrame, dict]:
    """For each query vector, ``k`` of its best candidates by dot product (all if fewer), best first.

    ``query`` and ``candidates`` have an int ``id`` and ``features`` of one common length.  Returns the lists
    (q_id, c_id, score, rank) and a report: the cells there are, those opened per query, and the measured
    share of the true best candidates in the lists, which is at least ``share``.
    """
    if query.isEmpty() or candidates.isEmpty() or k <= 0:
        return flat_lists(query.sparkSession.createDataFrame([], LIST_SCHEMA)), {"cells": 0, "opened": 0, "measured_share": 1.0}
    cells = group_into_cells(candidates)
    opened, measured = cells_to_open(query, cells, k, share)
    asked = query.select(F.col("id").cast("int").alias("id"), F.col("features").alias("f"),
                         F.explode(cells.opened("features", opened, k)).alias("cell"))
    # A cell that many queries open, or that holds many candidates, is cut into several blocks.
    demand = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count("*") / STREAM_BLOCK).alias("_parts")))
    q_blocks = gather_blocks(asked.join(demand, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("_parts"))), ["cell", "part"], "q")
    parts = F.array(*(F.lit(math.ceil(n / SMALL_BLOCK)) for n in cells.sizes))
    held = cells.members.select("cell", "id", F.col("features").alias("f"), F.pmod(F.xxhash64("id"), parts[F.col("cell")]).alias("part"))
    c_blocks = gather_blocks(held, ["cell", "part"], "c")
    pairs = q_blocks.drop("part").join(c_blocks.drop("part"), "cell").drop("cell")
    lists = merge_lists(pairs.mapInArrow(score_blocks(k, cells.low.shape[1]), LIST_SCHEMA), k)
    return flat_lists(lists), {"cells": len(cells.sizes), "opened": opened, "measured_share": measured}
