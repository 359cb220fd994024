"""Games that many members own together.

Only titles owned by enough members can be part of a result, so the others go first.  Each task then counts
all pairs of its members' titles with matrix products, and only its counts per pair are shuffled: no member's
pairs are ever written out, however many games they own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.columns import PURCHASE, behaviour_is
from playrank.operators.prepare import dense_rank_table
from playrank.runtime import broadcast_if_small, materialize

# Titles whose pairs one task counts at a time, and members per matrix product: both bound a task's memory.
TITLES_PER_TILE = 1024
MEMBERS_PER_PRODUCT = 1024


def count_pairs(n_titles: int, tile_size: int):
    """Task function: (a, b, n) for pairs of title numbers a < b, from rows (tile, titles) sorted by tile."""
    def pairs(tile: int, counts: np.ndarray) -> pa.RecordBatch:
        a, b = np.nonzero(counts)
        n, a = counts[a, b], a + tile * tile_size
        later = a < b
        return pa.RecordBatch.from_arrays([pa.array(a[later], pa.int32()), pa.array(b[later], pa.int32()), pa.array(n[later], pa.int64())], ["a", "b", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, counts = None, None
        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            for first in range(0, len(tiles), MEMBERS_PER_PRODUCT):
                part = batch.slice(first, MEMBERS_PER_PRODUCT)
                lists = part.column("titles")
                sizes = np.diff(lists.offsets.to_numpy())
                owned = np.zeros((len(lists), n_titles), np.float32)
                owned[np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()] = 1
                here = tiles[first:first + MEMBERS_PER_PRODUCT]
                for t in np.unique(here):
                    if t != tile:
                        if tile is not None:
                            yield pairs(tile, counts)
                        tile, counts = t, np.zeros((min(tile_size, n_titles - t * tile_size), n_titles), np.int64)
                    rows = owned[here == t]
                    counts += (rows[:, t * tile_size:(t + 1) * tile_size].T @ rows).astype(np.int64)
        if tile is not None:
            yield pairs(tile, counts)
    return count


def games_bought_together(log: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Pairs of titles that at least ``min_percent`` % of all buying members own both of.

    Ids and titles are compared exactly; rows without them don't count, repeated purchases count once.
    ``lift`` is how much more often the two are owned together than if members chose them independently.
    Returns (game_a, game_b, owners_a, owners_b, owners_both, lift), game_a before game_b by code points.
    """
    owned = materialize(log.where(behaviour_is(PURCHASE) & F.col("user_id").isNotNull() & F.col("game_name").isNotNull())
                        .select("user_id", "game_name").distinct(), "owned-games")
    members = owned.select("user_id").distinct().count()
    enough = F.lit(min_percent * members)
    common = owned.groupBy("game_name").agg(F.count("*").alias("owners")).where(F.col("owners") * 100 >= enough)
    titles, n_titles = dense_rank_table(common, [F.asc("game_name")], "title", with_size=True)
    # A member's list holds common titles only, so its length is bounded by their number.
    baskets = (owned.join(broadcast_if_small(titles), "game_name").groupBy("user_id")
               .agg(F.collect_list("title").alias("titles")).where(F.size("titles") > 1))
    tiled = baskets.select(F.explode(F.array_distinct(F.transform("titles", lambda t: F.floor(t / TITLES_PER_TILE).cast("int")))).alias("tile"), "titles")
    if n_titles > TITLES_PER_TILE:
        tiled = tiled.repartition("tile", F.pmod(F.hash("titles"), F.lit(log.sparkSession.sparkContext.defaultParallelism))).sortWithinPartitions("tile")
    both = (tiled.mapInArrow(count_pairs(n_titles, TITLES_PER_TILE), "a int, b int, n bigint")
            .groupBy("a", "b").agg(F.sum("n").alias("owners_both")).where(F.col("owners_both") * 100 >= enough))

    def named(side: str) -> DataFrame:
        return broadcast_if_small(titles.select(F.col("title").alias(side), F.col("game_name").alias(f"game_{side}"), F.col("owners").alias(f"owners_{side}")))

    lift = F.col("owners_both").cast("double") * members / (F.col("owners_a").cast("double") * F.col("owners_b"))
    return both.join(named("a"), "a").join(named("b"), "b").select(
        "game_a", "game_b", "owners_a", "owners_b", "owners_both", lift.alias("lift"))
