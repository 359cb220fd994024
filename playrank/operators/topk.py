"""Exact top-k by dot product between two factor tables.

Given query vectors (for example member factors) and candidate vectors (game factors), return
for every query the ``k`` candidates with the highest dot product, best first, ties broken by
the smaller candidate id.  This is the all-pairs scoring behind "top-N games per member" and
"top-N members per game"; it is planned the way MLlib plans it, but with an exact tie order:

1. Both tables are cut into blocks of vectors (one row per block).  The larger table is the
   streamed side and is spread over many partitions; the smaller one (a bounded catalogue in
   practice) is broadcast when its size is within ``BROADCAST_MAX_BYTES``.
2. Each (streamed block, broadcast block) pair is scored inside a task.  Both blocks are put in an
   order in which neighbours stand together, so that a run of candidates fits a small bounding box.
   Runs whose box can't hold a score good enough for any list of a group of queries are skipped; the
   others are scored with vectorised matrix products.  So a query is compared with the few candidates
   near its best ones, not with all, and the lists are still exact.  Only each query's best ``k``
   candidates leave the task - never the query x candidate matrix.
   Blocks with the largest candidates come first: most of the later ones are then ruled out for whole
   groups of queries, so the work per query hardly grows with the catalogue.
3. A streamed query meets every candidate in its own task, so its list is finished there.  Only when
   the candidates are streamed, or no side is small enough to broadcast, are the tasks' lists shuffled
   and merged.

Scores are computed in double precision from the float vectors.  Optional exclusions (for
example games a member already played) are applied inside the task, so the result is still
exactly the best ``k`` remaining candidates.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's scoring code to executors by value, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest broadcast side of the block product, in bytes of vector data.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Vectors per block of the streamed side and of the broadcast side.  Larger blocks of candidates have
# smaller boxes, so less is scored.
STREAM_BLOCK = 1 << 16
SMALL_BLOCK = 1 << 17
# Queries scored together, and neighbouring candidates in one bounding box.
GROUP = 128
RUN = 64
# Scores materialised at once inside a task (queries x candidates), bounding task memory.
MAX_SCORES_PER_CHUNK = 1 << 22
# Excluded pairs in one block of queries.
EXCLUDED_PER_BLOCK = 1 << 20

# Entries of a list in ascending order: highest score first, ties by the smaller candidate id.
LIST_SCHEMA = "q_id int, best array<struct<cost:double,c_id:int>>"


def neighbour_order(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of ``vectors`` in which every run of ``size`` lies close together: they are halved along their
    widest column, then each half along its own."""
    order, open_parts = np.arange(len(vectors)), [(0, len(vectors))]
    while open_parts:
        lo, hi = open_parts.pop()
        runs = -(-(hi - lo) // size)
        if runs > 1:
            part, half = vectors[order[lo:hi]], runs // 2 * size
            order[lo:hi] = order[lo:hi][np.argpartition(part[:, part.std(axis=0).argmax()], half)]
            open_parts += [(lo, lo + half), (lo + half, hi)]
    return order


def put_neighbours_together(blocks: DataFrame, rank: int, weights: list[float]) -> DataFrame:
    """Blocks of candidates (c_ids, c_vec and others) with the vectors of each in :func:`neighbour_order`; ``weights`` say how
    much each column counts."""
    def arrange(batches):
        for batch in batches:
            for row in range(len(batch)):
                block = batch.iloc[row:row + 1].copy()
                ids, vectors = block["c_ids"].iloc[0], block["c_vec"].iloc[0].reshape(-1, rank)
                order = neighbour_order(vectors * np.array(weights), RUN)
                block["c_ids"], block["c_vec"] = [ids[order]], [vectors[order].ravel()]
                yield block
    return blocks.mapInPandas(arrange, blocks.schema)


def _corners(low: np.ndarray, high: np.ndarray, query: bool) -> np.ndarray:
    """Rows for the largest possible scores: a product of those of query boxes with those of candidate boxes
    is at least the dot product of any two vectors in the boxes."""
    up, down = (lambda x: np.maximum(x, 0)), (lambda x: np.maximum(-x, 0))
    return np.hstack((up(high), -up(low), down(low), -down(high)) if query else (up(high), down(high), down(low), up(low)))


class _Candidates:
    """A block of candidates in runs of neighbours, each with its bounding box and smallest id.

    Boxes are measured from ``origin``, the smallest value of each column: what all candidates share adds the same to
    every score of a query, and would only blur the limits of a group of queries.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        usable = np.isfinite(vectors).all(axis=1)
        ids, vectors = ids[usable], vectors[usable]
        self.size, self.runs = len(ids), -(-len(ids) // RUN)
        spare = self.runs * RUN - len(ids)
        # The last run is filled up with copies of the last vector, which are never scored.
        self.ids = np.append(ids, np.repeat(ids[-1:], spare)).reshape(self.runs, RUN)
        self.vectors = np.vstack((vectors, np.repeat(vectors[-1:], spare, axis=0))).reshape(self.runs, RUN, vectors.shape[1])
        self.origin = vectors.min(axis=0) if self.size else np.zeros(vectors.shape[1])
        self.corners = _corners(self.vectors.min(axis=1) - self.origin, self.vectors.max(axis=1) - self.origin, False)
        self.first_id = self.ids.min(axis=1)

    def places(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids ``wanted`` stand, and which of them are here."""
        ids = self.ids.ravel()[:self.size]
        order = np.argsort(ids, kind="stable")
        at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), self.size - 1)]
        return at, ids[at] == wanted


class _Queries:
    """A block of queries in groups of neighbours, with the best entries found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wanted: np.ndarray | None, excluded, k: int, spread: np.ndarray):
        # A column in which candidates hardly differ doesn't change the order of a list.
        order = neighbour_order(vectors * spread, GROUP)
        order = order[np.isfinite(vectors[order]).all(axis=1)]
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(order), GROUP)
        self.lengths = np.minimum(k, np.maximum.reduceat(wanted[order], starts)) if wanted is not None and len(order) else np.full(len(starts), k)
        # (place of the query, candidate id) of the excluded pairs, by place.
        place = np.full(len(ids), -1)
        place[order] = np.arange(len(order))
        who, self.excluded = place[excluded[0]], excluded[1]
        by_place = np.argsort(who, kind="stable")[(who < 0).sum():]
        self.who, self.excluded = who[by_place], self.excluded[by_place]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0)) for _ in starts]

    def score(self, block: _Candidates, decimals: int | None) -> None:
        """Take the candidates of ``block`` into the lists."""
        if not block.size or not len(self.ids):
            return
        at, here = block.places(self.excluded)
        who, at = self.who[here], at[here]
        edges = np.searchsorted(who, np.arange(0, len(self.ids) + GROUP, GROUP))
        chunk = max(1, MAX_SCORES_PER_CHUNK // block.runs)
        starts = np.arange(0, len(self.ids), GROUP)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        # Columns that are zero on one side add nothing: without negative numbers three of four are.
        positive, negative = (self.vectors > 0).any(axis=0), (self.vectors < 0).any(axis=0)
        used = np.hstack((positive, positive, negative, negative)) & block.corners.any(axis=0)
        boxes, corners = _corners(low, high, True)[:, used], block.corners[:, used]
        for first in range(0, len(starts), chunk):
            for g, limits in enumerate(boxes[first:first + chunk] @ corners.T, first):
                mine = slice(edges[g], edges[g + 1])
                self._score_group(g, limits, used, corners, block, who[mine] - g * GROUP, at[mine], decimals)

    def _score_group(self, g: int, limits: np.ndarray, used: np.ndarray, corners: np.ndarray, block: _Candidates, who: np.ndarray,
                     at: np.ndarray, decimals: int | None) -> None:
        vectors, k = self.vectors[g * GROUP:(g + 1) * GROUP], int(self.lengths[g])
        if k < 1:
            return
        own = _corners(vectors, vectors, True)[:, used]
        # What the origin of the boxes adds to every score of a query.
        shared = vectors @ block.origin
        # Sums of the same products in another order differ by rounding, at most by this share of their size.
        slack = 1e-12 * (np.abs(own) @ corners.max(axis=0) + np.abs(vectors) @ np.abs(block.origin))
        rounded = (lambda x: x) if decimals is None else (lambda x: np.round(x, decimals))
        limits = limits + slack.max() + (0.0 if decimals is None else 10.0 ** -decimals)
        floor, last = self._worst(g, k, len(vectors))
        left = np.arange(block.runs)
        # The runs with the highest limits come first, as they raise the lists' last scores most.
        take, most = max(4, -(-2 * k // RUN)), max(1, MAX_SCORES_PER_CHUNK // (GROUP * RUN))
        while True:
            left = left[limits[left] >= (floor - shared).min()]
            take = min(take, most)
            # Lists with places left take everything, so there is nothing to leave out yet.
            if len(left) > take and np.isfinite(floor).all():
                left = left[self._possible(own, shared + slack, floor, last, corners, block.first_id, left, rounded, most)]
                left = left[np.lexsort((block.first_id[left], -limits[left]))]
            if not len(left):
                return
            runs, left = left[:take], left[take:]
            self._enter(g, k, vectors, runs, block, who, at, rounded, floor)
            floor, last = self._worst(g, k, len(vectors))
            take *= 2

    @staticmethod
    def _possible(own, added, floor, last, corners, first_id, left, rounded, most) -> np.ndarray:
        """Which of the runs ``left`` could hold an entry for some list of the group.  Ties go to the smaller id."""
        found = []
        for lo in range(0, len(left), most * RUN):
            runs = left[lo:lo + most * RUN]
            limit = rounded(own @ corners[runs].T + added[:, None])
            most_above = (limit - floor[:, None]).max(axis=0)
            possible, ties = most_above > 0, np.flatnonzero(most_above == 0)
            possible[ties] = ((limit[:, ties] == floor[:, None]) & (first_id[runs[ties]] < last[:, None])).any(axis=0)
            found.append(possible)
        return np.concatenate(found)

    def _worst(self, g: int, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the last entry of each full list; a list with places left takes everything."""
        row, ids, scores = self.best[g]
        ends = np.searchsorted(row, np.arange(n), side="right") - 1
        full = np.bincount(row, minlength=n) >= k
        floor, last = np.full(n, -np.inf), np.full(n, np.iinfo(np.int64).max)
        floor[full], last[full] = scores[ends[full]], ids[ends[full]]
        return floor, last

    def _enter(self, g, k, vectors, runs, block, who, at, rounded, floor) -> None:
        ids = block.ids[runs].ravel()
        scores = rounded(vectors @ block.vectors[runs].reshape(len(ids), -1).T)
        if len(who):
            column = np.full(block.runs, -1)
            column[runs] = np.arange(len(runs))
            scored = column[at // RUN] >= 0
            scores[who[scored], column[at[scored] // RUN] * RUN + at[scored] % RUN] = -np.inf
        spare = block.runs * RUN - block.size
        if spare and (end := np.flatnonzero(runs == block.runs - 1)).size:
            scores[:, (end[0] + 1) * RUN - spare:(end[0] + 1) * RUN] = -np.inf
        good = scores >= floor[:, None]
        # Full lists let few scores in.  Only where many get in are each query's own best looked up first.
        if len(ids) > k and np.count_nonzero(good) > 2 * k * len(vectors):
            good = scores >= np.maximum(floor, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])[:, None]
        row, column = np.divmod(np.flatnonzero(good), len(ids))
        found = scores[row, column]
        if (usable := np.isfinite(found)).any():
            self.best[g] = _merge_top([self.best[g], (row[usable], ids[column[usable]], found[usable])], k)

    def lists(self):
        """The lists as record batches of ``LIST_SCHEMA``."""
        for lo in range(0, len(self.best), GROUP):
            groups = self.best[lo:lo + GROUP]
            q = np.concatenate([row + g * GROUP for g, (row, _, _) in enumerate(groups, lo)])
            if len(q):
                c, s = (np.concatenate([part[i] for part in groups]) for i in (1, 2))
                starts = np.flatnonzero(np.append(True, q[1:] != q[:-1]))
                entries = pa.StructArray.from_arrays([pa.array(-s, pa.float64()), pa.array(c, pa.int32())], ["cost", "c_id"])
                best = pa.ListArray.from_arrays(pa.array(np.append(starts, len(q)), pa.int32()), entries)
                yield pa.RecordBatch.from_arrays([pa.array(self.ids[q[starts]], pa.int32()), best], ["q_id", "best"])


def _merge_top(parts: list, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` entries of partial lists (queries, candidate ids, scores), best first."""
    q, c, score = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((c, -score, q))
    q = q[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    order, q = order[place < k], q[place < k]
    return q, c[order], score[order]


def _excluded(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the query, candidate id) of every excluded pair of a block."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(zero_copy_only=False)


def score_blocks(k: int, rank: int, decimals: int | None = None):
    """Task function: best ``k`` candidates per query over the block pairs of the task.

    Pairs with a block number ``q_block`` give one list per query and task.  Without it every pair's lists are passed
    on at once, to be merged later.  With ``decimals`` scores are rounded before they are compared.  A block with
    ``q_sizes`` holds the length that each query's list needs.
    """
    def score(batches):
        held = {}
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                numbers = lambda name: cell[name].values.to_numpy(zero_copy_only=False)
                vectors = lambda name: numbers(name).astype(np.float64).reshape(-1, rank)
                candidates = _Candidates(numbers("c_ids"), vectors("c_vec"))
                block = cell["q_block"].as_py() if "q_block" in cell else None
                if block is None or block not in held:
                    left_out = _excluded(cell["q_excl"].values) if "q_excl" in cell else (np.zeros(0, int), np.zeros(0, int))
                    held[block] = _Queries(numbers("q_ids"), vectors("q_vec"), numbers("q_sizes") if "q_sizes" in cell else None, left_out, k,
                                           candidates.vectors.std(axis=(0, 1)) if candidates.size else np.ones(rank))
                held[block].score(candidates, decimals)
                if block is None:
                    yield from held.pop(block).lists()
        for queries in held.values():
            yield from queries.lists()
    return score


def gather_blocks(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """One row per value of ``keys``: ids, flattened vectors and any exclusion lists (x) and list sizes (n)
    of rows with ``id`` and ``f``."""
    names = {"id": "ids", "x": "excl", "n": "sizes"}
    fields = [c for c in ("id", "f", "x", "n") if c in rows.columns]
    blocks = rows.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("_rows"))
    return blocks.select(*keys, F.flatten(F.col("_rows.f")).alias(f"{prefix}_vec"),
                         *(F.col(f"_rows.{c}").alias(f"{prefix}_{names[c]}") for c in fields if c != "f"))


def _by_hash(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def _by_size(rows: DataFrame, n_blocks: int, weights: list[float]) -> Column:
    """A block number that puts the candidates with the largest numbers, by column weight, first.

    Once these are in the lists, few runs of the later blocks can hold anything better.  Where many candidates
    are equally large, they are spread over the blocks between which they fall.
    """
    size = F.aggregate(F.zip_with("f", F.array(*map(F.lit, weights)), lambda x, w: F.abs(x.cast("double")) * w), F.lit(0.0), lambda a, x: a + x)
    size = F.coalesce(F.nanvl(size, F.lit(0.0)), F.lit(0.0))
    edges = rows.select(size.alias("size")).approxQuantile("size", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks)
    edges = F.array(*map(F.lit, edges))
    above, reached = (F.size(F.filter(edges, test)) for test in (lambda e: e > size, lambda e: e >= size))
    return above + F.pmod(F.xxhash64("id"), reached - above + 1).cast("int")


def _blocked(rows: DataFrame, block: Column, prefix: str, tasks: int) -> DataFrame:
    """Blocks of vectors, dealt evenly to ``tasks`` tasks that build - and may later score - them in the order of
    their numbers (a shuffle with a requested partition count is never coalesced by adaptive execution)."""
    rows = rows.withColumn("_b", block).withColumn("_task", F.col("_b") % tasks).repartitionById(tasks, F.col("_task"))
    blocks = gather_blocks(rows, ["_task", "_b"], prefix).drop("_task").withColumnRenamed("_b", f"{prefix}_block")
    return blocks.sortWithinPartitions(f"{prefix}_block")


def merge_lists(partial: DataFrame, k: int) -> DataFrame:
    """One list per query from the partial lists of several tasks (at most ``k`` entries each)."""
    entries = F.sort_array(F.flatten(F.collect_list("best")))
    return partial.groupBy("q_id").agg(F.slice(entries, 1, k).alias("best"))


def list_entries(other: str, score: str) -> Column:
    """The entries of ``best`` as structs of candidate id and float score, under these names."""
    return F.transform("best", lambda e: F.struct(e["c_id"].alias(other), (-e["cost"]).cast("float").alias(score)))


def flat_lists(lists: DataFrame) -> DataFrame:
    """One row per list entry: (q_id int, c_id int, score double, rank int), ranks from 1."""
    return lists.select("q_id", F.posexplode("best").alias("pos", "e")).select(
        "q_id", "e.c_id", (-F.col("e.cost")).alias("score"), (F.col("pos") + 1).alias("rank"))


def top_k_dot(query: DataFrame, candidates: DataFrame, k: int, **options) -> DataFrame:
    """The lists of :func:`top_k_lists`, one row per entry: (q_id int, c_id int, score double, rank int)."""
    return flat_lists(top_k_lists(query, candidates, k, **options))


def top_k_lists(query: DataFrame, candidates: DataFrame, k: int, *, exclude: DataFrame | None = None,
                exclude_query: str = "q_id", exclude_candidate: str = "c_id", size_col: str | None = None,
                decimals: int | None = None) -> DataFrame:
    """For each query vector, its ``k`` best candidates by dot product, as one list.

    ``query`` and ``candidates`` have an int ``id`` and ``features`` of one common length (the layout of
    MLlib's ``userFactors`` / ``itemFactors``).  ``exclude`` holds (query id, candidate id) pairs that must
    not be returned.  ``size_col`` names a column of ``query`` with the length its list needs, if shorter
    than ``k``; entries beyond it may be missing.  With ``decimals`` scores are rounded before they are compared.

    Returns ``q_id`` and ``best``, in order (shorter when fewer candidates remain); queries without any
    candidate have no rows.
    """
    spark = query.sparkSession
    left_out = (spark.createDataFrame([], "id int, c int") if exclude is None else
                exclude.select(F.col(exclude_query).cast("int").alias("id"), F.col(exclude_candidate).cast("int").alias("c")))
    # All table sizes and the vector length in one job (one-row aggregates).
    sizes = (query.agg(F.count(F.lit(1)).alias("n_q"))
             .crossJoin(candidates.agg(F.count(F.lit(1)).alias("n_c"), F.max(F.size("features")).alias("rank")))
             .crossJoin(left_out.agg(F.count(F.lit(1)).alias("n_x"))).first())
    n_q, n_c, n_x = int(sizes["n_q"]), int(sizes["n_c"]), int(sizes["n_x"])
    if n_q == 0 or n_c == 0 or k <= 0:
        return spark.createDataFrame([], LIST_SCHEMA)
    rank = int(sizes["rank"])

    q_rows = query.select(F.col("id").cast("int").alias("id"), F.col("features").alias("f"),
                          *([F.col(size_col).cast("int").alias("n")] if size_col else []))
    c_rows = candidates.select(F.col("id").cast("int").alias("id"), F.col("features").alias("f"))
    if n_x:
        q_rows = q_rows.join(left_out.groupBy("id").agg(F.collect_set("c").alias("x")), "id", "left")

    parallel = spark.sparkContext.defaultParallelism
    stream_query = n_q >= n_c
    n_big, n_small = (n_q, n_c) if stream_query else (n_c, n_q)
    big_blocks = max(min(parallel * 2, max(1, n_big // 64)), math.ceil(n_big / STREAM_BLOCK))
    small_blocks = max(1, math.ceil(n_small / SMALL_BLOCK))
    q_blocks, c_blocks = (big_blocks, small_blocks) if stream_query else (small_blocks, big_blocks)
    q_blocks = max(q_blocks, math.ceil(n_x / EXCLUDED_PER_BLOCK))
    # A column of the candidates counts by the size that it has in the queries.
    weights = q_rows.select(F.posexplode("f").alias("i", "x")).groupBy("i").agg(F.sqrt(F.avg(F.col("x") * F.col("x")))).orderBy("i").collect()
    weights = [float(w[1]) for w in weights]
    # Streamed candidates leave one list per query and task, so tasks grow with the cluster, not with the data.
    c_tasks = c_blocks if stream_query else min(c_blocks, parallel * 2)
    in_order = c_blocks > (1 if stream_query else c_tasks)
    qb = _blocked(q_rows, _by_hash(q_blocks), "q", q_blocks)
    cb = _blocked(c_rows, _by_size(c_rows, c_blocks, weights) if in_order else _by_hash(c_blocks), "c", c_tasks)
    cb = put_neighbours_together(cb.drop("c_block"), rank, weights)
    big, small = (qb, cb) if stream_query else (cb, qb)
    broadcast = n_small * (rank * 8 + 16) + (0 if stream_query else 4 * n_x) <= BROADCAST_MAX_BYTES
    # Block-level pairing: every pair of blocks is one row, scored by one vectorised product.
    pairs = big.crossJoin(F.broadcast(small) if broadcast else small)
    scored = pairs.mapInArrow(score_blocks(k, rank, decimals), LIST_SCHEMA)
    return scored if c_blocks == 1 or (stream_query and broadcast) else merge_lists(scored, k)
