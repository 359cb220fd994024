"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits, joined into
components, found with vantage-point trees.

1. A fingerprint takes each bit's majority over the XXH64 hashes of all four-word shingles.
   Documents with equal fingerprints are one point from here on.
2. Two points within ``bits`` differ by at most ``bits // PARTS`` in one of ``PARTS`` equal runs of bits.
   For each run a vantage-point tree deals the points out to shards: each inner node sends what lies
   within its radius of its vantage point one way and the rest the other way.  By the triangle
   inequality only points near that boundary can have partners on the other side; they visit it too.
3. Each shard goes on splitting its points and visitors by further vantage points, and what stays
   together is compared exactly.  Points that are already joined aren't compared with each other,
   so a large group of near copies costs little more than its first links.

The top of a tree is planted on a sample of at most ``SAMPLE`` points; every point is dealt out by it.
Its leaves with many points or visitors are cut into blocks that meet in separate tasks.

Words are runs of anything but ASCII white space, with A-Z lowered.  Texts of one to three words are a
single shingle; null texts and texts without words have fingerprint 0, and are linked like any other.
Rows without an id take part, and have the component of the texts like theirs: null if none has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import offsets_of, text_slices
from playrank.llm.similarity_join import components
from playrank.runtime import materialize

SHINGLE = 4
PARTS = 4
SAMPLE = 65_536
#: Points that one task compares with up to four times as many visitors.
SHARD = 32_768
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of consecutive shingles of a slice of texts, and the text that each belongs to."""
    inside = ~SPACE[data]
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    starts = np.flatnonzero(inside & (head[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (head[1:] | ~np.append(inside[1:], False))) + 1
    # One space stays before each word that doesn't open its text.
    kept = inside.copy()
    spaced = starts[~head[starts]] - 1
    kept[spaced] = True
    lowered = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    lowered[spaced] = 32
    joined, place = lowered[kept].tobytes(), offsets_of(kept)
    starts, ends = place[starts], place[ends]
    first = np.searchsorted(starts, place[offsets])
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(words)), shingles)
    word = np.arange(len(owner)) - np.repeat(offsets_of(shingles)[:-1] - first[:-1], shingles)
    last = np.minimum(word + SHINGLE, first[1:][owner]) - 1
    for i in range(0, len(owner), 1 << 15):
        spans = zip(starts[word[i:i + (1 << 15)]].tolist(), ends[last[i:i + (1 << 15)]].tolist())
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8"), owner[i:i + (1 << 15)]


def fingerprint(text: Column) -> Column:
    """The 64-bit fingerprint of each text, as a ``bigint`` with the same bits."""

    @arrow_udf("bigint")
    def bits(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.int64)]
        for data, offsets in text_slices(texts):
            counts, totals = np.zeros((len(offsets) - 1, 64), np.int32), np.zeros(len(offsets) - 1, np.int64)
            for hashes, owner in _shingle_hashes(data, offsets):
                heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                each = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                counts[owner[heads]] += np.add.reduceat(each, heads, axis=0, dtype=np.int32)
                totals += np.bincount(owner, minlength=len(totals))
            out.append(np.packbits(2 * counts > totals[:, None], axis=1, bitorder="little").view("<i8").ravel())
        return pa.array(np.concatenate(out))

    return bits(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


class ShardTree:
    """A complete vantage-point tree over one run of bits; node i has the children 2i and 2i + 1."""

    def __init__(self, sample: np.ndarray, total: int, mask: int, radius: int):
        self.mask, self.radius = np.uint64(mask), radius
        self.depth = max(0, int(np.ceil(np.log2(max(total, 1) / SHARD))))
        self.vantage, self.within = np.zeros(1 << self.depth, np.uint64), np.zeros(1 << self.depth, np.int16)
        held = {1: sample & self.mask}
        for node in range(1, 1 << self.depth):
            points = held.pop(node)
            self.vantage[node] = points[len(points) // 2] if len(points) else 0
            away = distance(points, self.vantage[node])
            self.within[node] = np.median(away) if len(points) else 0
            held[2 * node], held[2 * node + 1] = points[away <= self.within[node]], points[away > self.within[node]]
        # Blocks of points and of visitors that each leaf is cut into, as the sample foretells.
        leaf, row, home = self.deal(sample)
        scale = total / max(len(sample), 1)
        count = lambda rows: np.bincount(leaf[rows], minlength=1 << self.depth) * scale
        self.blocks = np.maximum(1, np.ceil(np.stack((count(home), count(slice(None)) / 4)) / (2 * SHARD))).astype(np.int64)

    def deal(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves that each point belongs to: (leaf, row, whether it lives there or visits)."""
        row, node, home = np.arange(len(points)), np.ones(len(points), np.int64), np.ones(len(points), bool)
        points = points & self.mask
        for _ in range(self.depth):
            away, within = distance(points[row], self.vantage[node]), self.within[node]
            inside = away <= within
            # Of two partners on different sides the inner one visits, so each pair meets once.
            out = (away > within - self.radius) & inside
            back = (away <= within + self.radius) & ~inside & ~home
            cross = out | back
            node = np.concatenate((2 * node + ~inside, 2 * node[cross] + inside[cross]))
            row, home = np.concatenate((row, row[cross])), np.concatenate((home, np.zeros(cross.sum(), bool)))
        return node - (1 << self.depth), row, home


class Joined:
    """Points with a label each; joined points share it."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        pairs = self.label[np.stack((left, right))]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for pair in np.unique(np.sort(pairs, axis=0), axis=1).T.tolist():
            a, b = map(top, pair)
            root[max(a, b)] = min(a, b)
        moved = np.arange(len(self.label))
        moved[list(root)] = [top(x) for x in root]
        self.label = moved[self.label]


def join_close(points: np.ndarray, targets: np.ndarray, queries: np.ndarray, bits: int, mask: int = 2 ** 64 - 1) -> np.ndarray:
    """Join every two of ``points`` that differ in at most ``bits`` bits, one of them from ``targets`` and one from
    ``queries`` (row numbers); returns a label for each point.  ``mask`` names the bits that tell them apart."""
    radius = bits * int(mask).bit_count() // 64
    seen, joined, work = points & np.uint64(mask), Joined(len(points)), [(targets, queries)]
    while work:
        t, q = work.pop()
        if not len(t) or not len(q):
            continue
        if len(t) * len(q) > 1 << 18:
            away = distance(seen[t], seen[t[len(t) // 2]])
            within = int(np.median(away))
            within -= within == away.max()
            inside = away <= within
            if inside.any():
                far = distance(seen[q], seen[t[len(t) // 2]])
                work += [(t[inside], q[far <= within + radius]), (t[~inside], q[far > within - radius])]
                continue
        # Leave out the pairs inside the largest group that is joined already.
        label = joined.label[t]
        main = np.bincount(label).argmax()
        ours, theirs = label == main, joined.label[q] == main
        for t, q in ((t[ours], q[~theirs]), (t[~ours], q)) if theirs.any() else ((t, q),):
            rows = max(1, (1 << 18) // max(len(q), 1))
            for i in range(0, len(t) if len(q) else 0, rows):
                near = np.bitwise_count(points[t[i:i + rows], None] ^ points[q]) <= bits
                left, right = np.nonzero(near)
                joined.join(t[i + left], q[right])
    return joined.label


def _links(points: DataFrame, bits: int) -> DataFrame:
    """Links (u, v) that join all points within ``bits`` of each other."""
    total = points.count()
    share = F.lit(int((min(1.0, SAMPLE / 2 / max(total, 1)) - 0.5) * (2 ** 64 - 2 ** 12)))
    drawn = points.where(F.xxhash64("fingerprint") <= share) if total > SAMPLE / 2 else points
    sample = np.sort(np.array([r[0] for r in drawn.limit(SAMPLE).collect()], np.int64)).view(np.uint64)
    np.random.default_rng(1).shuffle(sample)
    width = 64 // PARTS
    trees = [ShardTree(sample, total, (2 ** width - 1) << (width * i), bits // PARTS) for i in range(PARTS)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            block = (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for part, tree in enumerate(trees):
                leaf, row, home = tree.deal(values.view(np.uint64))
                # A point meets all blocks of the other role in its leaf.
                for target in (True, False):
                    rows = np.flatnonzero(home) if target else np.arange(len(row))
                    own, other = tree.blocks[::1 if target else -1][:, leaf[rows]]
                    copies = np.repeat(np.arange(len(rows)), other)
                    mine = (block[row[rows]] % own)[copies]
                    turn = np.arange(len(copies)) - np.repeat(offsets_of(other)[:-1], other)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(copies), part, np.int32)), pa.array(leaf[rows][copies]),
                        pa.array(mine if target else turn), pa.array(turn if target else mine),
                        pa.array(np.full(len(copies), target)), pa.array(values[row[rows]][copies])],
                        names=["part", "leaf", "a", "b", "target", "fingerprint"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        values, row = np.unique(shard["fingerprint"].to_numpy(), return_inverse=True)
        target = shard["target"].to_numpy()
        label = join_close(values.view(np.uint64), row[target], row[~target], bits, int(trees[shard["part"][0]].mask))
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"u": values[moved], "v": values[label[moved]]})

    return (points.mapInArrow(deal, "part int, leaf bigint, a bigint, b bigint, target boolean, fingerprint bigint")
            .groupBy("part", "leaf", "a", "b").applyInPandas(compare, "u bigint, v bigint"))


def similar_fingerprints(docs: DataFrame, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, its ``fingerprint``, and ``component_id``, the smallest id of the documents that
    it is joined to, directly or through others, by fingerprints that differ in at most ``bits`` bits."""
    rows = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")), "fingerprints")
    points = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "points")
    linked = components(_links(points.select("fingerprint"), bits))
    classes = points.join(linked, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
