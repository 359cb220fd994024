"""Near-duplicate join: all documents whose sets of five-word shingles have Jaccard similarity of
0.8 or more, grouped into classes.

1. Documents with equal shingle sets collapse into one representative, however many they are.
2. Banded MinHash values link representatives that may be similar: all texts that share a band are linked
   to the first of them, its head.  Linked ones form clusters.
3. Inside a cluster, in blocks, pairs compare their MinHash values a few at a time.  After each
   step a pair goes when the posterior probability that it reaches the threshold (uniform prior,
   binomial agreement) has fallen below ``tolerance``; the rest are verified exactly.  A large cluster of
   loosely linked texts is compared head by head instead: texts that share a band share a head.
4. Each block reports link counts and a spanning forest of its links, never all pairs.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowered.  A text of one to four
words is a single shingle.  Null and empty texts, and texts without words, are classes of their
own without links.  Every row counts, whatever its id: ids may repeat or be null, and rows are
compared by their text.  Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import distinct_pieces, offsets_of, text_slices
from playrank.runtime import materialize

SHINGLE = 5
#: Bytes of text that are cut into shingles at a time.
SLICE_BYTES = 1 << 19
BANDS, ROWS = 30, 5  # a pair at the threshold shares a band with probability 0.99999
BLOCK = 256
#: MinHash values compared before a pair is judged again.
STEP = 15
WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
#: Odd multipliers of the MinHash functions and of the word and set hashes.
SEEDS = np.random.Generator(np.random.PCG64(5)).integers(1 << 62, 1 << 63, BANDS * ROWS + 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (two rounds of xor-shift and multiply)."""
    for seed in SEEDS[-2:]:
        x = (x ^ (x >> np.uint64(32))) * seed
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for data, offsets in text_slices(texts, SLICE_BYTES):
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        inside = WORD_BYTES[data]
        cut = inside.copy()
        cut[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[1:] > offsets[:-1]]
        cut[heads] = inside[heads]
        starts = np.flatnonzero(cut)
        solid = offsets_of(inside)
        numbers, words, ends = distinct_pieces(data[inside], np.append(solid[starts], solid[-1]))
        # A word's hash mixes its bytes, each weighed by its place.
        sizes = np.diff(ends)
        place = np.arange(len(words)) - np.repeat(ends[:-1], sizes)
        sums = np.append(np.uint64(0), np.cumsum(_mix(words.astype(np.uint64) + np.uint64(257) * place.astype(np.uint64)), dtype=np.uint64))
        hashes = _mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64))[numbers] if len(numbers) else np.zeros(0, np.uint64)
        rolled = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
        for i in range(SHINGLE):
            rolled = rolled * SEEDS[-3] + hashes[i:i + len(rolled)]
        rolled = _mix(rolled)
        first = np.searchsorted(starts, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(rolled[a:b - SHINGLE + 1])
            else:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.bitwise_xor(h, np.uint64((int(whole) * int(SEEDS[-4])) % (1 << 64)))
                yield np.array([whole] if b > a else [], np.uint64)


def minhash(items: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that isn't empty."""
    best = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(items), 4096):
        best = np.minimum(best, (items[i:i + 4096, None] * SEEDS[:BANDS * ROWS]).min(axis=0))
    return best >> np.uint64(32)


def _set_features(text: Column) -> Column:
    @arrow_udf("struct<set_key:binary, bands:array<bigint>>")
    def features(texts: pa.Array) -> pa.Array:
        keys, bands = [], []
        for items in shingles(texts):
            if not len(items):
                keys.append(None)
                bands.append(None)
                continue
            keys.append(np.array([(items * SEEDS[-5]).sum(), _mix(items).sum(), len(items)], np.uint64).tobytes())
            values = minhash(items).reshape(BANDS, ROWS)
            band = np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = _mix(band * SEEDS[-6] + values[:, i])
            bands.append(band.view(np.int64))
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["set_key", "bands"])

    return features(text)


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared values (steps of ``STEP``), the fewest that must agree for a
    pair to stay.  With a uniform prior, the probability that the similarity reaches the threshold
    after m of n agree is that of at most m successes in n + 1 trials at the threshold."""
    fewest = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float,
                  tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (left[i], right[i]), those with similarity of ``threshold`` or more."""
    values = np.stack([minhash(s) for s in sets]).astype(np.uint32)
    agree = np.zeros(len(left), np.int32)
    for step, fewest in enumerate(fewest_matches(threshold, tolerance)):
        part = values[:, step * STEP:(step + 1) * STEP]
        agree += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        stay = agree >= fewest
        left, right, agree = left[stay], right[stay], agree[stay]
    if not len(left):
        return left, right
    # Exact intersections of the pairs left: products of membership columns, some shingles at a time.
    rows, place = np.unique(np.concatenate((left, right)), return_inverse=True)
    members = np.repeat(np.arange(len(rows)), [len(sets[r]) for r in rows])
    items, column, counts = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    members, column = members[keep], shared[column[keep]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(shared[-1]) + 1, 8192):
        here = (column >= first) & (column < first + 8192)
        table = np.zeros((len(rows), 8192), np.float32)
        table[members[here], column[here] - first] = 1
        common += table @ table.T
    sizes = np.array([len(s) for s in sets])
    both = common[place[:len(left)], place[len(left):]]
    linked = both >= threshold * (sizes[left] + sizes[right] - both) - 1e-3
    return left[linked], right[linked]


def spanning_forest(n: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same nodes as all the links given, at most n - 1 of them."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    forest = []
    for a, b in zip(left.tolist(), right.tolist()):
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            forest.append((a, b))
    return forest


def components(edges: DataFrame) -> DataFrame:
    """The connected components of the links (u, v): ``node`` with its ``component``, the smallest
    node in it.

    In each round every node joins the neighbour (or itself) that comes first, and links move to the
    nodes joined.  Odd rounds go by the smallest id, which empties a bucket's star at once; even
    rounds use a new random order, which shortens chains by a constant share.
    """
    edges = materialize(edges.select("u", "v").where("u <> v").distinct(), "links")
    found, turn = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct().withColumn("now", F.col("node")), 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.lit(0).cast("bigint") if turn % 2 else F.xxhash64(F.col(c), F.lit(turn))
        rank = lambda c: F.struct(order(c).alias("h"), F.col(c).alias("id"))
        near = edges.select("u", rank("v").alias("r")).union(edges.select("v", rank("u")))
        joins = materialize(near.groupBy("u").agg(F.min("r").alias("r"))
                            .select(F.col("u").alias("old"), F.least("r", rank("u"))["id"].alias("new")), "joins")
        moved = (edges.join(joins, F.col("u") == F.col("old")).select(F.col("new").alias("u"), "v")
                 .join(joins, F.col("v") == F.col("old")).select("u", F.col("new").alias("v")))
        edges = materialize(moved.where("u <> v").distinct(), "links")
        found = materialize(found.join(joins, F.col("now") == F.col("old"), "left")
                            .select("node", F.coalesce("new", "now").alias("now")), "components")
    least = found.groupBy("now").agg(F.min("node").alias("component"))
    return found.join(least, "now").select("node", "component")


def _band_clusters(sets: DataFrame) -> DataFrame:
    """The groups of sets (key, bands) in which similar pairs can lie: (key, cluster, heads), where ``heads``
    is null if all pairs of the cluster are to be compared."""
    bands = sets.select("key", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = materialize(bands.join(heads, "band").select("key", "head").distinct(), "band-heads")
    clusters = components(linked.select(F.col("key").alias("u"), F.col("head").alias("v")))
    members = materialize(linked.groupBy("key").agg(F.collect_set("head").alias("heads"))
                          .join(clusters, F.col("key") == F.col("node")).select("key", "heads", "component"), "clusters")
    # Texts that are sent to tasks, if the cluster is compared whole and if it is compared head by head.
    sent = F.col("n") * F.ceil(F.col("n") / BLOCK)
    whole = members.groupBy("component").agg(F.count("*").alias("n")).select("component", "n", sent.alias("whole"))
    by_head = (members.select("component", F.explode("heads").alias("head")).groupBy("component", "head").agg(F.count("*").alias("n"))
               .groupBy("component").agg(F.sum(sent).alias("by_head")))
    plan = whole.join(by_head, "component").select("component", ((F.col("n") > BLOCK) & (F.col("by_head") < F.col("whole"))).alias("split"))
    return members.join(plan, "component").select("key", F.when(F.col("split"), F.array_sort("heads")).alias("heads"), F.explode(
        F.when(F.col("split"), F.col("heads")).otherwise(F.array("component"))).alias("cluster"))


def _pairs_to_compare(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a block, or of two different blocks, that no other group compares."""
    left, right = np.triu_indices(len(group), 1)
    if group["a"][0] != group["b"][0]:
        block = group["block"].to_numpy()
        across = block[left] != block[right]
        left, right = left[across], right[across]
    if group["heads"][0] is None or not len(left):
        return left, right
    # Of all heads that two texts share, the first one's group compares them.
    heads, column = np.unique(np.concatenate(group["heads"].tolist()), return_inverse=True)
    has = np.zeros((len(group), len(heads)), bool)
    has[np.repeat(np.arange(len(group)), group["heads"].map(len)), column] = True
    here = np.searchsorted(heads, group["cluster"][0])
    earlier = has[:, :here].astype(np.float32)
    first = (earlier @ earlier.T)[left, right] == 0
    return left[first], right[first]


def classify(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_key`` (a hash of its text), ``class`` (null for a text without words)
    and ``n_links`` (other documents similar to it, copies included)."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    rows = materialize(texts.select("id", "text_key", _set_features(F.col("text")).alias("f"))
                       .select("id", "text_key", F.xxhash64("f.set_key").alias("key"), F.col("f.bands").alias("bands"))
                       .withColumn("key", F.when(F.col("bands").isNotNull(), F.col("key"))), "shingle-sets")
    sets = materialize(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("id", "text_key")).alias("of"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "distinct-sets")
    members = materialize(_band_clusters(sets), "members")
    blocks = (members.join(members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "cluster")
              .join(sets.select("key", "of", "copies"), "key")
              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")))
    # One text for each set, sent to the groups afterwards.
    wanted = blocks.groupBy("key", "of", "copies").agg(F.collect_list(F.struct("cluster", "heads", "blocks", "block")).alias("groups"))
    pairs = (texts.join(wanted, texts["id"].eqNullSafe(F.col("of.id")) & (texts["text_key"] == F.col("of.text_key")))
             .dropDuplicates(["key"]).select("key", "copies", "text", F.explode("groups").alias("g")).select("key", "copies", "text", "g.*")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                     "block", "heads", "key", "copies", "text"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        left, right = similar_pairs(list(shingles(pa.array(group["text"], pa.string()))), *_pairs_to_compare(group), threshold, tolerance)
        keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        links = (np.bincount(left, copies[right], len(keys)) + np.bincount(right, copies[left], len(keys))).astype(np.int64)
        forest = np.array(spanning_forest(len(keys), left, right), np.int64).reshape(-1, 2)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"u": np.concatenate((keys[linked], keys[forest[:, 0]])),
                             "v": np.concatenate((keys[linked], keys[forest[:, 1]])),
                             "links": np.concatenate((links[linked], np.zeros(len(forest), np.int64)))})

    found = materialize(pairs.groupBy("cluster", "a", "b").applyInPandas(compare, "u bigint, v bigint, links bigint"), "similar-texts")
    links = found.groupBy("u").agg(F.sum("links").alias("links"))
    of_set = (sets.select("key", "copies")
              .join(components(found.select("u", "v")), F.col("key") == F.col("node"), "left").join(links, F.col("key") == F.col("u"), "left")
              .select("key", F.coalesce("component", "key").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return rows.select("id", "text_key", "key").join(of_set, "key", "left").select("id", "text_key", "class", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id among the documents it is joined to,
    directly or through others; null if none has one) and ``n_links`` (other documents similar to it, copies included)."""
    rows = materialize(classify(docs, threshold, tolerance, id_col, text_col), "classes")
    least = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("class_id"))
    return rows.join(least, "class", "left").select(
        F.col("id").alias(id_col), F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"), "n_links")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id (null ids
    last), and a repeated row once.  Rows whose text has no words stay."""
    rows = classify(docs, threshold, tolerance, id_col, text_col).where("class IS NOT NULL")
    texts = materialize(rows.groupBy("class", "id", "text_key").agg(F.count("*").alias("n")), "classes")
    rank = F.struct(F.col("id").isNull().alias("none"), "id", "text_key")
    first = texts.groupBy("class").agg(F.min(rank).alias("first"))
    judged = texts.join(first, "class").select(F.col("id").alias("_id"), F.col("text_key").alias("_text"), "n", (rank == F.col("first")).alias("stays"))
    judged = materialize(judged.where("NOT stays OR n > 1"), "surplus-texts")
    same = lambda other: docs[id_col].eqNullSafe(other["_id"]) & (F.xxhash64(docs[text_col]) == other["_text"])
    kept = docs.join(judged, same(judged), "left_anti")
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same(repeated), "left_semi").withColumn("_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_text"])
    return kept.union(once.select(*docs.columns))
