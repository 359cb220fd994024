"""Benchmark decontamination: find and mark the words that documents share with test items.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowered.  A test window is
``span`` consecutive words of an item; an item of fewer words is one window.  Documents and items
are compared by winnowing: hashes of k consecutive words, of which the smallest in each sliding
window is kept, chosen so that every shared run of ``span`` words leaves at least one common
fingerprint.  Where a document has a fingerprint of an item, the words of the window that it stands
for are compared, and every window found is marked whole.

Null and empty texts have no words and are never contaminated; null and empty items match nothing.
Repeated rows get equal results; rows with a null document id are compared like all others, as one
document.  The work is done by DataFrame and SQL functions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.runtime import materialize

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z lowered (null: none)."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def paired(rows: DataFrame, array: str, shift: int, f: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace the array column by ``f`` of each element and the one ``shift`` places after it."""
    n = F.greatest(F.size(array) - shift, F.lit(0))
    return rows.withColumn(array, F.zip_with(F.slice(array, F.lit(1), n), F.slice(array, F.lit(1 + shift), n), f))


def windows_at(words: Column, starts: Column, length: Column) -> Column:
    """``length`` words from each of ``starts`` (from 0), as structs of ``start`` and ``window``."""
    # slice() would copy the whole text for each window; the outer transform() splits it only once.
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.get(w, s + i)).alias("window")))))


def window_prints(texts: DataFrame, span: int) -> DataFrame:
    """Replace the ``words`` of each row by the fingerprint of every window of ``span`` words, in order.

    Hashes of one word grow to 2, 4, ... words by joining neighbours, and the smallest of a window
    comes from the smallest of its two overlapping halves, so the work for a word does not depend
    on the span.
    """
    k = 1
    rows = texts.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    while 4 * k <= span + 2:
        rows, k = paired(rows, "words", k, lambda a, b: F.xxhash64(a, b)), 2 * k
    window, reach = span - k + 1, 1
    while reach < window:
        shift = min(reach, window - reach)
        rows, reach = paired(rows, "words", shift, lambda a, b: F.least(a, b)), reach + shift
    return rows


def fingerprints(texts: DataFrame, span: int) -> DataFrame:
    """Winnow the ``words`` of each row: one row for each distinct fingerprint, in column ``print``.
    Any ``span`` consecutive words leave at least one."""
    rows = window_prints(texts, span)
    others = [c for c in texts.columns if c != "words"]
    # explode() would add a filter on the array's size, which computes all of the above again.
    return rows.select(*others, F.explode_outer(F.array_distinct("words")).alias("print")).where("print IS NOT NULL")


def find_shared_spans(docs: DataFrame, items: DataFrame, span: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a window of any item: the document id, ``n_hit`` (words inside
    occurrences of windows), ``item_ids`` (distinct items with a window there) and ``hit_starts``
    with ``hit_lengths`` (where the windows stand, in words, ascending)."""
    item = items.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("item_words")).where("size(item_words) > 0")
    item = item.withColumn("length", F.least(F.size("item_words"), F.lit(span)))
    starts = F.sequence(F.lit(0), F.size("item_words") - F.col("length"))
    windows = materialize(item.select("item", "length", F.explode(windows_at(F.col("item_words"), starts, F.col("length"))).alias("w"))
        .select("item", "length", "w.window").groupBy("length", "window").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    # Items shorter than the span are found by their own length; there are at most ``span`` lengths.
    lengths = [r.length for r in windows.select("length").distinct().collect()]
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    corpus = docs.select("id", words_of(F.col("text")).alias("words"))
    found, seeds_of = None, {}
    for length in sorted(lengths):
        seeds = seeds_of[length] = materialize(
            fingerprints(windows.where(F.col("length") == length).select(F.col("window").alias("words")), length)
            .distinct().withColumnRenamed("print", "seed"), "benchmark-seeds")
        near = (fingerprints(corpus, length).join(seeds, F.col("print") == F.col("seed"), "left_semi")
                .select("id", F.lit(length).alias("length")).distinct())
        found = near if found is None else found.unionAll(near)
    if found is None:
        found = docs.limit(0).select("id", F.lit(span).alias("length"))
    found = materialize(found, "contaminated-ids").withColumnRenamed("id", "near_id")
    candidates = materialize(docs.join(found, F.col("id").eqNullSafe(F.col("near_id")))
                             .select("id", "text", "length", F.monotonically_increasing_id().alias("row")), "contamination-candidates")
    hits = candidates.select("row", F.lit(0).alias("start")).limit(0)
    for length, seeds in seeds_of.items():
        prints = window_prints(candidates.where(F.col("length") == length).select("row", words_of(F.col("text")).alias("words")), length)
        hits = hits.unionAll(prints.select("row", F.posexplode_outer("words").alias("start", "print"))
                             .join(seeds, F.col("print") == F.col("seed"), "left_semi").select("row", "start"))
    spots = (candidates.join(hits.groupBy("row").agg(F.collect_list("start").alias("starts")), "row")
             .select("id", F.col("length").alias("of"),
                     F.explode_outer(windows_at(words_of(F.col("text")), F.col("starts"), F.col("length"))).alias("w"))
             .select("id", "of", "w.start", F.col("w.window").alias("run"))
             .join(windows.withColumnRenamed("length", "l"), F.col("run") == F.col("window"))
             .select("id", "start", "of", "items").distinct())
    marked = (spots.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "of"))).alias("spots"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids")))
    # Walk over the spots in order, adding what each one covers beyond the furthest end so far.
    covered = F.aggregate(
        "spots", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["start"] + s["of"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["start"] + s["of"]).alias("end")))
    return marked.select(F.col("id").alias(id_col), covered["n"].alias("n_hit"), "item_ids",
                         F.col("spots.start").alias("hit_starts"), F.col("spots.of").alias("hit_lengths"))
