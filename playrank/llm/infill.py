"""Fill-in-the-middle examples: a text is cut twice between lines and its parts are reordered, so
that a model learns to write the middle from what stands around it.

A slice of texts lies in fixed blocks of bytes.  A Fenwick tree holds each block's number of line
ends and code points.  For every cut, binary lifting descends to the block in which its line ends;
only that block is searched for the place itself.

The cuts and the order of the parts follow from a hash of the seed and the document's id, so a rerun
gives the same examples.  Null and empty texts, and texts that hold one of the marks, stay as they
are (form ``plain``).  Rows without an id are all cut by the same hash.  Repeated rows give
repeated examples; other columns of the table are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256


class BlockCounts:
    """A Fenwick tree over the line ends and code points of consecutive blocks of bytes."""

    def __init__(self, line_ends: np.ndarray, characters: np.ndarray):
        self.blocks = np.zeros((2, -(-len(line_ends) // BLOCK), BLOCK), bool)
        for block, marks in zip(self.blocks.reshape(2, -1), (line_ends, characters)):
            block[:len(marks)] = marks
        n = self.blocks.shape[1]
        before = np.zeros((2, n + 1), np.int64)
        np.cumsum(self.blocks.sum(axis=2), axis=1, out=before[:, 1:])
        node = np.arange(n + 1)
        # Node i holds the counts of the blocks after i - (i & -i), up to block i.
        self.tree = before - before[:, node - (node & -node)]

    def characters_before(self, line: np.ndarray) -> np.ndarray:
        """Code points up to the end of the line with each number (0: none, 1: the first line)."""
        at, left, found = np.zeros(len(line), np.int64), line.astype(np.int64), np.zeros(len(line), np.int64)
        n = self.tree.shape[1] - 1
        for bit in reversed(range(n.bit_length())):
            step = np.minimum(at + (1 << bit), n)
            go = (at + (1 << bit) <= n) & (self.tree[0, step] < left)
            found += np.where(go, self.tree[1, step], 0)
            left -= np.where(go, self.tree[0, step], 0)
            at = np.where(go, step, at)
        inside = np.flatnonzero(line > 0)
        for part in np.array_split(inside, len(inside) // 4096 + 1):
            ends, characters = self.blocks[:, at[part]]
            place = (np.cumsum(ends, axis=1, dtype=np.int32) == left[part, None]).argmax(axis=1)
            found[part] += (characters & (np.arange(BLOCK) <= place[:, None])).sum(axis=1)
        return found


def cut_lines(text: Column, first: Column, second: Column) -> Column:
    """Cut each text between lines at two places drawn from the numbers ``first`` and ``second``:
    ``n`` lines, and the code points before the first cut and between the cuts."""

    @arrow_udf("struct<n:bigint, prefix_chars:bigint, middle_chars:bigint>")
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        draws = np.stack((first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)))
        out, row = [np.zeros((3, 0), np.int64)], 0
        for data, offsets in text_slices(texts):
            ends = data == 10
            full = offsets[1:] > offsets[:-1]
            ends[offsets[1:][full] - 1] = True
            n = np.zeros(len(full), np.int64)
            if full.any():
                n[full] = np.add.reduceat(ends, offsets[:-1][full], dtype=np.int64)
            before = np.cumsum(n) - n
            drawn = np.sort(draws[:, row:row + len(n)] % (n + 1), axis=0)
            start, low, high = BlockCounts(ends, (data & 0xC0) != 0x80).characters_before(
                np.concatenate((before, before + drawn[0], before + drawn[1]))).reshape(3, -1)
            out.append(np.stack((n, low - start, high - low)))
            row += len(n)
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["n", "prefix_chars", "middle_chars"])

    return cuts(text, first, second)


def infilling_examples(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One example for each document: the id, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the documents are reordered, and of those ``suffix_first_percent`` start with the
    suffix (form ``spm``), the others with the prefix (``psm``).
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("bigint")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *(draw(i).alias(f"h{i}") for i in range(4)))
    plain = ((F.col("text") == "") | (F.col("h2") % 100 >= percent)
             | F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE)))
    form = F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("id", "text", form.alias("form"), cut_lines(F.col("text"), F.col("h0"), F.col("h1")).alias("cut"))
    one, two = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), one))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", one + 1, two))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", one + two + 1))
    output = (F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    chars = lambda c: F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c)
    return rows.select(F.col("id").alias(id_col), "cut.n", "form", chars("prefix_chars"), chars("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from.  Each mark stands in ``output`` exactly once, as texts
    that hold one are never cut."""
    after = lambda text, mark: F.substring_index(text, mark, -1)
    before = lambda text, mark: F.substring_index(text, mark, 1)
    head, middle = before(output, MIDDLE), after(output, MIDDLE)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(after(before(head, SUFFIX), PREFIX), middle, after(head, SUFFIX)))
            .otherwise(F.concat(after(head, PREFIX), middle, after(before(head, PREFIX), SUFFIX))))
