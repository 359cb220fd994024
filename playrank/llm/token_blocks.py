"""Tokenised corpora in bit-packed blocks (patched frame of reference), in document order.

A packed stream cuts token ids into blocks of 128.  Each block stores its smallest id, then every
id's distance from it in as many bits as nine tenths of the distances need; the upper bits of the
few longer ones stand in an exception list.  An index of block starts allows reading any range
without the rest.  A packed stream is laid out, little-endian, as

    4 bytes ``PFR1`` | ids (u32) | exceptions (u32) | words (u32)
    block starts in the packed words (u32 each) | block minima (u32 each)
    packed distances (u64 words) | exception upper bits (u32 each) | exception places in their block
    (u8 each) | exceptions of each block (u8 each) | block widths in bits (u8 each)

``write_tokens`` writes a table of such streams, each with the ids and lengths of its documents,
through Spark's own committed writer; ``read_documents`` reads the documents back.

Null and empty texts are documents of the end id alone.  Null document ids come first; documents
with equal ids stand next to each other in no fixed order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playrank.llm.arrays import distinct_pieces, gather, offsets_of, text_slices

BLOCK = 128
MAGIC = 0x31524650  # "PFR1"
#: Distinct words whose ids a Python process remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: A mark that is a token of its own between spaces; it separates words given to the tokenizer.
MARK = "\x7f"
#: Marks that never belong to the token of a letter before them.
CLOSING = np.isin(np.arange(256), list(b".,!?;:#$%&*"))


def pack(ids: np.ndarray) -> bytes:
    """Pack token ids (0 to 2**32 - 1) into one stream."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    values[:len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    minima = values.min(axis=1) if blocks else np.zeros(0, np.uint64)
    values = values - minima[:, None]
    typical = np.partition(values, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    starts = offsets_of(2 * widths)
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        low = np.ascontiguousarray((values[rows] & np.uint64((1 << int(width)) - 1)).T)
        packed = np.zeros((2 * width, len(rows)), np.uint64)
        for i in range(BLOCK):
            word, bit = divmod(i * int(width), 64)
            packed[word] |= low[i] << np.uint64(bit)
            if bit + width > 64:
                packed[word + 1] |= low[i] >> np.uint64(64 - bit)
        words[starts[rows][:, None] + np.arange(2 * width)] = packed.T
    upper = (values >> widths.astype(np.uint64)[:, None]).ravel()
    places = np.flatnonzero(upper)
    u32 = lambda a: np.asarray(a).astype("<u4").tobytes()
    return b"".join((u32([MAGIC, len(ids), len(places), len(words)]), u32(starts[:-1]), u32(minima),
                     words.astype("<u8").tobytes(), u32(upper[places]), (places % BLOCK).astype(np.uint8).tobytes(),
                     np.bincount(places // BLOCK, minlength=blocks).astype(np.uint8).tobytes(),
                     widths.astype(np.uint8).tobytes()))


def unpack(stream: bytes, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids at positions ``first`` to ``stop`` (by default all) of a packed stream."""
    magic, n, exceptions, n_words = np.frombuffer(stream, "<u4", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a packed token stream")
    stop = n if stop is None else min(stop, n)
    if first >= stop:
        return np.zeros(0, np.uint32)
    blocks, at = -(-n // BLOCK), 16
    starts = np.frombuffer(stream, "<u4", blocks, at)
    minima = np.frombuffer(stream, "<u4", blocks, at + 4 * blocks)
    at += 8 * blocks
    words = np.frombuffer(stream, "<u8", n_words, at)
    at += 8 * n_words
    upper = np.frombuffer(stream, "<u4", exceptions, at)
    at += 4 * exceptions
    counts = np.frombuffer(stream, np.uint8, blocks, at + exceptions)
    places = np.frombuffer(stream, np.uint8, exceptions, at) + BLOCK * np.repeat(np.arange(blocks), counts)
    widths = np.frombuffer(stream, np.uint8, blocks, at + exceptions + blocks).astype(np.int64)
    b0, b1 = first // BLOCK, -(-stop // BLOCK)
    values = np.zeros((b1 - b0, BLOCK), np.uint64)
    for width in np.unique(widths[b0:b1]):
        if width == 0:
            continue
        rows = np.flatnonzero(widths[b0:b1] == width)
        packed = np.ascontiguousarray(words[starts[b0:b1][rows].astype(np.int64)[:, None] + np.arange(2 * width)].T)
        low = np.empty((BLOCK, len(rows)), np.uint64)
        for i in range(BLOCK):
            word, bit = divmod(i * int(width), 64)
            low[i] = packed[word] >> np.uint64(bit)
            if bit + width > 64:
                low[i] |= packed[word + 1] << np.uint64(64 - bit)
        values[rows] = (low & np.uint64((1 << int(width)) - 1)).T
    e0, e1 = np.searchsorted(places, [b0 * BLOCK, b1 * BLOCK])
    here = places[e0:e1]
    values.ravel()[here - b0 * BLOCK] |= upper[e0:e1].astype(np.uint64) << widths[here // BLOCK].astype(np.uint64)
    values += minima[b0:b1].astype(np.uint64)[:, None]
    return values.ravel()[first - b0 * BLOCK:stop - b0 * BLOCK].astype(np.uint32)


class WordTokenizer:
    """A ``tokenizers`` tokenizer that drops white space, given each distinct word once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        #: Strings with ids of their own, matched before the tokenizer lowers case; A-Z are lowered here.
        self.special = {t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()} - {b""}
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i+1]]``: (ids, offsets)."""
        given = data
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)  # it lowers case itself; fewer words differ
        space = (data == 32) | ((data >= 9) & (data <= 13))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[:-1] & ~space[1:]
        # A word leaves its closing mark behind: the tokenizer always splits there.
        at = np.flatnonzero(CLOSING[data])
        at = at[at > 0]
        cut[at[(data[at - 1] >= 97) & (data[at - 1] <= 122)]] = True
        cut[offsets] = True
        self.restore_special(data, given)
        solid = offsets_of(~space)
        pieces = solid[np.flatnonzero(cut)]  # where each piece starts once white space is dropped
        numbers, words, ends = distinct_pieces(data[~space], pieces)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(words)]).to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        self.learn([w for w in words if w not in self.known])
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.ids) > 1:
            self.ids = [np.concatenate(self.ids)]
            self.starts = [np.concatenate(self.starts)]
        ids, ends = gather(self.ids[0], self.starts[0], rows[numbers])
        return ids, ends[np.searchsorted(np.flatnonzero(cut), offsets)]

    def restore_special(self, data: np.ndarray, given: np.ndarray) -> None:
        """Put back the case of what reads like a special string in lowered ``data``."""
        lowered = data.tobytes()
        for special in self.special:
            at = lowered.find(special)
            while at >= 0:
                data[at:at + len(special)] = given[at:at + len(special)]
                at = lowered.find(special, at + 1)

    def learn(self, words: list[bytes]) -> None:
        if not words:
            return
        texts = [w.decode("utf-8", "replace") for w in words]
        ids, lengths = [], []
        for i in range(0, len(texts), 512):
            group = texts[i:i + 512]
            joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join(group)], add_special_tokens=False)[0].ids
            joined = np.array(joined, np.uint32)
            marks = np.flatnonzero(joined == self.mark[0])
            if len(self.mark) == 1 and len(marks) == len(group) - 1:
                ids.append(np.delete(joined, marks))
                lengths.append(np.diff(np.concatenate(([-1], marks, [len(joined)]))) - 1)
            else:  # a word holds the mark itself
                rows = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                ids.append(np.array([x for r in rows for x in r], np.uint32))
                lengths.append(np.array([len(r) for r in rows]))
        known = len(self.known)
        self.known.update(zip(words, range(known, known + len(words))))
        self.ids += ids
        self.starts.append(self.starts[-1][-1] + np.cumsum(np.concatenate(lengths), dtype=np.int64))


@lru_cache(maxsize=2)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise ``docs`` with the word-level ``tokenizers`` file and write the ids to ``path``.

    Documents are dealt out by ranges of their id and sorted inside each range, so the parts, one
    after another, hold the corpus in ascending order.  ``end_id`` closes each document.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column(1)):
                ids, ends = _word_tokenizer(tokenizer).encode(data, offsets)
                n = len(offsets) - 1
                lengths = np.diff(ends) + 1
                stream = np.full(lengths.sum(), end_id, np.uint32)
                stream[np.arange(len(ids)) + np.repeat(np.arange(n), lengths - 1)] = ids
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([written], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(0).slice(row, n)),
                    pa.array([lengths], pa.list_(pa.int64())), pa.array([pack(stream)], pa.binary())],
                    names=["part", "first", "doc_ids", "lengths", "tokens"])
                row, written = row + n, written + len(stream)

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col), F.col(text_col)).repartitionByRange(F.col(id_col)).sortWithinPartitions(F.col(id_col))
     .mapInArrow(packed, f"part int, first bigint, doc_ids array<{kind}>, lengths array<bigint>, tokens binary")
     .write.option("compression", "none").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    table = spark.read.parquet(path)
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, first, doc_ids, lengths, stream = (c[row] for c in batch.columns)
                lengths = lengths.values.to_numpy()
                ids, starts = unpack(stream.as_py()), offsets_of(lengths)
                raw = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(lengths), part.as_py(), np.int32)), doc_ids.values,
                    pa.array(first.as_py() + starts[:-1]), pa.array(lengths), raw],
                    names=["part", "doc_id", "start", "n_tokens", "token_ids"])

    rows = (table.select("part", "first", "doc_ids", "lengths", "tokens")
            .mapInArrow(documents, f"part int, doc_id {kind}, start bigint, n_tokens bigint, token_ids binary"))
    # One row per part: as few as the writing job had tasks.
    sizes = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("size"))
    before = sizes.select(F.col("part").alias("of_part"), F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(before), F.col("part") == F.col("of_part"))
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids"))
