"""Exact BPE encoding and decoding of whole texts, split where no token can cross.

Two neighbouring bytes that occur together inside no token of the vocabulary always end up in
different tokens, so every such place is a certain cut.  Texts fall apart into short fragments
that repeat a lot; each distinct fragment is merged once and the results are concatenated.

Null and empty texts encode to no ids; a special token's string inside a text becomes its id, as
in the ``tokenizers`` library; ids decode to the text they came from.  Null ids decode to null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import (distinct_pieces, gather, list_array, offsets_of, split_words,
                                 string_array, text_slices)
from playrank.llm.byte_bpe import byte_vocabulary

#: Ids that are decoded together.
DECODED_IDS = 1 << 18


@lru_cache(maxsize=4)
def certain_cuts(path: str) -> np.ndarray:
    """Table over (byte, next byte): true where no token of the vocabulary holds the two."""
    cut = np.ones((256, 256), bool)
    for token in byte_vocabulary(path).token_bytes:
        raw = np.frombuffer(token, np.uint8)
        cut[raw[:-1], raw[1:]] = False
    return cut


def _encode_words(data: np.ndarray, starts: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each word: (ids, offsets)."""
    vocabulary = byte_vocabulary(path)
    data, pieces, first, special = vocabulary.pretokenize(data, starts)
    cut = np.zeros(len(data), bool)
    cut[1:] = certain_cuts(path)[data[:-1], data[1:]]
    for i in np.flatnonzero(special >= 0):
        cut[pieces[i]:pieces[i + 1]] = False
    cut[pieces[:-1]] = True
    fragments = np.append(np.flatnonzero(cut), len(data))
    numbers, distinct, ends = distinct_pieces(data, fragments)
    ids, offsets = gather(*vocabulary.merge(distinct, ends), numbers)
    at = np.searchsorted(fragments, pieces)  # first fragment of each piece
    if (special >= 0).any():
        # A special token is one fragment; its merged ids give way to the token's own.
        own = offsets[at]
        keep = np.ones(len(ids), bool)
        for i in np.flatnonzero(special >= 0):
            keep[own[i] + 1:own[i + 1]] = False
            ids[own[i]] = special[i]
        ids, offsets = ids[keep], offsets_of(keep)[offsets]
    return ids, offsets[at[first]]


def _encode_texts(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each text: (ids, offsets)."""
    starts, first = split_words(data, offsets)
    numbers, words, ends = distinct_pieces(data, starts)
    ids, ends = gather(*_encode_words(words, ends, path), numbers)
    return ids.astype(np.int32), ends[first]


def _decode_lists(values: np.ndarray, ends: np.ndarray, path: str) -> Iterator[pa.StringArray]:
    """The texts of consecutive lists of ids, in groups of about ``DECODED_IDS`` ids."""
    tokens = byte_vocabulary(path).token_bytes
    table = np.frombuffer(b"".join(tokens), np.uint8)
    starts = offsets_of(np.array([len(t) for t in tokens]))
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODED_IDS, "right")) - 1)
        data, offsets = gather(table, starts, values[ends[first]:ends[last]])
        yield string_array(data, offsets[ends[first:last + 1] - ends[first]])
        first = last


def encode(text: Column, path: str) -> Column:
    """Token ids (``array<int>``) of ``text`` under the byte-level BPE vocabulary at ``path``."""

    @arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.int32()))]
        out += [list_array(*_encode_texts(data, offsets, path)) for data, offsets in text_slices(texts)]
        return pa.concat_arrays(out)

    return token_ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text that the token ids stand for, special tokens included."""

    @arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        ends = offsets_of(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        values = lists.flatten().to_numpy(zero_copy_only=False)
        texts = pa.concat_arrays([pa.array([], pa.string()), *_decode_lists(values, ends, path)])
        return pa.compute.if_else(lists.is_valid(), texts, None) if lists.null_count else texts

    return decoded(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """The ``token_ids`` of each document (doc_id, text), as :func:`encode` gives them, their number ``n_tokens`` and
    whether they decode to its text (``decodes``).

    Each text is encoded once.  Results leave the task after every few texts, so it holds little more than a batch of texts.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column("text")):
                ids, ends = _encode_texts(data, offsets, path)
                decoded = pa.concat_arrays(list(_decode_lists(ids, ends, path)))
                columns = [batch.column("doc_id").slice(row, len(decoded)), list_array(ids, ends), pa.array(np.diff(ends), pa.int32()),
                           pa.compute.equal(decoded, string_array(data, offsets))]
                row += len(decoded)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "decodes"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, n_tokens int, decodes boolean"
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)
