"""Texts as flat byte arrays: the ragged-array helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one pass of a vectorised operator holds in its working arrays.  A longer
#: text is a pass of its own.
SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Give freed memory back to the system, so that a worker that waits for its next task holds little."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts (null: empty) in consecutive groups of about ``slice_bytes``, each as
    (UTF-8 bytes, offsets)."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(raw):
        return
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, "right")) - 1)
        yield data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last
    release_memory()


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of ragged rows with these lengths, closed by the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def gather(flat: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ragged rows ``rows`` of (flat, starts); returns (values, offsets)."""
    lengths = (starts[1:] - starts[:-1])[rows]
    offsets = offsets_of(lengths)
    at = np.arange(offsets[-1]) + np.repeat(starts[:-1][rows] - offsets[:-1], lengths)
    return flat[at], offsets


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct byte strings ``data[starts[i]:starts[i+1]]``: (numbers, bytes of the
    distinct strings, their offsets)."""
    pieces = pa.BinaryArray.from_buffers(
        pa.binary(), len(starts) - 1,
        [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return (coded.indices.to_numpy(zero_copy_only=False), *bytes_of(coded.dictionary))


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary array without nulls."""
    raw = strings.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
    return np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position ``at`` (1 or more) is white space; true also for
    some other marks that are encoded like it."""
    a, b, c = data[np.maximum(at - 3, 0)], data[np.maximum(at - 2, 0)], data[at - 1]
    return ((c == 32) | ((c >= 9) & (c <= 13))
            | (c >= 128) & (((b == 0xC2) & ((c == 0x85) | (c == 0xA0))) | ((a == 0xE1) & (b == 0x9A))
                            | ((a == 0xE2) & ((b == 0x80) | (b == 0x81))) | ((a == 0xE3) & (b == 0x80))))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before each run of white space: returns (word starts, first word of each text),
    both closed by their end.  A word keeps the white space before it."""
    cut = (data == 32) | ((data >= 9) & (data <= 13))
    at = np.flatnonzero(cut[1:]) + 1
    cut[at[after_space(data, at)]] = False
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    starts = np.append(np.flatnonzero(cut), len(data))
    return starts, np.searchsorted(starts, offsets)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Texts from UTF-8 bytes; invalid sequences become replacement characters."""
    raw = pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
