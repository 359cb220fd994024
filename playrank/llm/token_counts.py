"""Token counts of whole texts by merging all pre-tokens of a batch in step.

The distinct pre-tokens of a batch lie in one ragged array.  Each step applies every pre-token's
lowest-rank pair at the same time; what survives is counted and summed per text.  Counts equal
the ``tokenizers`` library's, special tokens inside texts included.  Null and empty texts count 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import distinct_pieces, offsets_of, split_words, text_slices
from playrank.llm.byte_bpe import byte_vocabulary


def _count_words(data: np.ndarray, starts: np.ndarray, path: str) -> np.ndarray:
    vocabulary = byte_vocabulary(path)
    data, pieces, first, special = vocabulary.pretokenize(data, starts)
    numbers, distinct, ends = distinct_pieces(data, pieces)
    counts = np.diff(vocabulary.merge(distinct, ends)[1])[numbers]
    counts[special >= 0] = 1
    return np.diff(offsets_of(counts)[first])


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens (``bigint``) of ``text`` under the byte-level BPE vocabulary at ``path``."""

    @arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.int64)]
        for data, offsets in text_slices(texts):
            starts, first = split_words(data, offsets)
            numbers, words, ends = distinct_pieces(data, starts)
            out.append(np.diff(offsets_of(_count_words(words, ends, path)[numbers])[first]))
        return pa.array(np.concatenate(out), pa.int64())

    return tokens(text)
