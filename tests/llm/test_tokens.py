"""Token operators against the tokenizers library, brute force and exact round trips."""

import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from playrank.llm import bpe, token_blocks, token_counts
from playrank.llm.byte_bpe import tokenizer_path

BYTE, WORD = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")

# Made-up fragments that meet at every kind of boundary: spaces, marks, accents, special strings.
PIECES = ["a", "e", "the", "The", " ", "  ", "\n", "\t", " ", "　", " ", "é", "É", "ß", "'", "'s", "'ll", "1", "23", "!",
          "...", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|", "\x1c", "\x85", "\r\n", "漢字", "かな", "😀", "́", "zq", "aaaa", "“", "”",
          ".", ",", "\x00", "\x7f", "İ"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(3000)]
    return [None, "", " ", "ab" * 3000, "word " * 5000, *made, *made[:50]]


@pytest.fixture(scope="module")
def table(spark, texts):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, n_tokens int").repartition(3)


def test_encoding_equals_library_and_decodes_back(table, texts):
    rows = table.select("doc_id", bpe.encode(table.text, BYTE).alias("ids"))
    rows = {r.doc_id: r for r in rows.select("doc_id", "ids", bpe.decode(rows.ids, BYTE).alias("back")).collect()}
    library = Tokenizer.from_file(BYTE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(rows[i].ids == e.ids for i, e in enumerate(library))
    assert all(rows[i].back == (t or "") for i, t in enumerate(texts))


def test_documents_are_encoded_once_and_checked(table, texts):
    encoded = bpe.encode_documents(table, BYTE)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan     # one call for each text
    library = Tokenizer.from_file(BYTE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all((rows[i].token_ids, rows[i].n_tokens, rows[i].decodes) == (e.ids, len(e.ids), True) for i, e in enumerate(library))
    assert bpe.encode_documents(table.limit(0), BYTE).count() == 0


def test_counts_equal_library(table, texts):
    counts = dict(table.select("doc_id", token_counts.count_tokens(table.text, BYTE)).collect())
    library = Tokenizer.from_file(BYTE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert counts == {i: len(e.ids) for i, e in enumerate(library)}


def test_certain_cuts_are_in_no_token():
    cuts = bpe.certain_cuts(BYTE)
    for token in bpe.byte_vocabulary(BYTE).token_bytes:
        assert not any(cuts[a, b] for a, b in zip(token, token[1:]))
    assert cuts[ord("e"), ord(" ")]


@pytest.mark.parametrize("ids", [[], [5], [7] * 128, list(range(300)), [0, 2 ** 32 - 1] * 100])
def test_blocks_round_trip(ids):
    stream = token_blocks.pack(np.array(ids, np.uint32))
    assert token_blocks.unpack(stream).tolist() == ids
    for first, stop in ((0, 1), (100, 140), (127, 129), (250, 900)):
        assert token_blocks.unpack(stream, first, stop).tolist() == ids[first:stop]


def test_blocks_are_smaller_and_checked():
    ids = np.random.default_rng(1).zipf(1.5, 20_000).clip(0, 49_000).astype(np.uint32)
    stream = token_blocks.pack(ids)
    assert len(stream) < 2 * len(ids) and (token_blocks.unpack(stream) == ids).all()
    with pytest.raises(ValueError):
        token_blocks.unpack(b"\0" * 64)


def test_written_corpus_reads_back_in_order(spark, table, texts, tmp_path):
    token_blocks.write_tokens(table, WORD, 2, str(tmp_path / "tokens"))
    rows = sorted(token_blocks.read_documents(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.doc_id)
    library = Tokenizer.from_file(WORD).encode_batch([t or "" for t in texts], add_special_tokens=False)
    start = 0
    for row, want in zip(rows, library, strict=True):
        ids = [*want.ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_empty_tables(spark, table, tmp_path):
    none = table.limit(0)
    assert none.select(bpe.encode(none.text, BYTE)).count() == 0
    assert none.select(token_counts.count_tokens(none.text, BYTE)).count() == 0
    token_blocks.write_tokens(none, WORD, 2, str(tmp_path / "none"))
    assert token_blocks.read_documents(spark, str(tmp_path / "none")).count() == 0
