"""Fill-in-the-middle examples against a plain version with regular expressions."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from playrank.llm import infill


def example(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_plain_version_and_give_the_text_back(spark):
    rng = random.Random(2)
    pieces = ["\n", "\n\n", "a", "word ", "é", "漢字", "😀", "<P", ">", "<", "M>", "\r\n", " ", "x" * 300]
    texts = [None, "", "\n", "a", "<P>", "a\n<M>\n", "ab\n" * 90_000, "x" * 100_000, *("".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(1500))]
    ids = [None, *range(1, len(texts))]
    rows = [(i, t, "clash", 5) for i, t in zip(ids, texts)] + [(7, texts[7], "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    for percent, suffix_first in ((100, 50), (40, 0)):
        got = infill.infilling_examples(docs, percent=percent, suffix_first_percent=suffix_first)
        got = got.withColumn("back", infill.original_text(F.col("output"), F.col("form"))).collect()
        assert len(got) == len(rows)
        texts_of = dict(zip(ids, texts))
        for r in got:
            assert tuple(r)[1:6] == example(r.doc_id, texts_of[r.doc_id], percent, suffix_first)
            assert r.back == (texts_of[r.doc_id] or "")
    assert infill.infilling_examples(docs.limit(0)).count() == 0
