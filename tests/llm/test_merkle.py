"""Proofs of small made-up tables against a tree built in plain Python."""

import hashlib

import pytest

from playrank.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level, fanout=8):
    """The top of a tree and each leaf's (left, right) siblings on the way up."""
    paths, spans = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        parents, wider = [], []
        for at in range(0, len(level), fanout):
            run = level[at:at + fanout]
            for i in range(len(run)):
                for leaf_at in spans[at + i]:
                    paths[leaf_at].append((run[:i], run[i + 1:]))
            parents.append(sha(*run))
            wider.append([x for s in spans[at:at + fanout] for x in s])
        level, spans = parents, wider
    return level[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {}
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        built[g] = climb([leaf(*r[:5]) for r in groups[g]])
    root, upper = climb([built[g][0] for g in order])
    out = []
    for g, above in zip(order, upper):
        for r, path in zip(groups[g], built[g][1]):
            folded = leaf(*r[:4], r[5])
            for left, right in path + above:
                folded = sha(*left, folded, *right)
            out.append((r[0], leaf(*r[:5]), built[g][0], root, sha(*(d for a, b in path + above for d in a + b)), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 700, "de": 65, "": 64, None: 3, "é/1": 1, "z": 1}, {f"l{i}": 1 for i in range(10)}])
def test_proofs_equal_plain_tree(spark, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            text = [None, "", "Ünder A", f"text {i}" * 9][i % 4]
            rows.append((i * 37 % 1009, None if i % 5 == 0 else "src", lang, i, text, text and text.lower() if i % 3 == 0 else text))
    rows += [rows[0], (None, None, rows[0][2], None, None, "added")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, came string").repartition(5)
    got = merkle.check_received(docs, COLUMNS, {"text": "came"}, "lang", "doc_id").collect()
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows), key=order)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.check_received(docs, ["text"], {}, "lang", "doc_id").count() == 0
