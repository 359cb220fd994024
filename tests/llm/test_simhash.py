"""Fingerprints and their components against plain versions on small made-up texts."""

import random
import re

import numpy as np
import xxhash

from playrank.llm import simhash


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(points, bits):
    label = list(range(len(points)))
    near = np.bitwise_count(points[:, None] ^ points) <= bits
    changed = True
    while changed:
        new = [min(label[j] for j in np.flatnonzero(row)) for row in near]
        changed, label = new != label, new
    return label


def test_documents_equal_plain_version(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcDEé", k=4)) for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "one two three", "a\x1cb c d e f", "word " * 40_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 250))
        for _ in range(rng.choice([1, 3, 20])):
            own = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(rng.choice([" ", "\t", " \n "]).join(own))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[9], 1), (9, texts[9], 1), (None, "nothing like it here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(4)
    prints = [plain_fingerprint(r[1]) for r in rows]
    label = plain_components(np.array(prints, np.uint64), 4)
    least = {c: min((r[0] for r, x in zip(rows, label) if x == c and r[0] is not None), default=None) for c in set(label)}
    got = [(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in simhash.similar_fingerprints(docs).collect()]
    assert sorted(got, key=str) == sorted(((r[0], p, least[c]) for r, p, c in zip(rows, prints, label)), key=str)
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


def clustered(n, rng):
    centres = rng.integers(0, 2 ** 64, n // 10, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, n), np.uint64), axis=0)
    return np.unique(centres[rng.integers(0, len(centres), n)] ^ flips)


def test_pruned_search_loses_no_link(spark, monkeypatch):
    rng = np.random.default_rng(4)
    dense = np.uint64(77) ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 2000), np.uint64), axis=0)
    points = np.unique(np.concatenate((clustered(3000, rng), dense)))
    want = plain_components(points, 4)
    everyone = np.arange(len(points))
    assert simhash.join_close(points, everyone, everyone, 4).tolist() == want
    # Many small shards and blocks, so that most pairs meet across boundaries.
    monkeypatch.setattr(simhash, "SHARD", 150)
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = np.array(simhash._links(frame, 4).collect(), np.int64).view(np.uint64)
    joined = simhash.Joined(len(points))
    joined.join(*np.searchsorted(points, links).T)
    assert joined.label.tolist() == want
