"""Similarity join and decontamination against brute force on small made-up corpora."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from playrank.llm import decontaminate, similarity_join

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=4)) for _ in range(400)]
    docs = []
    for base in range(12):
        text = rng.choices(words, k=rng.randint(30, 200))
        for copy in range(rng.choice([1, 2, 40])):
            own = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                own[rng.randrange(len(own))] = rng.choice(words)
            docs.append(" ".join(own))
    return [None, "", "...", "one two", "One, two!", "Ünder", *docs, docs[0].upper().replace("É", "é"), docs[0].replace(" ", ", "), "x " * 30_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id int, id string")


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets = []
    for text in corpus:
        w = lowered(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    links, root = [0] * len(sets), list(range(len(sets)))

    def top(x):
        return x if root[x] == x else top(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                x, y = sorted((top(i), top(j)))
                root[y] = x
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.near_duplicates(frame(spark, corpus)).collect()}
    assert got == {i: (top(i), links[i]) for i in range(len(sets))}


def test_long_chain_costs_in_proportion(spark):
    # Each text shares enough words with the five before and after it.
    chain = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(10 * i, 10 * i + 500))) for i in range(300)], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.near_duplicates(chain).collect()}
    assert got == {i: (0, min(i, 5) + min(299 - i, 5)) for i in range(300)}
    # Made-up bands that link each text to its neighbours only; counts the texts sent to tasks.
    sent = []
    for n in (20_000, 40_000):
        sets = spark.range(n).select(F.col("id").alias("key"), F.expr("transform(sequence(0, 29), b -> b * 1000000 + (id + b) div 6)").alias("bands"))
        groups = similarity_join._band_clusters(sets).groupBy("cluster").count()
        sent.append(groups.agg(F.sum(F.col("count") * F.ceil(F.col("count") / similarity_join.BLOCK))).first()[0])
    assert sent[1] < 2.1 * sent[0] < 30 * 20_000


def test_one_row_of_each_class_stays(spark):
    long = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(5, long[0]), (5, long[1]), (3, long[1] + " more"), (4, long[0]), (4, long[0]), (None, long[0]), (None, long[2]), (None, long[2]),
            (7, long[3]), (7, long[3]), (8, None), (8, None), (None, "!"), (9, "")]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n long")
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.text or "-") for r in similarity_join.keep_one_of_each(docs).collect())
    assert kept == sorted((i is None, i or 0, t or "-") for i, t in
                          [(4, long[0]), (3, long[1] + " more"), (None, long[2]), (7, long[3]), (8, None), (8, None), (None, "!"), (9, "")])
    classes = similarity_join.near_duplicates(docs)
    assert classes.count() == len(rows)
    assert {r.n_links for r in classes.where("doc_id = 4").collect()} == {3}


def test_shingling_needs_little_memory():
    import subprocess
    import sys
    # Peak memory beyond the texts' own, in a fresh process.
    code = """if True:
        import resource, pyarrow as pa
        from playrank.llm import similarity_join
        texts = pa.array([" ".join(f"w{j % 977}x{i}" for j in range(300)) for i in range(8000)])
        peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        before = peak()
        assert sum(len(s) > 0 for s in similarity_join.shingles(texts)) == len(texts)
        print((peak() - before) // 1024)"""
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 60


def test_pairs_are_pruned_only_when_hopeless():
    fewest = similarity_join.fewest_matches(0.8, 1e-6)
    assert fewest == sorted(fewest) and fewest[-1] < 0.8 * 150
    assert similarity_join.fewest_matches(0.8, 0.01)[-1] > fewest[-1]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "u long, v long")
    got = dict(similarity_join.components(chain).collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_no_documents(spark, corpus):
    assert similarity_join.near_duplicates(frame(spark, corpus).limit(0)).count() == 0


def brute_hits(text, items, span=10):
    words, marked, found = lowered(text), set(), set()
    for item, item_text in items:
        w = lowered(item_text)
        n = min(span, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                marked.update(range(i, i + n))
                found.add(item)
    return len(marked), found


def test_shared_spans_equal_brute_force(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 7, 10, 11, 25])))) for i in range(12)] + [(50, None), (51, " ! "), (52, "Solo")]
    items.append((53, items[0][1]))
    docs = [None, "", "solo", "SOLO. solo", "w1 w2"]
    for _ in range(80):
        text = rng.choices(words, k=rng.randint(0, 40))
        cut = (items[rng.randrange(12)][1] or "").split()
        a = rng.randrange(len(cut))
        text[rng.randint(0, len(text)):0] = cut[a:a + rng.randint(1, 14)]
        docs.append(", ".join(text).upper() if rng.random() < 0.3 else " ".join(text))
    docs += docs[-3:]
    found = decontaminate.find_shared_spans(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, set(r.item_ids)) for r in found.collect()}
    want = {i: brute_hits(t, items) for i, t in enumerate(docs)}
    assert got == {i: w for i, w in want.items() if w[0]}


def test_no_benchmark(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_shared_spans(frame(spark, ["a b c"]), none).count() == 0


def test_plan_runs_no_python(spark):
    docs = frame(spark, ["a b c d e f g h i j k"])
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    plan = decontaminate.find_shared_spans(docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_very_long_document(spark):
    """A passage at the end of half a million words is found in a pass over them."""
    words = [f"w{i % 9973}" for i in range(500_000)]
    passage = [f"leak{i}" for i in range(12)]
    docs = frame(spark, [" ".join(words + passage)])
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    start = time.time()
    row = decontaminate.find_shared_spans(docs, items).collect()
    assert [(r.n_hit, r.item_ids, r.hit_starts) for r in row] == [(12, [1], [500_000, 500_001, 500_002])]
    assert time.time() - start < 60
