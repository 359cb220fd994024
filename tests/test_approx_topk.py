import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playrank.operators import approx_topk
from playrank.operators.topk import top_k_dot


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "id int, features array<float>")


@pytest.mark.parametrize("signed", [False, True])
def test_lists_reach_the_measured_share(spark, signed, monkeypatch):
    monkeypatch.setattr(approx_topk, "STREAM_BLOCK", 100)   # several blocks per cell
    monkeypatch.setattr(approx_topk, "SMALL_BLOCK", 16)
    rng = np.random.default_rng(3)
    draw = rng.normal if signed else rng.gamma
    members, games = _vectors(spark, draw(1, 1, (700, 6))), _vectors(spark, draw(1, 1, (900, 6)))
    lists, report = approx_topk.approx_top_k(members, games, 10, share=0.95)
    exact = {(r.q_id, r.c_id): r.score for r in top_k_dot(members, games, 10).collect()}
    got = lists.collect()
    assert len(got) == len({(r.q_id, r.c_id) for r in got}) == 7000
    hits = [r for r in got if (r.q_id, r.c_id) in exact]
    assert len(hits) >= 0.94 * 7000 and report["measured_share"] >= 0.95
    assert report["opened"] < report["cells"]
    assert all(abs(exact[r.q_id, r.c_id] - r.score) < 1e-9 for r in hits)


def test_few_or_no_candidates(spark):
    members = _vectors(spark, [[1, 2], [0, 0]])
    lists, _ = approx_topk.approx_top_k(members, _vectors(spark, [[1, 1], [1, 1], [3, 0]]), 10)
    assert [(r.q_id, r.c_id, r["rank"]) for r in lists.orderBy("q_id", "rank").collect()] == [
        (q, c, c + 1) for q in range(2) for c in range(3)]  # all scores are tied
    assert approx_topk.approx_top_k(members, _vectors(spark, [[1, 1]]).limit(0), 10)[0].count() == 0


def test_choice_of_cells_takes_bounded_memory(monkeypatch):
    """A batch of queries needs little more memory with many cells than with few."""
    monkeypatch.setattr(approx_topk, "arrow_udf", lambda kind: lambda f: f)
    rng, peaks = np.random.default_rng(1), []
    queries = rng.random((5000, 4))
    for n in (250, 2000):
        low = rng.random((n, 4))
        cells = approx_topk.Cells(None, np.full(n, 3), low, low + 0.1)
        tracemalloc.start()
        got = cells.opened(pa.array(list(queries)), 5, 10)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        best = np.argsort(-(queries @ (low + 0.1).T), axis=1, kind="stable")[:, :5]
        assert got.to_pylist() == best.tolist()
    assert peaks[1] < 1.5 * peaks[0]
