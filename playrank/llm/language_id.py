"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads each word of a text in both directions and labels every byte position with a
language; a document's probabilities are the mean over all its positions.  It is trained in NumPy
by backpropagation through time on the words of a bounded sample of labelled documents
(``SAMPLE_DOCS`` of each language).  Distinct words are read once per batch, so frequent words cost
nothing more.

A text that is null or has no letter is ``und`` with score 0; so is every text if no labelled
document exists.  Null labels and labelled texts without letters teach nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import distinct_pieces, offsets_of, text_slices

#: Labelled documents of each language that the network learns from.
SAMPLE_DOCS = 150
WIDTH, STEPS, BATCH, LONGEST = 8, 1000, 256, 24

Weights = dict[str, np.ndarray]


def _forward(x: np.ndarray, inside: np.ndarray, w: Weights, way: str) -> tuple[np.ndarray, list]:
    """States (time, row, unit) of one direction over byte columns ``x`` (time, row)."""
    h, states, tape = np.zeros((x.shape[1], WIDTH), np.float32), [], []
    for t in range(len(x)):
        seen = w["in" + way][x[t]]
        gates = h @ w["gates" + way]
        gates += seen[:, :2 * WIDTH]
        np.exp(np.negative(gates, gates), gates)
        gates += 1
        np.reciprocal(gates, gates)
        reset, keep = gates[:, :WIDTH], gates[:, WIDTH:]
        fresh = np.tanh(seen[:, 2 * WIDTH:] + (reset * h) @ w["fresh" + way])
        if not inside[t].all():
            keep = np.where(inside[t][:, None], keep, np.float32(1))
        tape.append((h, reset, keep, fresh))
        h = fresh + keep * (h - fresh)
        states.append(h)
    return np.stack(states), tape


def _backward(x: np.ndarray, inside: np.ndarray, w: Weights, way: str, tape: list, grad: np.ndarray, out: Weights) -> None:
    """Backpropagation through time: add the gradients of one direction to ``out``."""
    later = np.zeros((x.shape[1], WIDTH), np.float32)
    for t in reversed(range(len(x))):
        h, reset, keep, fresh = tape[t]
        d = grad[t] + later
        d_fresh = d * (1 - keep) * (1 - fresh ** 2)
        d_keep = d * (h - fresh) * keep * (1 - keep)
        back = d_fresh @ w["fresh" + way].T
        d_gates = np.concatenate((back * h * reset * (1 - reset), d_keep), axis=1)
        out["fresh" + way] += (reset * h).T @ d_fresh
        out["gates" + way] += h.T @ d_gates
        np.add.at(out["in" + way], x[t], np.concatenate((d_gates, d_fresh), axis=1) * inside[t][:, None])
        later = d * keep + back * reset + d_gates @ w["gates" + way].T


def _probabilities(x: np.ndarray, inside: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, tape = _forward(x, inside, w, "_ahead")
    back, tape_back = _forward(x[::-1], inside[::-1], w, "_back")
    both = np.concatenate((ahead, back[::-1]), axis=2)
    scores = both @ w["out"] + w["bias"]
    odds = np.exp(scores - scores.max(axis=2, keepdims=True))
    return odds / odds.sum(axis=2, keepdims=True), both, tape, tape_back


def _columns(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``LONGEST`` bytes from each start of ``rows`` as (time, row), and which are inside."""
    sizes = np.minimum(starts[rows + 1] - starts[rows], LONGEST)
    time = np.arange(sizes.max())[:, None]
    inside = time < sizes
    return data[np.minimum(starts[rows] + time, len(data) - 1)] * inside, inside


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes with A-Z lowered, starts of words and of the marks between them, first of each text)."""
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    mark = data < 48
    cut = np.append(mark, True)
    cut[1:-1] = mark[1:] != mark[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    return data, starts, np.searchsorted(starts, offsets)


def _pieces(starts: np.ndarray) -> np.ndarray:
    """Cut words longer than ``LONGEST`` bytes, so that every position is read."""
    sizes = np.diff(starts)
    parts = -(-sizes // LONGEST)
    first = offsets_of(parts)
    return np.append(np.repeat(starts[:-1], parts) + LONGEST * (np.arange(first[-1]) - np.repeat(first[:-1], parts)), starts[-1])


def train(texts: list[str], labels: list[int], n_labels: int, seed: int = 7) -> Weights:
    """Fit the network to the words of labelled texts (Adam on the cross-entropy of every position)."""
    random = np.random.default_rng(seed)
    words, owner = [], []
    for data, offsets in text_slices(pa.array(texts, pa.string())):
        data, starts, _ = _words(data, offsets)
        pieces = _pieces(starts)
        words.append((data, pieces))
        owner.append(np.searchsorted(offsets, pieces[:-1], "right") - 1)
    base = np.cumsum([0] + [int(o[-1]) + 1 if len(o) else 0 for o in owner])
    shape = {"in": (256, 3 * WIDTH), "gates": (WIDTH, 2 * WIDTH), "fresh": (WIDTH, WIDTH)}
    w = {k + way: random.normal(0, 0.3, s).astype(np.float32) for way in ("_ahead", "_back") for k, s in shape.items()}
    w |= {"out": random.normal(0, 0.3, (2 * WIDTH, n_labels)).astype(np.float32), "bias": np.zeros(n_labels, np.float32)}
    first_moment, second_moment = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    label = np.asarray(labels)
    pools = [[np.flatnonzero(label[o + b] == c) for c in range(n_labels)] for o, b in zip(owner, base)]
    for step in range(1, STEPS + 1):
        part = int(random.integers(len(words)))
        classes = [c for c in range(n_labels) if len(pools[part][c])]
        if not classes:
            continue
        if len(classes) > BATCH:  # more languages than places: each step sees some of them
            classes = random.choice(classes, BATCH, replace=False)
        rows = np.concatenate([random.choice(pools[part][c], BATCH // len(classes)) for c in classes])
        want = label[owner[part][rows] + base[part]]
        x, inside = _columns(*words[part], rows)
        odds, both, tape, tape_back = _probabilities(x, inside, w)
        odds[:, np.arange(len(rows)), want] -= 1
        odds *= (inside / inside.sum())[:, :, None]
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"], grad["bias"] = np.tensordot(both, odds, ((0, 1), (0, 1))), odds.sum(axis=(0, 1))
        down = odds @ w["out"].T
        _backward(x, inside, w, "_ahead", tape, down[:, :, :WIDTH], grad)
        _backward(x[::-1], inside[::-1], w, "_back", tape_back, down[::-1, :, WIDTH:], grad)
        for k in w:
            first_moment[k] += 0.1 * (grad[k] - first_moment[k])
            second_moment[k] += 0.01 * (grad[k] ** 2 - second_moment[k])
            w[k] -= (0.01 * (1 - step / STEPS) * (first_moment[k] / (1 - 0.9 ** step))
                     / (np.sqrt(second_moment[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return w


def _word_sums(data: np.ndarray, starts: np.ndarray, w: Weights) -> np.ndarray:
    """Label probabilities summed over the positions of each word."""
    pieces = _pieces(starts)
    sums = np.zeros((len(pieces), len(w["bias"])))
    order = np.argsort(np.diff(pieces), kind="stable")
    for i in range(0, len(order), 4096):
        rows = order[i:i + 4096]
        x, inside = _columns(data, pieces, rows)
        sums[rows] = (_probabilities(x, inside, w)[0] * inside[:, :, None]).sum(axis=0)
    total = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums[:-1], axis=0)))
    return np.diff(total[np.searchsorted(pieces, starts)], axis=0)


class LanguageModel:
    """A trained network with the languages it knows."""

    def __init__(self, languages: list[str], weights: Weights | None):
        self.languages, self.weights = languages, weights

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (its probability, 0 to 1) for each whole text."""
        languages, weights = np.array([*self.languages, "und"]), self.weights

        @arrow_udf("struct<lang:string, score:double>")
        def predicted(texts: pa.Array) -> pa.Array:
            best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
            row = 0
            for data, offsets in text_slices(texts) if weights else ():
                data, starts, first = _words(data, offsets)
                numbers, words, ends = distinct_pieces(data, starts)
                sums = _word_sums(words, ends, weights)
                n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
                pooled = np.stack([np.diff(offsets_of_sums(c[numbers])[first]) for c in sums.T], axis=1) / size[:, None]
                best[row:row + n], score[row:row + n] = pooled.argmax(axis=1), pooled.max(axis=1)
                row += n
            letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            best[~letters], score[~letters] = len(languages) - 1, 0
            return pa.StructArray.from_arrays(
                [pa.array(languages[best], pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

        return predicted(text)


def offsets_of_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0.0], np.cumsum(values)))


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Train on at most ``sample_docs`` different whole texts of each language, chosen by hash."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash")).where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    # Hashes are numbered once each, so copies of a text take no other's place.  Each part of a language
    # is thinned by itself first, so that no task sees all of a frequent one.
    drawn = rows.select("lang", "hash", F.pmod("hash", F.lit(64)).alias("part")).distinct()
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("hash")
        drawn = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    drawn = drawn.drop("part")
    rows = rows.join(F.broadcast(drawn), ["lang", "hash"]).select("lang", "n", "text").distinct().collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], None)
    rows.sort(key=lambda r: (r.n, r.lang))
    return LanguageModel(languages, train([r.text for r in rows], [languages.index(r.lang) for r in rows], len(languages)))
