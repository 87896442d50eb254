"""Toxicity scores from a small recurrent network over characters and words.

A bidirectional gated recurrent layer reads the letters of every word, so unseen forms
of a known insult still look like it. Words of several training documents also have a vector of
their own. A second such layer reads windows of these words, attention
pools its states, and a document's score is that of its worst window; windows
overlap by half, so every passage is seen whole. All weights and vectors are learned together,
in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.tokenization import slices

#: States of either direction over words and over letters, and length of a word's own vector.
STATE, LETTER_STATE, VECTOR = 8, 8, 8
#: Letters share this many input rows, by code point; row 0 stands for the places after a word's end.
LETTERS = 512
#: Longer words are read in pieces of this many letters.
LONGEST = 16
#: Words of fewer training documents have no vector of their own.
KNOWN_FROM = 4
#: Letters that words share with their other forms; used to choose the first windows to learn from.
STEM = 6
WINDOW, STEP = 32, 16
AROUND = " .,;:!?\"'()[]{}<>«»„“”‘’…*_|`~%&$#"
#: Gate input that leaves the state as it is; used past the end of a word or text.
HOLD = 30.0


def letter_codes(words: list[str]) -> np.ndarray:
    """Rows of the letter inputs for every word, (letters of the longest word, words), 0 past a word's end."""
    sizes = np.array([len(w) for w in words])
    longest = max(sizes.max(), 1)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4") % (LETTERS - 1) + 1
    grid = np.zeros((len(words), longest), dtype=np.int64)
    grid[np.arange(longest) < sizes[:, None]] = codes
    return grid.T


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gru(inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of a gated recurrent layer over ``inputs`` (time, batch, 3 x size); with ``keep`` also what its gradient needs."""
    size = len(recurrent)
    state = np.zeros((inputs.shape[1], size), dtype=np.float32)
    states, trace = np.empty((*inputs.shape[:2], size), dtype=np.float32), []
    for t, x in enumerate(inputs):
        pulled = state @ recurrent
        gates = _sigmoid(x[:, :2 * size] + pulled[:, :2 * size])
        hold, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size:] + reset * pulled[:, 2 * size:])
        if keep:
            trace.append((state, hold, reset, new, pulled[:, 2 * size:]))
        state = new + hold * (state - new)
        states[t] = state
    return states, trace


def _gru_gradient(up: np.ndarray, trace: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a recurrent layer's inputs and weights from those of its states."""
    size = len(recurrent)
    inputs, weights, back = np.empty((*up.shape[:2], 3 * size), np.float32), np.zeros_like(recurrent), 0
    for t in range(len(up) - 1, -1, -1):
        before, hold, reset, new, pulled = trace[t]
        d = up[t] + back
        d_new = d * (1 - hold) * (1 - new * new)
        inputs[t] = np.concatenate([d * (before - new) * hold * (1 - hold), d_new * pulled * reset * (1 - reset), d_new], axis=1)
        through = inputs[t].copy()
        through[:, 2 * size:] *= reset
        weights += before.T @ through
        back = d * hold + through @ recurrent.T
    return inputs, weights


@dataclass
class ToxicityModel:
    """Weights of the network and the line that turns a document's worst window into a probability."""

    weights: dict[str, np.ndarray]
    known: pa.Array
    scale: float = 1.0
    shift: float = 0.0

    def places(self, words: list[str]) -> np.ndarray:
        """Rows of the words' own vectors; 0 for words without one."""
        return pc.add(pc.fill_null(pc.index_in(pa.array(words, pa.string()), value_set=self.known), -1), 1).to_numpy()

    def spell(self, codes: np.ndarray, keep: bool = False):
        """What the letters say of every word: the last states of both directions."""
        w, third = self.weights, 3 * LETTER_STATE
        table = w["letters"].copy()
        table[0] = 0
        table[0, :LETTER_STATE] = table[0, third:third + LETTER_STATE] = HOLD
        x = table[codes]
        ahead, trace = _gru(x[:, :, :third], w["letters_ahead"], keep)
        back, back_trace = _gru(x[::-1, :, third:], w["letters_back"], keep)
        spelled = np.concatenate([ahead[-1], back[-1]], axis=1)
        return (spelled, (trace, back_trace)) if keep else spelled

    def embed(self, words: list[str], block: int = 4096) -> np.ndarray:
        """Vectors of distinct words: their own, if they have one, and what their letters say."""
        vectors = np.empty((len(words), VECTOR + 2 * LETTER_STATE), np.float32)
        vectors[:, :VECTOR] = self.weights["words"][self.places(words)]
        order = np.argsort([len(w) for w in words], kind="stable")
        for some in (order[k:k + block] for k in range(0, len(words), block)):
            vectors[some, VECTOR:] = self.spell(letter_codes([words[i] for i in some]))
        return vectors

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Logit of every window; ``windows`` (WINDOW, n) points into ``vectors``, with len(vectors) for no word."""
        w = self.weights
        inputs = vectors @ w["inputs"] + w["bias"]
        nothing = np.zeros((1, 6 * STATE), np.float32)
        nothing[:, :STATE] = nothing[:, 3 * STATE:4 * STATE] = HOLD
        x = np.concatenate([inputs, nothing])[windows]
        ahead, trace = _gru(x[:, :, :3 * STATE], w["ahead"], keep)
        back, back_trace = _gru(x[::-1, :, 3 * STATE:], w["back"], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        focus = np.where(windows < len(vectors), states @ w["focus"], np.float32(-1e9))
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tb,tbs->bs", focus, states)
        logits = pooled @ w["out"] + w["out_bias"][0]
        return (logits, (trace, back_trace, states, focus, pooled)) if keep else logits

    def document_logits(self, texts: pa.Array) -> np.ndarray:
        """Logit of every text's worst window; -inf without a word."""
        words, which, edges = split_words(texts)
        windows, owner = window_index(which, edges, len(words))
        logits = self.all_logits(self.embed(words), windows)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, logits)
        return worst

    def all_logits(self, vectors: np.ndarray, windows: np.ndarray, block: int = 4096) -> np.ndarray:
        """Logits of any number of windows, ``block`` at a time."""
        return np.concatenate([self.window_logits(vectors, windows[:, k:k + block]) for k in range(0, windows.shape[1], block)]
                              or [np.empty(0, np.float32)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of every text; 0 without a word."""
        logits = self.document_logits(texts)
        return np.where(logits > -np.inf, 1 / (1 + np.exp(-np.clip(self.scale * np.maximum(logits, -50) + self.shift, -50, 50))), 0.0)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words of a column, the words of all texts as places among them, and where each text's words begin and end."""
    short = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), rf"(\S{{{LONGEST}}})", r"\1 ")
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(short))
    coded = pc.utf8_trim(split.flatten(), AROUND).dictionary_encode()
    edges = split.offsets.to_numpy().astype(np.int64)
    which, edges = coded.indices.to_numpy(), edges - edges[0]
    words = coded.dictionary.to_pylist()
    if "" in words:  # words of marks only
        gone = which == words.index("")
        edges, which = edges - np.append(0, np.cumsum(gone))[edges], which[~gone]
    return words, which, edges


def window_index(which: np.ndarray, edges: np.ndarray, nothing: int) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of all texts, (WINDOW, windows), and the text that each belongs to."""
    sizes = np.diff(edges)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = edges[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    at = starts + np.arange(WINDOW)[:, None]
    return np.where(at < edges[owner + 1], np.append(which, nothing)[np.minimum(at, len(which))], nothing), owner


def _known_words(words: list[str], which: np.ndarray, edges: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that at least KNOWN_FROM texts hold, as places, and how far each leans to toxic texts.

    That is the log of how many times likelier it is in them; 0 within 3 standard errors.
    """
    pairs = np.unique(np.repeat(np.arange(len(toxic)), np.diff(edges)) * len(words) + which)
    text, word = np.divmod(pairs, len(words))
    no, yes = (np.bincount(word[toxic[text] == label], minlength=len(words)) for label in (False, True))
    known = np.flatnonzero(no + yes >= KNOWN_FROM)
    n_no, n_yes = (~toxic).sum(), toxic.sum()
    no, yes = no[known] / n_no, yes[known] / n_yes
    error = np.sqrt((yes + no) / 2 * (1 / n_yes + 1 / n_no))
    return known, np.where(np.abs(yes - no) > 3 * error, np.log((yes + 0.5 / n_yes) / (no + 0.5 / n_no)), 0).astype(np.float32)


def _new_weights(rng: np.random.Generator, known: int) -> dict[str, np.ndarray]:
    small = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return {"words": np.zeros((known + 1, VECTOR), np.float32), "letters": 10 * small(LETTERS, 6 * LETTER_STATE),
            "letters_ahead": small(LETTER_STATE, 3 * LETTER_STATE), "letters_back": small(LETTER_STATE, 3 * LETTER_STATE),
            "inputs": small(VECTOR + 2 * LETTER_STATE, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
            "ahead": small(STATE, 3 * STATE), "back": small(STATE, 3 * STATE), "focus": small(2 * STATE),
            "out": small(2 * STATE), "out_bias": np.zeros(1, np.float32)}


def _sum_by(at: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums of the ``rows`` that share a place below ``count``."""
    order = np.argsort(at, kind="stable")
    order = order[:np.searchsorted(at[order], count)]
    found, first = np.unique(at[order], return_index=True)
    sums = np.zeros((count, rows.shape[1]), np.float32)
    if len(found):
        sums[found] = np.add.reduceat(rows[order], first)
    return sums


def _gradient(model: ToxicityModel, codes: np.ndarray, places: np.ndarray, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss of ``windows``, which point to words given by their letters and places."""
    w = model.weights
    spelled, (letter_trace, letter_back_trace) = model.spell(codes, keep=True)
    vectors = np.concatenate([w["words"][places], spelled], axis=1)
    logits, (trace, back_trace, states, focus, pooled) = model.window_logits(vectors, windows, keep=True)
    d = ((_sigmoid(logits) - target) / len(target)).astype(np.float32)
    grad = {"out": pooled.T @ d, "out_bias": d.sum(keepdims=True)}
    along = np.einsum("tbs,bs->tb", states, d[:, None] * w["out"])
    d_focus = focus * (along - (focus * along).sum(0))
    grad["focus"] = np.einsum("tb,tbs->s", d_focus, states)
    d_states = focus[:, :, None] * (d[:, None] * w["out"]) + d_focus[:, :, None] * w["focus"]
    d_ahead, grad["ahead"] = _gru_gradient(d_states[:, :, :STATE], trace, w["ahead"])
    d_back, grad["back"] = _gru_gradient(d_states[::-1, :, STATE:], back_trace, w["back"])
    d_read = _sum_by(windows.ravel(), np.concatenate([d_ahead, d_back[::-1]], axis=2).reshape(-1, 6 * STATE), len(vectors))
    grad["inputs"], grad["bias"] = vectors.T @ d_read, d_read.sum(0)
    d_vectors = d_read @ w["inputs"].T
    grad["words"] = _sum_by(places, d_vectors[:, :VECTOR], len(w["words"]))
    up = np.zeros((2, *codes.shape, LETTER_STATE), np.float32)
    up[0, -1], up[1, -1] = d_vectors[:, VECTOR:VECTOR + LETTER_STATE], d_vectors[:, VECTOR + LETTER_STATE:]
    d_ahead, grad["letters_ahead"] = _gru_gradient(up[0], letter_trace, w["letters_ahead"])
    d_back, grad["letters_back"] = _gru_gradient(up[1], letter_back_trace, w["letters_back"])
    real = codes > 0
    grad["letters"] = _sum_by(codes[real], np.concatenate([d_ahead, d_back[::-1]], axis=2)[real], LETTERS)
    return grad


def train(texts: list[str], toxic: np.ndarray, share_toxic: float | None = None, steps: int = 400, batch: int = 64,
          rate: float = 0.01, seed: int = 1) -> ToxicityModel:
    """Fit the network to labelled texts.

    Only whole documents are labelled. A toxic one teaches by the window that looks worst so far,
    at first by its known words; the others teach by random windows and by their worst ones.
    In every step a third of the known words are read by their letters alone, so
    that these learn to speak for words without a vector. A fifth of the texts is kept
    back to find the line from the worst window to a probability.
    ``share_toxic`` is the share of toxic documents where the scores will be used.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=bool)
    words, which, edges = split_words(pa.array(texts, pa.string()))
    windows, owner = window_index(which, edges, len(words))
    if len(set(toxic[owner].tolist())) < 2:
        return ToxicityModel(_new_weights(rng, 0), pa.array([], pa.string()), 0.0, 50.0 if len(owner) and toxic[owner[0]] else -50.0)
    known, leaning = _known_words(words, which, edges, toxic)
    model = ToxicityModel(_new_weights(rng, len(known)), pa.array([words[i] for i in known], pa.string()))
    w, places = model.weights, model.places(words)
    w["words"][1:, 0] = leaning / 2
    kept_back = rng.permutation(len(texts)) % 5 == 0
    if len(set(toxic[owner[~kept_back[owner]]].tolist())) < 2:
        kept_back[:] = False

    def worst(score: np.ndarray) -> np.ndarray:
        order = np.lexsort((score, owner))
        last = order[np.append(np.diff(owner[order]) > 0, True)]
        return last[~kept_back[owner[last]]]

    stems = pa.array([x[:STEM] for x in words], pa.string()).dictionary_encode()
    stem = stems.indices.to_numpy()
    common, stem_leaning = _known_words(stems.dictionary, stem[which], edges, toxic)
    suspicion = np.zeros(len(stems.dictionary), np.float32)
    suspicion[common] = stem_leaning
    suspect = np.append((w["words"][places, 0] + suspicion[stem]).clip(0), 0)[windows].sum(0)
    leading = worst(suspect + 1e-3 * rng.random(len(owner)))
    calm = np.flatnonzero(~toxic[owner] & ~kept_back[owner])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    for step in range(1, steps + 1):
        if step in range(steps // 5, steps, steps // 5):
            leading = worst(model.all_logits(model.embed(words), windows))
        bad, good = leading[toxic[owner[leading]]], leading[~toxic[owner[leading]]]
        chosen = np.concatenate([rng.choice(bad, batch // 2), rng.choice(good, batch // 4), rng.choice(calm, batch // 4)])
        read, at = np.unique(windows[:, chosen], return_inverse=True)
        at = at.reshape(WINDOW, -1)
        read = read[read < len(words)]
        own = np.where(rng.random(len(read)) < 1 / 3, 0, places[read])
        grad = _gradient(model, letter_codes([words[i] for i in read]), own, at, toxic[owner[chosen]].astype(np.float32))
        for k, g in grad.items():
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    logits = np.full(len(texts), -np.inf)
    np.maximum.at(logits, owner, model.all_logits(model.embed(words), windows))
    read = (logits > -np.inf) & kept_back
    if len(set(toxic[read].tolist())) < 2:
        read = logits > -np.inf
    model.scale, model.shift = _calibrate(logits[read], toxic[read], toxic.mean() if share_toxic is None else share_toxic)
    return model


def _calibrate(logits: np.ndarray, toxic: np.ndarray, share_toxic: float, steps: int = 100) -> tuple[float, float]:
    """Scale and shift of the logistic line from the worst window's logit to the label; damped Newton steps."""
    weight = np.where(toxic, share_toxic / toxic.sum(), (1 - share_toxic) / (~toxic).sum())
    x, line = np.stack([np.clip(logits, -50, 50), np.ones(len(logits))], axis=1), np.array([0.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        gradient = x.T @ (weight * (p - toxic)) + 1e-3 * line
        move = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        line = line - move / max(1, np.abs(move).max())
    return float(max(line[0], 0)), float(line[1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000) -> ToxicityModel:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks with 0 or 1.

    The labels to learn from are drawn first, by a hash of doc_id: about
    ``sample_rows`` at most, half of either kind where there are as many. So few
    go to all tasks, which pick out their texts. Null texts and labels teach nothing.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("toxic") == label, min(1.0, sample_rows / 2 / n)).otherwise(share)
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null").join(F.broadcast(drawn), "doc_id")
    rows = found.select("text", "toxic", F.xxhash64("text").alias("row")).toArrow().sort_by([("row", "ascending")])
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy() == 1, sizes.get(1, 0) / max(sum(sizes.values()), 1))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row of ``docs(doc_id, text)``: (doc_id, score from 0 to 1).

    Texts without a word, or null, score 0. Repeated rows are scored as they come and extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(shared.value.score(texts), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def keep_below(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs(text)`` that score below ``threshold``, with all their columns; each is judged where it lies."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(column):
        texts = pa.Array.from_pandas(column, type=pa.string())
        return pd.Series(np.concatenate([shared.value.score(part) for _, part in slices(texts)] or [np.empty(0)]))

    return docs.filter(scores(F.col("text").cast("string")) < threshold)
