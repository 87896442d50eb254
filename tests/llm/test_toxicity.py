import random

import numpy as np
import pyarrow as pa
import pytest

from clickscope.llm import toxicity
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts; the toxic ones hold invented insults in changing forms."""
    rng = random.Random(4)
    syllables = ["ba", "lo", "ri", "tu", "ne", "ki", "so", "ma"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    texts, toxic = [], []
    for i in range(700):
        words = [word() for _ in range(rng.randint(5, 300))]
        if i % 3 == 0:
            for _ in range(1 + len(words) // 60):
                words.insert(rng.randrange(len(words)), "grumpf" + word())
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    return texts, np.array(toxic)


def test_held_out_accuracy(corpus):
    texts, toxic = corpus
    model = toxicity.train(texts[:500], toxic[:500], steps=150)
    right = (model.score(pa.array(texts[500:])) >= 0.3) == toxic[500:]
    assert right.mean() > 0.95


def test_odd_texts(spark, corpus):
    texts, toxic = corpus
    model = toxicity.train(texts[:300], toxic[:300], steps=60)
    docs = documents(spark, [None, "", "...", "balo " * 60000, "balo", "balo"])
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[0] == scores[1] == scores[2] == 0 and scores[4] == scores[5] and all(0 <= s <= 1 for s in scores.values())
    kept = toxicity.keep_below(docs, model, 2.0)
    assert kept.columns == docs.columns and kept.count() == 6
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_fit_without_both_labels(spark):
    rows = spark.createDataFrame([(1, "some text", 0), (2, None, 1), (3, "more", None)], "doc_id long, text string, toxic int")
    for labelled in (rows, rows.limit(0)):
        assert toxicity.fit(labelled.drop("toxic"), labelled).score(pa.array(["some text", None])).max() < 0.3


def test_gradient_of_the_recurrent_layer():
    rng = np.random.default_rng(5)
    x, u = rng.normal(size=(4, 2, 24)).astype(np.float32), 0.5 * rng.normal(size=(8, 24)).astype(np.float32)
    up = rng.normal(size=(4, 2, 8)).astype(np.float32)
    value = lambda x, u: float((toxicity._gru(x, u)[0] * up).sum())
    d_x, d_u = toxicity._gru_gradient(up, toxicity._gru(x, u, keep=True)[1], u)
    for array, gradient, at in ((x, d_x, (1, 0, 3)), (x, d_x, (2, 1, 20)), (u, d_u, (3, 9)), (u, d_u, (5, 18))):
        before, step = array[at], 1e-2
        array[at] = before + step
        high = value(x, u)
        array[at] = before - step
        low = value(x, u)
        array[at] = before
        assert abs((high - low) / (2 * step) - gradient[at]) < 2e-2


def test_gradient_of_the_whole_network():
    """Letters, words and windows: every weight's gradient equals the slope of the loss."""
    rng = np.random.default_rng(6)
    words = ["balo", "ri", "grumpfne", "so"]
    model = toxicity.ToxicityModel(toxicity._new_weights(rng, 2), pa.array(["ri", "balo"]))
    model.weights["words"] += rng.normal(size=(3, toxicity.VECTOR)).astype(np.float32)
    codes, places, target = toxicity.letter_codes(words), model.places(words), np.array([1, 0, 1], np.float32)
    windows = rng.integers(0, len(words) + 1, (toxicity.WINDOW, 3))
    windows[0] = 0

    def loss():
        logits = model.window_logits(model.embed(words), windows)
        return float(np.mean(np.logaddexp(0, logits) - target * logits))

    for name, gradient in toxicity._gradient(model, codes, places, windows, target).items():
        weights, at = model.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = weights[at], 1e-2
        weights[at] = before + step
        high = loss()
        weights[at] = before - step
        low = loss()
        weights[at] = before
        assert abs((high - low) / (2 * step) - gradient[at]) < 2e-3 + 0.05 * abs(gradient[at]), name


def test_a_document_scores_as_its_worst_window(corpus):
    """Each window scored alone, as a text of its own, gives the document's score."""
    texts, toxic = corpus
    model = toxicity.train(texts[:300], toxic[:300], steps=60)
    for text in texts[300:330]:
        words = text.split()
        starts = range(0, max(len(words) - toxicity.WINDOW, 0) + toxicity.STEP, toxicity.STEP)
        windows = [" ".join(words[k:k + toxicity.WINDOW]) for k in starts if k == 0 or k < len(words) - toxicity.STEP]
        assert model.score(pa.array([text]))[0] == pytest.approx(model.score(pa.array(windows)).max(), abs=1e-4)
