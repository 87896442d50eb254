"""Language identification in two steps: family first, then language.

Texts are counted as hashed letter n-grams. Languages whose texts look alike
form a family; linear support vector machines, one for every two classes,
vote first on the family and then on the language within it.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 12
UNKNOWN = "und"
#: Letters counted at a time, so a long text needs no more memory than a short one.
BLOCK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; a space for anything else."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def features(text: str | None) -> np.ndarray | None:
    """Hashed counts of a text's 1- to 3-letter sequences, damped and of length 1; None without a letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    counts, found = np.zeros(FEATURES), False
    for start in range(0, len(codes), BLOCK):
        c = _letters()[codes[max(start - 2, 0):start + BLOCK]]
        found = found or bool((c != 32).any())
        c = np.concatenate([[32], c, [32]]).astype(np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE35) + c[2:] * np.uint32(0x27D4EB2F)
        for grams in (c * np.uint32(0x165667B1), two, three):
            counts += np.bincount((grams ^ (grams >> np.uint32(13))) * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=FEATURES)
    if not found:
        return None
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights, the bias last, of a linear SVM with squared hinge loss and classes of equal weight; accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    rate = 1 / (2 * 2 + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))
        w, ahead = new, new + (k / (k + 3)) * (new - w)
    return w


def group_languages(centres: dict[str, np.ndarray], alike: float = 0.5) -> list[list[str]]:
    """Families: languages are merged while two families' texts are more alike than ``alike`` of the way from the least to the most alike pair."""
    families = [[name] for name in sorted(centres)]
    if len(families) < 3:
        return families
    near = {frozenset(p): float(centres[p[0]] @ centres[p[1]]) for p in combinations(sorted(centres), 2)}
    bar = min(near.values()) + alike * (max(near.values()) - min(near.values()))
    mean = lambda a, b: np.mean([near[frozenset((x, y))] for x in a for y in b])
    while len(families) > 1:
        a, b = max(combinations(families, 2), key=lambda p: mean(*p))
        if mean(a, b) < bar:
            break
        families = [f for f in families if f not in (a, b)] + [sorted(a + b)]
    return sorted(families)


class LanguageModel:
    """Families of languages with a linear machine for every two families, and for every two languages of one family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        centres = {str(name): x[langs == name].mean(0) for name in np.unique(langs)}
        self.families = group_languages({n: c / np.linalg.norm(c) for n, c in centres.items()})
        family = np.array([next(i for i, f in enumerate(self.families) if n in f) for n in langs], dtype=int)
        self.between = self._fit(x, family, list(range(len(self.families))))
        self.within = [self._fit(x, langs, f) for f in self.families]

    @staticmethod
    def _fit(x, labels, classes) -> dict:
        return {(a, b): fit_svm(x[m], labels[m] == a) for a, b in combinations(classes, 2) for m in [(labels == a) | (labels == b)]}

    @staticmethod
    def _vote(x: np.ndarray, machines: dict, classes: list) -> tuple[int, float]:
        """Place of the class that wins most duels (then by margin), and how clearly it wins its closest one."""
        if len(classes) == 1:
            return 0, 1.0
        wins, margins = np.zeros((len(classes), 2)), np.full(len(classes), np.inf)
        for (a, b), w in machines.items():
            m, i, j = float(x @ w[:-1] + w[-1]), classes.index(a), classes.index(b)
            wins[i] += (m > 0, m)
            wins[j] += (m <= 0, -m)
            margins[i], margins[j] = min(margins[i], m), min(margins[j], -m)
        best = max(range(len(classes)), key=lambda i: tuple(wins[i]))
        return best, float(1 / (1 + np.exp(-4 * margins[best])))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a text with a score from 0 to 1; ``und`` and 0 without a letter."""
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        family, sure = self._vote(x, self.between, list(range(len(self.families))))
        best, also = self._vote(x, self.within[family], self.families[family])
        return self.families[family][best], sure * also


def fit(labelled: DataFrame, sample_rows: int = 6000) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without lang or letters teach nothing.

    At most about ``sample_rows`` rows reach the driver, the same number for
    each language where there are as many, drawn by a hash of doc_id.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count")).limit(sample_rows).collect()}
    if not sizes:
        return LanguageModel(np.empty((0, FEATURES), np.float32), np.empty(0, object))
    shares = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, sample_rows / len(sizes) / n))))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))

    def run(batches):
        for batch in batches:
            rows = [(lang, x.tobytes()) for lang, t in zip(batch.column(0).to_pylist(), batch.column(1)) if (x := features(t.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in ((0, pa.string()), (1, pa.binary()))], ["lang", "x"])

    rows = drawn.select("lang", "text").mapInArrow(run, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, np.array(rows["lang"].to_pylist(), dtype=object))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row of ``docs(doc_id, text)``: (doc_id, lang_pred, score). Only the text is looked at."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
