import random
import re
from collections import Counter, defaultdict

import numpy as np

from clickscope.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs, top):
    """The audit by loops over all words and pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(lower) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups_p = {}
        for name, c in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            total = sum(c[w] for w in kept) + 5 * len(kept)
            groups_p[name] = {w: 1 + 10**9 * (c[w] + 5) // total for w in kept}
        for s in groups:
            pairs = [(-sum(abs(groups_p[s][w] - groups_p[o][w]) for w in kept), o) for o in groups if o != s]
            terms = [(groups_p[None][w] - groups_p[s][w], w) for w in kept if groups[s][w] and groups_p[s][w] > groups_p[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def test_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Ärger", "ärger", "x", "don't", "a1b", "ÉTÉ", "naïve", "日本", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "Ü", None]))
            for _ in range(300)]
    rows += [(None, "fr", "only"), ("", None, ""), ("w" * 50_000 + " x" * 50_000, "en", "a"), *[("x y", "en", "hot")] * 200]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, total int")
    monkeypatch.setattr(divergence, "CELLS", 12)
    for least, top in ((30, 5), (1, 50)):
        got = [tuple(r) for r in divergence.audit(docs, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_audit(rows, least, top)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_words_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = "Über-Mut ABC " + "y" * 40 + " déjà vu"
    whole = [w for part in divergence.words_of(text.encode()) for w in part]
    for size in range(1, 30):
        monkeypatch.setattr(divergence, "PIECE", size)
        assert [w for part in divergence.words_of(text.encode()) for w in part] == whole


def test_probabilities_are_exact_for_large_counts():
    counts = np.array([0, 1, 10**14, 123_456_789_012_345])
    total = 4 * 10**15
    assert divergence._parts(counts, total, 7).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 35) for c in counts]
