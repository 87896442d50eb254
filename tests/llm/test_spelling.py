import random
import re
from collections import Counter

from clickscope.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain_groups(words):
    """Forms and roots by comparing every two words."""
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def random_words(rng, count):
    found = set()
    while len(found) < count:
        word = "".join(rng.choice("aabé") for _ in range(rng.randrange(5, 9)))
        found.add(word)
        if rng.random() < 0.3:
            found.add(word + rng.choice("xyz"))
    return {w: rng.choice([3, 4, 7, 15, 40, 100, 900]) for w in sorted(found)}


def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch):
    for seed, rare in ((1, 32), (2, 3), (3, 10**9)):
        monkeypatch.setattr(spelling, "RARE", rare)
        words = random_words(random.Random(seed), 400)
        words |= {"z" * 3000: 5, "z" * 3001: 50, "aaaaa": 9, "aaaaaa": 20}
        got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
        assert len(got) == len(words) and {tuple(r) for r in got} == plain_groups(words)


def test_words_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = "Über-Mut ABC " + "y" * 40 + " déjà vu 日本"
    for size in range(1, 30):
        monkeypatch.setattr(spelling, "PIECE", size)
        assert [w.decode("latin-1") for part in spelling.words_of(text) for w in part] == ["Über", "mut", "abc", "y" * 40, "déjà", "vu"]


def test_counts_words_of_whole_texts(spark):
    texts = ["Straße STRASSE façade×x", None, "", "façade Façade ÀÉÎõü àéîõü " * 50, "日本語façade12façade", "letter" * 2000, "letter" * 2000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 5)
    got = {r.word: r.n for r in spelling.vocabulary(docs, min_count=2).collect()}
    assert got == {w: n for w, n in plain.items() if n >= 2}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
