import random

from clickscope.llm import language
from tests.llm.rows import documents

#: Made-up tongues: two pairs that share most syllables.
TONGUES = {"aa": ["the", "and", "ing", "er"], "ab": ["the", "and", "ung", "ach"], "ba": ["que", "les", "eau", "oir"], "bb": ["que", "los", "ado", "oir"]}


def corpus(n, seed):
    rng = random.Random(seed)
    langs = [rng.choice(sorted(TONGUES)) for _ in range(n)]
    word = lambda lang: "".join(rng.choices(TONGUES[lang], k=rng.randint(1, 3)))
    return [" ".join(word(lang) for _ in range(rng.randint(3, 80))) for lang in langs], langs


def test_held_out_accuracy_and_families(spark):
    texts, langs = corpus(800, 1)
    model = language.fit(documents(spark, texts, langs=langs))
    assert model.families == [["aa", "ab"], ["ba", "bb"]]
    texts, langs = corpus(300, 2)
    found = {r.doc_id: r for r in language.identify(documents(spark, texts), model).collect()}
    assert sum(found[i].lang_pred == lang for i, lang in enumerate(langs)) >= 0.97 * len(langs)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts(spark):
    texts, langs = corpus(100, 3)
    model = language.fit(documents(spark, [*texts, None, "", "12"], langs=[*langs, "aa", "ab", "ba"]))
    got = [(r.lang_pred, r.score) for r in language.identify(documents(spark, [None, "", "12 !?", "the " * 100000, "x"]), model).orderBy("doc_id").collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] in ("aa", "ab") and got[4][0] in TONGUES
    assert language.identify(documents(spark, texts).limit(0), model).count() == 0


def test_few_labels(spark):
    nothing = language.fit(documents(spark, ["text"], langs=[None]))
    assert nothing.predict("text") == ("und", 0.0)
    one = language.fit(documents(spark, ["text"], langs=["xx"]))
    assert one.predict("text") == ("xx", 1.0)
