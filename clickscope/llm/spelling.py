"""Spelling variants: words of a corpus that differ by one letter from a more frequent one.

The search uses grams of variable length. A short gram that many words share
says little, so it is extended letter by letter until it is rare or has
the largest length; the dictionary holds only the frequent grams that need extending. Changing
one letter of a word affects only the grams that cover it, and each word knows
the largest number of its grams that one change can affect. Two near words therefore share
a gram among that many plus one of their rarest grams, and only the lists of
these are merged. Every candidate is then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.staging import stage

#: Lengths of the grams, and the most frequent grams of one length that the dictionary may hold.
SHORTEST, LONGEST, FREQUENT = 2, 4, 20_000
#: Grams in fewer words than this are never extended.
RARE = 32
#: Closes every word, so that grams at its end differ from those inside.
END = "\0"
#: Words a task counts before it hands them on, and characters of a text it reads at a time.
HELD, PIECE = 400_000, 1 << 22

# A to Z in lower case, other letters of Latin-1 as they are, a blank for everything else.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str):
    """Lists of the words in ``text``: runs of A-Z, a-z and U+00C0 to U+00FF, as Latin-1 bytes with A-Z lower-cased."""
    rest = b""
    for start in range(0, len(text), PIECE):
        letters = rest + text[start:start + PIECE].encode("latin-1", "replace").translate(_LETTERS)
        cut = letters.rfind(b" ") + 1 if start + PIECE < len(text) else len(letters)
        yield letters[:cut].split()
        rest = letters[cut:]


def vocabulary(docs: DataFrame, shortest: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for the words of ``docs(text)`` with at least ``shortest`` letters and ``min_count`` occurrences."""

    def rows(held):
        kept = {w: n for w, n in held.items() if len(w) >= shortest}
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()),
                                           pa.array(list(kept.values()), pa.int64())], ["word", "n"])

    def run(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py() or ""):
                    held.update(words)
                if len(held) > HELD:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams in many words, with their number of places; at most FREQUENT of each length, whatever the vocabulary's size."""

    def run(batches):
        for batch in batches:
            found = Counter()
            for word in batch.column(0).to_pylist():
                word += END
                for size in range(SHORTEST, LONGEST + 1):
                    found.update(word[i:i + size] for i in range(len(word) - size + 1))
                if len(found) > HELD:
                    yield pa.RecordBatch.from_pydict({"gram": list(found), "n": list(found.values())})
                    found.clear()
            yield pa.RecordBatch.from_pydict({"gram": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(RARE, places // FREQUENT)
    grams = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in grams.filter(F.col("n") > least).collect()}


def grams_of(word: str, frequent: dict[str, int]) -> tuple[list[str], int]:
    """The gram that starts at each letter of ``word``, and the most of them that one changed letter can affect."""
    text, grams, changes = word + END, [], [0] * (len(word) + 2)
    for i in range(len(word)):
        size = SHORTEST
        while size < LONGEST and i + size < len(text) and text[i:i + size] in frequent:
            size += 1
        grams.append(text[i:i + size])
        changes[i] += 1
        changes[i + size] -= 1
    covered = most = 0
    for change in changes:
        covered += change
        most = max(most, covered)
    return grams, most


def _rarest_grams(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """(word, n, letters, gram, at): each word's rarest grams with their places, one more than a change can affect."""

    def run(batches):
        for batch in batches:
            out = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, affected = grams_of(word, frequent)
                rarest = sorted((frequent.get(gram, 0), gram, at) for at, gram in enumerate(grams))[:affected + 1]
                out += [(word, n, len(word), gram, at) for _, gram, at in rarest]
            names = ["word", "n", "letters", "gram", "at"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 5, [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int32()])], names)

    return words.select("word", "n").mapInArrow(run, "word string, n long, letters int, gram string, at int")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two of ``words(word, n)`` that differ by one inserted, deleted or replaced letter, in both directions.

    Words must be distinct and have more than LONGEST letters.
    """
    grams = stage(_rarest_grams(words, frequent_grams(words)), "grams")
    # A gram that a replaced letter leaves alone keeps its place; an inserted letter may move it by one.
    places = [F.struct((F.col("letters") + more).alias("letters"), (F.col("at") + moved).alias("at")) for more, moved in ((0, 0), (1, 0), (1, 1))]
    probes = grams.select("word", "n", "gram", F.inline(F.array(*places)))
    a, b = probes.alias("a"), grams.alias("b")
    once = (F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word"))
    near = a.join(b, [*(F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("gram", "letters", "at")), once,
                      F.levenshtein("a.word", "b.word", 1) == 1])
    pairs = stage(near.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"),
                              F.col("b.n").alias("near_n")).distinct(), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that starts at each word of ``forms(word, form)``; chains have no cycle."""
    now = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if step.filter("moved").isEmpty():
            return step.select("word", "root")
        now = step.select("word", "root")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The more frequent spelling of every word of ``words(word, n)``, if there is one.

    Returns (word, form, root, n, n_near, form_n). ``form`` is the most
    frequent of the word's near words, the first in code-point order among equals, if it
    occurs at least ``times`` as often as the word, else null. ``root`` is where following
    forms ends, the word itself if it has none. An empty table gives no rows.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    better = -F.col("best.n") >= times * F.col("n")
    found = stage(words.join(near, "word", "left").select(
        "word", F.when(better, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, -F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` for the words of ``docs(text)`` with five or more letters and three or more occurrences.

    Null and empty texts have no words, repeated rows count each time,
    texts are read whole whatever their length, and other columns are ignored.
    """
    return group_variants(stage(vocabulary(docs), "words"))
