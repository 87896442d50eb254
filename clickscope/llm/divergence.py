"""How far the sources of a language differ in the words they use.

Every source of a language is a column of word counts over the same
vocabulary. The vocabulary is reordered so that words with equal counts stand
together, which turns the columns into few, long runs. Two columns
are then compared run by run: the difference at a run's start is
multiplied by the run's length, so the work follows the number of runs and not
the size of the vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.staging import stage

#: Probabilities are whole billionths, after SMOOTHING more occurrences of every word.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Words a task counts before it hands them on, and cells of the count table it compares at a time.
HELD, CELLS = 400_000, 1 << 22
#: Bytes of a text counted at a time.
PIECE = 1 << 22

# A to Z in lower case, all other letters as they are, a blank for every other ASCII character.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes):
    """Lists of the words in UTF-8 ``text``: runs of ASCII letters and of all characters beyond ASCII, A to Z lower-cased."""
    start = 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        letters = text[start:end].translate(_LETTERS)
        if end < len(text):
            cut = letters.rfind(b" ") + 1
            if not cut:  # one word fills the piece, so take all up to its end
                end = next((i for i in range(end, len(text)) if _LETTERS[text[i]] == 32), len(text))
                letters, cut = text[start:end].translate(_LETTERS), end - start
            letters, end = letters[:cut], start + cut
        yield letters.split()
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every word in each group of ``docs(lang, source, text)``: (lang, source, term, n, docs)."""

    def rows(held):
        for (lang, source), (n, seen) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                 pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                 pa.array([seen[w] for w in n], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def run(batches):
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                n, seen = held[lang.as_py(), source.as_py()]
                found = Counter()
                for words in words_of(text.as_py()):
                    found.update(words)
                n.update(found)
                seen.update(found.keys())
                if len(found) > HELD:
                    yield from rows(held)
                    held.clear()
            if sum(len(n) for n, _ in held.values()) > HELD:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    found = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exact for any counts."""
    wide = lambda c: c.cast("decimal(19,0)")
    part = wide(count + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    whole = wide(total + terms * SMOOTHING)
    return F.call_function("div", part, whole) + 1


def _parts(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``probability`` for whole columns: a long division by thousands, so that no product leaves 64 bits."""
    rest, whole, out = count + SMOOTHING, total + SMOOTHING * terms, np.zeros(len(count), np.int64)
    out += rest // whole
    rest = rest % whole
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def compare_columns(counts: np.ndarray, lengths: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Summed distance of every two columns of ``counts``; row i stands for ``lengths[i]`` words with these counts."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    runs = []
    for column, total in zip(counts.T, totals):
        starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        runs.append((starts, _parts(column[starts], total, terms)))
    out = np.zeros((len(runs), len(runs)), np.int64)
    for i, (a, p) in enumerate(runs):
        for j, (b, q) in enumerate(runs[:i]):
            cuts = np.union1d(a, b)
            gap = np.abs(p[np.searchsorted(a, cuts, "right") - 1] - q[np.searchsorted(b, cuts, "right") - 1])
            out[i, j] = out[j, i] = (gap * (ends[np.append(cuts[1:], len(lengths))] - ends[cuts])).sum()
    return out


def _distances(rows: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources, from ``rows(lang, counts, words, groups, terms)`` in runs."""
    cells = CELLS

    def run(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.filter(pa.array(langs.indices.to_numpy() == code))
                groups, terms = part.column(3)[0].as_py(), part.column(4)[0].as_py()
                names = pa.array([g["source"] for g in groups], pa.string())
                step = max(cells // len(groups), 1)
                for start in range(0, part.num_rows, step):
                    some = part.slice(start, step)
                    sources, n = some.column(1).flatten().flatten()
                    dense = np.zeros((some.num_rows, len(groups)), np.int64)
                    at = np.repeat(np.arange(some.num_rows), some.column(1).value_lengths().to_numpy())
                    dense[at, pc.index_in(sources, names).to_numpy()] = n.to_numpy()
                    value = compare_columns(dense, some.column(2).to_numpy(), [g["total"] for g in groups], terms)
                    a, b = np.nonzero(~np.eye(len(groups), dtype=bool))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)),
                                                      pa.array(value[a, b])], ["lang", "source", "item", "value"])

    found = rows.select("lang", "counts", "words", "groups", "terms").mapInArrow(run, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language and the words that set a source apart.

    Takes ``docs(text, lang, source)`` and returns (lang, source, part, item, value, rank):

    * part ``pair``: ``item`` is another source of the language and ``value``
      the summed difference of the two word distributions;
    * part ``term``: ``item`` is one of the ``top_terms`` words that the source uses more
      than its language does, and ``value`` by how much.

    Only words in at least ``min_docs`` documents of the language count. Values
    are whole billionths and exact. Nulls in any of the three columns count as
    empty text, so documents without a language or source form a group of
    their own. Repeated rows count each time, equal values rank by item, texts of any length are
    read whole, other columns are ignored, and an empty table gives no rows.
    """
    whole = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    words = stage(word_counts(whole).groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_docs).drop("docs"), "vocabulary")

    # The sources of a language, each with the words it has; as many rows as there are sources.
    sizes = words.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = words.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stage(whole.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left")
                   .fillna(0, ["total", "terms"]), "sources")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"),
                                       F.first("terms").alias("terms"), F.sum("total").alias("all_words"))

    # Words with the same counts everywhere are one row; sorting puts those with some equal counts together.
    alike = words.groupBy("lang", "counts").agg(F.count("*").alias("words"))
    distance = _distances(alike.join(langs, "lang").sortWithinPartitions("lang", "counts"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(distance, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    used = words.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("all"), F.inline("counts"))
    used = used.join(groups, ["lang", "source"]).join(langs.select("lang", "all_words"), "lang")
    above = probability(F.col("n"), F.col("total"), F.col("terms")) - probability(F.col("all"), F.col("all_words"), F.col("terms"))
    special = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).filter("value > 0")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(by_value))
    return ranked(pairs).union(ranked(special).filter(F.col("rank") <= top_terms))
