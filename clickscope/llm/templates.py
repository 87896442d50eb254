"""Benchmark questions in a corpus, also with other numbers, names or units.

Texts are read as templates: numbers, names and units become typed
placeholders. Windows of template words are matched by hash between the
documents and the benchmark, and a match only counts if the document fills
the placeholders consistently: a value of the question stays as it is or always stands for the same
other value of the document. A document that covers most of a question's windows contains it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.staging import stage, with_row_key
from clickscope.llm.tokenization import slices

NUMBER = re.compile(r"[+\-$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?")
#: Units of measurement that are placeholders after a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
g kg mg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons l ml liter liters litre litres gallon gallons
s ms min h second seconds minute minutes hour hours day days week weeks month months year years mph kmh percent degrees
dollar dollars cent cents euro euros usd eur gbp""".split())
#: Marks around a word that don't belong to it, and those at its end that close a sentence.
AROUND, CLOSING = " .,;:!?\"'()[]{}<>«»„“”‘’…*_|`~", (".", "!", "?", ":")
PLAIN, VALUE_NUMBER, VALUE_NAME, VALUE_UNIT = range(4)
#: The filter that documents' windows pass first has 2 to the power of this many bits (4 MB).
FILTER_BITS = 25
BLOCK_BITS = 15


def _word(word: str) -> tuple[int, bool, bool, bool, bool]:
    """Hash of a word as it stands in a template, and whether it is a number, starts with a capital, is a unit, or closes a sentence."""
    core = word.strip(AROUND)
    low = core.lower()
    return (xxhash.xxh64_intdigest(low.encode("utf-8", "surrogatepass")), NUMBER.fullmatch(core) is not None, core[:1].isupper(),
            low in UNITS, word.endswith(CLOSING))


def windows(texts: pa.Array, words: int, least_plain: int) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], pa.Array]:
    """Template windows of a column of texts.

    Returns for every window the text's row and its first word's position, then
    two readings, each with the windows' hashes and the kind of every word of
    the column, and the words. A capital at the start of a sentence can be a name's or not: the
    first reading takes such words as plain, the second as names. Windows
    never cross texts; those with fewer than ``least_plain`` plain words in the first reading say too little and are left out.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    edges = split.offsets.to_numpy().astype(np.int64)
    edges = edges - edges[0]
    flat = split.flatten()
    coded = flat.dictionary_encode()
    known = [_word(w) for w in coded.dictionary.to_pylist()]
    which = coded.indices.to_numpy()
    hashes = np.array([k[0] for k in known], dtype=np.uint64)[which]
    number, capital, unit, closing = (np.array([k[i] for k in known], dtype=bool)[which] for i in range(1, 5))
    first = np.zeros(len(which) + 1, dtype=bool)
    first[edges[:-1]] = True
    first = first[:-1]
    opens = first | np.append(True, closing[:-1])[:len(which)]
    kind = np.zeros(len(which), dtype=np.int8)
    kind[capital & ~opens] = VALUE_NAME
    kind[unit & ~first & np.append(False, number[:-1])[:len(which)]] = VALUE_UNIT
    kind[number] = VALUE_NUMBER
    count = max(len(which) - words + 1, 0)
    plain = np.zeros(count, dtype=np.int8)
    for k in range(words):
        plain += kind[k:k + count] == PLAIN
    row = np.repeat(np.arange(len(texts)), np.diff(edges))
    keep = np.flatnonzero((row[:count] == row[words - 1:]) & (plain >= least_plain)) if count else np.empty(0, np.int64)
    readings = []
    for kinds in (kind, np.where(capital & (kind == PLAIN), np.int8(VALUE_NAME), kind)):
        template = np.where(kinds == PLAIN, hashes, kinds.astype(np.uint64))
        mixed = np.zeros(count, dtype=np.uint64)
        for k in range(words):
            mixed = (mixed ^ template[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        readings.append((mixed[keep].view(np.int64), kinds))
    return row[keep], keep, readings, flat


def literal_windows(texts: pa.Array, sizes: list[int], alone: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position, hash) of all windows of ``sizes`` words as they stand in a column of texts.

    Windows of fewer than ``alone`` words only count if they are the whole text.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    edges = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    coded = split.flatten().dictionary_encode()
    hashes = np.array([_word(w)[0] for w in coded.dictionary.to_pylist()], dtype=np.uint64)[coded.indices.to_numpy()]
    row, length, found = np.repeat(np.arange(len(texts)), np.diff(edges)), np.diff(edges), []
    for size in sizes:
        count = max(len(row) - size + 1, 0)
        mixed = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        own = row[:count]
        at = np.flatnonzero((own == row[size - 1:]) & ((size >= alone) | (length[own] == size))) if count else np.empty(0, np.int64)
        found.append((own[at], at, mixed[at].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _literal_items(benchmark: DataFrame, items: DataFrame, words: int, alone: int) -> DataFrame:
    """(item_id, size, hash) for every literal window of the items that have no template window.

    An item shorter than ``words`` words is one window.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                size = min(len((text.as_py() or "").split()), words)
                if size:
                    hashes = np.unique(literal_windows(pa.array([text.as_py()]), [size], alone if size == words else 0)[2])
                    yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(hashes), batch.column(0).type), pa.array([size] * len(hashes), pa.int32()),
                                                      pa.array(hashes)], ["item_id", "size", "hash"])

    rest = benchmark.join(items.select("item_id").distinct(), "item_id", "left_anti")
    return rest.select("item_id", F.col("text").cast("string")).mapInArrow(run, f"item_id {kind}, size int, hash long")


def _literal_matches(docs: DataFrame, items: DataFrame, alone: int) -> DataFrame:
    """(doc_id, item_id, similarity): the share of each item's literal windows, as :func:`_literal_items` gives them, that a document has."""
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    kind, seen = docs.schema["doc_id"].dataType.simpleString(), _filter(items)

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                row, _, hashes = literal_windows(texts, sizes, alone)
                bit = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                hit = (seen[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)).take(pa.array(row[hit])), pa.array(hashes[hit])], ["doc_id", "hash"])

    own = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, hash long").distinct()
    totals = items.groupBy("item_id").agg(F.count("*").alias("windows"))
    return (own.join(items, "hash").groupBy("doc_id", "item_id").agg(F.count("*").alias("covered")).join(totals, "item_id")
            .select("doc_id", "item_id", (F.col("covered") / F.col("windows")).alias("similarity")))


def _window_rows(table: DataFrame, key: str, words: int, least_plain: int, seen: np.ndarray | None) -> DataFrame:
    """(key, position, window, hash, places, slots) of the template windows of ``table(key, text)``; with ``seen`` only those whose bit is set there.

    ``window`` is the hash of the first reading; a window that the second one reads differently has a row for each.
    ``slots`` are the values of its placeholders and ``places`` their positions.
    """
    kind_of_key = table.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                row, at, readings, flat = windows(texts, words, least_plain)
                window = readings[0][0]
                for i, (hashes, kind) in enumerate(readings):
                    hit = hashes != window if i else np.ones(len(at), dtype=bool)
                    if seen is not None:
                        bit = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                        hit &= (seen[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    places = [a + np.flatnonzero(kind[a:a + words]) for a in at[hit]]
                    slots = [[flat[int(i)].as_py().strip(AROUND).lower() for i in p] for p in places]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)).take(pa.array(row[hit])), pa.array(at[hit]), pa.array(window[hit]), pa.array(hashes[hit]),
                         pa.array(places, pa.list_(pa.int64())), pa.array(slots, pa.list_(pa.string()))],
                        [key, "position", "window", "hash", "places", "slots"])

    return table.select(key, F.col("text").cast("string")).mapInArrow(
        run, f"{key} {kind_of_key}, position long, window long, hash long, places array<long>, slots array<string>")


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bits set for the leading bits of all hashes; of one size whatever their number."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    seen = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for r in rows:
        seen[(r["block"] - 1) * size:r["block"] * size] = np.frombuffer(r["bits"], np.uint8)
    return seen


def _consistent(matches: Column) -> Column:
    """Windows of an alignment's ``matches(window, pairs(places, item, own))`` that don't contradict the others.

    A changed value of the item stands for its most frequent counterpart, the earlier one of two that are
    equally frequent. Windows with another counterpart are left out; unchanged values contradict nothing.
    """
    changed = F.array_distinct(F.filter(F.flatten(matches["pairs"]), lambda p: p["item"] != p["own"]))

    def ranked(all_changed: Column) -> Column:
        def rank(kind: Column) -> Column:
            same = F.filter(all_changed, lambda p: (p["item"] == kind["item"]) & (p["own"] == kind["own"]))
            return F.struct((-F.size(same)).alias("rarity"), F.array_min(same["places"]).alias("first"), kind["item"].alias("item"), kind["own"].alias("own"))
        return F.array_sort(F.transform(F.array_distinct(F.transform(all_changed, lambda p: F.struct(p["item"].alias("item"), p["own"].alias("own")))), rank))

    def beaten(order: Column) -> Column:
        return F.filter(order, lambda x, i: F.exists(F.slice(order, F.lit(1), i), lambda y: y["item"] == x["item"]))

    def sound(losers: Column) -> Column:
        fits = lambda p: ~F.exists(losers, lambda x: (x["item"] == p["item"]) & (x["own"] == p["own"]))
        return F.transform(F.filter(matches, lambda m: F.forall(m["pairs"], fits)), lambda m: m["window"])

    # Each step reads the one before it from an array of one element, so that it is computed once.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    return once(changed, lambda c: once(ranked(c), lambda r: once(beaten(r), sound)))


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, least_plain: int = 3, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that rows of ``docs(doc_id, text)`` contain: (doc_id, item_id, similarity).

    ``similarity`` is the share of the template windows of
    ``benchmark(item_id, text)`` that the document has with consistent values. Items
    without such a window, as they are shorter or mostly values, are searched for word by word; those of fewer than
    ``least_plain`` words only match a text that consists of nothing else. If an item_id repeats with other texts, each
    is searched for and the best match counts. Null and empty texts and rows without an id never
    match, repeated rows count once, extra columns are ignored, and an empty table gives no rows.
    """
    docs, benchmark = docs.filter("doc_id is not null"), benchmark.filter("item_id is not null")
    benchmark = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("text")).alias("item_id"), "text").dropDuplicates(["item_id"])
    items = stage(_window_rows(benchmark, "item_id", words, least_plain, None), "benchmark-windows")
    literal = stage(_literal_items(benchmark, items, words, least_plain), "literal-items")
    totals = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    own = _window_rows(docs, "doc_id", words, least_plain, _filter(items)).drop("window", "places")
    item = items.select("item_id", F.col("position").alias("item_position"), "window", "hash", "places", F.col("slots").alias("item_slots"))
    # Words that line up share one shift; within it every changed value of the item must have one counterpart.
    pairs = F.arrays_zip("places", F.col("item_slots").alias("item"), F.col("slots").alias("own"))
    lined_up = (own.join(item, "hash").groupBy("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
                .agg(F.collect_set(F.struct("window", pairs.alias("pairs"))).alias("matches")))
    found = (lined_up.select("doc_id", "item_id", _consistent(F.col("matches")).alias("found")).groupBy("doc_id", "item_id")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("covered")))
    share = F.col("covered") / F.col("windows")
    matches = found.join(totals, "item_id").select("doc_id", "item_id", share.alias("similarity"))
    if not literal.isEmpty():
        matches = matches.union(_literal_matches(docs, literal, least_plain))
    return (matches.filter(F.col("similarity") >= similarity).groupBy("doc_id", F.col("item_id.item_id").alias("item_id"))
            .agg(F.max("similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, each judged by its own text whatever its doc_id."""
    rows = with_row_key(docs)
    found = contaminated(rows.select(F.col("_row").alias("doc_id"), "doc.text"), benchmark, **options)
    leaks = stage(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return rows.join(leaks, "_row", "left_anti").select("doc.*")
