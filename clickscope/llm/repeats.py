"""Removal of passages that a corpus repeats word for word, found with suffix arrays.

A passage is a repeat if its ``length`` bytes also start anywhere else. To
keep the suffix arrays small, only text that can hold a repeat gets into them:

1. Every window of ``length`` bytes is known by its *anchor*, the short gram in it
   with the smallest hash. Equal windows have equal anchors, so a
   window can be repeated only if its anchor is found elsewhere too. Neighbouring
   windows mostly share an anchor; such a *run* of windows is one row.
2. Runs with the same bytes are repeats as a whole, and one of them stands for all.
3. The different runs around a common anchor go to a shard, which sorts them
   in a suffix array and finds the repeated windows by their common prefixes.
4. An anchor with very many different runs fills several shards. They exchange
   the hashes of their windows in sorted order and find each other's by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.joins import join_counted
from clickscope.llm.staging import stage, with_row_key
from clickscope.llm.suffixes import common_prefixes, suffix_array

#: log2 of an anchor's bytes, and windows looked at together (their places fill the low bits of a sort key).
GRAM_BITS, PLACE_BITS = 6, 20
GRAM = 1 << GRAM_BITS
#: Bytes of a shard's suffix array, and runs of one anchor that may go to the same shard.
SHARD, CROWDED = 2_000_000, 4_000


def _mix(h: np.ndarray, factor: int) -> np.ndarray:
    h *= np.uint64(factor)
    h ^= h >> np.uint64(31)
    return h


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position, as far as there are so many."""
    h = _mix(_mix(np.arange(1, 257, dtype=np.uint64), 0x9E3779B97F4A7C15), 0xBF58476D1CE4E5B9)[data]
    for k in range(GRAM_BITS):
        if len(h) <= 1 << k:
            return h[:0]
        left = _mix(h[:-(1 << k)].copy(), 0x94D049BB133111EB + 2 * k)
        left += h[1 << k:]
        h = left
    return _mix(h, 0xD6E8FEB86659FD93)


def span_hashes(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray, longest: int) -> np.ndarray:
    """A 64-bit hash of each span of GRAM to ``longest`` bytes, from the hashes of grams that cover it."""
    last, out = starts + sizes - GRAM, sizes.astype(np.uint64)
    for k in range(-(-longest // GRAM)):
        out = _mix(out + grams[np.minimum(starts + k * GRAM, last)], 0xFF51AFD7ED558CCD)
    return out


def runs_of_windows(data: np.ndarray, offsets: np.ndarray, length: int, place_bits: int):
    """Runs of windows with one anchor in the texts that ``offsets`` cut from ``data``.

    Yields arrays (text, start, windows, anchor, span): which text, the first window's
    place in it, how many windows follow each other, and the hashes of the anchor
    and of all the run's bytes. ``length`` is at least GRAM and at most half of the
    2 ** ``place_bits`` windows that are looked at together.
    """
    width, size = length - GRAM + 1, 1 << place_bits
    for begin in range(0, int(offsets[-1]), size):
        part = data[begin:begin + size + 2 * length]
        grams = gram_hashes(part)
        count = min(size, len(grams) - width + 1)
        if count <= 0:
            return
        low = np.uint64((1 << (place_bits + 1)) - 1)
        least, reach = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * reach <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < width:
            least = np.minimum(least[:len(least) - width + reach], least[width - reach:])
        anchor = (least[:count] & low).astype(np.int64)
        new = np.ones(count, bool)
        new[1:] = anchor[1:] != anchor[:-1]
        inside = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, begin + count)] - begin
        new[inside] = True
        starts = np.flatnonzero(new)
        text = np.searchsorted(offsets, starts + begin, "right") - 1
        ends = np.minimum(np.append(starts[1:], count), offsets[text + 1] - begin - length + 1)
        some = ends > starts
        starts, ends, text = starts[some], ends[some], text[some]
        span = span_hashes(grams, starts, ends - starts + length - 1, length + width)
        yield text, starts + begin - offsets[text], ends - starts, grams[anchor[starts]].view(np.int64), span.view(np.int64)


def _bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each value starts and the last one ends."""
    _, offsets, data = column.buffers()
    width = np.int32 if pa.types.is_binary(column.type) else np.int64
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], at - at[0]


def window_runs(texts: DataFrame, length: int) -> DataFrame:
    """(_row, start, windows, anchor, span) for all runs of windows in ``texts(_row, text)`` with binary text."""
    place_bits = PLACE_BITS

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            for text, start, windows, anchor, span in runs_of_windows(*_bytes_and_offsets(batch.column(1)), length, place_bits):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *(pa.array(x.astype(np.int64)) for x in (start, windows, anchor, span))],
                                                 ["_row", "start", "windows", "anchor", "span"])

    kind = texts.schema["_row"].dataType.simpleString()
    return texts.select("_row", "text").mapInArrow(run, f"_row {kind}, start long, windows long, anchor long, span long")


def repeated_in_shard(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of ``pieces`` are repeated among them.

    Returns (piece, place, repeated, first) for every window: the piece, the window's place in it,
    whether it is repeated, and whether it is the first of its equals.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(data)) - (ends - sizes)[piece]
    order = suffix_array(data)
    alike = np.cumsum(common_prefixes(data, order) < length)
    whole = (place + length <= sizes[piece])[order]  # windows that lie in one piece
    order, alike = order[whole], alike[whole]
    _, first, which, count = np.unique(alike, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(order), bool)
    is_first[first] = True
    return piece[order], place[order], (count > 1)[which], is_first


def _shards(pieces: DataFrame, length: int) -> DataFrame:
    """(anchor, span, start, windows, window, open) for ``pieces(anchor, span, shards, shard, bytes)``.

    Rows without ``window`` are repeated windows, those that follow each other in one row. Where an anchor has more than one
    shard, rows with the hash ``window`` offer a shard's different windows to the others;
    ``open`` says that the window is not known to be repeated yet.
    """
    names, full = ["anchor", "span", "start", "windows", "window", "open"], SHARD

    def solve(rows):
        anchor, span, shards, _, texts = zip(*rows)
        piece, place, repeated, first = repeated_in_shard(texts, length)
        anchor, span, begin = np.array(anchor), np.array(span), np.cumsum([0, *map(len, texts)])
        at = np.sort(begin[piece[repeated]] + place[repeated])
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1)[:len(at)])
        which = np.searchsorted(begin, at[new], "right") - 1
        yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor[which], span[which], at[new] - begin[which], np.diff(np.append(new, len(at))))),
                                          pa.nulls(len(new), pa.int64()), pa.nulls(len(new), pa.bool_())], names)
        offer = first & (np.array(shards)[piece] > 1)
        if offer.any():
            piece, place = piece[offer], place[offer]
            hashes = span_hashes(gram_hashes(np.frombuffer(b"".join(texts), np.uint8)), begin[piece] + place, np.full(len(piece), length), length)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor[piece], span[piece], place, np.ones(len(piece), np.int64), hashes.view(np.int64),
                                                              ~repeated[offer]))], names)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > full and (row[0], row[3]) != (held[-1][0], held[-1][3]):
                    yield from solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield from solve(held)

    return pieces.select("anchor", "span", "shards", "shard", "bytes").mapInArrow(run, "anchor long, span long, start long, windows long, window long, open boolean")


def _merge_shards(offers: DataFrame) -> DataFrame:
    """(anchor, span, start, windows) of the open windows among ``offers`` that another shard of their anchor has too."""

    def solve(part):
        anchor, window = part.column("anchor").to_numpy(), part.column("window").to_numpy()
        shared, cuts = np.zeros(len(anchor), bool), [*np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(anchor)]
        for a, b in zip(cuts, cuts[1:]):
            some = window[a:b]
            shared[a:b] = np.searchsorted(some, some, "right") - np.searchsorted(some, some, "left") > 1
        return part.filter(pa.array(shared & part.column("open").to_numpy(zero_copy_only=False))).select(["anchor", "span", "start", "windows"])

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            anchor, window = table.column("anchor").to_numpy(), table.column("window").to_numpy()
            if not len(anchor):
                continue
            cut = int(np.argmax((anchor == anchor[-1]) & (window == window[-1])))  # the last window may go on in the next batch
            rest = table.slice(cut)
            yield from solve(table.slice(0, cut)).to_batches()
        if rest is not None:
            yield from solve(rest).to_batches()

    return offers.repartitionByRange("anchor", "window").sortWithinPartitions("anchor", "window").mapInArrow(run, "anchor long, span long, start long, windows long")


def _repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """(_row, start, end): the bytes that repeated windows cover in each row of ``texts(_row, text)``; spans may overlap."""
    runs = stage(window_runs(texts, length), "window-runs")
    total = runs.count()
    common = stage(runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "common-anchors")
    runs = stage(join_counted(runs, common, ["anchor"], total), "common-runs")
    kinds = stage(runs.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("_row", "start", "windows")).alias("at")), "kinds-of-runs")
    crowd = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / CROWDED).alias("shards"), F.count("*").alias("kinds")).filter("kinds > 1").drop("kinds")

    # The bytes of one run of each kind, for anchors that have several.
    wanted = (kinds.join(crowd, "anchor").select("at._row", F.struct("anchor", "span", "shards", "at.start", "at.windows").alias("run"))
              .groupBy("_row").agg(F.collect_list("run").alias("runs")))
    pieces = (texts.join(wanted, "_row").select("text", F.explode("runs").alias("run")).select(
        "run.anchor", "run.span", "run.shards", F.pmod("run.span", "run.shards").alias("shard"),
        F.substring("text", F.col("run.start").cast("int") + 1, F.col("run.windows").cast("int") + length - 1).alias("bytes")))
    found = stage(_shards(pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard"), length), "shards")
    repeated = found.filter("window is null").select("anchor", "span", "start", "windows").union(_merge_shards(found.filter("window is not null")))

    # Repeated windows of each kind of run, then the bytes they cover in all its runs.
    within = repeated.groupBy("anchor", "span").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))
    hits = kinds.join(within, ["anchor", "span"], "left").filter("n > 1 or parts is not null").select(
        "anchor", "span", "n", F.when(F.col("n") == 1, F.col("parts")).alias("parts"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), "windows"))
    return join_counted(runs, stage(hits, "repeated-runs"), ["anchor", "span"], total).select("_row", F.inline(F.transform(F.coalesce("parts", whole), lambda x: F.struct(
        (F.col("start") + x["start"]).alias("start"), (F.col("start") + x["start"] + x["windows"] + length - 1).alias("end")))))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` that lies in a repeated passage of ``length`` bytes.

    A passage is repeated if its bytes also start anywhere else, in the same
    text or another one; all its occurrences go. Passages are judged on the
    texts as given and never cross from one to the next. Returns (doc_id, kept, n_bytes, removed): the bytes left, the
    text's size in bytes, and the removed spans as (start, end), end exclusive. What
    is left of a text need not be valid UTF-8, as passages can start or end inside
    a character. Null texts count as empty. Every row is a text of its own, also if it repeats a
    doc_id or has none, so repeated rows of at least ``length`` bytes lose everything.
    Other columns are ignored, and an empty table gives no rows.
    """
    texts = with_row_key(docs, "doc_id", "text").select(
        "_row", "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    spans = _repeated_windows(texts, length).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches):
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                if not found.is_valid:
                    kept.append(text)
                    removed.append([])
                    continue
                start, end = (found.values.field(k).to_numpy() for k in (0, 1))
                by = np.argsort(start)
                start, end = start[by], np.maximum.accumulate(end[by])
                new = np.append(True, start[1:] > end[:-1])
                start, end = start[new], end[np.append(new[1:], True)]
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])))
                removed.append([{"start": int(a), "end": int(b)} for a, b in zip(start, end)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "n_bytes", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "_row", "left").select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, kept binary, n_bytes long, removed array<struct<start: long, end: long>>")
