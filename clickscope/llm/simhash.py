"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of the document's word shingles. Documents whose fingerprints differ
in few bits are linked, and groups are the connected components of the links.

The search for links follows the generalised pigeonhole principle. The 64
bits are cut into m parts and part i gets a threshold t_i so that the
thresholds sum to d - m + 1: two fingerprints within distance d then differ
in at most t_i bits of at least one part i. Bits that go together are kept in
the same part, which leaves the parts more selective, and a dynamic program
chooses the thresholds (and m) with the fewest expected candidates.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.components import connected_components
from clickscope.llm.staging import stage, with_row_key

BITS = 64
SEED = 42
#: Shingles hashed at a time, so a very long text needs no more memory than a short one.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: words are split at ASCII white space, A-Z lower-cased.

    Repeated shingles count as often as they occur. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(size)))],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, code) with the fingerprint of every row of ``docs(doc_id, text)`` as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["doc_id", "code"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, code long")


def bit_pairs(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of codes, and how many of them have bits i and j both set, over all rows."""

    def run(batches):
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells.size)), pa.array(cells)], ["cell", "n"])

    rows = codes.select("code").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlation(n: int, both: np.ndarray) -> np.ndarray:
    """Absolute correlation of every two bits; 0 with a constant bit."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.abs(np.where(spread > 0, (both / max(n, 1) - np.outer(p, p)) / spread, 0))
    np.fill_diagonal(r, 0)
    return r


def group_bits(corr: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of nearly equal width, correlated bits together."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        width = (BITS - sum(map(len, groups))) // (parts - k)
        rest = sorted(left)
        group = [max(rest, key=lambda b: (corr[b, rest].sum(), -b))]
        left.discard(group[0])
        while len(group) < width:
            b = max(sorted(left), key=lambda b: corr[b, group].sum())
            group.append(b)
            left.discard(b)
        groups.append(sorted(group))
    return groups


def close_shares(n: int, both: np.ndarray, corr: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Expected share of code pairs that differ in at most 0, 1, ... ``most`` bits of ``group``.

    The bits are taken to depend on each other along the tree of their
    strongest correlations; the difference count of two independent codes
    is then summed over that tree.
    """
    p = np.diag(both) / max(n, 1)
    parent, order, near = {group[0]: None}, [group[0]], {b: group[0] for b in group[1:]}
    while near:
        b = max(near, key=lambda x: (corr[x, near[x]], -x))
        parent[b] = near.pop(b)
        order.append(b)
        near = {x: (b if corr[x, b] > corr[x, a] else a) for x, a in near.items()}
    # ways[b][x, y, k]: chance of k differences below b when the two codes have x and y there.
    ways = {b: np.zeros((2, 2, most + 1)) for b in group}
    for b in group:
        ways[b][0, 0, 0] = ways[b][1, 1, 0] = 1
        if most:
            ways[b][0, 1, 1] = ways[b][1, 0, 1] = 1
    for b in reversed(order[1:]):
        a = parent[b]
        one = np.array([p[b] - both[a, b] / n, both[a, b] / n]) / np.maximum([1 - p[a], p[a]], 1e-12)
        step = np.stack([1 - one, one], axis=1).clip(0, 1)
        message = np.einsum("xu,yv,uvk->xyk", step, step, ways[b])
        ways[a] = np.stack([(ways[a][:, :, :k + 1] * message[:, :, k::-1]).sum(-1) for k in range(most + 1)], axis=-1)
    root = np.array([1 - p[group[0]], p[group[0]]])
    return np.cumsum(np.einsum("x,y,xyk->k", root, root, ways[group[0]]))


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one for each part, that sum to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold t in part i; -1 leaves the part out.
    """
    best = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(options, start=-1):
                option = (cost + more, [*chosen, t])
                if used + t not in step or option < step[used + t]:
                    step[used + t] = option
        best = step
    return best[total]


def plan_parts(n: int, both: np.ndarray, distance: int, probe_cost: float = 20.0) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, the cheapest over all part counts.

    The cost is the expected number of candidate pairs plus ``probe_cost``
    for every key looked up.
    """
    corr, plans = correlation(n, both), []
    for parts in range(1 + (distance > 0), distance + 2):
        groups = group_bits(corr, parts)
        costs = []
        for group in groups:
            share = close_shares(n, both, corr, group, distance)
            keys = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            costs.append([0.0, *(n * n / 2 * share + probe_cost * n * keys)])
        cost, chosen = allocate(costs, distance - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keys(codes: DataFrame, parts: list, probe: bool) -> DataFrame:
    """A row for each code and key: part number and the code's bits in that part.

    With ``probe`` the keys of all values within the part's threshold follow.
    """
    def keys(part: int, bits: list[int], t: int):
        own = F.col("code").bitwiseAND(F.lit(_mask(bits)))
        flips = [_mask(c) for k in range(t + 1) for c in combinations(bits, k)] if probe else [0]
        return F.transform(F.lit(np.array(flips, dtype=np.int64)),
                           lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("value")))

    options = [keys(i, bits, t) for i, (bits, t) in enumerate(parts)]
    return codes.select("code", "node", F.explode(F.flatten(F.array(*options))).alias("key")).select(
        "code", "node", "key.part", "key.value")


def _cuts(parts: list, distance: int):
    """For each part, masks that cut the bits outside it into ``distance`` + 1 pieces."""
    return F.array(*(F.array(*(F.lit(_mask(rest[k::distance + 1])) for k in range(distance + 1)))
                     for rest in ([b for b in range(BITS) if b not in bits] for bits, _ in parts)))


def _first_meeting(parts: list, distance: int, cut: bool):
    """Whether a joined pair of codes a and b meets under its current key for the first time, so that each pair comes once."""
    differ, part = F.col("a.code").bitwiseXOR(F.col("b.code")), F.col("a.part")
    checks = [(part <= i) | (F.bit_count(differ.bitwiseAND(F.lit(_mask(bits)))) > t) for i, (bits, t) in enumerate(parts[:-1])]
    if cut:
        checks += [(F.col("a.cut") <= k) | (differ.bitwiseAND(_cuts(parts, distance)[part][k]) != 0) for k in range(distance)]
    return reduce(and_, checks, F.lit(True))


def _refine(keys: DataFrame, hot: DataFrame, parts: list, distance: int) -> DataFrame:
    """Add a second key to the rows of crowded buckets.

    Two codes within ``distance`` also agree in one of ``distance`` + 1 cuts of
    the bits outside the bucket's part, so a crowded bucket falls into
    smaller ones without losing a pair. Other rows get one constant key.
    """
    fine = F.transform(_cuts(parts, distance)[F.col("part")], lambda m, k: F.struct(k.alias("cut"), F.col("code").bitwiseAND(m).alias("rest")))
    plain = F.array(F.struct(F.lit(-1).alias("cut"), F.lit(0).cast("long").alias("rest")))
    return (keys.join(hot, ["part", "value"], "left")
            .select("code", "node", "part", "value", F.explode(F.when(F.col("hot"), fine).otherwise(plain)).alias("sub"))
            .select("code", "node", "part", "value", "sub.cut", "sub.rest"))


def near_pairs(codes: DataFrame, distance: int = 3, crowded: int = 2000) -> DataFrame:
    """Pairs (u, v) of nodes whose codes differ in at most ``distance`` bits.

    ``codes(code, node)`` has distinct codes. Candidates share a key; the
    join itself compares the codes, so only true pairs leave it. Buckets of
    more than ``crowded`` codes are cut by further bits. Each pair comes once.
    """
    n, both = bit_pairs(codes)
    if n < 2:
        return codes.select(F.col("node").alias("u"), F.col("node").alias("v")).limit(0)
    parts = plan_parts(n, both, distance)
    index = _keys(codes, parts, probe=False)
    hot = (index.groupBy("part", "value").agg(F.count("*").alias("n")).filter(F.col("n") > crowded)
           .select("part", "value", F.lit(True).alias("hot")))
    hot = stage(hot, "crowded-buckets")
    probes = _keys(codes, parts, probe=True)
    if hot.isEmpty():
        on = ["part", "value"]
    else:
        index, probes, on = _refine(index, hot, parts, distance), _refine(probes, hot, parts, distance), ["part", "value", "cut", "rest"]
    a, b = probes.alias("a"), index.alias("b")
    match = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in on]
    near = F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= distance
    once = _first_meeting(parts, distance, "cut" in on)
    return a.join(b, [*match, F.col("a.code") < F.col("b.code"), near, once]).select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Near-duplicate group of every row of ``docs(doc_id, text)``: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``distance`` bits. Texts that are null or
    hold no word share fingerprint 0 and are linked like any other. Rows
    that repeat a doc_id count as one document and share a group; a row
    without doc_id gets the group of its fingerprint. Extra columns are
    ignored, and an empty table gives an empty result.
    """
    coded = stage(fingerprints(docs, shingle_words), "fingerprints")
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("node"))
    labels = connected_components(near_pairs(stage(codes, "codes"), distance).union(_repeated_ids(coded, codes)))
    groups = (codes.join(labels, codes["node"] == labels["node"], "left")
              .select("code", F.coalesce("component", codes["node"]).alias("component_id")))
    return coded.join(groups, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def _repeated_ids(coded: DataFrame, codes: DataFrame) -> DataFrame:
    """Links between the codes of rows that repeat a doc_id with different texts."""
    repeated = coded.groupBy("doc_id").agg(F.min("code").alias("lo"), F.max("code").alias("hi")).filter("lo <> hi").select("doc_id")
    return coded.join(repeated, "doc_id").join(codes, "code").select(F.col("doc_id").alias("u"), F.col("node").alias("v"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of every near-duplicate group of ``docs``: the one with the smallest doc_id.

    Only texts decide what belongs together: rows that share a doc_id or have none are
    told apart by their place in the table. A row without doc_id stands for its group only if all its rows lack one.
    """
    rows = with_row_key(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "_row")
    coded = stage(fingerprints(rows.select(order.alias("doc_id"), "doc.text"), shingle_words), "fingerprints")
    codes = stage(coded.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    labels = connected_components(near_pairs(codes.select("code", F.col("code").alias("node")), distance))
    grouped = codes.join(labels, codes["code"] == labels["node"], "left").select("first", F.coalesce("component", "code").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first._row").alias("_row"))
    others = stage(coded.select("doc_id._row").join(kept, "_row", "left_anti"), "near-duplicates")
    return rows.join(others, "_row", "left_anti").select("doc.*")
