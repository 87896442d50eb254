import random

import numpy as np
import xxhash

from clickscope.llm import simhash
from tests.llm.rows import documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    ones = [sum(xxhash.xxh64_intdigest(g, 42) >> b & 1 for g in grams) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(grams))


def plain_groups(codes):
    """Smallest reachable index of every code, by comparing all pairs."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 400))) for _ in range(40)]
    for _ in range(60):  # near copies of near copies
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "ONE", "two words", texts[0], texts[0].upper(), "é x y z", "long " * 40000]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(codes)


def test_crowded_buckets_lose_no_pair(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    codes = {base}
    while len(codes) < 300:
        codes.add(rng.choice(sorted(codes)) ^ (1 << rng.randrange(64)))
    codes = [c - (1 << 64) if c >> 63 else c for c in sorted(codes)]
    table = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code long, node long")
    want = {(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes) if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    for crowded in (5, 10**9):
        assert sorted((r.u, r.v) for r in simhash.near_pairs(table, 3, crowded).collect()) == sorted(want)


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(1)
    bits = (rng.random((500, 64)) < 0.5).astype(float)
    for n in (500, 10**6, 10**9):
        parts = simhash.plan_parts(n, bits.T @ bits * (n / 500), 3)
        # Differences that exceed every part's threshold need more than three bits.
        assert sum(t + 1 for _, t in parts) > 3
        assert len({b for group, _ in parts for b in group}) == sum(len(g) for g, _ in parts)


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e", "A b c d e", "quite another text here", None, ""]
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.drop_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_one_row_stays_whatever_its_id(spark):
    texts = ["a b c d e", "a b c d e", "quite another text here", "one more that is alone", "one more that is alone"]
    docs = documents(spark, texts).selectExpr("if(doc_id > 2, null, 7L) as doc_id", "text")
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(texts))


def test_repeated_and_missing_ids(spark):
    rows = documents(spark, ["a b c d", "x y z w", "x y z w v u"]).selectExpr("if(doc_id = 2, null, doc_id div 2) as doc_id", "text", "lang as code", "source as node")
    got = simhash.near_duplicate_groups(rows).collect()
    assert len(got) == 3 and {r.component_id for r in got if r.doc_id == 0} == {0}
