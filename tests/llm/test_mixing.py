import random

from clickscope.llm import mixing
from tests.llm.rows import documents


def plain_targets(sizes, weights=(3, 1, 2)):
    """Share 150 % by weight; cut at twice a source's size and share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        left = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        target = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = [s for s in left if target[s] > 2 * sizes[s]]
        if not above:
            return fixed | target
        fixed |= {s: 2 * sizes[s] for s in above}


def test_targets_and_copies(spark):
    rng = random.Random(3)
    names = ["hot"] * 12 + ["b", "ä", "z", None]
    sources = [rng.choice(names) for _ in range(3000)]
    texts = [None if i % 97 == 0 else "word " * rng.randint(0, 60) for i in range(3000)]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    sizes = {}
    for s, t in zip(sources, texts):
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = plain_targets(sizes)
    assert len(rows) == 3000 and all(0 <= r.copies <= 2 for r in rows)
    assert all(r["size"] == len((texts[r.doc_id] or "").split()) for r in rows)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - want[source]) < 1e-6 * want[source] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - want[source]) <= 31
    again = mixing.mix(docs.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}


def test_copies_average_to_the_share(spark):
    docs = documents(spark, ["five words are in here"] * 2000, ["a", "b"] * 1000)
    rows = mixing.mix(docs, weights=(3.0, 1.0), total_share=1.0).collect()
    assert {s: sum(r.copies for r in rows if r.source == s) for s in "ab"} == {"a": 1500, "b": 500}


def test_repeated_documents_and_empty_tables(spark):
    docs = documents(spark, ["one two", "three four five", "", None], ["a", "a", "a", None])
    mixed = mixing.repeat_documents(docs, weights=(1.0,), total_share=2.0)
    assert mixed.columns == docs.columns and sorted(r.doc_id for r in mixed.collect()) == [0, 0, 1, 1]
    assert mixing.mix(docs.limit(0)).count() == 0
    assert {r.copies for r in mixing.mix(documents(spark, [None, ""])).collect()} == {0}


def test_null_and_repeated_ids_are_copied_row_by_row(spark):
    docs = documents(spark, ["one two", "three four", "five six", "seven eight"]).selectExpr("if(doc_id = 0, null, 1L) as doc_id", "text", "source")
    mixed = mixing.repeat_documents(docs, weights=(1.0,), total_share=2.0)
    assert sorted(r.text for r in mixed.collect()) == sorted(2 * ["one two", "three four", "five six", "seven eight"])
