import random
from collections import Counter

import pytest

from clickscope.llm import repeats


def plain_removal(texts, length):
    """What is left of each text when every window of the corpus is counted."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(c for c, g in zip(t, gone) if not g), len(t), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def corpus(rng):
    text = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared, page = text(260), text(900)
    texts = [text(rng.randrange(400)) for _ in range(40)]
    texts += [text(rng.randrange(150)) + shared[rng.randrange(40):220 + rng.randrange(40)] + text(rng.randrange(150)) for _ in range(60)]
    for _ in range(20):  # near copies
        at = rng.randrange(len(page))
        texts.append(page[:at] + rng.choice("xyz") + page[at + rng.randrange(3):])
    return texts + [None, "", page, page, page * 3, "a" * 700, "ab" * 500, "\0" * 250, "short"]


@pytest.mark.parametrize("crowded, shard, places", [(8000, 4_000_000, 20), (5, 2000, 10)])
def test_equals_counting_all_windows(spark, monkeypatch, crowded, shard, places):
    for name, value in (("CROWDED", crowded), ("SHARD", shard), ("PLACE_BITS", places)):
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(crowded)
    texts = corpus(rng)
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, _row long")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, len(r.removed)) for r in repeats.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, 200)


def test_repeated_and_missing_ids(spark):
    page = "".join(random.Random(1).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(None, page), (7, page), (7, page + "x"), (7, "own text")], "doc_id int, text string")
    assert sorted(bytes(r.kept) for r in repeats.remove_repeats(docs).collect()) == [b"", b"", b"own text", b"x"]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
