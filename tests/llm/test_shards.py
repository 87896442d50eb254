import numpy as np
import pytest

from clickscope.llm import shards
from clickscope.llm.tokenization import default_vocabulary, vocabulary
from tests.llm.rows import documents

TEXTS = ["The first text, with  two spaces.", None, "", "Zweiter Text\n\n mit   Lücken \t", " leading", "trailing  ", "word " * 5000, "é" * 300, "same", "same"]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_and_its_inverse(size):
    slots = shards.permute(np.arange(size), size, key=5)
    assert sorted(slots) == list(range(size))
    assert (shards.permute(slots, size, key=5, inverse=True) == np.arange(size)).all()


def test_shards_hold_every_document_once(spark):
    docs = documents(spark, TEXTS).repartition(3, "doc_id")
    parts = sorted(shards.write_shards(docs, sequence_tokens=64, sequences_per_shard=16, key=3).collect(), key=lambda r: r.first_slot)
    read = np.concatenate([shards.read_slots(r.path, r.first_slot, r.first_slot, r.sequences, sequence_tokens=64) for r in parts])
    stream = read[shards.permute(np.arange(len(read)), len(read), key=3)].ravel()[:sum(r.tokens for r in parts)]
    vocab = vocabulary(default_vocabulary())
    texts = np.split(stream, np.flatnonzero(stream == vocab.end) + 1)[:-1]
    assert sorted(vocab.encoding.decode(t[:-1].tolist()) for t in texts) == sorted(t or "" for t in TEXTS)
    # Any slot can be read by itself.
    last = parts[-1]
    assert (shards.read_slots(last.path, last.first_slot, len(read) - 1, 1, sequence_tokens=64)[0] == read[-1]).all()


def test_ids_equal_those_of_whole_texts():
    import pyarrow as pa
    vocab = vocabulary(default_vocabulary())
    ids, counts = vocab.encode_column(pa.array(TEXTS))
    want = [[*vocab.encoding.encode_ordinary(t or ""), vocab.end] for t in TEXTS]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_empty_table_has_no_shard(spark):
    assert shards.write_shards(documents(spark, ["a"]).limit(0)).count() == 0
