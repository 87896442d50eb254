"""Token shards in training order.

All documents' tokens form one stream that is cut into sequences of equal
length. A keyed permutation gives every sequence its slot in the training
order, and each shard file holds a range of slots as records of equal size:
slot s lies at a known offset of a known file, so a reader can start or
resume anywhere and reads sequentially from there.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.staging import new_folder, stage
from clickscope.llm.tokenization import default_vocabulary, slices, vocabulary

ROUNDS = 6
MANIFEST = "shard int, path string, first_slot long, sequences long, tokens long, crc32 long"


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every number and a key."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (key + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int, inverse: bool = False) -> np.ndarray:
    """Slots of ``numbers`` under a keyed permutation of 0 .. ``size`` - 1.

    A Feistel network permutes the next power of four; numbers that leave the
    range walk on along their cycle until they are back inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers).astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & low
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_mix(left, key * ROUNDS + r) & low), left
            else:
                left, right = right, left ^ (_mix(right, key * ROUNDS + r) & low)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= np.uint64(size)]
    return out.astype(np.int64)


def _token_counts(docs: DataFrame, vocabulary_path: str) -> dict[int, int]:
    """Tokens of each partition of ``docs``."""

    def run(batches):
        total = sum(int(vocabulary(vocabulary_path).encode_column(part, count_only=True)[1].sum())
                    for batch in batches for _, part in slices(batch.column(0)))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()]), "n": pa.array([total])})

    return {r["part"]: r["n"] for r in docs.select("text").mapInArrow(run, "part long, n long").collect()}


def write_shards(docs: DataFrame, folder: str | None = None, vocabulary_path: str | None = None,
                 sequence_tokens: int = 2048, sequences_per_shard: int = 8192, key: int = 1) -> DataFrame:
    """Tokenise ``docs(text)`` and write it as shard files in training order; returns their manifest.

    The manifest has a row for each shard: shard, path, first_slot,
    sequences, tokens (without padding) and the file's crc32. Every text, also an empty or null
    one, is closed by the end-of-document id; the last sequence of the
    stream is padded with that id. Repeated rows are written as often as
    they occur, extra columns are ignored, and an empty table gives no shard.

    ``docs`` is read twice, first to count tokens, and must come in the same
    partitions both times, as files and staged tables do; otherwise the job
    fails. ``folder`` may be any location that Arrow can write, a new one in
    the session's shared folder by default. A rerun task replaces its own file.
    """
    spark = docs.sparkSession
    path = vocabulary_path or default_vocabulary()
    folder = folder or new_folder(spark, "shards")
    docs = docs.select(F.col("text").cast("string").alias("text"))
    counts = _token_counts(docs, path)
    offsets, total = {}, 0
    for part in sorted(counts):
        offsets[part], total = total, total + counts[part]
    if not total:
        return spark.createDataFrame([], MANIFEST)
    sequences = -(-total // sequence_tokens)

    def cut(batches):
        part, vocab = TaskContext.get().partitionId(), vocabulary(path)
        at = offsets[part]
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                ids, _ = vocab.encode_column(texts)
                edges = np.arange(at // sequence_tokens, (at + len(ids) - 1) // sequence_tokens + 2) * sequence_tokens
                edges = np.clip(edges, at, at + len(ids))
                slot = permute(edges[:-1] // sequence_tokens, sequences, key)
                raw = pa.py_buffer(ids.tobytes())
                ends = pa.array((edges - at) * ids.itemsize, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot // sequences_per_shard, pa.int32()), pa.array(slot), pa.array(edges[:-1] % sequence_tokens, pa.int32()),
                     pa.Array.from_buffers(pa.binary(), len(slot), [None, ends.buffers()[1], raw])], ["shard", "slot", "start", "ids"])
                at += len(ids)
        if at != offsets[part] + counts[part]:
            raise RuntimeError("the documents changed between two reads; stage them first")

    def write(batches):
        vocab, target, file = vocabulary(path), None, None
        stride = sequence_tokens * vocab.dtype.itemsize
        shard = first = None
        size = crc = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if file is None:
                shard, first = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
                store, base = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
                store.create_dir(base)
                target = f"{base}/shard-{shard:08d}.bin"
                own = f"{target}.{TaskContext.get().taskAttemptId()}"
                file = store.open_output_stream(own)
            # Fragments come in order and fill their sequences, so their bytes follow each other.
            column = batch.column(3)
            ends = np.frombuffer(column.buffers()[1], "<i4", len(column) + 1, column.offset * 4)
            data = memoryview(column.buffers()[2])[ends[0]:ends[-1]]
            # Only the stream's last sequence can be short; its padding goes in where its bytes end.
            slots, starts = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            full = starts * vocab.dtype.itemsize + np.diff(ends)
            last = np.append(slots[1:] != slots[:-1], True)
            short = np.flatnonzero(last & (full < stride) & (slots == last_slot))
            pieces = [data]
            if len(short) and full[short[0]] == tail:
                stop = ends[short[0] + 1] - ends[0]
                pieces = [data[:stop], np.full((stride - tail) // vocab.dtype.itemsize, vocab.end, vocab.dtype).tobytes(), data[stop:]]
            for piece in pieces:
                file.write(piece)
                crc, size = zlib.crc32(piece, crc), size + len(piece)
        if file is not None:
            file.close()
            store.move(own, target)
            count = min(sequences_per_shard, sequences - first)
            if size != count * stride:
                raise RuntimeError(f"{target} has {size} bytes instead of {count * stride}")
            tokens = count * sequence_tokens - (sequences * sequence_tokens - total if first <= last_slot < first + count else 0)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "path": [target], "first_slot": [first], "sequences": [count],
                "tokens": [tokens], "crc32": [crc]})

    last_slot = int(permute(np.array([sequences - 1]), sequences, key)[0])
    tail = (total - (sequences - 1) * sequence_tokens) * vocabulary(path).dtype.itemsize
    pieces = docs.mapInArrow(cut, "shard int, slot long, start int, ids binary")
    placed = pieces.repartitionById(-(-sequences // sequences_per_shard), F.col("shard")).sortWithinPartitions("slot", "start")
    return stage(placed.mapInArrow(write, MANIFEST), "manifest")


def read_slots(path: str, first_slot: int, slot: int, count: int, vocabulary_path: str | None = None,
               sequence_tokens: int = 2048) -> np.ndarray:
    """Token ids of ``count`` sequences from ``slot`` on, read from the shard at ``path`` that starts at ``first_slot``."""
    dtype = vocabulary(vocabulary_path or default_vocabulary()).dtype
    store, name = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    stride = sequence_tokens * dtype.itemsize
    with store.open_input_file(name) as file:
        data = file.read_at(count * stride, (slot - first_slot) * stride)
    return np.frombuffer(data, dtype).reshape(-1, sequence_tokens)
