"""Fast byte-pair tokenisation of Arrow text columns.

Words repeat, so each batch is cut at its spaces, every distinct piece is
tokenised once, and the ids are gathered by array operations. The ids are
those of tokenising each whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: Split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that a cut at a space would tear: such texts are tokenised whole.
TORN = r"\s \s|\s $"


def default_vocabulary() -> str:
    """Rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """A byte-pair vocabulary read from a rank file; the id after the last one ends a document."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self.lengths = np.zeros(self.end, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=self.dtype)

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct pieces, each read after a space, and how many ids every piece has."""
        blank = pc.or_(pc.equal(pieces, ""), pc.utf8_is_space(pieces)).to_numpy(zero_copy_only=False)
        # The bytes of " word" after " word" lie one after another, which makes them one text.
        words = pc.binary_join_element_wise("", pieces.filter(pa.array(~blank)), " ")
        ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64))
        ids = self.encode(bytes(words.buffers()[2])[:ends[-1]].decode()) if len(ends) else np.empty(0, self.dtype)
        stops = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        counts = np.zeros(len(pieces), dtype=np.int64)
        counts[~blank] = np.diff(stops, prepend=0)
        # White space alone would join the piece after it, so each such piece is read by itself.
        for i in np.flatnonzero(blank):
            own, at = self.encode(" " + pieces[int(i)].as_py()), counts[:i].sum()
            ids, counts[i] = np.concatenate([ids[:at], own, ids[at:]]), len(own)
        return ids, counts

    def encode_column(self, texts: pa.Array, count_only: bool = False) -> tuple[np.ndarray | None, np.ndarray]:
        """Ids of all texts one after another, each closed by ``end``, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        torn = pc.match_substring_regex(texts, TORN)
        cut = pc.split_pattern(pc.if_else(torn, "", texts), " ")
        edges = cut.offsets.to_numpy().astype(np.int64)
        edges = edges - edges[0]
        coded = cut.flatten().dictionary_encode()
        which = coded.indices.to_numpy()
        ids, counts = self._pieces(coded.dictionary)
        starts, counts = (np.cumsum(counts) - counts)[which], counts[which]
        # A text's first piece has no space before it; these pieces and the torn texts have ids of their own.
        firsts = pc.if_else(torn, texts, coded.dictionary.take(coded.indices.take(pa.array(edges[:-1]))))
        own = [self.encode(t) for t in firsts.to_pylist()]
        counts[edges[:-1]] = lengths = np.array([len(o) for o in own], dtype=np.int64)
        totals = np.add.reduceat(counts, edges[:-1]) + 1
        if count_only:
            return None, totals
        starts[edges[:-1]] = len(ids) + np.cumsum(lengths) - lengths
        pool = np.concatenate([ids, *own])
        text_end = np.cumsum(totals) - 1
        out = np.empty(totals.sum(), dtype=self.dtype)
        filled = np.ones(len(out), dtype=bool)
        filled[text_end] = False
        jump = np.repeat((starts - (np.cumsum(counts) - counts)).astype(np.int32), counts)
        jump += np.arange(len(jump), dtype=np.int32)
        out[filled], out[text_end] = pool[jump], self.end
        return out, totals


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, loaded once in each Python process."""
    return Vocabulary(path)


def slices(column: pa.Array, most_bytes: int = 8 << 20):
    """Cut a string column into runs of rows with about ``most_bytes`` of text at most; yields (first row, rows)."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield a, column.slice(a, b - a)
