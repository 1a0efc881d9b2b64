"""Byte-level BPE encoding and decoding.

Texts repeat the same pieces, so merges are applied to each distinct piece of a
portion of the corpus once, for all pieces together. An index from merge rank to
the places of its token pair is worked off in rank order; each merge step
joins the pairs at all its places and looks up only the pairs next to them.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import add_column, read
from gleaner.llm.tokenizer_files import tokenizer_file

# The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_PIECES = 300_000  # encoded pieces that a worker remembers
PORTION = 8 << 20  # bytes of text whose new pieces are merged together

_NONE = 2**31 - 1


class Codec:
    """Encodes and decodes texts by a rank file (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.lengths = np.array([len(self.tokens.get(r, b"")) for r in range(max(self.tokens) + 1)])
        self.spelling = np.frombuffer(b"".join(self.tokens.get(r, b"") for r in range(len(self.lengths))), np.uint8)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(PATTERN).findall
        self.pairs: dict[int, int] = {}
        self.known: dict[str, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of tokens makes, or ``_NONE``."""
        keys, at = np.unique(left << 32 | right, return_inverse=True)
        found = []
        for key in keys.tolist():
            rank = self.pairs.get(key)
            if rank is None:
                rank = self.pairs[key] = self.ranks.get(self.tokens[key >> 32] + self.tokens[key & 0xFFFFFFFF], _NONE)
            found.append(rank)
        return np.array(found, np.int64)[at]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece as four-byte numbers, by replaying the merges over all pieces at once."""
        lengths = np.array([len(p) for p in pieces])
        n = int(lengths.sum())
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), lengths)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        rank = np.full(n + 1, _NONE)
        index: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look_up(places: np.ndarray) -> None:
            """Enters the pairs that begin at these places in the index."""
            rank[places] = _NONE
            places = places[after[places] < n]
            places = places[piece[places] == piece[after[places]]]
            if not len(places):
                return
            rank[places] = self._ranks_of(token[places], token[after[places]])
            places = places[rank[places] != _NONE]
            places = places[np.argsort(rank[places], kind="stable")]
            cuts = np.flatnonzero(np.diff(rank[places])) + 1
            for part in np.split(places, cuts) if len(places) else []:
                r = int(rank[part[0]])
                if r not in index:
                    index[r] = []
                    heapq.heappush(ranks, r)
                index[r].append(part)

        look_up(np.arange(n))
        while ranks:
            r = heapq.heappop(ranks)
            places = np.unique(np.concatenate(index.pop(r)))
            places = places[rank[places] == r]
            if not len(places):
                continue
            # pairs that overlap, as in "aaa": every second one of a run, from the left
            chained = np.append(False, after[places[:-1]] == places[1:])
            run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            gone = after[places]
            token[places] = r
            rank[gone] = _NONE
            after[places] = after[gone]
            before[after[gone]] = places
            token[gone] = -1
            left = before[places]
            look_up(np.unique(np.concatenate([places, left[left >= 0]])))
        alive = token >= 0
        ids, ends = token[alive].astype("<i4").tobytes(), np.cumsum(np.bincount(piece[alive], minlength=len(pieces))) * 4
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; each match of the pattern is encoded by itself."""
        split = [self.split(t.as_py() or "") for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = list({p for pieces in split for p in pieces if p not in self.known})
        if new:
            self.known.update(zip(new, self.merge([p.encode() for p in new])))
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that the ids of each row stand for."""
        tokens = ids.flatten().to_numpy()
        rows = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)], dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(self.lengths[tokens])])
        first = np.cumsum(self.lengths) - self.lengths
        at = np.arange(ends[-1]) + np.repeat(first[tokens] - ends[:-1], self.lengths[tokens])
        return pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(self.spelling[at])])


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encoded(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each whole text. NULL texts count as empty."""
    return add_column(docs, "ids", "array<int>", lambda texts: codec(path).encode(texts), keep=keep,
                      size=PORTION)


def decoded(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``bytes``, decoded from ``ids``."""
    return add_column(rows, "bytes", "binary", lambda ids: codec(path).decode(ids), text="ids")


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = decoded(encoded(read(spark, folder, "documents"), path, keep=["doc_id"]), path)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))
