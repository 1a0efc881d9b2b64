"""Packs documents into training sequences next to related documents.

Whole windows of a long document are sequences of their own. What is left of
each document is dealt to shards by its words, so that documents which share many
lie in one shard, and each shard gets an inverted index with BM25 weights. A seed document asks the index for its nearest unused neighbours,
which fill its window in order of relevance; the last one is cut to fit, and its
rest begins the next window. So only a shard's last window can have padding.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import add_column, directions, read
from gleaner.llm.tokenizer_files import tokenizer_file
from gleaner.llm.vocabularies import byte_encoder
from gleaner.session import stored

WINDOW = 1024
END_ID = 0
MARK, MARK_ID = "<|endoftext|>", 50256  # the vocabulary's added token: one id wherever a text contains it
SHARD_TOKENS = 2_000_000
DIRECTIONS = 32  # numbers that place a document among the others
SAMPLE = 20_000  # documents that the centres of the shards are fitted on; all documents are then dealt by them
MAX_CENTRES = 256
MATRIX_DOCS = 5_000  # documents of a shard whose scores fit in a matrix
MANY = 32  # a term that more than one in so many documents have is scored there
K1, B = 1.2, 0.75


class Tokenizer:
    """Encodes texts as two-byte ids."""

    def __init__(self, path: str):
        self.plain = byte_encoder(path)
        # a random direction for each id; later merges are rarer and weigh more
        size = max(len(self.plain.spelling), MARK_ID + 1)
        self.directions = np.random.default_rng(5).choice([-1, 1], (size, DIRECTIONS)).astype(np.float32)
        self.directions *= np.log1p(np.arange(size, dtype=np.float32))[:, None]

    def encode(self, text: str) -> np.ndarray:
        first, *rest = (self.plain.encode(part) for part in text.split(MARK))
        return np.concatenate([first, *(x for part in rest for x in ([MARK_ID], part))]).astype("<u2")

    def position(self, ids: np.ndarray) -> np.ndarray:
        """Where a document's different ids lead to: near for documents that share many of them."""
        place = self.directions[np.unique(ids)].sum(axis=0)
        return place / (np.sqrt((place**2).sum()) + 1e-9)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def fill_windows(tails: list[np.ndarray], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length); every token of ``tails`` lies in one of them."""
    n = len(tails)
    sizes = np.array([len(t) for t in tails])
    pairs, tf = np.unique(np.concatenate(tails).astype(np.int64) * n + np.repeat(np.arange(n), sizes), return_counts=True)
    terms, docs = np.divmod(pairs, n)
    known, first, df = np.unique(terms, return_index=True, return_counts=True)
    idf = np.log1p((n - df + 0.5) / (df + 0.5))
    of = np.repeat(np.arange(len(known)), df)
    weight = (idf[of] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[docs] / sizes.mean()))).astype(np.float32)
    # terms that many documents share are scored for all pairs at once; the others by their postings
    many = (df > n / MANY) & (n <= MATRIX_DOCS)
    column, held = np.cumsum(many) - 1, many[of]
    weights, asked = np.zeros((2, n, int(many.sum())), np.float32)
    weights[docs[held], column[of[held]]], asked[docs[held], column[of[held]]] = weight[held], 1
    shared = asked @ weights.T if many.any() else None
    del weights, asked
    own, owner = of[~held], docs[~held]
    own = own[np.argsort(owner, kind="stable")]  # each document's other terms
    begins = np.searchsorted(np.sort(owner), np.arange(n + 1))

    def neighbours(seed: int) -> np.ndarray:
        terms = own[begins[seed]:begins[seed + 1]]
        ends = np.cumsum(df[terms])
        postings = np.repeat(first[terms] - ends + df[terms], df[terms]) + np.arange(df[terms].sum())
        score = np.bincount(docs[postings], weight[postings], n)
        if shared is not None:
            score = score + shared[seed]
        score[used] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]

    used = sizes == 0
    windows, seed, start, oldest = [], -1, 0, 0
    while True:
        if seed < 0:
            while oldest < n and used[oldest]:
                oldest += 1
            if oldest == n:
                return windows
            seed, start = oldest, 0
        used[seed] = True
        pieces, room, queue = [], window, None
        doc = seed
        while True:
            take = min(room, int(sizes[doc]) - start)
            pieces.append((doc, start, take))
            room -= take
            if not room:
                break
            if queue is None:
                queue = iter(neighbours(seed).tolist())
            doc, start = next(queue, -1), 0
            if doc < 0:
                while oldest < n and used[oldest]:
                    oldest += 1
                if oldest == n:
                    break
                doc = oldest
            used[doc] = True
        windows.append(pieces)
        cut = not room and pieces[-1][1] + pieces[-1][2] < sizes[pieces[-1][0]]
        seed, start = (pieces[-1][0], pieces[-1][1] + pieces[-1][2]) if cut else (-1, 0)


def dealt(sizes: list[int], centres: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """(first shard, number of shards) for each centre."""
    out, shard, room, at, left = [(0, 1)] * len(sizes), -1, 0, 0, set(range(len(sizes)))
    while left:
        at = max(left, key=lambda i: (centres[i] @ centres[at], -i))  # from each centre to the nearest one left
        left.remove(at)
        if sizes[at] > room:
            parts = max(1, round(sizes[at] / limit))
            out[at] = shard + 1, parts
            shard, room = shard + parts, max(0, limit - sizes[at]) if parts == 1 else 0
        else:
            out[at] = max(shard, 0), 1
            room -= sizes[at]
    return out


def by_likeness(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` (row, tail, position) with ``shard``: documents with near positions share
    one, and a shard's tails have about ``limit`` bytes, half as many again at most.

    Centres are fitted on a sample. Neighbouring ones share a shard as long as there
    is room; what lies around one centre is split by a hash if it is too much.
    """
    total = rows.agg(F.sum(F.octet_length("tail"))).first()[0] or 0
    n = min(MAX_CENTRES, 8 * -(-total // limit))
    if total <= limit:
        return rows.withColumn("shard", F.lit(0).cast("long"))
    share = min(1.0, SAMPLE / rows.count())
    picked = F.pmod(F.xxhash64("row"), F.lit(1 << 40)) <= int(share * (1 << 40))  # about SAMPLE rows, whatever the number of tasks
    sample = rows.where(picked).select("position").collect()
    x = np.stack([np.frombuffer(r.position, np.float32) for r in sample])
    middle = x.mean(axis=0)
    centres = directions(x - middle, np.ones(len(x)), n)

    @F.pandas_udf("int")
    def nearest(positions: pd.Series) -> pd.Series:
        found = np.frombuffer(b"".join(positions), np.float32).reshape(len(positions), -1)
        return pd.Series(np.argmax((found - middle) @ centres.T, axis=1))

    rows = stored(rows.withColumn("centre", nearest("position")).drop("position"), "packing-shards")
    sizes = {r.centre: r.n for r in rows.groupBy("centre").agg(F.sum(F.octet_length("tail")).alias("n")).collect()}  # one row per centre
    shards = dealt([sizes.get(i, 0) for i in range(n)], centres, limit)
    before, own = (F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("centre") + 1) for values in zip(*shards))
    return rows.withColumn("shard", before + F.pmod(F.xxhash64("row"), own.cast("long")))


def packed(docs: DataFrame, path: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of every piece of every row of ``docs``.

    A document is its tokens and an end token, so NULL and empty texts have one
    token. Each token lies in exactly one piece.
    """
    def cut(texts: pa.Array) -> pa.Array:
        sizes, sums, tails, places = [], [], [], []
        for t in texts:
            ids = np.append(tokenizer(path).encode(t.as_py() or ""), np.uint16(END_ID))
            whole = len(ids) // window
            sizes.append(len(ids))
            sums.append([checksum(ids[i * window:(i + 1) * window]) for i in range(whole)])
            tails.append(ids[whole * window:].tobytes())
            places.append(tokenizer(path).position(ids[whole * window:]).tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64())),
                                           pa.array(tails, pa.binary()), pa.array(places, pa.binary())],
                                          names=["doc_tokens", "sums", "tail", "position"])

    rows = add_column(docs, "cut", "struct<doc_tokens: long, sums: array<long>, tail: binary, position: binary>", cut, keep=["doc_id"])
    rows = stored(rows.select("doc_id", "cut.*", F.monotonically_increasing_id().alias("row")), "packing-tokens")

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row", ignore_index=True)
        tails = [np.frombuffer(t, "<u2") for t in part["tail"]]
        out, sequence = [], int(key[0]) << 40
        for doc, sums in enumerate(part["sums"]):
            for i, crc in enumerate(sums):
                out.append((doc, i * window, window, crc, sequence, 0))
                sequence += 1
        for pieces in fill_windows(tails, window) if any(map(len, tails)) else []:
            offset = 0
            for doc, start, length in pieces:
                out.append((doc, len(part["sums"][doc]) * window + start, length,
                            checksum(tails[doc][start:start + length]), sequence, offset))
                offset += length
            sequence += 1
        found = pd.DataFrame(out, columns=["doc", "start", "length", "ids_crc32", "sequence_id", "offset"])
        found["doc_id"] = part["doc_id"].to_numpy()[found["doc"]]
        found["doc_tokens"] = part["doc_tokens"].to_numpy()[found["doc"]]
        return found.drop(columns="doc")

    # pandas would turn whole numbers beside missing ones into inexact ones, so ids travel as text
    pieces = by_likeness(rows, 2 * shard_tokens).withColumn("doc_id", F.col("doc_id").cast("string")).groupBy("shard").applyInPandas(
        pack, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of up to 1,024 tokens."""
    return packed(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
