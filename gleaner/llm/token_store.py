"""Token ids in files that are compressed by a grammar and can be read at any place.

Documents are sorted by id and dealt to shards of about a million tokens. In each
shard, pairs of neighbouring symbols that are frequent get a symbol of their own,
again and again (Re-Pair). A shard is one row of a Parquet data set:

``part``, ``shard``  place of the shard among all: write task, and number in it
``before``, ``n_ids``  tokens of the same write task before the shard, and in it
``doc_ids``, ``sizes``  the documents in order, and how many symbols each has
``rules``  the two symbols that each new symbol stands for
``lengths``  how many tokens each new symbol expands to
``symbols``  the compressed documents, one after the other

Numbers in ``rules``, ``lengths`` and ``symbols`` have four bytes, the lowest first.
Token ids are symbols of their own number; new symbols follow from ``FIRST_RULE``.
Spark writes the files, so a lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import add_column, read
from gleaner.llm.tokenizer_files import tokenizer_file
from gleaner.llm.vocabularies import WordEncoder, word_encoder
from gleaner.session import ship_package, stored, work_dir

END_ID = 1
FIRST_RULE = 1 << 20  # above all token ids
SHARD_TOKENS = 1_000_000
TASK_TOKENS = 8_000_000  # that a write task sorts and compresses, shard by shard
ID_BYTES = 2  # of a token id on its way to the files; enough for vocabularies of up to 65,536 ids
ENCODED_BYTES = 4 << 20  # of text that is encoded at a time, in which each different word is looked at once
LEAST = 8  # occurrences that make a pair frequent
LEAST_GAIN = 0.04  # share of the symbols that a round must save for another to follow

_SLOTS = 1 << 20
_NONE = 2**31 - 1


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(44)).astype(np.int64)


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: no two overlap, and of overlapping ones the more frequent wins."""
    before, after = np.append(_NONE, rank[:-1]), np.append(rank[1:], _NONE)
    wins = (rank < before) & (rank < after)
    # a symbol repeated many times makes a run of one and the same pair: every second place counts
    tied = np.flatnonzero((rank != _NONE) & ((rank == before) | (rank == after)))
    if len(tied):
        starts = np.append(True, (np.diff(tied) > 1) | (rank[tied[1:]] != rank[tied[:-1]]))
        run = np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))
        tied = tied[(np.arange(len(tied)) - run) % 2 == 0]
        padded = np.concatenate([[False], wins, [False]])
        tied = tied[~padded[tied] & ~padded[tied + 2]]
        wins[tied[np.diff(tied, prepend=-2) > 1]] = True
    return np.flatnonzero(wins)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, ends, rules, lengths) of documents that end at ``ends`` in ``ids``. No symbol spans two documents."""
    symbols, rules, lengths = ids.astype(np.int64), [np.empty((0, 2), np.int64)], np.empty(0, np.int64)
    ends = ends.astype(np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        pairs[ends[(ends > 0) & (ends < len(symbols))] - 1] = -1
        in_order = np.sort(pairs)
        first = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
        times = np.diff(first, append=len(in_order))
        frequent = (times >= LEAST) & (in_order[first] >= 0)
        pair, times = in_order[first[frequent]], times[frequent]
        pair = pair[np.lexsort((_slots(pair), -times))]  # equally frequent ones in no order of their ids, so that few overlap
        table = np.full(_SLOTS, len(pair), np.int32)
        table[_slots(pair[::-1])] = np.arange(len(pair), dtype=np.int32)[::-1]  # of pairs with one slot the rarer waits for a later round
        rank = table[_slots(pairs)]
        rank = np.where(np.append(pair, -2)[rank] == pairs, rank, _NONE)
        places = _chosen(rank)
        used = np.bincount(rank[places], minlength=len(pair))
        places = places[used[rank[places]] >= LEAST // 2]
        if len(places) < LEAST_GAIN * len(symbols):
            break
        new = np.unique(rank[places])
        number = np.zeros(len(pair), np.int64)
        number[new] = FIRST_RULE + len(lengths) + np.arange(len(new))
        rules.append(np.stack([pair[new] >> 32, pair[new] & 0xFFFFFFFF], axis=1))
        lengths = np.append(lengths, _widths(rules[-1], lengths).sum(axis=1))
        symbols[places] = number[rank[places]]
        left = np.ones(len(symbols), bool)
        left[places + 1] = False
        ends = np.append(0, np.cumsum(left))[ends]
        symbols = symbols[left]
    return symbols, ends, np.concatenate(rules), lengths


def _widths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many tokens each symbol stands for."""
    return np.append(lengths, 1)[np.where(symbols >= FIRST_RULE, symbols - FIRST_RULE, len(lengths))]


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that symbols stand for."""
    while (new := symbols >= FIRST_RULE).any():
        at = np.arange(len(symbols)) + np.cumsum(new) - new
        out = np.empty(len(symbols) + int(new.sum()), np.int64)
        out[at] = symbols
        pair = rules[symbols[new] - FIRST_RULE]
        out[at[new]], out[at[new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def tokens_between(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, start: int, end: int) -> np.ndarray:
    """Tokens ``start`` to ``end`` of a compressed document; only the symbols that hold them are expanded."""
    ends = np.cumsum(_widths(symbols, lengths))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last + 1], rules)[start - skipped:end - skipped]


_SCHEMA = ("part long, shard long, before long, n_ids long, doc_ids array<long>, sizes array<int>, "
           "rules binary, lengths binary, symbols binary")


def write_tokens(rows: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS, task_tokens: int = TASK_TOKENS,
                 id_bytes: int = ID_BYTES) -> None:
    """Writes every row of ``rows`` (doc_id, ids as numbers of ``id_bytes`` bytes) below ``folder``, a new folder.

    Rows without an id come first; rows with the same id are in the order of a
    hash of their tokens. A document lies in one shard, which grows for it if need be.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = stored(rows.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")), "tokens")
    total = (rows.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // id_bytes
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // task_tokens))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(i) for _, i in held], np.int64)
            symbols, ends, rules, lengths = compress(np.concatenate([i for _, i in held]), np.cumsum(sizes))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "before": before, "n_ids": size, "doc_ids": [d for d, _ in held],
                "sizes": np.diff(ends, prepend=0).tolist(), "rules": rules.astype("<i4").tobytes(),
                "lengths": lengths.astype("<i4").tobytes(), "symbols": symbols.astype("<i4").tobytes()}], arrow_schema)

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(ids.as_buffer(), f"<u{id_bytes}")
                if held and size + len(ids) > shard_tokens:
                    yield packed()
                    shard, before, held, size = shard + 1, before + size, [], 0
                held.append((doc, ids.copy()))
                size += len(ids)
        if held:
            yield packed()

    arrow_schema = pa.schema([(n, pa.int64()) for n in ("part", "shard", "before", "n_ids")] + [
        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32()))] + [
        (n, pa.binary()) for n in ("rules", "lengths", "symbols")])
    order = ["doc_id", F.xxhash64("ids")]
    rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(shards, _SCHEMA).write.option(
        "compression", "zstd").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files: ``start`` counts the
    tokens of all documents before it, ``ids`` are four-byte numbers."""
    ship_package(spark)
    files = spark.read.schema(_SCHEMA).parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                rules, lengths, symbols = (np.frombuffer(batch[c][r].as_buffer(), "<i4") for c in ("rules", "lengths", "symbols"))
                doc_ids, sizes = batch["doc_ids"][r].values, batch["sizes"][r].values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                widths = np.append(0, np.cumsum(_widths(symbols, lengths)))
                first = 0
                while first < len(sizes):  # some megabytes at a time
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 18))))
                    begin = int(ends[first] - sizes[first])
                    ids = expand(symbols[begin:ends[last - 1]].astype(np.int64), rules.reshape(-1, 2)).astype("<i4")
                    bounds = widths[np.append(begin, ends[first:last])] - widths[begin]
                    yield pa.record_batch({
                        "part": pa.repeat(batch["part"][r], last - first), "doc_id": doc_ids[first:last],
                        "start": batch["before"][r].as_py() + widths[begin] + bounds[:-1],
                        "ids": pa.Array.from_buffers(pa.binary(), last - first, [
                            None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])})
                    first = last

    # one row per write task, so the table of their starts is small however much they wrote
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("task_start"))
    rows = files.drop("shard", "n_ids").mapInArrow(decode, "part long, doc_id long, start long, ids binary")
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("start") + F.col("task_start")).alias("start"), "ids")


def encoded_texts(encoder: WordEncoder, texts: pa.Array, end_id: int, id_bytes: int) -> pa.Array:
    """The ids of each text and ``end_id``, as numbers of ``id_bytes`` bytes."""
    return pa.array([np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes() for ids in encoder.encode_all(texts)], pa.binary())


def encoded(docs: DataFrame, path: str, end_id: int = END_ID, id_bytes: int = ID_BYTES) -> DataFrame:
    """(doc_id, ids): the tokens of every whole text and an end id, as numbers of
    ``id_bytes`` bytes. NULL texts are empty."""
    def encode(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(path)
        if encoder.library.get_vocab_size() > 256**id_bytes:
            raise ValueError(f"the ids of {path} need more than {id_bytes} bytes")
        return encoded_texts(encoder, texts, end_id, id_bytes)

    return add_column(docs, "ids", "binary", encode, keep=["doc_id"], size=ENCODED_BYTES)


def grammar_compressed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokens of all documents and describes what the files then hold of each."""
    target = work_dir(spark, "token-files")
    write_tokens(encoded(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")), target)
    return read_tokens(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
