"""Exact top-k inner products by MaxScore.

A vector component is a term, and a term's postings are the vectors of a shard
with the integer weights they give it. For a batch of queries and a shard, the
terms are ordered by the most that they can add. The last ones, which even
together stay below a query's k-th best score so far, are not essential: only
the postings of the essential terms are traversed, and the other terms are
probed for the vectors that remain competitive. Shard results merge to the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import read
from gleaner.session import ship_package, stored

K = 5
SCALE = 256
SHARD = 65_536  # vectors in a shard
_STEP = 64  # queries of a block that are worked on together
_SEEDS = 1024  # vectors whose full scores give the first bound


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the k best vectors of each query, ties to smaller ids.
    A query's own id takes no part. ``ids`` are in order."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    spread = np.argsort(-(high - low) * np.abs(queries).max(axis=0), kind="stable")  # terms that add most come first
    vectors, low, high = vectors[:, spread], low[spread], high[spread]
    postings = np.ascontiguousarray(vectors.T)
    n_terms, never, out = len(low), np.iinfo(np.int64).min // 4, []
    for first in range(0, len(queries), _STEP):
        q = queries[first:first + _STEP][:, spread]
        own = query_ids[first:first + _STEP, None]
        bound = np.maximum(q * low, q * high)
        rest = np.zeros((len(q), n_terms + 1), q.dtype)  # what the terms from each one on can add at most
        rest[:, :-1] = np.cumsum(bound[:, ::-1], axis=1)[:, ::-1]
        seen = np.where(own == ids[:_SEEDS], never, q @ postings[:, :_SEEDS])
        floor = -np.partition(-seen, k - 1, axis=1)[:, k - 1] if seen.shape[1] >= k else np.full(len(q), never)
        essential = int(np.argmax(np.append((rest[:, :-1] < floor[:, None]).all(axis=0), True)))
        score = np.where(own == ids, never, q[:, :essential] @ postings[:essential])
        row, at = np.nonzero((score + rest[:, essential, None] >= floor[:, None]) & (own != ids))
        score = score[row, at]
        for term in range(essential, n_terms):
            score = score + q[row, term] * postings[term, at]
            alive = score + rest[row, term + 1] >= floor[row]
            row, at, score = row[alive], at[alive], score[alive]
        ranked = np.lexsort((at, -score, row))
        row, at, score = row[ranked], at[ranked], score[ranked]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((own[row[best], 0], ids[at[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x). Rows without an
    id, and vectors that are NULL or hold NULL or non-finite numbers, are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, shard: int = SHARD) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each
    query with all ``vectors`` but those of its own id, ties to smaller ids.

    Both sides come as (vec_id, vector). Each vector goes to one shard, whose task
    holds its vectors while the queries stream past; only queries are copied.
    Repeated rows of a query count once; vectors of another length than a query's
    don't match it.
    """
    ship_package(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // shard))
    own = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    rows = vectors.select(own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector").union(
        queries.distinct().select(each.alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector"))
    rows = rows.withColumn("size", F.size("vector")).repartitionById(shards, F.col("shard").cast("int"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, ids = None, [], []
        for batch in batches:
            kinds = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "size", "asks")], axis=1)
            cuts = np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(kinds)]):
                if first == last:
                    continue
                *here, asks = kinds[first].tolist()
                part = batch.slice(first, last - first)
                found = part["vector"].flatten().to_numpy().reshape(last - first, here[1])
                if here != key:
                    key, held, ids = here, [], []
                if not asks:
                    held.append(found)
                    ids.append(part["vec_id"].to_numpy())
                elif held:
                    held, ids = [np.concatenate(held)], [np.concatenate(ids)]
                    a, b = found, held[0]
                    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1]) < 2**52:
                        a, b = a.astype(np.float64), b.astype(np.float64)  # exact, and faster than integers
                    query, near, score = best_in_shard(a, part["vec_id"].to_numpy(), b, ids[0], k)
                    yield pa.record_batch({"query_id": query, "vec_id": near, "score": score.astype(np.int64)})

    found = rows.sortWithinPartitions("shard", "size", "asks").mapInArrow(match, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = stored(integer_vectors(read(spark, folder, "embeddings")), "integer-vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
