"""A trie of conversations: what many of them begin with is stored, and counted, once.

A node is a sequence of first turns that at least one conversation begins with.
Sequences are cut at half depth, as in a van Emde Boas layout: what stands above
the cut gets a name, and what stands below is a forest of tries under such names.
Both halves are cut again, down to single turns, and all tries of one size are
joined to their cut at once, so the number of steps grows with the logarithm of
the depth. Blocks of ``BLOCK`` turns are worked on inside a task, and the blocks
of longer conversations are cut in the same way.

A name is a 128-bit hash of the turns, so equal prefixes meet in one node by
grouping. Each node belongs to the smallest conversation that has it. The nodes of
one conversation form a branch, and the total of a branch is grafted onto all
nodes above it at once. So totals go up the trie without a step per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.operators.numbering import global_index, index_within, running
from gleaner.session import ship_package, stored

BLOCK = 1024  # a power of two
ENDS = 4096  # range of conversation ids whose ends at a node are written out together

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
NODE = ["depth", "name1", "name2"]


def joined_names(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The names of sequences made of a named upper and a named lower part (two columns of 64 bits each)."""
    x = upper * _FACTORS + lower
    x ^= x >> np.uint64(31)
    x *= _FACTORS[::-1]
    return x ^ x >> np.uint64(29)


def prefix_names(names: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The name of each turn's prefix within its block, from the names of single turns.

    ``place`` counts from 0 in each block. Tries of 1, 2, 4, ... turns are joined:
    whatever lies in a lower half goes under the last prefix of the upper half.
    """
    names, half = names.copy(), 1
    while half <= place.max(initial=0):
        lower = np.flatnonzero(place & half)
        cut = lower - (place[lower] & (half - 1)) - 1
        names[lower] = joined_names(names[cut], names[lower])
        half *= 2
    return names


def with_prefix_names(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """``turns`` (conv_id, place, name1, name2, ...), places from 0 without gaps,
    with the names of whole prefixes in place of those of single turns."""
    others = [c for c in turns.columns if c not in ("name1", "name2")]
    schema = turns.schema

    def named(rows: pa.Table) -> pa.Table:
        names = np.stack([rows[c].to_numpy() for c in ("name1", "name2")], axis=1).view(np.uint64)
        found = prefix_names(names, rows["place"].to_numpy() % block).view(np.int64)
        return rows.select(others).append_column("name1", pa.array(found[:, 0])).append_column("name2", pa.array(found[:, 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            if b.num_rows:
                rows = pa.Table.from_batches([b])
                rows = rows if rest is None else pa.concat_tables([rest, rows])
                cut = int(np.flatnonzero(rows["place"].to_numpy() % block == 0)[-1])  # the last block may go on
                if cut:
                    yield from named(rows.slice(0, cut)).select(schema.names).combine_chunks().to_batches()
                rest = rows.slice(cut)
        if rest is not None:
            yield from named(rest).select(schema.names).combine_chunks().to_batches()

    of_block = F.floor(F.col("place") / block)
    rows = stored(turns.repartition("conv_id", of_block).sortWithinPartitions("conv_id", "place").mapInArrow(run, schema),
                  "prefix-names")
    full = rows.where(F.col("place") % block == block - 1)
    if full.isEmpty():
        return rows

    @F.pandas_udf("name1 long, name2 long")
    def under(above1: pd.Series, above2: pd.Series, name1: pd.Series, name2: pd.Series) -> pd.DataFrame:
        upper, lower = (np.stack([x.to_numpy(np.int64), y.to_numpy(np.int64)], axis=1).view(np.uint64)
                        for x, y in ((above1, above2), (name1, name2)))
        return pd.DataFrame(joined_names(upper, lower).view(np.int64), columns=["name1", "name2"])

    above = with_prefix_names(full.select("conv_id", of_block.alias("place"), "name1", "name2"), block).select(
        F.col("conv_id").alias("_conv"), (F.col("place") + 1).alias("_block"), F.col("name1").alias("_1"), F.col("name2").alias("_2"))
    later = rows.where(F.col("place") >= block).join(above, (F.col("conv_id") == F.col("_conv")) & (of_block == F.col("_block")))
    later = later.withColumn("_name", under("_1", "_2", "name1", "name2")).select(
        *others, F.col("_name.name1").alias("name1"), F.col("_name.name2").alias("name2"))
    return rows.where(F.col("place") < block).unionByName(later)


def members(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, name1, name2, chars, last): every node that each conversation
    passes, the root included, and whether it ends there."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", "turn", F.xxhash64("role", "text").alias("name1"), F.xxhash64(F.lit(1), "role", "text").alias("name2"),
                       F.length("text").cast("long").alias("chars"))
    rows = index_within(global_index(rows, ["conv_id", "turn", "name1", "name2"]), "conv_id", "idx", "depth")
    rows = with_prefix_names(rows.select("conv_id", (F.col("depth") - 1).alias("place"), "chars", "name1", "name2"))
    sizes = rows.groupBy("conv_id").agg((F.max("place") + 1).alias("size"))
    if conversations is not None:
        more = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("size"))
        sizes = sizes.union(more).groupBy("conv_id").agg(F.max("size").alias("size"))
    sizes = stored(sizes, "conversation-sizes")
    zero = F.lit(0).cast("long")
    root = sizes.select("conv_id", zero.alias("depth"), zero.alias("name1"), zero.alias("name2"), zero.alias("chars"), (F.col("size") == 0).alias("last"))
    return rows.join(sizes, "conv_id").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "name1", "name2", "chars", (F.col("place") + 1 == F.col("size")).alias("last")).union(root)


def end_digests(rows: DataFrame) -> DataFrame:
    """(depth, name1, name2, ends_sha256) of the nodes of ``rows`` at which conversations end.

    Ids are written out in ranges first, in parallel. The task that gets a node's
    texts passes them on to the digest one by one, however many there are.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    texts = rows.where("last").groupBy(*NODE, F.floor(F.col("conv_id") / ENDS).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for b in batches:
            done = []
            for *key, text in zip(*(b[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    state.update(b"," + text.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done) if done else [[]] * 4, kinds)], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([*node, state.hexdigest()], kinds)], names=names)

    names, kinds = [*NODE, "ends_sha256"], [pa.int64()] * 3 + [pa.string()]
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(
        digest, "depth long, name1 long, name2 long, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id         smallest conversation that begins with the node's turns
    depth           number of these turns; the root has none
    parent_conv_id  the same of the node above; NULL for the root
    n_convs         conversations that begin with the turns
    n_children, n_leaves    nodes right below, and nodes without children in the subtree, the node included
    saved_chars     characters that the subtree saves: each node's last text, for all conversations but one
    ends_sha256     digest of the ids of the conversations that end at the node, in order, joined by commas

    Turns are in order of ``turn``, NULL first; those with the same number are in
    order of a hash. A NULL role or text is empty, rows without a conv_id are left
    out. ``conversations`` (conv_id) may name conversations without any turn.
    """
    ship_package(turns.sparkSession)
    rows = stored(members(turns, conversations), "trie-members")
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.count_if("last").alias("n_ends"))
    own = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")

    # a branch: the nodes of one conversation. Only its lowest node can be without children
    branches = own.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaves"))
    grafted = rows.select("conv_id", *NODE).join(branches, "conv_id").groupBy(*NODE).agg(
        F.sum("saved").alias("grafted"), F.sum("leaves").alias("n_leaves"))
    # of its own branch, a node's subtree lacks what lies above the node
    above = running(own.select("conv_id", *NODE, "saved"), ["conv_id", "depth"], F.col("saved"), "sum", "before", inclusive=False)
    above = stored(above, "trie-branches")
    starts = above.groupBy("conv_id").agg(F.min("before").alias("start"))
    above = above.join(starts, "conv_id").select(*NODE, (F.col("before") - F.col("start")).alias("above"))

    # the node above: the same conversation's, one turn higher
    parents = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name1").alias("p1"), F.col("name2").alias("p2"))
    upper = own.select((F.col("depth") + 1).alias("depth"), F.col("name1").alias("p1"), F.col("name2").alias("p2"),
                       F.col("conv_id").alias("parent_conv_id"))
    linked = own.select("conv_id", *NODE).join(parents, ["conv_id", "depth"])
    children = linked.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("name1"), F.col("p2").alias("name2")).agg(
        F.count(F.lit(1)).alias("n_children"))
    linked = linked.join(upper, ["depth", "p1", "p2"]).select(*NODE, "parent_conv_id")
    every = own.join(grafted, NODE).join(above, NODE)
    for part in (children, linked, end_digests(rows)):
        every = every.join(part, NODE, "left")
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("grafted") - F.col("above")).alias("saved_chars"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
