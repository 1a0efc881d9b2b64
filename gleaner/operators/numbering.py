"""Gap-free numbering over a total order, without gathering any group.

``global_index`` numbers rows 0, 1, 2 ... in the order of some columns:

1. range-partition and sort by those columns (a hot key spreads over several
   partitions, since the range bounds come from a sample of the keys);
2. checkpoint the sorted rows to the shared checkpoint folder, so the
   counts and the numbers below see the very same partitions even if an
   executor is lost and a stage reruns;
3. count rows per partition (one row per partition: a proven size bound,
   safe to broadcast) and turn the counts into start offsets;
4. number = start offset of the partition + position inside it.

No window without a partition key and no single task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low bits


def global_index(df: DataFrame, order_cols: list[str], name: str = "idx",
                 partitions: int | None = None, keep_partition: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely for the result to be
    deterministic.  With ``keep_partition`` the range partition of each row
    is kept as ``_pid`` (partitions hold consecutive positions).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition; the window over it is bounded by the partition count
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    out = (ordered.join(F.broadcast(offsets), "_pid")
           .withColumn(name, F.col("_start") + local)
           .drop("_mid", "_start"))
    return out if keep_partition else out.drop("_pid")


def index_within(df: DataFrame, group_col: str, idx_col: str, name: str) -> DataFrame:
    """Position of each row inside its group (1-based), given a global index
    ``idx_col`` that is contiguous per group: idx - first idx of the group + 1.

    The first index per group comes from a partially aggregated ``min``, so a
    hot group costs one small row per task before the shuffle; Spark splits
    the join of a hot group, or broadcasts the firsts if they are few.
    """
    firsts = df.groupBy(group_col).agg(F.min(idx_col).alias("_first"))
    return (df.join(firsts, group_col)
            .withColumn(name, F.col(idx_col) - F.col("_first") + 1)
            .drop("_first"))


_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def running(df: DataFrame, order_cols: list[str], value: F.Column, op: str, name: str,
            descending: bool = False, inclusive: bool = True,
            partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running ``op`` ('max', 'min' or 'sum') of ``value``
    over all rows in ``order_cols`` order (reversed when ``descending``),
    including the row itself unless ``inclusive`` is False.

    Rows are range-partitioned and checkpointed; each partition computes its
    own running value, and a carry from the earlier partitions (one row per
    partition, broadcast) completes it.  No group of rows is gathered in one
    task, however the values are distributed.  NULL values are skipped.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    agg = _AGGS[op]
    parts = (df.withColumn("_v", value).repartitionByRange(n, *keys)
             .withColumn("_pid", F.spark_partition_id())
             .checkpoint(eager=True))
    frame = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = parts.withColumn("_local", agg("_v").over(frame))
    totals = parts.groupBy("_pid").agg(agg("_v").alias("_t"))
    # one row per partition; the window over it is bounded by the partition count
    carry = totals.select("_pid", agg("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = local.join(F.broadcast(carry), "_pid")
    if op == "max":
        both = F.greatest(F.col("_carry"), F.col("_local"))
    elif op == "min":
        both = F.least(F.col("_carry"), F.col("_local"))
    else:
        both = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    return out.withColumn(name, both).drop("_v", "_pid", "_local", "_carry")
