"""Order-dependent numbering without funnelling a table through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  ``sequence_number`` instead range-partitions the rows, numbers them
inside each partition, and adds the row counts of all earlier partitions.  The
table of per-partition counts has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.  The numbered partitions are
checkpointed first, so the counts and the rows they offset come from the same
physical partitioning even if a task is retried or the plan is re-optimised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otifkit.session import shared_dir

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def sequence_number(df: DataFrame, order_by: list[str], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n over the whole frame in ``order_by`` order (must be a total order)."""
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    tagged = (
        ranged.sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT))
        .withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT))
    )
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long"))
        .drop("_mid", "_pid", "_idx", "_offset")
    )


def top_k_per_group(df: DataFrame, group: list[str], order_by: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    Written as ``row_number() <= k`` so that Spark inserts a partial per-group
    limit before the shuffle; each group then ships at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(int(k))).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def row_number_within(df: DataFrame, group: list[str], order_col: str, name: str, chunk: int = 1_000_000) -> DataFrame:
    """``row_number()`` within ``group`` by a whole-number ``order_col``, safe for huge groups.

    Rows are numbered inside windows of (group, order_col div chunk), so no
    window partition holds more than ``chunk`` rows however large a group is.
    Rows past the first chunk add the row counts of the group's earlier chunks;
    those counts are computed only for groups that reach past the first chunk
    (the ``order_col >= chunk`` filter reaches the scan), so ordinary groups pay
    nothing extra.
    """
    part = F.floor(F.col(order_col) / F.lit(chunk)).cast("long")
    w = Window.partitionBy(*group, "_chunk").orderBy(order_col)
    local = df.withColumn("_chunk", part).withColumn("_local", F.row_number().over(w))
    tall = df.where(F.col(order_col) >= F.lit(chunk)).select(*group).distinct()
    counts = (
        df.join(tall, group, "left_semi")
        .withColumn("_chunk", part)
        .groupBy(*group, "_chunk")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    first = local.where(F.col("_chunk") == 0).withColumn("_offset", F.lit(0).cast("long"))
    rest = local.where(F.col("_chunk") > 0).join(offsets, group + ["_chunk"], "left")
    both = first.unionByName(rest)
    return both.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_chunk", "_local", "_offset")
