"""Consecutive row numbers over a global order without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted within each partition, each
row gets its position inside its partition, and a partition's offset is the
number of rows in the partitions before it; only one count per partition
reaches the small offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def ordered_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """`df` with a 1-based `name` column following `order` (ascending, nulls first).

    The positioned rows are checkpointed so that counting and numbering see
    the very same partitions.
    """
    local = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    local = local.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_BITS)).drop(
        "_mono"
    )
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total runs in one task over that tiny table.
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_off")
    )
