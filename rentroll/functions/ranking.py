"""Distributed positions (1..n) over a global sort order.

``row_number()`` over a window without ``partitionBy`` moves every row into one task. Worklists
and rankings here grow with the portfolio, so positions are computed the way a distributed sort
works instead: range-partition and sort on the keys, take each row's place in its partition, and add
the row counts of all earlier partitions. The only single-task step is a running sum over one row
per partition.

The range-partitioned rows are checkpointed (reliably, below ``spark.checkpoint.dir``) before
they are numbered and counted: both steps must see the same partition of every row, and two
separately planned range exchanges may sample different bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__pos_part"
_ID = "__pos_id"
_OFFSET = "__pos_offset"
_COUNT = "__pos_count"


def with_position(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` should end in a unique tie-breaker so positions are deterministic.
    """
    # Without an explicit count, adaptive execution sizes the range partitions (it only merges
    # adjacent ones, so the order across partitions is kept).
    by_range = df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order)
    # The id's upper bits number the range partition, its lower 33 bits the row within it.
    ranged = (
        by_range.sortWithinPartitions(*order).withColumn(_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    part, local = F.shiftright(_ID, 33), F.col(_ID).bitwiseAND((1 << 33) - 1)
    counts = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per range partition: the running total of earlier partitions.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))
    return (
        ranged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .withColumn(name, (local + F.col(_OFFSET) + 1).cast("int"))
        .drop(_PART, _ID, _OFFSET)
    )
