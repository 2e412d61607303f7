"""Distributed row numbering and id assignment that avoid moving all rows to a single partition."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from gridcarbon.operators.joins import broadcast_if_small
from gridcarbon.scratch import materialize

MAX_ID = 2**63 - 1
_ROW_BITS = 33


def with_row_index(df: DataFrame, order_by: Column) -> DataFrame:
    """Add each row's zero-based `position` when sorted by `order_by`, which must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("part", spark_partition_id())
    )
    rows_before = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = materialize(
        partitioned.groupBy("part").count().select("part", rows_before.alias("before"))
    )
    position = (
        col("before")
        + row_number().over(Window.partitionBy("part").orderBy(order_by))
        - 1
    )
    with_offsets = partitioned.join(broadcast_if_small(partition_offsets), "part")
    return with_offsets.select(*df.columns, position.alias("position"))


def with_task_row_numbers(df: DataFrame, only: Column | None = None) -> DataFrame:
    """Add each row's writing `task` and `row_in_task`, and materialize to keep them stable.

    If the condition `only` is given, rows that do not match it are left unnumbered.
    """
    serial = col("serial")
    monotonic_id = monotonically_increasing_id()
    id_parts = {
        "task": shiftright(serial, _ROW_BITS),
        "row_in_task": serial % 2**_ROW_BITS,
    }
    numbered = df.withColumn(
        "serial", monotonic_id if only is None else when(only, monotonic_id)
    )
    return materialize(numbered.withColumns(id_parts).drop("serial"), compact=True)


def assign_missing_ids(
    df: DataFrame, high_water_mark: int, load_used_ids: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Fill null ids in `with_task_row_numbers` output. Return the rows and the new high-water mark.

    Ids are interleaved across tasks, so they have gaps but cannot collide, unlike key hashes in a
    large table. They start after `high_water_mark` unless that would overflow `MAX_ID`. Only then
    is `load_used_ids` called, to find a free range.
    """
    max_task, max_row = (
        df.filter("id IS NULL").agg(F.max("task"), F.max("row_in_task")).first()
    )
    if max_task is None:
        return df, high_water_mark
    range_size = (max_task + 1) * (max_row + 1)
    first_id = (
        high_water_mark + 1
        if high_water_mark + range_size <= MAX_ID
        else _find_free_id_range(load_used_ids(), range_size)
    )
    new_id = col("row_in_task") * (max_task + 1) + col("task") + first_id
    return df.withColumn("id", coalesce("id", new_id)), max(
        high_water_mark, first_id + range_size - 1
    )


def _find_free_id_range(used_ids: DataFrame, range_size: int) -> int:
    """Return the start of the first unused block of at least `range_size` positive ids."""
    block_bits = range_size.bit_length()
    used_blocks = (
        used_ids.filter("id > 0")
        .select(shiftright("id", block_bits).alias("block"))
        .distinct()
    )
    candidates = used_blocks.selectExpr("block + 1 AS block").union(
        used_ids.sparkSession.range(1, 2)
    )
    (block,) = (
        candidates.join(used_blocks, "block", "left_anti").agg(F.min("block")).first()
    )
    if block << block_bits > MAX_ID:
        raise OverflowError(f"No {range_size} ids in a row are free")
    return block << block_bits
