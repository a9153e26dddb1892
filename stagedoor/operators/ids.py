"""Gap-free increasing ids, numbered in parallel.

A global ``row_number()`` would pull every row into one task.  Instead the
rows are range-partitioned on the order key and sorted within each partition;
each row then knows its partition and its position inside it.  The per-partition
row counts (one number per partition) are turned into running offsets, which
are broadcast back.  The range boundaries are sampled, so the numbered rows are
checkpointed once: every later use sees the same numbering, and a lost executor
cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def range_blocks(rows: DataFrame, order_by: list[str | Column], num_partitions: int | None = None) -> DataFrame:
    """``rows`` cut into ordered blocks, checkpointed, with ``_part`` and ``_index``.

    Block ``_part`` holds a contiguous range of ``order_by``; ``_index`` is a
    row's position inside its block (0-based).  Blocks are numbered in order.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return numbered.select(
        *rows.columns,
        F.shiftright("_pos", _INDEX_BITS).alias("_part"),
        F.col("_pos").bitwiseAND((1 << _INDEX_BITS) - 1).alias("_index"),
    )


def assign_ids(rows: DataFrame, order_by: list[str | Column], last_id, id_col: str = "new_id",
               num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = last_id + 1, + 2, ... following ``order_by``.

    ``order_by`` must order the rows totally (ties would be numbered in an
    arbitrary order).  ``last_id`` may be an int or ``None`` (taken as 0).  The
    numbering does not depend on how ``rows`` is partitioned or split into
    files.
    """
    columns = rows.columns
    located = range_blocks(rows, order_by, num_partitions)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    base = F.lit(int(last_id or 0)).cast("bigint")
    return (
        located.join(F.broadcast(offsets), "_part")
        .select(*columns, (base + F.col("_offset") + F.col("_index") + 1).alias(id_col))
    )


def number_within(rows: DataFrame, group: str, order_by: str, number_col: str, facts: DataFrame | None = None) -> DataFrame:
    """Number the rows of every ``group`` 1, 2, ... by ``order_by``, large groups in several tasks.

    ``order_by`` must not repeat within a group.  ``facts`` may hold further columns, one row
    per group; the rows get them by the same shuffle (null for a group without).
    """
    located = range_blocks(rows, [group, order_by])
    # Each block holds one stretch of a group, so a large group is joined stretch by stretch.
    stretches = located.groupBy("_part", group).agg(F.min("_index").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select("_part", group, (F.coalesce(before, F.lit(0)) - F.col("_start") + 1).alias("_shift"))
    added = []
    if facts is not None:
        added = [c for c in facts.columns if c != group]
        stretches = stretches.join(facts, group, "left")
    return located.join(stretches, ["_part", group]).select(*rows.columns, (F.col("_index") + F.col("_shift")).alias(number_col), *added)


def max_id(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` (0 for an empty table)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
