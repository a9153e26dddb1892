"""Writing tables: snapshots, appends, partition replacement, last issued ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.session import ensure_checkpoint_dir


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Freeze ``df`` and publish it as the temporary view ``name``.

    The rows are written to the shared checkpoint folder, so the snapshot
    neither follows later changes to its inputs nor is lost with an executor.
    A new snapshot of the same name replaces the old one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    frozen.createOrReplaceTempView(name)
    return frozen


def write_table(df: DataFrame, location: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet.

    By default the location must not hold a table yet; jobs whose result is
    meant to replace an earlier one pass ``mode="overwrite"`` explicitly.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def replace_partitions(df: DataFrame, location: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Rows are gathered by partition so that small ones become one file each, and a
    partition beyond the session's advisory size is written by several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(location))


def read_or_none(spark: SparkSession, location: str) -> DataFrame | None:
    """Read a Parquet table, or ``None`` when nothing was written there yet."""
    try:
        return spark.read.parquet(location)
    except Exception as exc:  # missing folder
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def record_last_id(spark: SparkSession, store: str, table: str, last_id: int | None) -> None:
    """Store the last id issued for ``table`` (ids are never reused after deletes)."""
    record_last_ids(spark, store, [(table, last_id)])


def record_last_ids(spark: SparkSession, store: str, ids: list[tuple[str, int | None]]) -> None:
    """Store the last ids issued for several tables in one write."""
    rows = spark.createDataFrame(ids, "table_name string, last_id bigint").coalesce(1)
    replace_partitions(rows, os.path.join(store, "last_ids"), ["table_name"])


def last_issued_id(spark: SparkSession, store: str, table: str) -> int | None:
    ids = read_or_none(spark, os.path.join(store, "last_ids"))
    if ids is None:
        return None
    row = ids.where(F.col("table_name") == table).agg(F.max("last_id")).first()
    return row[0] if row else None
