"""Loading raw table exports into typed, validated tables.

Tables are settled parents first: a child row whose parent was rejected is
rejected too, so rejections cascade down the references.  Each table's rows are
judged once and written twice (accepted rows to the table, rejected rows with
their reason to a quarantine), reading the judged rows from a persisted copy.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.model import PRIMARY_KEY, REFERENCES, SCHEMAS, STORED_TABLES
from stagedoor.operators.integrity import first_failure
from stagedoor.sources.store import record_last_ids, write_table
from stagedoor.sources.tables import read_table


#: Rows of a table that one task compares; larger tables get more tasks, not larger ones.
ROWS_PER_TASK = 200_000


def judge_rows(name: str, raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of table ``name`` with the first reason to reject them, or null.

    Rows are dealt out by key once; finding copies and clashing keys keeps that layout.

    Reasons: ``<column>_null`` / ``_too_long`` / ``_out_of_range`` for column
    rules, ``duplicate_key`` when the key also appears with other values, and
    ``<column>_no_parent`` when a referenced parent was not loaded.
    """
    key = PRIMARY_KEY[name]
    rows = raw.repartition(raw.count() // ROWS_PER_TASK + 1, key).distinct()
    clashing = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
                .where(F.col("_versions") > 1).select(key, F.lit(True).alias("_clash")))
    judged = rows.join(clashing, key, "left")
    checks = [first_failure(name), F.when(F.col("_clash"), F.lit("duplicate_key"))]
    for child, column, parent in REFERENCES:
        if child != name:
            continue
        flag = f"_has_{column}"
        keys = parents[parent].select(F.col(PRIMARY_KEY[parent]).alias(column), F.lit(True).alias(flag))
        judged = judged.join(keys, column, "left")
        checks.append(F.when(F.col(flag).isNull(), F.lit(f"{column}_no_parent")))
    return judged.select(*[f.name for f in SCHEMAS[name].fields], F.coalesce(*checks).alias("reason"))


def register_tables(spark: SparkSession, out: str, database: str) -> None:
    """Expose the loaded tables as catalog tables ``database.<table>`` over ``out``.

    Earlier registrations are replaced; the tables stay external, so dropping
    one removes only its catalog entry.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STORED_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=os.path.join(out, name), source="parquet")


def load_venue_tables(spark: SparkSession, folder: str, out: str, database: str | None = None) -> DataFrame:
    """Load the six stored tables from ``folder`` into ``out``, parents first.

    Writes ``out/<table>`` (typed accepted rows, replacing earlier loads),
    ``out/quarantine/<table>`` (rejected rows with ``reason``) and
    ``out/last_ids`` (the highest id seen per table, quarantined rows included, so
    that none is issued again); with ``database`` the tables are also registered in the
    catalog.  Returns one row per table: table_name, rows_read,
    rows_loaded, rows_rejected.
    """
    loaded: dict[str, DataFrame] = {}
    summary = []
    last_ids = []
    for name in STORED_TABLES:
        raw = read_table(spark, folder, name)
        key = PRIMARY_KEY[name]
        judged = judge_rows(name, raw, loaded).persist(StorageLevel.MEMORY_AND_DISK)
        columns = [f.name for f in SCHEMAS[name].fields]
        target = os.path.join(out, name)
        write_table(judged.where(F.col("reason").isNull()).select(*columns), target, mode="overwrite")
        write_table(judged.where(F.col("reason").isNotNull()), os.path.join(out, "quarantine", name),
                    mode="overwrite")
        ok = F.col("reason").isNull()
        stats = judged.agg(F.count_if(ok).alias("loaded"), F.count_if(~ok).alias("rejected"),
                           F.max(key).alias("last")).first()
        judged.unpersist()
        loaded[name] = spark.read.parquet(target)
        last_ids.append((name, stats.last))
        summary.append((name, raw.count(), stats.loaded, stats.rejected))
    record_last_ids(spark, out, last_ids)
    if database:
        register_tables(spark, out, database)
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")
