"""Bringing a stored copy of tables up to date with a newer full export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.model import PRIMARY_KEY, TABLES_WITH_COPIES, Venue
from stagedoor.sources.store import write_table
from stagedoor.sources.tables import table_path


def table_changes(stored: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """``id``, ``change`` and ``changed_columns`` of the rows by which ``export`` differs from ``stored``.

    Rows with one ``key`` are copies and count once; the key is never null.  Values compare exactly, and null equals
    null.  Both tables are grouped by key together, which removes copies and matches rows in a single shuffle.
    """
    columns = sorted(c for c in stored.columns if c != key)
    row = F.struct(F.lit(True).alias("_is"), *columns)
    none = F.lit(None).cast(stored.select(row.alias("r")).schema["r"].dataType)
    sides = (stored.select(F.col(key).alias("id"), row.alias("old"), none.alias("new"))
             .unionByName(export.select(F.col(key).alias("id"), none.alias("old"), row.alias("new"))))
    matched = sides.groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(F.size(differing) > 0, "updated"))
    changed = F.when(F.col("old").isNull() | F.col("new").isNull(), F.array().cast("array<string>")).otherwise(differing)
    return matched.select("id", change.alias("change"), changed.alias("changed_columns")).where("change IS NOT NULL")


def sync_venue(stored: Venue, export: Venue, out: str) -> DataFrame:
    """Write the stored tables as ``export`` has them to ``out``, a new folder, and return every change with its ``table_name``.

    The copy at hand stays as it is, so that its readers aren't disturbed and a stopped run can be repeated with another ``out``.
    """
    spark = export.halls.sparkSession
    changes = []
    for name, table in export.tables().items():
        rows = export.without_copies(table) if name in TABLES_WITH_COPIES else table
        write_table(rows, table_path(out, name))
        found = table_changes(stored.table(name), spark.read.parquet(table_path(out, name)), PRIMARY_KEY[name])
        changes.append(found.select(F.lit(name).alias("table_name"), "id", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, changes)
