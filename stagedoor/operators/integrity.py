"""Integrity jobs over whole tables: column rules, keys, references, cascades.

Parquet tables enforce no keys or constraints, so each rule is a job that finds
(or repairs) violations across a whole table.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.model import (
    MAX_LENGTH, PRIMARY_KEY, REFERENCES, SCHEMAS, STORED_TABLES, TABLES_WITH_COPIES, VALUE_RANGE, Venue,
)


def _once(name: str, found: DataFrame) -> DataFrame:
    """What was ``found`` in a stored table, without the repeats that copies of its rows cause."""
    return found.distinct() if name in TABLES_WITH_COPIES else found


def column_failure(table: str, column: str) -> Column:
    """Reason the column breaks its rule ('null', 'too_long', 'out_of_range') or null."""
    c = F.col(column)
    reason = F.when(c.isNull(), F.lit("null"))
    if (table, column) in MAX_LENGTH:
        reason = reason.when(F.length(c) > MAX_LENGTH[(table, column)], F.lit("too_long"))
    if (table, column) in VALUE_RANGE:
        lo, hi = VALUE_RANGE[(table, column)]
        reason = reason.when(~c.between(lo, hi), F.lit("out_of_range"))
    return reason


def column_failures(table: str, df: DataFrame) -> DataFrame:
    """One row per failing (row, column): table_name, row_key, column_name, reason."""
    checks = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), column_failure(table, f.name).alias("reason"))
        for f in SCHEMAS[table].fields
    ])
    key = PRIMARY_KEY[table]
    return (
        df.select(F.col(key).alias("row_key"), F.explode(F.filter(checks, lambda x: x.reason.isNotNull())).alias("f"))
        .select(F.lit(table).alias("table_name"), "row_key", "f.column_name", "f.reason")
    )


def first_failure(table: str) -> Column:
    """'<column>_<reason>' of the first failing column of a row, or null."""
    parts = [
        F.when(column_failure(table, f.name).isNotNull(),
               F.concat(F.lit(f.name + "_"), column_failure(table, f.name)))
        for f in SCHEMAS[table].fields
    ]
    return F.coalesce(*parts)


def validate_columns(v: Venue) -> DataFrame:
    """Every stored row breaking a column rule, one row per failing column."""
    parts = [_once(name, column_failures(name, v.table(name))) for name in STORED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_primary_keys(v: Venue) -> DataFrame:
    """Key values carried by more than one row of a table, with the row count."""
    parts = []
    for name in STORED_TABLES:
        key = PRIMARY_KEY[name]
        parts.append(
            v.table(name).where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "n")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_foreign_keys(v: Venue) -> DataFrame:
    """Child rows whose non-null reference has no parent, over all six references."""
    parts = []
    for child, column, parent in REFERENCES:
        parent_keys = v.table(parent).select(F.col(PRIMARY_KEY[parent]).alias(column))
        orphans = v.table(child).select(PRIMARY_KEY[child], column).where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
        parts.append(
            _once(child, orphans)
            .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(PRIMARY_KEY[child]).alias("id"), F.col(column).alias("value"))
        )
    return reduce(DataFrame.unionByName, parts)


def _keys_frame(spark, keys, column: str) -> DataFrame:
    return spark.createDataFrame([(int(k),) for k in keys], f"{column} bigint")


def cascade_delete(v: Venue, table_name: str, keys) -> tuple[DataFrame, Venue]:
    """Delete rows by key and, transitively, every row referring to them.

    The references form a shallow tree (halls and seat rows, then shows and
    seats, then tickets; patrons to tickets), so the closure is reached by
    visiting the tables parents first.  Parents are never deleted.

    Returns (deleted: table_name, id) and the remaining tables.
    """
    if table_name not in STORED_TABLES:
        raise ValueError(f"unknown table {table_name!r}")
    named = _keys_frame(v.halls.sparkSession, keys, "id")
    deleted: dict[str, DataFrame] = {}
    remaining: dict[str, DataFrame] = {}
    for name in STORED_TABLES:
        causes = [(PRIMARY_KEY[name], named)] if name == table_name else []
        causes += [(column, deleted[parent]) for child, column, parent in REFERENCES if child == name and parent in deleted]
        rows = v.table(name)
        hits, rest = [], rows
        # Both sides look at the few deleted parents, so a large table is never matched with itself.
        for column, parents in causes:
            gone = parents.select(F.col("id").alias(column))
            hits.append(rows.join(gone, column, "left_semi").select(F.col(PRIMARY_KEY[name]).alias("id")))
            rest = rest.join(gone, column, "left_anti")
        if hits:
            deleted[name] = reduce(DataFrame.unionAll, hits).distinct()
        remaining[name] = rest.select(*rows.columns)
    result = reduce(DataFrame.unionByName, [
        d.select(F.lit(n).alias("table_name"), "id") for n, d in deleted.items()])
    return result, Venue(**remaining)


class KeyCollision(ValueError):
    """A key change would make two rows share a key."""

    def __init__(self, table: str, keys: list[int]):
        super().__init__(f"key change on {table} refused; colliding keys: {sorted(keys)}")
        self.table = table
        self.keys = sorted(keys)


def key_collisions(v: Venue, table_name: str, mapping: dict[int, int]) -> list[int]:
    """New keys that would collide: mapped twice, or equal to a key that stays.

    Only the mapping's new keys are looked up, so the list is at most as long
    as the mapping.
    """
    news = list(mapping.values())
    twice = {k for k, n in Counter(news).items() if n > 1}
    spark = v.halls.sparkSession
    key = PRIMARY_KEY[table_name]
    stays = (
        v.table(table_name).select(F.col(key).alias("_key"))
        .join(_keys_frame(spark, list(mapping.keys()), "_key"), "_key", "left_anti")
    )
    clash = (_keys_frame(spark, set(news), "_key").join(stays, "_key", "left_semi").distinct())
    return sorted(twice | {int(r._key) for r in clash.collect()})


def cascade_update(v: Venue, table_name: str, mapping: dict[int, int]) -> tuple[DataFrame, Venue]:
    """Change keys of ``table_name`` and every column referring to them.

    Returns (changes: table_name, id, column_name, old_value, new_value) and
    the updated tables.  Raises :class:`KeyCollision` before changing anything
    when a new key equals a key that stays or two old keys map to one new key.
    """
    if table_name not in STORED_TABLES:
        raise ValueError(f"unknown table {table_name!r}")
    collisions = key_collisions(v, table_name, mapping)
    if collisions:
        raise KeyCollision(table_name, collisions)
    spark = v.halls.sparkSession
    pairs = spark.createDataFrame([(int(a), int(b)) for a, b in mapping.items() if a != b], "_old bigint, _new bigint")
    targets = [(table_name, PRIMARY_KEY[table_name])] + [
        (child, column) for child, column, parent in REFERENCES if parent == table_name]
    changes = []
    updated = dict(v.tables())
    for name, column in targets:
        key = PRIMARY_KEY[name]
        rows = updated[name]
        joined = rows.join(pairs, rows[column] == pairs._old, "left")
        new_value = F.coalesce(pairs._new, rows[column])
        updated[name] = joined.select(*[new_value.alias(c) if c == column else rows[c] for c in rows.columns])
        changed = _once(name, rows.select(*{key, column}).join(pairs, F.col(column) == pairs._old))
        new_id = F.col("_new") if column == key else F.col(key)
        changes.append(changed.select(F.lit(name).alias("table_name"), new_id.alias("id"),
                                      F.lit(column).alias("column_name"),
                                      F.col("_old").alias("old_value"), F.col("_new").alias("new_value")))
    return reduce(DataFrame.unionByName, changes), Venue(**updated)


def _validate_columns_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        key = PRIMARY_KEY[table]
        for f in SCHEMAS[table].fields:
            c = f.name
            rule = f"WHEN {c} IS NULL THEN 'null'"
            if (table, c) in MAX_LENGTH:
                rule += f" WHEN length({c}) > {MAX_LENGTH[(table, c)]} THEN 'too_long'"
            if (table, c) in VALUE_RANGE:
                lo, hi = VALUE_RANGE[(table, c)]
                rule += f" WHEN {c} NOT BETWEEN {lo} AND {hi} THEN 'out_of_range'"
            parts.append(
                f"SELECT '{table}' AS table_name, {key} AS row_key, '{c}' AS column_name, "
                f"CASE {rule} END AS reason FROM (SELECT DISTINCT * FROM {table})")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE reason IS NOT NULL"


# DuckDB statements stating the same results over views named like the tables.
VALIDATE_COLUMNS_SQL = _validate_columns_sql()

DUPLICATE_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {PRIMARY_KEY[t]} AS key_value, count(*) AS n FROM {t} "
    f"WHERE {PRIMARY_KEY[t]} IS NOT NULL GROUP BY {PRIMARY_KEY[t]} HAVING count(*) > 1"
    for t in STORED_TABLES)

ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{child}' AS table_name, '{column}' AS column_name, c.{PRIMARY_KEY[child]} AS id, "
    f"c.{column} AS value FROM (SELECT DISTINCT * FROM {child}) c "
    f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {PRIMARY_KEY[parent]} FROM {parent})"
    for child, column, parent in REFERENCES)

# Rows removed when hall 13 is deleted.
CASCADE_DELETE_HALL_13_SQL = """
WITH dh AS (SELECT hall_id FROM halls WHERE hall_id = 13),
ds AS (SELECT show_id FROM shows WHERE hall_id IN (SELECT hall_id FROM dh)),
dse AS (SELECT seat_id FROM seats WHERE hall_id IN (SELECT hall_id FROM dh)),
dt AS (SELECT DISTINCT ticket_id FROM tickets
       WHERE show_id IN (SELECT show_id FROM ds) OR seat_id IN (SELECT seat_id FROM dse))
SELECT 'halls' AS table_name, hall_id AS id FROM dh
UNION ALL SELECT 'shows', show_id FROM ds
UNION ALL SELECT 'seats', seat_id FROM dse
UNION ALL SELECT 'tickets', ticket_id FROM dt
"""
