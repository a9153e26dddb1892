"""Typed reads of the venue tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stagedoor.functions.time import seconds_of_day
from stagedoor.model import CLOCK_COLUMNS, SCHEMAS, STORED_TABLES, Venue


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: a file or a folder ``<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Path for streaming table ``name`` from ``folder``.

    A file stream source takes folders or glob patterns, not a single file;
    the one-character class makes the path a pattern matching exactly the
    table's file or folder.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Columns are read by name and cast to the declared types, so a file that
    stores a narrower or wider integer still yields the declared schema.  Times
    of day stored as text are read as seconds since midnight.
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(folder, name))
    spelled = [c for c in CLOCK_COLUMNS if c in schema.names and isinstance(raw.schema[c].dataType, T.StringType)]
    raw = raw.withColumns({c: seconds_of_day(raw[c]) for c in spelled})
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_venue(spark: SparkSession, folder: str) -> Venue:
    """The six stored tables of the venue database in ``folder``."""
    return Venue(**{name: read_table(spark, folder, name) for name in STORED_TABLES})
