"""A store of tables that grows run by run, where a run counts as a whole or not at all.

Every attempt at a run writes its rows into partitions of its own.  The last thing it writes is a
record that names the run, the attempt and the last ids issued.  Readers take only rows of recorded
attempts, so a run that stopped halfway has left nothing behind, and repeating it gives what it would have given.
One process at a time may write to a store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.sources.store import read_or_none, write_table

_RECORD = "run string, attempt string, last_ids map<string, bigint>"


class RunStore:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    def _records(self) -> list:
        found = read_or_none(self.spark, os.path.join(self.location, "runs"))
        return [] if found is None else found.collect()

    def finished(self, run: str) -> bool:
        return any(record.run == run for record in self._records())

    def last_id(self, table: str, start: int = 0) -> int:
        """Largest id issued for ``table`` by any finished run, ``start`` at least."""
        return max([start, *(record.last_ids.get(table, 0) for record in self._records())])

    def read(self, table: str, run: str | None = None) -> DataFrame | None:
        """Rows of all finished runs, or of one; ``None`` if no run wrote any."""
        attempts = [record.attempt for record in self._records() if run in (None, record.run)]
        rows = read_or_none(self.spark, os.path.join(self.location, table)) if attempts else None
        return None if rows is None else rows.where(F.col("attempt").isin(attempts)).drop("attempt")

    def attempt(self) -> str:
        """A name under which a run can write."""
        return f"a{uuid.uuid4().hex}"  # never read as a number

    def write(self, table: str, attempt: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` for an attempt and return them as stored."""
        path = os.path.join(self.location, table, f"attempt={attempt}")
        write_table(rows, path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, run: str, attempt: str, last_ids: dict[str, int]) -> None:
        """Make the attempt count, with all it wrote."""
        record = self.spark.createDataFrame([(run, attempt, last_ids)], _RECORD).coalesce(1)
        write_table(record, os.path.join(self.location, "runs"), mode="append")
