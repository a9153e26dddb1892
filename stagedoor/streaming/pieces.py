"""What a long-running booking stream has stored, read from few pieces.

Every micro-batch stores a small piece of each table.  Reading thousands of them costs more than
the rows are worth, so finished pieces are merged from time to time.  A merge writes new pieces and
then, as its last step, a record that lists the merged pieces and the last micro-batch they cover.
Readers take the newest record's pieces and the small ones after it:

* before the record is there, nobody reads the merge, and the next run does it anew;
* merged pieces of one size are merged again, so that their number grows with the logarithm of
  the number of micro-batches, and a row is rewritten as rarely;
* nothing is removed, so a reader that started earlier finishes undisturbed.  Small pieces up to
  ``merged_through`` and merged pieces missing in the newest record are never opened again, and
  the owner of the storage may let them expire.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.model import SCHEMAS
from stagedoor.sources.store import read_or_none, write_table

STREAM_TABLES = {
    "outcomes": "request_seq bigint, client_id bigint, show_id bigint, seat_id bigint, status string, reason string, ticket_id bigint",
    "tickets": SCHEMAS["tickets"],
    "logs": SCHEMAS["logs"],
}
_RECORD = "merged_through bigint, last_ticket_id bigint, last_log_id bigint, pieces array<struct<name string, level int>>"


class StoredPieces:
    """The stream's tables in ``out`` as the newest merge left them."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark, self.out = spark, out
        records = read_or_none(spark, os.path.join(out, "merges"))
        newest = None if records is None else records.orderBy(F.desc("merged_through")).first()
        self.merged_through = -1 if newest is None else newest.merged_through
        self.last_merged_ids = (0, 0) if newest is None else (newest.last_ticket_id, newest.last_log_id)
        self.pieces = [] if newest is None else [(piece.name, piece.level) for piece in newest.pieces]

    def _small(self, table: str, before: int) -> DataFrame | None:
        """Rows of the micro-batches after the newest merge and before ``before``."""
        numbers = ",".join(map(str, range(self.merged_through + 1, before)))
        return read_or_none(self.spark, os.path.join(self.out, table, f"batch_id={{{numbers}}}")) if numbers else None

    def _read(self, table: str, before: int, pieces: list[tuple[str, int]]) -> DataFrame:
        reader = self.spark.read.schema(STREAM_TABLES[table])
        merged = [os.path.join(self.out, "merged", name, table) for name, _ in pieces]
        rows = reader.parquet(*merged) if merged else self.spark.createDataFrame([], STREAM_TABLES[table])
        small = self._small(table, before)
        return rows if small is None else rows.unionByName(small.select(rows.columns))

    def read(self, table: str, before: int) -> DataFrame:
        """Every row that micro-batches before number ``before`` stored in ``table``, once."""
        return self._read(table, before, self.pieces)

    def last_ids(self, before: int) -> tuple[int, int]:
        """Last ticket and log id issued before micro-batch ``before``; 0 if none was."""
        small = self._small("last_ids", before)
        last = (None, None) if small is None else small.agg(F.max("last_ticket_id"), F.max("last_log_id")).first()
        return max(self.last_merged_ids[0], last[0] or 0), max(self.last_merged_ids[1], last[1] or 0)

    def finished(self) -> int:
        """Number of the last micro-batch that stored all it had to; -1 if there is none."""
        marks = read_or_none(self.spark, os.path.join(self.out, "last_ids"))
        last = None if marks is None else marks.agg(F.max("batch_id")).first()[0]
        return max(self.merged_through, -1 if last is None else last)

    def merge(self, before: int, fan_in: int) -> StoredPieces:
        """Merge what finished micro-batches before ``before`` stored; return the store as it is then.

        ``fan_in`` pieces of one level, at least 2, become one of the next.
        """
        kept, merging, level = list(self.pieces), [], 1
        while sum(found == level for _, found in kept) + 1 >= max(fan_in, 2):
            merging += [piece for piece in kept if piece[1] == level]
            kept = [piece for piece in kept if piece[1] != level]
            level += 1
        name = uuid.uuid4().hex
        for table in STREAM_TABLES:
            write_table(self._read(table, before, merging).hint("rebalance"), os.path.join(self.out, "merged", name, table))
        record = (before - 1, *self.last_ids(before), [*kept, (name, level)])
        write_table(self.spark.createDataFrame([record], _RECORD).coalesce(1), os.path.join(self.out, "merges"), mode="append")
        return StoredPieces(self.spark, self.out)
