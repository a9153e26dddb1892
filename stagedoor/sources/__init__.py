"""Reading and writing venue tables."""

from stagedoor.sources.tables import read_table, read_venue

__all__ = ["read_table", "read_venue"]
