"""Venue-ticketing analytics on Spark.

Halls, priced seat rows, seats, performances, buyers and sold tickets live in
Parquet tables.  The package reports on capacity, occupancy, revenue and
customers; books tickets in bulk or from a stream while refusing double
bookings and writing an audit trail; and runs table-wide integrity jobs
(key assignment, column and reference checks, cascading deletes and key
changes).  Every job is a DataFrame plan that Spark distributes.
"""

from stagedoor.model import Venue

__all__ = ["Venue"]
