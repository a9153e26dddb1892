"""Running the ten reports and the per-show ticket list as one suite.

The six tables are first written once (copies removed) to a new folder below
the shared checkpoint folder, so every report sees one input state, even if
files change while the suite runs, and the de-duplicating shuffles run once,
not per report.  Each
report is written as its own table under the output location, replacing an
earlier run.  Ordered reports carry a ``position`` column (1 = first), numbered
in parallel, so that their order survives being written as several files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.operators.ids import assign_ids
from stagedoor.plans import reports
from stagedoor.session import scratch_location
from stagedoor.sources.store import write_table

# Reports whose rows are ordered, with their ordering columns.
ORDERED = {
    "upcoming_show_capacity": [F.asc("seat_count"), F.asc("show_name"), F.asc("show_date"), F.asc("hall_name")],
    "tickets_per_client": [F.desc("all_tickets_count"), F.asc_nulls_last("client_credentials")],
    "client_spend": [F.desc("money_spent"), F.asc_nulls_last("client_credentials")],
    "show_income": [F.desc("income"), F.asc("show_name")],
}


def suite_reports(v: Venue, as_of, show_name: str, show_date) -> dict[str, DataFrame]:
    return {
        "upcoming_show_capacity": reports.upcoming_show_capacity(v, as_of),
        "seat_price_list": reports.seat_price_list(v),
        "upcoming_ticket_details": reports.upcoming_ticket_details(v, as_of),
        "seat_occupancy": reports.seat_occupancy(v, as_of),
        "tickets_per_show": reports.tickets_per_show(v),
        "tickets_per_client": reports.tickets_per_client(v),
        "young_clients_by_age": reports.young_clients_by_age(v),
        "client_spend": reports.client_spend(v),
        "show_income": reports.show_income(v),
        "email_domain_counts": reports.email_domain_counts(v),
        "tickets_for_show": reports.tickets_for_show(v, show_name, show_date),
    }


def run_suite(spark: SparkSession, v: Venue, out: str, as_of, show_name: str, show_date) -> DataFrame:
    """Write every report under ``out`` and return (report_name, rows)."""
    counts = []
    v = v.snapshot(scratch_location(spark, "suite-inputs"))
    for name, df in suite_reports(v, as_of, show_name, show_date).items():
        target = os.path.join(out, name)
        if name in ORDERED:
            write_table(assign_ids(df, ORDERED[name], 0, "position"), target, mode="overwrite")
        else:
            write_table(df, target, mode="overwrite")
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "report_name string, rows bigint")
