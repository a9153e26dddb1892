"""A small made-up venue for tests whose results can be worked out by hand.

Two halls, four performances and four buyers, chosen for the edge cases: a title that plays
twice, a performance without tickets, a seat sold for a past performance only, a seat sold for a
past and a coming one, and a buyer without tickets.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from stagedoor.model import SCHEMAS

#: Harbour has rows 1 (seats 1, 2) and 2 (seats 3, 4); Loft has row 3 (seats 5 to 7).
ROWS = {
    "halls": [(1, "Harbour"), (2, "Loft")],
    "seat_rows": [(1, 1, 2, Decimal("40.00")), (2, 2, 2, Decimal("25.00")), (3, 1, 3, Decimal("30.00"))],
    "seats": [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 2, 1), (4, 4, 2, 1), (5, 1, 3, 2), (6, 2, 3, 2), (7, 3, 3, 2)],
    "shows": [
        (1, "Tide", dt.date(2030, 5, 2), 70_200, 77_400, "I. Vale", "P. Orr", 1, 1),
        (2, "Tide", dt.date(2030, 5, 9), 70_200, 77_400, "I. Vale", "P. Orr", 1, 2),
        (3, "Ember", dt.date(2029, 12, 30), 50_400, 55_800, "K. Hale", "P. Orr", 0, 1),
        (4, "Quill", dt.date(2030, 6, 1), 68_400, 73_800, None, "R. Voss", 0, 1),
    ],
    "patrons": [
        (1, "Ana", "Reed", 17, "ana@reef.test"), (2, "Bo", "Lind", 30, "bo@reef.test"),
        (3, "Cy", "Moss", 17, "cy@dune.test"), (4, "Di", "Fern", 19, "di@dune.test"),
    ],
    # ticket, seat, show, buyer
    "tickets": [(1, 1, 1, 1), (2, 3, 1, 2), (3, 5, 2, 1), (4, 4, 3, 3), (5, 1, 3, 2)],
}


def seed_rows() -> dict[str, list[tuple]]:
    return {name: list(rows) for name, rows in ROWS.items()}


def write_seed(spark, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    """Write the seed tables (or ``rows``) as ``<table>.parquet`` under ``folder``."""
    for name, data in (rows or seed_rows()).items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
