"""The lasting store of sign-ups and bookings: order of steps, stops at any write, repeats."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.model import SCHEMAS
from stagedoor.operators.box_office import BOX_OFFICE_RUN_SQL, BoxOffice
from stagedoor.sources.runs import RunStore
from stagedoor.sources.tables import read_table, read_venue
from tests.oracle import assert_same
from tests.seed_fixture import seed_rows, write_seed

AT = dt.datetime(2030, 1, 1)
# Made-up requests. Eve signs up and books at once; Ana signs up again and is then ambiguous by name.
REQUESTS = {
    "registrations": [(1, "Eve", "Hart", 30, "eve@reef.test"), (2, None, "Nix", 3, "n@reef.test"), (3, "Ana", "Reed", 17, "ana@reef.test")],
    "booking_requests": [
        (1, "Eve", "Hart", "eve@reef.test", "Quill", dt.date(2030, 6, 1), 2), (2, "Ana", "Reed", "ana@reef.test", "Quill", dt.date(2030, 6, 1), 3),
        (3, "Bo", "Lind", "bo@reef.test", "Quill", dt.date(2030, 6, 1), 2)],
    "ticket_requests": [(1, 5, 4, 2, AT), (2, 5, 4, 3, AT), (3, 6, 4, 3, AT), (2, 5, 4, 3, AT), (4, 9, 4, 1, AT), (5, 6, 1, 4, AT)],
    "logs": [(40, "New ticket added.", AT)],
}
WANT = [
    ("by_id", 1, "rejected", "seat_occupied", None), ("by_id", 2, "accepted", None, 7), ("by_id", 3, "rejected", "seat_occupied", None),
    ("by_id", 4, "rejected", "client_not_found", None), ("by_id", 5, "accepted", None, 8),
    ("by_name", 1, "accepted", None, 6), ("by_name", 2, "rejected", "client_ambiguous", None), ("by_name", 3, "rejected", "seat_occupied", None),
    ("clients", 1, "accepted", None, 5), ("clients", 2, "rejected", "name_null", None), ("clients", 3, "accepted", None, 6),
]


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def _store(spark, out):
    store = RunStore(spark, out)
    return {table: _rows(store.read(table)) for table in ("patrons", "tickets", "logs", "clients", "by_name", "by_id")}


class Stopped(Exception):
    pass


def test_a_run_stopped_at_any_write_ends_as_if_undisturbed(spark, scratch_dir, monkeypatch):
    folder = write_seed(spark, os.path.join(scratch_dir, "venue"), {**seed_rows(), **REQUESTS})
    calm, stormy = (os.path.join(scratch_dir, name) for name in ("calm", "stormy"))
    assert _rows(jobs.box_office_run(spark, folder, out=calm, as_of=AT)) == WANT
    stored = _store(spark, calm)
    assert [row[0] for row in stored["logs"]] == list(range(41, 47))

    done = set()
    for name in ("write", "finish"):
        def stopping(self, first, *rest, _real=getattr(RunStore, name), _name=name):
            made = _real(self, first, *rest)
            step = (_name, first, len(self._records()))
            if step not in done:
                done.add(step)
                raise Stopped(step)
            return made
        monkeypatch.setattr(RunStore, name, stopping)
    stops = 0
    while True:
        try:
            assert _rows(jobs.box_office_run(spark, folder, out=stormy, as_of=AT)) == WANT
            break
        except Stopped:
            stops += 1
    assert stops == 11 and _store(spark, stormy) == stored
    assert _rows(jobs.box_office_run(spark, folder, out=stormy, as_of=AT)) == WANT and _store(spark, stormy) == stored


def test_whole_tables_equal_sql(spark, sf001, scratch_dir):
    assert assert_same(jobs.box_office_run(spark, sf001, out=os.path.join(scratch_dir, "office")), sf001, BOX_OFFICE_RUN_SQL) > 0


def test_a_step_cut_into_runs_gives_the_same(spark, sf0001, scratch_dir):
    requests = read_table(spark, sf0001, "ticket_requests")
    middle = requests.approxQuantile("request_seq", [0.5], 0.0)[0]
    whole, cut = (BoxOffice(read_venue(spark, sf0001), RunStore(spark, os.path.join(scratch_dir, name)), as_of=AT) for name in ("whole", "cut"))
    # The second run gets the first one's requests once more.
    parts = cut.book_by_id("early", requests.where(F.col("request_seq") <= middle)).unionByName(cut.book_by_id("late", requests))
    assert _rows(parts.select("request_seq", "status", "new_id").fillna(0)) == _rows(
        whole.book_by_id("all", requests).select("request_seq", "status", "new_id").fillna(0))
