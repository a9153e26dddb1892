"""Merging what a booking stream has stored."""

import datetime as dt
import os

import pytest

from stagedoor import jobs
from stagedoor.model import SCHEMAS
from stagedoor.sources.tables import read_venue
from stagedoor.streaming import pieces
from stagedoor.streaming.bookings import MERGED_TICKETS_SQL, StreamBooker, booking_outcomes, merged_tickets
from stagedoor.streaming.pieces import StoredPieces
from tests.oracle import assert_same
from tests.seed_fixture import seed_rows, write_seed

SEATS = 30


@pytest.fixture()
def venue(spark, scratch_dir):
    """A made-up venue whose hall 3 has 30 seats, all of them free."""
    rows = seed_rows()
    rows["halls"] += [(3, "Deck")]
    rows["seats"] += [(100 + i, i, 1, 3) for i in range(SEATS)]
    rows["shows"] += [(9, "Wake", dt.date(2030, 7, 1), 70_200, 77_400, None, None, 0, 3)]
    return read_venue(spark, write_seed(spark, os.path.join(scratch_dir, "venue"), rows))


def _feed(spark, number):
    """Micro-batch ``number``: a free seat, the seat that the batch before took, and a redelivery."""
    request = lambda seq, client, seat: (seq, client, 9, seat, dt.datetime(2030, 1, 1))
    rows = [request(2 * number, 1, 100 + number), request(2 * number + 1, 2, 99 + number)]
    return spark.createDataFrame(rows + ([request(2 * number - 2, 1, 99 + number)] if number else []), SCHEMAS["ticket_requests"])


def _state(spark, out, through):
    stored = StoredPieces(spark, out)
    return {table: sorted(map(tuple, stored.read(table, through + 1).collect()), key=str) for table in pieces.STREAM_TABLES}


def test_pieces_stay_few_and_rows_the_same(spark, venue, scratch_dir):
    plain, merged = os.path.join(scratch_dir, "plain"), os.path.join(scratch_dir, "merged")
    batches = 9
    for number in range(batches):
        StreamBooker(venue, plain, "2030-01-01", merge_every=1000)(_feed(spark, number), number)
        StreamBooker(venue, merged, "2030-01-01", merge_every=2)(_feed(spark, number), number)
    stored = StoredPieces(spark, merged)
    assert stored.merged_through == 7 and [level for _, level in stored.pieces] == [3]
    assert StoredPieces(spark, plain).pieces == []
    before = _state(spark, merged, batches)
    assert before == _state(spark, plain, batches)
    assert [len(before[table]) for table in ("outcomes", "tickets", "logs")] == [2 * batches, batches, 2 * batches]
    for number in (0, 5, 7, 8):  # merged or not, a replay adds nothing
        StreamBooker(venue, merged, "2030-01-01", merge_every=2)(_feed(spark, number), number)
    assert _state(spark, merged, batches) == before
    assert {r.ticket_id for r in merged_tickets(spark, merged).collect()} == set(range(6, 6 + batches))
    assert StoredPieces(spark, merged).merged_through == batches - 1
    assert booking_outcomes(spark, merged).count() == 2 * batches


def test_stopped_merge_is_done_by_the_next_run(spark, venue, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "out")
    for number in range(2):
        StreamBooker(venue, out, "2030-01-01", merge_every=2)(_feed(spark, number), number)
    before, reader = _state(spark, out, 1), booking_outcomes(spark, out)
    write, stops = pieces.write_table, []

    def stopping(rows, location, **options):
        step = os.path.basename(location)
        if step not in stops:
            stops.append(step)
            raise RuntimeError("stopped")
        write(rows, location, **options)

    monkeypatch.setattr(pieces, "write_table", stopping)
    for _ in range(4):
        with pytest.raises(RuntimeError):
            StreamBooker(venue, out, "2030-01-01", merge_every=2)(_feed(spark, 2), 2)
        assert _state(spark, out, 1) == before
    StreamBooker(venue, out, "2030-01-01", merge_every=2)(_feed(spark, 2), 2)
    assert stops == ["outcomes", "tickets", "logs", "merges"] and StoredPieces(spark, out).merged_through == 1
    assert _state(spark, out, 1) == before and reader.count() == 4  # also for a reader that started before the merge
    assert len(_state(spark, out, 2)["tickets"]) == 3


def test_merged_tickets_equal_sql(spark, sf001):
    assert assert_same(jobs.compact_stream_tables(spark, sf001), sf001, MERGED_TICKETS_SQL) > 0


def test_no_requests_no_tickets(spark, sf0001, scratch_dir):
    empty = os.path.join(scratch_dir, "feed")
    os.makedirs(empty)
    found = jobs.compact_stream_tables(spark, sf0001, source=empty)
    assert found.collect() == [] and found.columns == ["ticket_id", "request_seq", "client_id", "show_id", "seat_id"]
