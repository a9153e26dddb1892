import os
import shutil

from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.operators import booking
from stagedoor.sources.tables import read_table
from tests.oracle import assert_same


def _split(spark, folder, target, pieces):
    """Write the request feed as ``pieces`` folders in arrival order, one per micro-batch."""
    reqs = read_table(spark, folder, "ticket_requests").withColumn("_row", F.monotonically_increasing_id())
    bounds = reqs.approxQuantile("request_seq", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = reqs
        if edges[i] is not None:
            part = part.where(F.col("request_seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("request_seq") <= edges[i + 1])
        part.drop("_row").coalesce(1).write.parquet(os.path.join(target, f"part{i:03d}"))
    return [os.path.join(target, f"part{i:03d}") for i in range(pieces)]


def test_stream_equals_batch_guard(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    df = jobs.stream_bookings(spark, sf001, out=out)
    assert assert_same(df, sf001, booking.BOOK_TICKETS_BY_ID_SQL) > 0


def test_micro_batches_restart_and_replay(spark, sf001, scratch_dir):
    pieces = _split(spark, sf001, os.path.join(scratch_dir, "pieces"), 4)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch_dir, "out")

    def arrive(i):
        src = [f for f in os.listdir(pieces[i]) if f.endswith(".parquet")][0]
        dst = os.path.join(feed, f"{i:03d}.parquet")
        shutil.copy(os.path.join(pieces[i], src), dst)
        # The file source orders files by modification time.
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))

    # Half the feed, a stop, then the rest: the restart resumes where it left off.
    arrive(0)
    arrive(1)
    first = jobs.stream_bookings(spark, sf001, out=out, source=feed, max_files_per_trigger=1)
    done_first = first.count()
    arrive(2)
    arrive(3)
    jobs.stream_bookings(spark, sf001, out=out, source=feed, max_files_per_trigger=1)
    # Forget the last commit so that the last micro-batch runs again.
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = jobs.stream_bookings(spark, sf001, out=out, source=feed, max_files_per_trigger=1)
    assert 0 < done_first < again.count()
    assert_same(again, sf001, booking.BOOK_TICKETS_BY_ID_SQL)
    tickets = spark.read.parquet(os.path.join(out, "tickets"))
    assert tickets.count() == tickets.select("ticket_id").distinct().count()
    assert tickets.select("show_id", "seat_id").distinct().count() == tickets.count()
    logs = spark.read.parquet(os.path.join(out, "logs"))
    assert logs.count() == 2 * tickets.count() == logs.select("log_id").distinct().count()


def test_stream_may_start_with_refused_requests_only(spark, scratch_dir):
    """Made-up requests: the first micro-batch comes from an unknown buyer."""
    import datetime as dt
    import os

    from stagedoor.model import SCHEMAS
    from stagedoor.sources.tables import read_venue
    from stagedoor.streaming.bookings import StreamBooker
    from tests.seed_fixture import write_seed

    booker = StreamBooker(read_venue(spark, write_seed(spark, os.path.join(scratch_dir, "venue"))), os.path.join(scratch_dir, "out"))
    for number, request in enumerate([(1, 99, 4, 3), (2, 2, 4, 3), (3, 3, 4, 3)]):
        booker(spark.createDataFrame([(*request, dt.datetime(2030, 1, 1))], SCHEMAS["ticket_requests"]), number)
    got = {r.request_seq: (r.status, r.ticket_id) for r in spark.read.parquet(os.path.join(scratch_dir, "out", "outcomes")).collect()}
    assert got == {1: ("rejected", None), 2: ("accepted", 6), 3: ("rejected", None)}


def test_restart_after_a_stop_before_any_write(spark, scratch_dir, monkeypatch):
    """Made-up requests; the first two micro-batches stop once before each of their writes."""
    import datetime as dt

    from stagedoor.model import SCHEMAS
    from stagedoor.sources.tables import read_venue
    from stagedoor.streaming import bookings
    from tests.seed_fixture import write_seed

    venue = read_venue(spark, write_seed(spark, os.path.join(scratch_dir, "venue")))
    batches = [[(1, 2, 4, 3), (2, 99, 4, 1)], [(3, 3, 4, 3), (4, 3, 4, 4), (1, 2, 4, 3)]]
    write, stops = bookings.replace_partitions, []

    def stopping(rows, location, keys):
        step = (number, os.path.basename(location))
        if step not in stops:
            stops.append(step)
            raise RuntimeError("stopped")
        write(rows, location, keys)

    monkeypatch.setattr(bookings, "replace_partitions", stopping)
    out = os.path.join(scratch_dir, "out")
    for number, rows in enumerate(batches):
        feed = spark.createDataFrame([(*row, dt.datetime(2030, 1, 1)) for row in rows], SCHEMAS["ticket_requests"])
        while True:
            try:
                bookings.StreamBooker(venue, out)(feed, number)
                break
            except RuntimeError:
                pass
    assert len(stops) == 8
    got = {r.request_seq: (r.reason, r.ticket_id) for r in bookings.booking_outcomes(spark, out).collect()}
    assert got == {1: (None, 6), 2: ("client_not_found", None), 3: ("seat_occupied", None), 4: (None, 7)}
    assert sorted(r.log_id for r in spark.read.parquet(os.path.join(out, "logs")).collect()) == [1, 2, 3, 4]


def test_feeds_without_requests_give_no_rows(spark, sf0001, scratch_dir):
    empty = os.path.join(scratch_dir, "feed")
    os.makedirs(empty)
    for name, columns in (("stream_bookings", 4), ("stream_dedup_requests", 5), ("stream_requests_hourly", 4),
                          ("stream_show_demand_sliding", 3), ("stream_client_sessions", 5)):
        found = getattr(jobs, name)(spark, sf0001, out=os.path.join(scratch_dir, name), source=empty)
        assert found.collect() == [] and len(found.columns) == columns
