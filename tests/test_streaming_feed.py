import datetime as dt
import os
import shutil
from collections import Counter

import pytest

from stagedoor import jobs
from stagedoor.operators.sessions import STREAM_CLIENT_SESSIONS_SQL
from stagedoor.streaming import feed
from tests.oracle import assert_same
from tests.test_streaming_bookings import _split

CASES = [
    ("stream_dedup_requests", feed.STREAM_DEDUP_REQUESTS_SQL),
    ("stream_requests_hourly", feed.STREAM_REQUESTS_HOURLY_SQL),
    ("stream_show_demand_sliding", feed.STREAM_SHOW_DEMAND_SLIDING_SQL),
    ("stream_client_sessions", STREAM_CLIENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_stream_in_pieces_matches_sql(spark, sf001, scratch_dir, name, sql):
    # Three micro-batches of the feed, plus the whole feed again as a fourth
    # (every row redelivered): the result must not change.
    pieces = _split(spark, sf001, os.path.join(scratch_dir, "pieces"), 3)
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    files = []
    for i, piece in enumerate(pieces):
        files.append(os.path.join(piece, [f for f in os.listdir(piece) if f.endswith(".parquet")][0]))
    files.append(os.path.join(sf001, "ticket_requests.parquet"))
    for i, src in enumerate(files):
        dst = os.path.join(feed_dir, f"{i:03d}.parquet")
        shutil.copy(src, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    df = getattr(jobs, name)(spark, sf001, out=os.path.join(scratch_dir, "out"), source=feed_dir,
                             max_files_per_trigger=1)
    assert assert_same(df, sf001, sql) > 0


def test_late_request_rewrites_only_its_own_hour(spark, scratch_dir):
    def batch(*rows):
        found = spark.createDataFrame(rows, "request_seq long, client_id long, show_id long, seat_id long, at string")
        return found.select("request_seq", "client_id", "show_id", "seat_id", found["at"].cast("timestamp_ntz").alias("requested_at"))

    handler = feed.HourlyCounts(scratch_dir)
    handler(batch((1, 7, 1, 1, "2025-03-01 10:05:00"), (2, 7, 1, 2, "2025-03-01 11:00:00"), (3, None, 1, 3, None)), 0)
    late = batch((4, 8, 1, 4, "2025-03-01 10:59:59"), (2, 7, 1, 2, "2025-03-01 11:00:00"))
    for _ in range(2):  # the second time as a replay
        handler(late, 1)
    written = spark.read.parquet(handler.result)
    assert [r.requests for r in written.where("batch_id = 1").collect()] == [2]
    result = feed.read_result(spark, handler.result, ["window_start", "requests", "clients"], "window_start")
    assert sorted((r.window_start.hour, r.requests, r.clients) for r in result.collect()) == [(10, 2, 2), (11, 1, 1)]


def test_sliding_counts_shuffle_counts_not_windows(spark, sf0001, capsys):
    requests = jobs.read_table(spark, sf0001, "ticket_requests")
    feed.sliding_demand(requests).explain()
    plan = capsys.readouterr().out
    # Once by performance and quarter hour, once by performance; the four windows are added up in place.
    assert plan.count("Exchange hashpartitioning") == 2


def test_no_task_gathers_all_windows_of_its_performances(spark, capsys):
    quarters = [(1, 0), (1, 0), (1, 1), (1, 5), (1, 8), (2, -2), (2, 40), (None, 3), (None, 6), (3, None)]
    at = lambda q: None if q is None else dt.datetime(2025, 3, 1) + dt.timedelta(minutes=15 * q, seconds=7)
    rows = spark.createDataFrame([(show, at(q)) for show, q in quarters], "show_id long, requested_at timestamp_ntz")
    found = feed.sliding_demand(rows.where("requested_at IS NOT NULL"))
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out.partition("Generate")[0]  # windows are complete as soon as they are listed
    first = (dt.date(2025, 3, 1) - dt.date(1970, 1, 1)).days * 96
    expected = Counter((show, first + q - k) for show, q in quarters if q is not None for k in range(4))
    assert Counter({(r.show_id, r.slot): r.requests for r in found.collect()}) == expected
    assert found.count() == len(expected)
