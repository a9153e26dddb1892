import datetime as dt

from stagedoor.model import SCHEMAS
from stagedoor.operators.sessions import sessionize


def ts(day, hh, mm, ss=0):
    return dt.datetime(2025, 1, day, hh, mm, ss)


def test_session_edges(spark):
    # Request times made up for the test.
    rows = [
        (1, 7, 10, None, ts(1, 23, 50)),
        (2, 7, 11, None, ts(2, 0, 15)),      # 25 minutes later, past midnight: same session
        (3, 7, 10, None, ts(2, 0, 45)),      # exactly 30 minutes later: a new session
        (4, 7, 12, None, ts(2, 1, 14, 59)),  # 29:59 later: same session
        (4, 7, 12, None, ts(2, 1, 14, 59)),  # redelivered request counts once
        (5, None, 10, None, ts(2, 1, 20)),   # no client: left out
        (6, 8, 10, None, ts(3, 9, 0)),
        (7, 7, 10, None, ts(1, 23, 40)),     # arrives late, joins the first session
    ]
    df = spark.createDataFrame(rows, SCHEMAS["ticket_requests"])
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == [
        (7, ts(1, 23, 40), ts(2, 0, 15), 3, 2),
        (7, ts(2, 0, 45), ts(2, 1, 14, 59), 2, 2),
        (8, ts(3, 9, 0), ts(3, 9, 0), 1, 1),
    ]


def test_cutting_sessions_does_not_shuffle_requests_piece_by_piece(spark, capsys):
    sessionize(spark.createDataFrame([], SCHEMAS["ticket_requests"])).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("_local" in line for line in shuffles)
