import pytest

from stagedoor import jobs
from stagedoor.operators import booking, integrity
from stagedoor.sources import load
from tests.oracle import assert_same

CASES = [
    ("validate_columns", integrity.VALIDATE_COLUMNS_SQL),
    ("duplicate_primary_keys", integrity.DUPLICATE_PRIMARY_KEYS_SQL),
    ("orphan_foreign_keys", integrity.ORPHAN_FOREIGN_KEYS_SQL),
    ("cascade_delete", integrity.CASCADE_DELETE_HALL_13_SQL),
    ("assign_ids", booking.ASSIGN_IDS_SQL),
    ("register_clients", booking.REGISTER_CLIENTS_SQL),
    ("resolve_natural_keys", booking.RESOLVE_NATURAL_KEYS_SQL),
    ("book_tickets_by_id", booking.BOOK_TICKETS_BY_ID_SQL),
    ("book_tickets_by_name", booking.BOOK_TICKETS_BY_NAME_SQL),
    ("audit_log_for_outcomes", booking.AUDIT_LOG_SQL.replace("{as_of}", "2025-06-01 00:00:00")),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same(df, sf001, sql) > 0


def test_larger_tables_are_judged_by_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(load, "ROWS_PER_TASK", 10)
    halls = spark.range(100).selectExpr("id AS hall_id", "'Hall' AS hall_name")
    load.judge_rows("halls", halls, {}).explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_the_guard_shuffles_one_request_per_seat(spark, capsys):
    candidates = spark.createDataFrame(
        [(1, 7, None, None), (2, 7, 3, None), (3, 7, 3, None), (4, 7, 4, None), (5, 7, 4, "client_not_found"), (6, 7, None, None), (8, 8, 4, None), (8, 8, 4, None),
         (None, 9, 1, None)], "request_seq long, show_id long, seat_id long, reason string")
    sold = spark.createDataFrame([(7, 4), (7, 4), (None, 3), (7, None)], "show_id long, seat_id long")
    judged = booking.guard_seats(candidates, sold)
    judged.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(show_id") == 2  # first requests and sold pairs
    assert sorted(((r.request_seq or 0, r.reason) for r in judged.collect()), key=str) == [
        (0, "seat_occupied"), (1, None), (2, None), (3, "seat_occupied"), (4, "seat_occupied"), (5, "client_not_found"), (6, "seat_occupied"), (8, None), (8, None)]


def test_only_accepted_requests_are_sorted_for_their_ids(spark, monkeypatch):
    sorted_rows, assign_ids = [], booking.assign_ids
    monkeypatch.setattr(booking, "assign_ids", lambda rows, *a: (sorted_rows.append(rows.count()), assign_ids(rows, *a))[1])
    outcomes = spark.createDataFrame([(4, None), (2, "seat_occupied"), (3, None), (3, None), (None, None), (None, "name_null")], "request_seq long, reason string")
    issued = booking.issue_ids(outcomes, 10, "new_id")
    assert issued.columns == ["request_seq", "reason", "new_id"]
    assert sorted(((r.new_id or 0, r.request_seq) for r in issued.collect()), key=str) == [(0, 2), (0, None), (11, None), (12, 3), (13, 3), (14, 4)]
    assert sorted_rows == [4]
    assert booking.issue_ids(outcomes.where("reason IS NOT NULL"), 10, "new_id").where("new_id IS NOT NULL").count() == 0
