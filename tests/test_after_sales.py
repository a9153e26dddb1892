"""Price history, recommendations, waiting lists, merged clients and audit checks."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from stagedoor import jobs
from stagedoor.model import SCHEMAS, Venue
from stagedoor.operators.booking import LOG_ATTEMPT, LOG_SUCCESS
from stagedoor.operators.ids import number_within
from stagedoor.operators.merging import MERGE_DUPLICATE_CLIENTS_SQL
from stagedoor.plans.audit import AUDIT_LOG_INTEGRITY_SQL, AUDIT_TRAIL_GAPS_SQL, audit_log_integrity
from stagedoor.plans.conflicts import CLASHING_TICKETS_SQL, HALL_PATH_DISAGREEMENT_SQL
from stagedoor.plans.pricing import PRICE_CHANGE_EFFECT_SQL, TICKET_PRICE_HISTORY_SQL
from stagedoor.plans.recommendations import TITLE_RECOMMENDATIONS_SQL, common_buyers
from stagedoor.plans.waitlist import WAITLIST_OFFERS_SQL, waitlist_offers
from tests.oracle import assert_same
from tests.seed_fixture import seed_rows, write_seed


@pytest.mark.parametrize("name, sql", [
    ("ticket_price_history", TICKET_PRICE_HISTORY_SQL), ("title_recommendations", TITLE_RECOMMENDATIONS_SQL),
    ("waitlist_offers", WAITLIST_OFFERS_SQL), ("merge_duplicate_clients", MERGE_DUPLICATE_CLIENTS_SQL),
    ("audit_log_integrity", AUDIT_LOG_INTEGRITY_SQL), ("audit_trail_gaps", AUDIT_TRAIL_GAPS_SQL),
    ("price_change_effect", PRICE_CHANGE_EFFECT_SQL), ("clashing_tickets", CLASHING_TICKETS_SQL),
    ("hall_path_disagreement", HALL_PATH_DISAGREEMENT_SQL.replace("{as_of}", "2025-06-01 00:00:00"))])
def test_jobs_equal_sql(spark, sf001, name, sql):
    assert assert_same(getattr(jobs, name)(spark, sf001), sf001, sql) > 0


def test_price_at_the_moment_of_sale(spark, scratch_dir):
    at = lambda day, second=0: dt.datetime(2029, 1, day, 10, 0, second)
    folder = write_seed(spark, scratch_dir, {
        **seed_rows(),
        "ticket_sales": [(1, at(5)), (2, at(5, 1)), (3, at(1)), (4, at(31)), (77, at(2))],  # none for ticket 5
        "row_prices": [(1, 1, Decimal("10.00"), at(5)), (2, 1, Decimal("11.00"), at(5)), (3, 1, Decimal("12.00"), at(5, 1)),
                       (4, 2, Decimal("7.00"), dt.datetime(2027, 3, 1)), (5, 3, Decimal("9.00"), at(2))],
    })
    found = {r.show_id: (r.tickets, r.without_history, r.income_at_sale, r.income_now) for r in jobs.ticket_price_history(spark, folder).collect()}
    money = Decimal
    assert found == {1: (2, 0, money("18.00"), money("65.00")), 2: (1, 1, money("30.00"), money("30.00")),
                     3: (2, 1, money("47.00"), money("65.00"))}


def test_a_buyer_of_everything_is_paired_in_blocks(spark):
    bought = spark.createDataFrame([(1, t) for t in range(40)] + [(2, 0), (2, 5), (3, 7)], "client_id long, title_id long")
    pairs = {(r.title_id, r.other_id): r.common_buyers for r in common_buyers(bought, block_titles=7).collect()}
    assert pairs == {(a, b): 2 if {a, b} == {0, 5} else 1 for a in range(40) for b in range(40) if a != b}


def test_large_groups_are_numbered_across_tasks(spark):
    rows = spark.createDataFrame([(1 if i % 10 else i, i) for i in range(500)], "show_id long, request_seq long").repartition(7)
    found = number_within(rows, "show_id", "request_seq", "n").collect()
    for show in {r.show_id for r in found}:
        own = sorted((r.request_seq, r.n) for r in found if r.show_id == show)
        assert [n for _, n in own] == list(range(1, len(own) + 1))


def test_a_large_group_is_joined_in_parts(spark, capsys):
    rows = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 7), (None, 8)], "show_id long, request_seq long")
    numbered = number_within(rows, "show_id", "request_seq", "n")
    numbered.explain()
    assert re.search(r"Exchange hashpartitioning\(_part#\w+, show_id", capsys.readouterr().out)
    assert {tuple(r) for r in numbered.collect()} == {(1, i, i + 1) for i in range(40)} | {(2, 7, 1)}  # a row without a group has no number


def test_waiting_requests_get_free_seats_without_another_shuffle(spark, capsys):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    shows = [(s, "T", None, 0, 0, None, None, 0, hall) for s, hall in [(1, 1), (2, 1), (2, 1), (3, 2), (4, 3)]]  # one performance is listed twice
    seats = [(12, 3, 1, 1), (10, 1, 1, 1), (11, 2, 1, 1), (None, 4, 1, 2), (20, 1, 1, 2)]
    v = Venue(frame("halls", []), frame("seat_rows", []), frame("seats", seats), frame("shows", shows), frame("patrons", []), frame("tickets", [(1, 10, 1, 5), (1, 10, 1, 5)]))
    outcomes = [(1, 5, 1, 11, "accepted", None), (2, 5, 1, 12, "rejected", "seat_not_found")]
    outcomes += [(10 * show + n, None if n == 1 else 5, show, 10, "rejected", "seat_occupied") for show in (1, 2, 3, 4, 9) for n in (3, 1, 2)]
    offers = waitlist_offers(v, spark.createDataFrame(outcomes, "request_seq long, client_id long, show_id long, seat_id long, status string, reason string"))
    offers.explain()
    found = {}
    for r in offers.orderBy("request_seq").collect():
        assert (r.wait_rank, r.client_id) == (r.request_seq % 10, None if r.request_seq % 10 == 1 else 5)
        found.setdefault(r.show_id, []).append(r.offered_seat_id)
    assert found == {1: [12, None, None], 2: [10, 10, 11], 3: [None, 20, None], 4: [None] * 3, 9: [None] * 3}
    assert "wait_rank" not in "".join(line for line in capsys.readouterr().out.splitlines() if "Exchange" in line)


def test_merged_clients_leave_no_duplicates(spark, scratch_dir):
    rows = seed_rows()
    rows["patrons"] += [(9, "ANA", "Réed", 40, "ana@reef.test"), (9, "ANA", "Réed", 40, "ana@reef.test"), (10, "Ana", "Reed", 1, None), (11, "Ana ", "Reed", 1, "ana@reef.test")]
    rows["tickets"] += [(6, 2, 4, 9), (6, 2, 4, 9), (7, 3, 4, None)]
    folder, out = write_seed(spark, os.path.join(scratch_dir, "venue"), rows), os.path.join(scratch_dir, "merged")
    assert [tuple(r) for r in jobs.merge_duplicate_clients(spark, folder, out).collect()] == [(9, 1, 1)]
    read = lambda name: spark.read.parquet(os.path.join(out, f"{name}.parquet"))
    assert sorted(r.client_id for r in read("patrons").collect()) == [1, 2, 3, 4, 10, 11]
    assert {(r.ticket_id, r.client_id) for r in read("tickets").collect()} == {(1, 1), (2, 2), (3, 1), (4, 3), (5, 2), (6, 1), (7, None)}
    again = {**rows, "patrons": [tuple(r) for r in read("patrons").collect()], "tickets": [tuple(r) for r in read("tickets").collect()]}
    assert jobs.merge_duplicate_clients(spark, write_seed(spark, os.path.join(scratch_dir, "again"), again)).collect() == []


@pytest.mark.parametrize("slice_rows", [1, 3, 100])
def test_log_neighbours_are_found_across_slices(spark, slice_rows):
    at = dt.datetime(2030, 1, 1)
    rows = [(10 * i, LOG_ATTEMPT if i % 2 == 0 else LOG_SUCCESS, at + dt.timedelta(seconds=i // 2)) for i in range(20)]
    clean = spark.createDataFrame(rows, SCHEMAS["logs"]).repartition(6)
    assert audit_log_integrity(clean, slice_rows).collect() == []
    rows[6] = (60, None, None)
    rows[12] = (120, "attempt", at)
    del rows[17]
    found = sorted(map(tuple, audit_log_integrity(spark.createDataFrame(rows + rows[:3], SCHEMAS["logs"]), slice_rows).collect()))
    assert found == [(60, "null_action"), (60, "null_time"), (70, "no_attempt"), (120, "time_goes_back"), (120, "unknown_action"),
                     (130, "no_attempt"), (160, "no_outcome")]


def test_performances_clash_across_midnight_but_not_at_their_borders(spark, scratch_dir):
    rows = seed_rows()
    show = lambda i, day, start, end: (i, "Tide", dt.date(2030, 5, day), start, end, None, None, 0, 1)
    rows["shows"] = [show(1, 1, 80_000, 3_600), show(2, 2, 3_599, 7_000), show(3, 2, 7_000, 9_000), show(4, 2, 8_000, 8_000), show(5, 3, 8_000, 9_000)]
    rows["tickets"] = [(i, i, s, c) for i, (s, c) in enumerate([(1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (5, 1), (1, 2), (3, 2), (3, 3), (4, 3), (1, None), (2, None)])]
    rows["tickets"] += rows["tickets"][:1]
    assert [tuple(r) for r in jobs.clashing_tickets(spark, write_seed(spark, scratch_dir, rows)).collect()] == [(1, 5, 2, 3)]
