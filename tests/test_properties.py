"""Laws of the write path, checked against simple one-at-a-time models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagedoor.model import SCHEMAS, Venue
from stagedoor.operators.booking import audit_log, book_by_id
from stagedoor.operators.ids import assign_ids

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

CLIENTS, SHOWS, SEATS = [1, 2, 3], [1, 2], [10, 11, 12]


def _venue(spark, sold):
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])
    return Venue(
        halls=frame("halls", [(1, "Hall")]),
        seat_rows=frame("seat_rows", []),
        seats=frame("seats", [(s, i + 1, 1, 1) for i, s in enumerate(SEATS)]),
        shows=frame("shows", [(s, "T", None, 0, 0, None, None, 0, 1) for s in SHOWS]),
        patrons=frame("patrons", [(c, "N", "S", 30, None) for c in CLIENTS] + [(1, "N", "S", 30, None)]),
        tickets=frame("tickets", [(100 + i, seat, show, 1) for i, (show, seat) in enumerate(sold)]),
    )


def _one_at_a_time(requests, sold):
    """Apply requests in request_seq order, one by one, as the original procedure does."""
    taken = set(sold)
    last = 100 + len(sold) - 1 if sold else 0
    out = {}
    for seq, client, show, seat in sorted({r[0]: r for r in requests}.values()):
        if client not in CLIENTS:
            out[seq] = ("client_not_found", None)
        elif show not in SHOWS:
            out[seq] = ("show_not_found", None)
        elif seat not in SEATS:
            out[seq] = ("seat_not_found", None)
        elif (show, seat) in taken:
            out[seq] = ("seat_occupied", None)
        else:
            taken.add((show, seat))
            last += 1
            out[seq] = (None, last)
    return out


request = st.tuples(st.integers(1, 40), st.sampled_from([None, 1, 2, 3, 9]), st.sampled_from([1, 2, 7]),
                    st.sampled_from([None, 10, 11, 12, 99]))


@SLOW
@given(requests=st.lists(request, max_size=25),
       sold=st.lists(st.tuples(st.sampled_from(SHOWS), st.sampled_from(SEATS)), max_size=4, unique=True),
       parts=st.integers(1, 5))
def test_batch_booking_equals_one_at_a_time(spark, requests, sold, parts):
    # A redelivered request_seq carries identical values.
    requests = list({r[0]: r for r in requests}.values())
    requests = requests + requests[:3]
    df = spark.createDataFrame(requests, "request_seq bigint, client_id bigint, show_id bigint, seat_id bigint")
    got = {r.request_seq: (r.reason, r.ticket_id) for r in book_by_id(df.repartition(parts), _venue(spark, sold),
                                                                      100 + len(sold) - 1 if sold else 0).collect()}
    assert got == _one_at_a_time(requests, sold)


@SLOW
@given(keys=st.lists(st.integers(-10**12, 10**12), unique=True, max_size=60), parts=st.integers(1, 7),
       last=st.integers(0, 10**6))
def test_assign_ids_follow_order_whatever_the_partitioning(spark, keys, parts, last):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = {r.k: r.new_id for r in assign_ids(df, ["k"], last).collect()}
    assert got == {k: last + i + 1 for i, k in enumerate(sorted(keys))}


def test_audit_log_counts_with_and_without_refusals(spark):
    outcomes = spark.createDataFrame(
        [(1, None), (2, "seat_occupied"), (3, "client_not_found"), (4, None)], "request_seq bigint, reason string")
    plain = audit_log(outcomes, "2025-06-01 00:00:00", last_log_id=7).orderBy("log_id").collect()
    assert [r.log_id for r in plain] == [8, 9, 10, 11]
    full = audit_log(outcomes, "2025-06-01 00:00:00", include_rejected=True).orderBy("log_id").collect()
    assert [r.action for r in full] == [
        "Attempt to add new ticket.", "New ticket added.",
        "Attempt to add new ticket.", "Ticket addition failed due to seat occupancy error.",
        "Attempt to add new ticket.", "New ticket added."]
    assert full[0].action_time == full[-1].action_time
    assert outcomes.where(F.col("reason").isNull()).count() * 2 == len(plain)
