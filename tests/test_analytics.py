import pytest

from stagedoor import jobs
from stagedoor.plans import clients, demand, occupancy, quality, revenue
from tests.oracle import assert_same

AS_OF_DATE = "2025-06-01"

CASES = [
    ("double_booked_seats", quality.DOUBLE_BOOKED_SEATS_SQL, False),
    ("wrong_hall_tickets", quality.WRONG_HALL_TICKETS_SQL, False),
    ("namesake_clients", quality.NAMESAKE_CLIENTS_SQL, False),
    ("shared_email_clients", quality.SHARED_EMAIL_CLIENTS_SQL, False),
    ("ambiguous_show_keys", quality.AMBIGUOUS_SHOW_KEYS_SQL, False),
    ("title_spelling_variants", quality.TITLE_SPELLING_VARIANTS_SQL, False),
    ("seat_count_mismatches", quality.SEAT_COUNT_MISMATCHES_SQL, False),
    ("unsold_performances", quality.UNSOLD_PERFORMANCES_SQL, False),
    ("hall_schedule_conflicts", quality.HALL_SCHEDULE_CONFLICTS_SQL, False),
    ("duplicate_registration_candidates", quality.DUPLICATE_REGISTRATION_CANDIDATES_SQL, False),
    ("show_occupancy_rate", occupancy.SHOW_OCCUPANCY_RATE_SQL, False),
    ("hall_utilization_by_month", occupancy.HALL_UTILIZATION_BY_MONTH_SQL, False),
    ("weekday_slot_occupancy", occupancy.WEEKDAY_SLOT_OCCUPANCY_SQL, False),
    ("price_tier_occupancy", occupancy.PRICE_TIER_OCCUPANCY_SQL, False),
    ("sold_out_performances", occupancy.SOLD_OUT_PERFORMANCES_SQL, False),
    ("free_seats_per_show", occupancy.FREE_SEATS_PER_SHOW_SQL, False),
    ("free_seat_blocks", occupancy.FREE_SEAT_BLOCKS_SQL, False),
    ("show_demand_vs_capacity", occupancy.SHOW_DEMAND_VS_CAPACITY_SQL, False),
    ("hall_layout_summary", occupancy.HALL_LAYOUT_SUMMARY_SQL, False),
    ("seat_sell_through", occupancy.SEAT_SELL_THROUGH_SQL, False),
    ("revenue_by_show_date", revenue.REVENUE_BY_SHOW_DATE_SQL, False),
    ("revenue_by_hall", revenue.REVENUE_BY_HALL_SQL, False),
    ("cumulative_revenue", revenue.CUMULATIVE_REVENUE_SQL, False),
    ("revenue_rollup", revenue.REVENUE_ROLLUP_SQL, False),
    ("monthly_title_rank", revenue.MONTHLY_TITLE_RANK_SQL, False),
    ("top_clients_by_spend", revenue.TOP_CLIENTS_BY_SPEND_SQL, True),
    ("ticket_fact_table", revenue.TICKET_FACT_TABLE_SQL, False),
    ("booking_rejection_summary", demand.BOOKING_REJECTION_SUMMARY_SQL, False),
    ("client_request_success", demand.CLIENT_REQUEST_SUCCESS_SQL, False),
    ("booking_lead_time", demand.BOOKING_LEAD_TIME_SQL, False),
    ("out_of_order_requests", demand.OUT_OF_ORDER_REQUESTS_SQL, False),
    ("seat_contention", demand.SEAT_CONTENTION_SQL, False),
    ("request_cohort_retention", demand.REQUEST_COHORT_RETENTION_SQL, False),
    ("client_ticket_history", clients.CLIENT_TICKET_HISTORY_SQL, False),
    ("repeat_buyers", clients.REPEAT_BUYERS_SQL, False),
    ("buyer_age_profile_by_title", clients.BUYER_AGE_PROFILE_BY_TITLE_SQL, False),
    ("performance_length_by_title", clients.PERFORMANCE_LENGTH_BY_TITLE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_sql(spark, sf001, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same(df, sf001, sql.format(as_of_date=AS_OF_DATE), ordered=ordered) > 0
