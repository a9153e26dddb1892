import pytest

from stagedoor import jobs
from stagedoor.plans import reports
from tests.oracle import assert_same

AS_OF_DATE = "2025-06-01"

CASES = [
    ("upcoming_show_capacity", reports.UPCOMING_SHOW_CAPACITY_SQL, True),
    ("seat_price_list", reports.SEAT_PRICE_LIST_SQL, False),
    ("upcoming_ticket_details", reports.UPCOMING_TICKET_DETAILS_SQL, False),
    ("seat_occupancy", reports.SEAT_OCCUPANCY_SQL, False),
    ("tickets_per_show", reports.TICKETS_PER_SHOW_SQL, False),
    ("tickets_per_client", reports.TICKETS_PER_CLIENT_SQL, True),
    ("young_clients_by_age", reports.YOUNG_CLIENTS_BY_AGE_SQL, False),
    ("client_spend", reports.CLIENT_SPEND_SQL, True),
    ("show_income", reports.SHOW_INCOME_SQL, True),
    ("email_domain_counts", reports.EMAIL_DOMAIN_COUNTS_SQL, False),
    ("tickets_for_show", reports.TICKETS_FOR_SHOW_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf001)
    n = assert_same(df, sf001, sql.format(as_of_date=AS_OF_DATE), ordered=ordered)
    assert n > 0
