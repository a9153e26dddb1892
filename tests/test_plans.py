"""Physical-plan checks: pushed filters, pruned columns, no pair explosions, no Python rows."""

import contextlib
import glob
import io
import os

import pytest

from stagedoor import jobs
from stagedoor.operators import integrity
from stagedoor.operators.booking import id_lookup_failures
from stagedoor.plans import reports
from stagedoor.plans.demand import unique_requests
from stagedoor.plans.revenue import ticket_facts, write_ticket_facts
from stagedoor.sources.tables import read_table, read_venue

REPORT_JOBS = [
    "upcoming_show_capacity", "seat_price_list", "upcoming_ticket_details", "seat_occupancy", "tickets_per_show",
    "tickets_per_client", "young_clients_by_age", "client_spend", "show_income", "email_domain_counts",
    "double_booked_seats", "wrong_hall_tickets", "show_occupancy_rate", "hall_utilization_by_month",
    "price_tier_occupancy", "free_seats_per_show", "free_seat_blocks", "revenue_by_hall", "revenue_rollup",
    "monthly_title_rank", "top_clients_by_spend", "seat_contention", "hall_schedule_conflicts",
    "resolve_natural_keys", "booking_lead_time", "repeat_buyers",
]


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_cartesian_product_or_python_rows(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_upcoming_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.upcoming_show_capacity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(show_date), GreaterThan(show_date,2025-06-01)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.show_income(spark, sf0001))
    assert "ReadSchema: struct<ticket_id:bigint,seat_id:bigint,show_id:bigint>" in text
    assert "client_id" not in text


def test_titles_are_grouped_after_reduction(spark, sf0001):
    # The collated (sort-based) aggregate runs above the per-performance hash aggregate.
    text = plan_text(jobs.show_income(spark, sf0001), "simple")
    assert text.index("SortAggregate") < text.index("HashAggregate(keys=[show_id")


@contextlib.contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_age_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.young_clients_by_age(spark, sf0001))
    assert "LessThanOrEqual(age,18)" in text


def test_tickets_are_narrowed_to_the_show_before_copies_are_removed(spark, sf0001):
    v = read_venue(spark, sf0001)
    lines = plan_text(reports.tickets_for_show(v, "Any title", "2025-06-01"), "simple").splitlines()
    # A plan prints its last step first: the semi join stands below the de-duplication.
    copies = [i for i, line in enumerate(lines) if "HashAggregate(keys=[" in line and "ticket_id" in line]
    narrowed = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    assert copies and narrowed and max(copies) < min(narrowed)


def test_hot_show_is_split_in_the_request_lookup(spark, sf001):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "32"}
    with settings(spark, low):
        requests = unique_requests(read_table(spark, sf001, "ticket_requests")).select(
            "request_seq", "client_id", "show_id", "seat_id")
        judged = id_lookup_failures(requests, read_venue(spark, sf001))
        assert len(judged.collect()) == requests.count()
        assert "skew=true" in plan_text(judged, "simple")


def test_large_month_is_written_by_several_tasks(spark, sf001, scratch_dir):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                          "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_ticket_facts(ticket_facts(read_venue(spark, sf001)), scratch_dir)
    files = [len(glob.glob(os.path.join(month, "*.parquet"))) for month in glob.glob(f"{scratch_dir}/year=*/month=*")]
    assert max(files) > 1


@pytest.mark.parametrize("name", ["booking_lead_time", "repeat_buyers", "buyer_age_profile_by_title"])
def test_large_tables_are_grouped_by_numbers_before_text(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001), "simple")
    for line in text.splitlines():
        if "Aggregate(keys=[" in line:
            keys = line.split("keys=[", 1)[1].split("]", 1)[0]
            assert not ("collate" in keys.lower() and "client_id" in keys), line


def test_copies_are_removed_from_findings_not_from_tables(spark, sf0001):
    v = read_venue(spark, sf0001)
    changes, _ = integrity.cascade_update(v, "seats", {1: 100_001})
    for found, finding in ((integrity.orphan_foreign_keys(v), "LeftAnti"), (integrity.validate_columns(v), "Generate"), (changes, "HashJoin")):
        text = plan_text(found, "simple")
        assert "HashAggregate" in text[:text.rindex(finding)] and "HashAggregate" not in text[text.rindex(finding):]
