import os

import pytest
from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.operators.integrity import KeyCollision
from stagedoor.plans import reports
from tests.oracle import assert_same, duck_rows


def test_load_venue_tables_counts_add_up(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "db")
    summary = {r.table_name: r for r in jobs.load_venue_tables(spark, sf001, out=out).collect()}
    assert list(summary) == ["halls", "seat_rows", "shows", "seats", "patrons", "tickets"]
    for name, row in summary.items():
        _, [(distinct,)] = duck_rows(sf001, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})")
        _, [(raw,)] = duck_rows(sf001, f"SELECT count(*) FROM {name}")
        assert row.rows_read == raw
        assert row.rows_loaded + row.rows_rejected == distinct
    loaded = {n: spark.read.parquet(os.path.join(out, n)) for n in summary}
    # Loaded tables carry no nulls, no repeated keys and no orphans.
    for name, df in loaded.items():
        key = df.columns[0]
        assert df.count() == df.select(key).distinct().count()
        assert df.dropna().count() == df.count()
    assert loaded["tickets"].join(loaded["patrons"], "client_id", "left_anti").count() == 0
    assert loaded["tickets"].join(loaded["shows"], "show_id", "left_anti").count() == 0
    assert loaded["seats"].join(loaded["halls"], "hall_id", "left_anti").count() == 0
    assert summary["tickets"].rows_rejected > 0
    reasons = spark.read.parquet(os.path.join(out, "quarantine", "tickets")).select("reason").distinct()
    assert {r.reason for r in reasons.collect()} >= {"client_id_null"}


def test_cascade_delete_leaves_no_orphans(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "after")
    deleted = jobs.cascade_delete(spark, sf001, "halls", [13], out=out)
    assert deleted.where(F.col("table_name") == "halls").count() == 1
    tables = {n: spark.read.parquet(os.path.join(out, n)) for n in ["halls", "shows", "seats", "tickets"]}
    assert tables["shows"].where(F.col("hall_id") == 13).count() == 0
    gone_shows = deleted.where(F.col("table_name") == "shows").select(F.col("id").alias("show_id"))
    assert tables["tickets"].join(gone_shows, "show_id", "left_semi").count() == 0
    before = spark.read.parquet(os.path.join(sf001, "tickets.parquet")).count()
    removed = spark.read.parquet(os.path.join(sf001, "tickets.parquet")).join(
        deleted.where(F.col("table_name") == "tickets").select(F.col("id").alias("ticket_id")), "ticket_id",
        "left_semi").count()
    assert tables["tickets"].count() == before - removed


def test_cascade_update_keeps_reports(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "moved")
    changes = jobs.cascade_update(spark, sf001, "halls", {2: 2002, 13: 1013}, out=out)
    assert changes.where((F.col("table_name") == "halls") & (F.col("id") == 2002)).count() == 1
    _, [(n_shows,)] = duck_rows(sf001, "SELECT count(*) FROM shows WHERE hall_id IN (2, 13)")
    assert changes.where(F.col("table_name") == "shows").count() == n_shows
    # Reports over the updated tables equal those over the original ones.
    moved = os.path.join(scratch_dir, "moved_files")
    os.makedirs(moved)
    for name in ["halls", "seat_rows", "seats", "shows", "patrons", "tickets"]:
        spark.read.parquet(os.path.join(out, name)).coalesce(1).write.parquet(os.path.join(moved, f"{name}.parquet"))
    assert_same(jobs.show_income(spark, moved), sf001, reports.SHOW_INCOME_SQL, ordered=True)
    assert_same(jobs.seat_price_list(spark, moved), sf001, reports.SEAT_PRICE_LIST_SQL)


def test_cascade_update_refuses_collisions(spark, sf001, scratch_dir):
    refused = jobs.cascade_update(spark, sf001, "halls", {2: 3}, out=os.path.join(scratch_dir, "x"))
    assert refused.count() == 0
    assert os.path.exists(os.path.join(scratch_dir, "x", "refusal"))
    with pytest.raises(KeyCollision):
        jobs.cascade_update(spark, sf001, "halls", {2: 4000, 5: 4000}, out=os.path.join(scratch_dir, "y"),
                            on_collision="raise")


def test_report_suite_writes_every_report(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "suite")
    result = {r.report_name: r.rows for r in jobs.report_suite_run(spark, sf001, out=out).collect()}
    assert len(result) == 11
    for name in ["show_income", "client_spend", "seat_price_list"]:
        assert result[name] == getattr(jobs, name)(spark, sf001).count()
    written = spark.read.parquet(os.path.join(out, "show_income")).orderBy("position")
    _, expected = duck_rows(sf001, reports.SHOW_INCOME_SQL)
    assert [r.show_name for r in written.collect()] == [e[1] for e in expected]


def test_register_clients_appends_new_clients(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "reg")
    outcomes = jobs.register_clients(spark, sf001, out=out)
    accepted = outcomes.where(F.col("status") == "accepted").count()
    assert spark.read.parquet(os.path.join(out, "patrons")).count() == accepted
    last = spark.read.parquet(os.path.join(out, "last_ids")).where(F.col("table_name") == "patrons").first().last_id
    assert last == outcomes.agg(F.max("client_id")).first()[0]

