"""Times of day given as text, exact-text grouping, and ids of quarantined rows."""

import os

from pyspark.sql import functions as F

from stagedoor.plans import reports
from stagedoor.sources.load import load_venue_tables
from stagedoor.sources.store import last_issued_id
from stagedoor.sources.tables import read_table, read_venue
from tests.seed_fixture import seed_rows, write_seed


def test_times_of_day_may_be_text(spark, scratch_dir):
    # Start times made up for the test, the last two of them wrong on purpose.
    rows = [(1, "18:00"), (2, "09:30:15"), (3, "64800"), (4, None), (5, "25:00"), (6, "late")]
    shows = read_venue(spark, write_seed(spark, scratch_dir)).shows.drop("show_id", "beginning").limit(1)
    shows.crossJoin(spark.createDataFrame(rows, "show_id long, beginning string")).write.parquet(
        os.path.join(scratch_dir, "text", "shows.parquet"))
    got = {r.show_id: r.beginning for r in read_table(spark, os.path.join(scratch_dir, "text"), "shows").collect()}
    assert got == {1: 64_800, 2: 34_215, 3: 64_800, 4: None, 5: None, 6: None}


def test_titles_grouped_under_both_collations(spark, scratch_dir):
    v = read_venue(spark, write_seed(spark, scratch_dir))
    loud = F.when(F.col("show_id") == 2, "TIDE").otherwise(F.col("show_name"))
    v = v.with_table("shows", v.shows.withColumn("show_name", loud))
    assert {tuple(r) for r in reports.tickets_per_show(v).collect()} == {("TIDE", 3), ("Ember", 2), ("Quill", 1)}
    exact = reports.tickets_per_show(v, collation="UTF8_BINARY")
    assert {tuple(r) for r in exact.collect()} == {("Tide", 2), ("TIDE", 1), ("Ember", 2), ("Quill", 1)}


def test_id_of_a_quarantined_row_is_not_issued_again(spark, scratch_dir):
    rows = seed_rows()
    rows["patrons"].append((9, "Ed", "Pike", 40, None))  # made up, without its email on purpose
    out = os.path.join(scratch_dir, "out")
    summary = {r.table_name: r.rows_rejected
               for r in load_venue_tables(spark, write_seed(spark, scratch_dir, rows), out).collect()}
    assert summary["patrons"] == 1
    assert last_issued_id(spark, out, "patrons") == 9
