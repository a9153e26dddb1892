"""Importing a typed programme, and the report groups that exact text would split."""

import datetime as dt
import os

import pytest

from stagedoor import jobs
from stagedoor.plans.spellings import EXACT_TEXT_REPORT_CHANGES_SQL
from stagedoor.sources.runs import RunStore
from tests.oracle import assert_same
from tests.seed_fixture import seed_rows, write_seed

LINE = "line_id long, show_name string, show_date string, beginning string, ending string, author string, director string, breaks tinyint, hall_id long"


def _lines(spark, typed):
    return spark.createDataFrame([(i, "Tide", *texts, None, "P. Orr", 1, 2) for i, texts in typed], LINE)


def test_typed_lines_become_performances_once(spark, scratch_dir):
    """Made-up lines, some of them deliberately unreadable."""
    folder, out = write_seed(spark, os.path.join(scratch_dir, "venue")), os.path.join(scratch_dir, "store")
    typed = [(9, ("2031-01-02", "19:30", "21:00:05")), (3, ("2031-01-01", " 0:00 ", "23:59:59")), (4, ("2031-02-29", "19:30", "21:00")),
             (5, ("2031-01-01", "TBA", "21:00")), (6, ("2031-01-01", "1930", "21:00")), (7, ("2031", "TBA", None)), (8, ("2031-01-01", "19:30", "24:00"))]
    day, other = dt.date(2031, 1, 1), dt.date(2031, 1, 2)
    expected = [(3, "accepted", None, 5, day, 0, 86_399), (4, "rejected", "bad_date", None, None, 70_200, 75_600),
                (5, "rejected", "bad_time", None, day, None, 75_600), (6, "rejected", "bad_time", None, day, None, 75_600),
                (7, "rejected", "bad_date", None, None, None, None), (8, "rejected", "bad_time", None, day, 70_200, None),
                (9, "accepted", None, 6, other, 70_200, 75_605)]
    for _ in range(2):
        assert sorted(map(tuple, jobs.import_programme(spark, folder, _lines(spark, typed), out).collect())) == expected
    mended = jobs.import_programme(spark, folder, _lines(spark, [(5, ("2031-01-01", "20:00", "21:00"))]), out, "mended lines")
    assert [r.show_id for r in mended.collect()] == [7]
    store = RunStore(spark, out)
    assert sorted(r.show_id for r in store.read("shows").collect()) == [5, 6, 7]
    assert {r.beginning_text for r in store.read("programme_lines").where("reason = 'bad_time'").collect()} == {"TBA", "1930", "19:30"}


def test_stopped_import_leaves_nothing_behind(spark, scratch_dir, monkeypatch):
    folder, out = write_seed(spark, os.path.join(scratch_dir, "venue")), os.path.join(scratch_dir, "store")
    lines = _lines(spark, [(1, ("2031-01-01", "20:00", "21:00"))])
    with monkeypatch.context() as stopped:
        stopped.setattr(RunStore, "finish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.import_programme(spark, folder, lines, out)
    assert RunStore(spark, out).read("shows") is None
    assert [r.show_id for r in jobs.import_programme(spark, folder, lines, out).collect()] == [5]
    assert RunStore(spark, out).read("shows").count() == 1


def test_programme_without_lines(spark, sf0001):
    assert jobs.import_programme(spark, sf0001, spark.createDataFrame([], LINE)).collect() == []


def test_split_groups_equal_sql(spark, sf001):
    assert assert_same(jobs.exact_text_report_changes(spark, sf001), sf001, EXACT_TEXT_REPORT_CHANGES_SQL) > 0


def test_split_groups_by_hand(spark, scratch_dir):
    rows = seed_rows()
    rows["shows"][1] = (2, "TIDE", *rows["shows"][1][2:])
    rows["patrons"] += [(5, "bó", "Lind", 1, "x@REEF.test"), (6, None, "Lind", 1, None)]
    rows["tickets"] += [(6, 1, 99, 5), (7, 1, 99, 6)]
    found = jobs.exact_text_report_changes(spark, write_seed(spark, scratch_dir, rows)).collect()
    assert {(r.report_name, r.exact_label, int(r.exact_value), r.merged_label, int(r.merged_value)) for r in found} == {
        ("tickets_per_show", "Tide", 2, "TIDE", 3), ("tickets_per_show", "TIDE", 1, "TIDE", 3),
        ("show_income", "Tide", 65, "TIDE", 95), ("show_income", "TIDE", 30, "TIDE", 95),
        ("tickets_per_client", "Bo Lind", 2, "Bo Lind", 3), ("tickets_per_client", "bó Lind", 1, "Bo Lind", 3),
        ("client_spend", "Bo Lind", 65, "Bo Lind", 105), ("client_spend", "bó Lind", 40, "Bo Lind", 105),
        ("email_domain_counts", "reef.test", 2, "REEF.test", 3), ("email_domain_counts", "REEF.test", 1, "REEF.test", 3)}
