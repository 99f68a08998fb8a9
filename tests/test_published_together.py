"""Tables published together, report exports, tabs by header and stage counts.

The small tables and the cell grid are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest

from extract_checks import extract
from ledgerloom.plans import checks, hierarchies, ledger, loads, schedules, statements
from ledgerloom.sinks import published
from ledgerloom.sinks.loads import refresh_dimensions
from ledgerloom.sinks.published import read_current
from ledgerloom.sources.grid import scan_tabs_by_header


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _bag(df):
    return sorted(map(str, df.collect()))


def test_a_stop_between_two_markers_leaves_both_tables_old(spark, monkeypatch):
    root = _folder()
    three, four = f"{root}/three", f"{root}/four"
    old, new = spark.range(2), spark.range(5)
    refresh_dimensions(old, old, three, four)

    write, written = published.write_marker, []

    def stops_after_one(*args, **kwargs):
        if written:
            raise KeyboardInterrupt
        written.append(args)
        write(*args, **kwargs)

    monkeypatch.setattr(published, "write_marker", stops_after_one)
    with pytest.raises(KeyboardInterrupt):
        refresh_dimensions(new, new, three, four)
    assert written
    assert [read_current(spark, t).count() for t in (three, four)] == [2, 2]

    monkeypatch.undo()
    refresh_dimensions(new, new, three, four)
    assert [read_current(spark, t).count() for t in (three, four)] == [5, 5]


def test_refreshed_dimensions_hold_both_reports(spark):
    root, data = _folder(), extract("sf0.001")
    counts = loads.refresh_dimensions(spark, data, f"{root}/three", f"{root}/four")
    three, four = read_current(spark, f"{root}/three"), read_current(spark, f"{root}/four")
    assert _bag(three) == _bag(hierarchies.report_dimension(spark, data))
    assert _bag(four) == _bag(hierarchies.report_dimension_4(spark, data))
    assert dict(map(tuple, counts.collect())) == {"dimension_3": three.count(), "dimension_4": four.count()}


def test_exported_reports_read_back_the_same_after_a_rerun(spark):
    root, data = _folder(), extract("sf0.001")
    summary = statements.balance_summary(spark, data)
    for _ in range(2):
        counts = dict(map(tuple, loads.export_statement_reports(spark, data, root).collect()))
        back = read_current(spark, f"{root}/summary", summary.schema, "csv")
        # CSV doesn't tell an empty heading from a missing one.
        assert _bag(back.fillna("")) == _bag(summary.fillna(""))
        detail = read_current(spark, f"{root}/detail", fmt="csv")
        assert counts == {"summary": back.count(), "detail": detail.count()}
        assert detail.count() == statements.statement_detail(spark, data).count()


def test_tabs_by_header_name_odd_header_cells_by_position(spark):
    grid = spark.createDataFrame([
        ("a", 1, [" Year ", "", "Sum", "Sum", None]),
        ("a", 2, ["2024", "x", "1", "2", "y"]),
        ("a", 3, ["2025"]),
        ("b", 1, ["Month"]),
        ("b", 2, ["7"]),
    ], "source_id string, row_no int, cells array<string>")
    got = {(r.source_id, r.row_no): r.fields for r in scan_tabs_by_header(grid).collect()}
    assert got == {
        ("a", 2): {"Year": "2024", "col2": "x", "col3": "1", "col4": "2", "col5": "y"},
        ("a", 3): {"Year": "2025", "col2": None, "col3": None, "col4": None, "col5": None},
        ("b", 2): {"Month": "7"},
    }


def test_stage_counts_equal_the_stages(spark):
    data = extract("sf0.001")
    counts = dict(tuple(r)[:2] for r in checks.stage_row_counts(spark, data).collect())
    stages = {
        "schedule_rows": schedules.schedule_rows,
        "schedule_quarantine": schedules.schedule_quarantine,
        "movements": schedules.cumulative_to_movements,
        "postings": schedules.post_double_entry,
        "ledger_movements": ledger.ledger_movements,
        "adjustments": statements.adjustments_as_movements,
        "fact": statements.ledger_with_adjustments,
        "dimension": hierarchies.report_dimension_4,
        "detail": statements.statement_detail,
    }
    expected = {name: job(spark, data).count() for name, job in stages.items()}
    assert {name: counts[name] for name in expected} == expected
    assert expected["ledger_movements"] > 0
