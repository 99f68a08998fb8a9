"""Schedule rows with unusual years and balances, and rows without a series."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators import schedule as S

GRID = "source_id string, row_no bigint, cells array<string>"


def _schedule(spark, *cells):
    return S.schedule_rows(spark.createDataFrame([("tab", i, list(c)) for i, c in enumerate(cells, 2)], GRID))


def test_any_whole_year_and_exponents_are_kept(spark):
    rows = _schedule(spark, ("0", "1", "a", "1E3"), ("12024", "2", "a", "2.5e-1"), ("x", "1", "a", "1"))
    assert [(r.year, r.month, str(r.cumulative)) for r in rows.orderBy("row_no").collect()] == [(0, 1, "1000.00"), (12024, 2, "0.25")]


def test_years_beyond_any_date_are_kept_without_one(spark):
    rows = _schedule(spark, ("300000", "1", "a", "5"), ("2000000000", "1", "a", "7"))
    assert [r.year for r in rows.orderBy("row_no").collect()] == [300000, 2000000000]
    moved = S.cumulative_to_movements(rows).select("movement", F.col("period_start").isNull().alias("undated"))
    assert [(int(r.movement), r.undated) for r in moved.orderBy("undated").collect()] == [(5, False), (2, True)]


def test_rows_without_a_series_are_one_series(spark):
    rows = _schedule(spark, ("2024", "1", None, "100"), ("2024", "2", None, "150"), ("2024", "4", None, "130"))
    assert [int(r.movement) for r in S.cumulative_to_movements(rows).orderBy("row_no").collect()] == [100, 50, -20]
    assert S.movement_roundtrip_check(rows).count() == 0
    assert [str(r.period_start) for r in S.schedule_month_gaps(rows).collect()] == ["2024-03-01"]
