"""Hand-kept cumulative schedules: typing, movements and double entry.

A schedule tab lists, per series, the cumulative balance at each month end.
The adjustment load turns those balances into monthly movements and posts
each movement to an asset account (negated) and a contra account.

Ordering work is split so that one busy series never lands in a single task:
rows are first handled within (series, year, month) buckets, and only one
summary row per bucket crosses bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.cells import (
    cell, decimal_text, parse_decimal, parse_whole, strip_ws, whole_text,
)
from ledgerloom.functions.periods import first_of_month
from ledgerloom.schemas import MONEY
from ledgerloom.workspace import bounded_broadcast

BUCKET = ["series", "year", "month"]
ROW_ORDER = ["source_id", "row_no"]


def _matched(rows: DataFrame, side: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Joins a small side on ``keys``; rows without a series are one series."""
    named = side.select(*[F.col(c).alias(f"_key_{c}" if c in keys else c) for c in side.columns])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(bounded_broadcast(named), same, how).drop(*[f"_key_{k}" for k in keys])


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _fault(year_txt: Column, month_txt: Column, cum_txt: Column,
           month: Column, year: Column, cum: Column) -> Column:
    blank = _blank
    return (F.when(blank(year_txt), F.lit("year missing"))
            .when(~whole_text(year_txt), F.lit("year not a whole number"))
            .when(year.isNull(), F.lit("year out of range"))
            .when(blank(month_txt), F.lit("month missing"))
            .when(~whole_text(month_txt), F.lit("month not a whole number"))
            .when(month.isNull() | (month < 1) | (month > 12),
                  F.lit("month outside 1-12"))
            .when(~blank(cum_txt) & ~decimal_text(cum_txt),
                  F.lit("cumulative not a number"))
            .when(~blank(cum_txt) & cum.isNull(),
                  F.lit("cumulative out of range")))


def type_schedule(grid: DataFrame, header_row: int = 1) -> DataFrame:
    """Every data row of every tab, typed, with ``fault`` NULL when valid.

    Cells 1-4 are year, month, series and cumulative balance. Year, month
    and balance are trimmed of Unicode white space; the series keeps its
    text exactly. A blank balance is NULL and is not a fault.
    """
    rows = grid.filter(F.col("row_no") > header_row)
    y_txt, m_txt, c_txt = (strip_ws(cell("cells", i)) for i in (1, 2, 4))
    typed = rows.select(
        "source_id", "row_no", "cells",
        y_txt.alias("_y"), m_txt.alias("_m"), c_txt.alias("_c"),
        cell("cells", 3).alias("series"))
    typed = typed.select(
        "source_id", "row_no", "cells", "_y", "_m", "_c", "series",
        parse_whole(F.col("_y")).alias("year"),
        parse_whole(F.col("_m")).alias("month"),
        parse_decimal(F.col("_c")).alias("cumulative"))
    return typed.withColumn(
        "fault", _fault(F.col("_y"), F.col("_m"), F.col("_c"),
                        F.col("month"), F.col("year"), F.col("cumulative")))


def schedule_rows(grid: DataFrame) -> DataFrame:
    """Typed schedule rows; rows that do not parse are left out."""
    return (type_schedule(grid).filter(F.col("fault").isNull())
            .select("source_id", "row_no", "year", "month", "series",
                    "cumulative"))


def schedule_quarantine(grid: DataFrame) -> DataFrame:
    """Schedule rows that cannot be typed, with their cells and the fault."""
    return (type_schedule(grid).filter(F.col("fault").isNotNull())
            .select("source_id", "row_no", "cells",
                    F.col("fault").alias("reason")))


def select_series(schedule: DataFrame, series: str) -> DataFrame:
    """Rows of one series, matched on exact text."""
    return schedule.filter(F.col("series") == F.lit(series))


def _bucket_window() -> Window:
    return Window.partitionBy(*BUCKET).orderBy(*ROW_ORDER)


def cumulative_to_movements(schedule: DataFrame) -> DataFrame:
    """Monthly movements from cumulative balances, per series.

    Rows of a series are ordered by (year, month, source_id, row_no); each
    movement is the balance minus the previous row's balance, or the balance
    itself where that difference is NULL. Gaps, repeated months and zero
    movements are kept as rows.
    """
    w_in = _bucket_window()
    rows = schedule.withColumn("_prev_in", F.lag(F.struct("cumulative")).over(w_in))
    # One row per bucket: its last balance, then the previous bucket's last.
    buckets = (rows.groupBy(*BUCKET)
               .agg(F.max_by("cumulative", F.struct(*ROW_ORDER)).alias("_last")))
    buckets = buckets.withColumn(
        "_prev_bucket",
        F.lag("_last").over(Window.partitionBy("series").orderBy("year", "month")))
    rows = _matched(rows, buckets.drop("_last"), BUCKET, "left")
    prev = F.when(F.col("_prev_in").isNotNull(), F.col("_prev_in.cumulative")) \
        .otherwise(F.col("_prev_bucket"))
    movement = F.coalesce(F.col("cumulative") - prev, F.col("cumulative"))
    return rows.select(
        "source_id", "row_no", "series",
        first_of_month(F.col("year"), F.col("month")).alias("period_start"),
        movement.cast(MONEY).alias("movement"))


def post_double_entry(movements: DataFrame, rules: DataFrame) -> DataFrame:
    """Two postings per movement and matching rule.

    The asset account takes the negated movement and the contra account the
    movement itself; both carry the rule's report and a NULL note. Series
    are matched on exact text; a series with no rule posts nothing.
    """
    matched = movements.join(bounded_broadcast(rules), "series", "inner")
    legs = F.array(
        F.struct(F.col("asset_account_id").alias("account_id"),
                 (-F.col("movement")).alias("amount")),
        F.struct(F.col("contra_account_id").alias("account_id"),
                 F.col("movement").alias("amount")))
    return (matched.select("report_id", "period_start", F.inline(legs))
            .select("report_id", "period_start", "account_id",
                    F.col("amount").cast(MONEY).alias("amount"),
                    F.lit(None).cast("string").alias("note")))


def series_without_rule(schedule: DataFrame, rules: DataFrame) -> DataFrame:
    """Schedule series that no rule names exactly, so that they post nothing.

    One row per such series with its number of typed rows, and
    ``near_rule``: the (smallest) rule text that names the series once white
    space at either end is removed from both, the usual cause of a miss.
    Rows are counted with a partial aggregate, so a series holding most of
    the schedule is summed in every task before the shuffle.
    """
    counts = schedule.groupBy("series").agg(F.count(F.lit(1)).alias("rows"))
    named = rules.select("series").distinct()
    missing = counts.join(bounded_broadcast(named), "series", "left_anti")
    near = (rules.select(strip_ws(F.col("series")).alias("_key"),
                         F.col("series").alias("_rule"))
            .groupBy("_key").agg(F.min("_rule").alias("near_rule")))
    return (missing.join(bounded_broadcast(near),
                         strip_ws(F.col("series")) == F.col("_key"), "left")
            .select("series", F.col("rows").cast("bigint").alias("rows"), "near_rule"))


def stale_adjustments(postings: DataFrame, stored: DataFrame) -> DataFrame:
    """Differences between the stored adjustments and a fresh load's postings.

    Rows are compared as a bag on (report_id, period_start, account_id,
    amount), the note aside; stored amounts held as floating point are
    rounded half away from zero to cents first. ``side`` is 'stored_only'
    for rows the table holds beyond what the load would write, and
    'fresh_only' for rows the load would add; ``copies`` is how many. Both
    inputs are stacked and grouped once, with map-side partial counts.
    """
    keys = ["report_id", "period_start", "account_id", "amount"]

    def shaped(df: DataFrame, sign: int) -> DataFrame:
        amount = F.col("amount")
        if dict(df.dtypes)["amount"] in ("double", "float"):
            amount = F.round(amount, 2)
        return df.select("report_id", "period_start", "account_id",
                         amount.cast(MONEY).alias("amount"), F.lit(sign).alias("_n"))

    diff = (shaped(stored, 1).unionByName(shaped(postings, -1))
            .groupBy(*keys).agg(F.sum("_n").alias("_n"))
            .filter(F.col("_n") != 0))
    return diff.select(*keys,
                       F.when(F.col("_n") > 0, F.lit("stored_only"))
                       .otherwise(F.lit("fresh_only")).alias("side"),
                       F.abs(F.col("_n")).cast("bigint").alias("copies"))


def movement_roundtrip_check(schedule: DataFrame) -> DataFrame:
    """Rows where the running sum of movements misses the balance.

    The running sum (NULL movements as 0) is built per bucket and offset by
    the totals of the series' earlier buckets.
    """
    moves = cumulative_to_movements(schedule)
    rows = schedule.join(moves.select("source_id", "row_no", "movement",
                                      "period_start"), ROW_ORDER, "inner")
    m0 = F.coalesce(F.col("movement"), F.lit(0))
    w_run = _bucket_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_run_in", F.sum(m0).over(w_run))
    totals = rows.groupBy(*BUCKET).agg(F.sum(m0).alias("_tot"))
    totals = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_tot").over(
            Window.partitionBy("series").orderBy("year", "month")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = _matched(rows, totals.drop("_tot"), BUCKET, "left")
    running = (F.col("_offset") + F.col("_run_in")).cast(MONEY)
    return (rows.withColumn("running", running)
            .filter(F.col("cumulative").isNull() |
                    (F.col("running") != F.col("cumulative")))
            .select("source_id", "row_no", "series", "period_start",
                    "cumulative", "running"))


def schedule_month_gaps(schedule: DataFrame) -> DataFrame:
    """Calendar months missing inside each series' run of months."""
    present = (schedule.select("series", first_of_month(F.col("year"), F.col("month"))
                               .alias("period_start")).distinct())
    spans = present.groupBy("series").agg(F.min("period_start").alias("lo"),
                                          F.max("period_start").alias("hi"))
    months = spans.select("series", F.explode(F.sequence(
        "lo", "hi", F.expr("interval 1 month"))).alias("period_start"))
    missing = _matched(months, present, ["series", "period_start"], "left_anti")
    w_next = Window.partitionBy("series").orderBy("period_start") \
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    both = (missing.withColumn("_present", F.lit(False))
            .unionByName(present.withColumn("_present", F.lit(True))))
    nxt = F.min(F.when(F.col("_present"), F.col("period_start"))).over(w_next)
    return (both.withColumn("next_present", nxt)
            .filter(~F.col("_present"))
            .select("series", "period_start", "next_present"))


def schedule_repeated_months(schedule: DataFrame) -> DataFrame:
    """Months entered more than once ('repeated') or with a blank balance."""
    per_month = schedule.groupBy(*BUCKET).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("cumulative").isNull()).alias("_blank"),
        F.sort_array(F.collect_list(F.concat_ws(
            ":", "source_id", F.col("row_no").cast("string")))).alias("row_nos"))
    issues = F.filter(F.array(
        F.when(F.col("rows") > 1, F.lit("repeated")),
        F.when(F.col("_blank") > 0, F.lit("blank"))), lambda x: x.isNotNull())
    return (per_month.filter((F.col("rows") > 1) | (F.col("_blank") > 0))
            .select(*BUCKET, F.explode(issues).alias("issue"), "rows", "row_nos"))


def postings_balance_check(postings: DataFrame) -> DataFrame:
    """Per report and month: total, legs, NULL legs and whether it nets to 0."""
    return (postings.groupBy("report_id", "period_start").agg(
        F.sum("amount").cast(MONEY).alias("total"),
        F.count("*").alias("legs"),
        F.count_if(F.col("amount").isNull()).alias("null_legs"))
        .withColumn("balanced", F.coalesce(
            (F.col("total") == 0) & (F.col("null_legs") == 0), F.lit(False))))

