"""Statements: the movement fact classified by a report dimension.

The fact is the ledger movements (one row per account and period, so it
is bounded by accounts x periods however many lines the ledger holds)
stacked with the stored adjustments. The dimension is bounded by the
report mapping and is broadcast behind a size check; the fact is never
shuffled to meet it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.labels import ordinal_label
from ledgerloom.functions.periods import presentation_sign, year_month
from ledgerloom.schemas import MONEY
from ledgerloom.spec import (
    ASSET_HEADING, BALANCE_DIFFERENCE, CASH_ACTIVITIES, CASH_TYPE, CREDIT_HEADINGS, CREDIT_TOTAL,
    PRIOR_RESULTS, ReportSpec,
)
from ledgerloom.workspace import bounded_broadcast



def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def adjustments_as_movements(adjustments: DataFrame) -> DataFrame:
    """Stored adjustments in the shape of the movement fact, every report.

    Amounts stored as floating point are rounded half away from zero to
    cents; nothing is filtered or merged.
    """
    amount = F.col("amount")
    if dict(adjustments.dtypes)["amount"] in ("double", "float"):
        amount = F.round(amount, 2)
    return adjustments.select("account_id", "period_start",
                              amount.cast(MONEY).alias("net"))


def ledger_with_adjustments(movements: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Bag union of ledger movements and adjustments, tagged by source."""
    led = movements.select("account_id", "period_start", "net",
                           F.lit("ledger").alias("source"))
    adj = adjustments.select("account_id", "period_start", "net",
                             F.lit("adjustment").alias("source"))
    return led.unionByName(adj)


def statement_detail(fact: DataFrame, dimension: DataFrame, spec: ReportSpec,
                     credit_headings: Sequence[str] = CREDIT_HEADINGS) -> DataFrame:
    """Every fact row with its hierarchy, month key, labels and signed amount.

    A fact row matching several dimension rows appears once per match; one
    matching none stays once with NULL dimension columns.
    """
    levels, orders = spec.level_names, spec.order_names
    dim = dimension.filter(F.col("account_id").isNotNull()).select(
        "account_id", "account_number", "account_label", *levels, *orders)
    joined = fact.join(bounded_broadcast(dim), "account_id", "left")
    labels = [ordinal_label(F.col(o), F.col(n)).alias(f"label_{n}")
              for n, o in zip(levels, orders)]
    return joined.select(
        "account_id", "period_start", "net", "source", "account_number",
        "account_label", *levels, *orders,
        year_month(F.col("period_start")).alias("year_month"), *labels,
        presentation_sign(F.col("l1"), F.col("net"), credit_headings)
        .cast(MONEY).alias("signed_net"))


def balance_summary(by_month: DataFrame, resolved: DataFrame, as_of: int) -> DataFrame:
    """Inception-to-date net per committee L1/L2/L3, in ledger sign.

    Monthly nets meet the resolved sheet rows (an account on two rows
    counts twice); rows after ``as_of`` or without a month are left out,
    as are rows missing any of the three labels. A group of only NULL nets
    sums to 0.
    """
    sheet = resolved.filter(F.col("account_id").isNotNull()) \
        .select("account_id", "l1", "l2", "l3")
    ym = F.col("year") * 100 + F.col("month")
    rows = (by_month.filter(ym <= F.lit(as_of))
            .join(bounded_broadcast(sheet), "account_id", "left")
            .filter(F.col("l1").isNotNull() & F.col("l2").isNotNull() &
                    F.col("l3").isNotNull()))
    return (rows.groupBy("l1", "l2", "l3")
            .agg(F.coalesce(F.sum("net"), _zero()).cast(MONEY).alias("net"))
            .orderBy("l1", "l2", "l3"))


def mapping_change_impact(movements: DataFrame, resolved_now: DataFrame,
                          resolved_new: DataFrame, as_of: int) -> DataFrame:
    """Accounts whose committee headings differ between two mapping tabs.

    Counts each tab's rows per account and path, rows without an account or
    with a missing heading aside, and keeps the paths where the counts differ.
    ``net`` is the account's balance up to ``as_of``, 0 if it has none;
    ``change`` is what the path gains or loses, as a summary counts an account
    once per sheet row.
    """
    path = ["account_id", "l1", "l2", "l3"]
    tabs = (resolved_now.select(*path, F.lit(1).alias("now"), F.lit(0).alias("new"))
            .unionByName(resolved_new.select(*path, F.lit(0).alias("now"), F.lit(1).alias("new"))))
    changed = (tabs.dropna(subset=path).groupBy(*path)
               .agg(F.sum("now").alias("rows_now"), F.sum("new").alias("rows_new"))
               .filter("rows_now <> rows_new"))
    nets = (movements.filter(year_month("period_start") <= F.lit(as_of))
            .groupBy("account_id").agg(F.sum("net").alias("net")))
    net = F.coalesce("net", _zero()).cast(MONEY)
    return (changed.join(nets, "account_id", "left")
            .select(*path, "rows_now", "rows_new", net.alias("net"),
                    ((F.col("rows_new") - F.col("rows_now")) * net).cast(MONEY).alias("change")))


def statement_balance_as_of(detail: DataFrame, as_of: int,
                            levels: Sequence[str] = ("l1", "l2", "l3", "l4")) -> DataFrame:
    """Signed balance and row count per hierarchy path up to ``as_of``."""
    return (detail.filter(F.col("year_month") <= F.lit(as_of))
            .groupBy(*levels)
            .agg(F.sum("signed_net").cast(MONEY).alias("balance"),
                 F.count("*").alias("rows")))


def prior_year_end(as_of: int) -> int:
    """The yyyymm key of December of the year before ``as_of`` (yyyymm)."""
    return (as_of // 100 - 1) * 100 + 12


def comparative_balance(detail: DataFrame, as_of: int,
                        levels: Sequence[str] = ("l1", "l2", "l3", "l4")) -> DataFrame:
    """Signed balance per path at ``as_of`` and at the prior year end, and the change.

    The two columns of a comparative balance sheet come from one pass over
    the detail: both balances are conditional sums of the same grouped rows,
    so the partial aggregation on each executor folds every path's rows
    before the single shuffle on the path. A path with no rows up to a date
    shows 0 there; rows without a hierarchy form the path of NULLs, so the
    columns reconcile with the detail's totals.
    """
    prior = prior_year_end(as_of)
    net = F.col("signed_net")
    now = F.coalesce(F.sum(net), _zero())
    then = F.coalesce(F.sum(F.when(F.col("year_month") <= F.lit(prior), net)), _zero())
    return (detail.filter(F.col("year_month") <= F.lit(as_of))
            .groupBy(*levels)
            .agg(then.alias("_then"), now.alias("_now"))
            .select(*levels,
                    F.col("_then").cast(MONEY).alias("prior_balance"),
                    F.col("_now").cast(MONEY).alias("balance"),
                    (F.col("_now") - F.col("_then")).cast(MONEY).alias("change")))


def income_statement(fact: DataFrame, leaves: DataFrame, mapping: DataFrame,
                     report_id: int, as_of: int, depth: int = 3) -> DataFrame:
    """Year-to-date net per leaf of the P&L report, against the same months a year before.

    ``leaves`` is the P&L report's flattened hierarchy and ``mapping`` the
    account mappings of every report; only mappings of ``report_id`` to a
    complete leaf classify a movement. Amounts stay in ledger sign (income
    negative). The fact is cut to the two windows (January to ``as_of``
    and the same months of the prior year) before it meets the broadcast
    account-to-leaf map, and both columns are conditional sums of one
    grouping, so the fact is read and shuffled once. Leaves without
    movements in either window are left out; a window without movements
    shows 0.
    """
    year = as_of // 100
    start, prior_start, prior_end = year * 100 + 1, (year - 1) * 100 + 1, as_of - 100
    names = [f"l{i}" for i in range(1, depth + 1)]
    orders = [f"order_l{i}" for i in range(1, depth + 1)]
    ym = year_month(F.col("period_start"))
    rows = (fact.withColumn("_ym", ym)
            .filter(F.col("_ym").between(start, as_of)
                    | F.col("_ym").between(prior_start, prior_end)))
    classify = (mapping.filter((F.col("report_id") == F.lit(report_id))
                               & F.col("account_id").isNotNull())
                .join(leaves, ["leaf_id", "report_id"], "inner")
                .select("account_id", "leaf_id", *names, *orders))
    net = F.col("net")
    now = F.coalesce(F.sum(F.when(F.col("_ym") >= F.lit(start), net)), _zero())
    then = F.coalesce(F.sum(F.when(F.col("_ym") <= F.lit(prior_end), net)), _zero())
    return (rows.join(bounded_broadcast(classify), "account_id", "inner")
            .groupBy("leaf_id", *names, *orders)
            .agg(then.alias("_then"), now.alias("_now"))
            .select("leaf_id", *names, *orders,
                    F.col("_then").cast(MONEY).alias("prior_ytd"),
                    F.col("_now").cast(MONEY).alias("ytd"),
                    (F.col("_now") - F.col("_then")).cast(MONEY).alias("change")))


def _month_index(ym) -> F.Column:
    return (F.floor(ym / 100) * 12 + ym % 100 - 1).cast("int")


def _month_key(idx) -> F.Column:
    return (F.floor(idx / 12) * 100 + idx % 12 + 1).cast("int")


def monthly_leaf_balances(detail: DataFrame,
                          levels: Sequence[str] = ("l1", "l2", "l3", "l4")) -> DataFrame:
    """Closing signed balance of every path at the end of every month.

    Months run from the path's first month to the last month of the whole
    detail, calendar months without rows included. Only the per-path
    monthly sums are windowed, so a window partition holds one path's
    months, never raw fact rows.
    """
    rows = detail.filter(F.col("year_month").isNotNull() & F.col("l1").isNotNull())
    monthly = (rows.groupBy(*levels, "year_month")
               .agg(F.coalesce(F.sum("signed_net"), _zero()).alias("movement"))
               .withColumn("_m", _month_index(F.col("year_month"))))
    last = monthly.agg(F.max("_m")).scalar()
    spans = monthly.groupBy(*levels).agg(F.min("_m").alias("_first"))
    grid = spans.select(*levels, F.explode(F.sequence("_first", last)).alias("_m"))
    sums = monthly.select(*[F.col(n).alias(f"_s_{n}") for n in levels],
                          F.col("_m").alias("_s_m"), "movement")
    match = F.col("_m") == F.col("_s_m")
    for n in levels:
        match = match & F.col(n).eqNullSafe(F.col(f"_s_{n}"))
    filled = (grid.join(sums, match, "left")
              .withColumn("movement", F.coalesce(F.col("movement"), _zero())))
    w = (Window.partitionBy(*levels).orderBy("_m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(
        *levels, _month_key(F.col("_m")).alias("year_month"),
        F.col("movement").cast(MONEY).alias("movement"),
        F.sum("movement").over(w).cast(MONEY).alias("closing"))


def balance_check_totals(detail: DataFrame, as_of: int,
                         asset_heading: str = ASSET_HEADING,
                         credit_headings: Sequence[str] = CREDIT_HEADINGS) -> DataFrame:
    """Assets, liabilities plus equity and their difference at ``as_of``."""
    rows = detail.filter(F.col("year_month") <= F.lit(as_of))
    assets = F.coalesce(F.sum(F.when(F.col("l1") == asset_heading, F.col("signed_net"))), _zero())
    credit = F.coalesce(F.sum(F.when(F.col("l1").isin(*credit_headings),
                                     F.col("signed_net"))), _zero())
    totals = rows.agg(assets.alias("assets"), credit.alias("liabilities_plus_equity"))
    return totals.select(
        F.lit(as_of).cast("int").alias("as_of"),
        F.col("assets").cast(MONEY).alias("assets"),
        F.col("liabilities_plus_equity").cast(MONEY).alias("liabilities_plus_equity"),
        (F.col("assets") - F.col("liabilities_plus_equity")).cast(MONEY).alias("difference"))


def prior_year_carry(detail: DataFrame, mapping: DataFrame, as_of: int,
                     pnl_report_id: int = 3) -> DataFrame:
    """P&L result of the years before the cut-off's year, and of that year.

    Only detail rows of accounts mapped in the P&L report count.
    """
    pnl = mapping.filter(F.col("report_id") == F.lit(pnl_report_id)) \
        .select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    rows = (detail.filter(F.col("year_month") <= F.lit(as_of))
            .join(bounded_broadcast(pnl), "account_id", "left_semi"))
    year = F.year("period_start")
    cut_year = F.lit(as_of // 100)
    totals = rows.agg(
        F.coalesce(F.sum(F.when(year < cut_year, F.col("signed_net"))), _zero()).alias("carry"),
        F.coalesce(F.sum(F.when(year == cut_year, F.col("signed_net"))), _zero()).alias("current"))
    return totals.select(F.lit(as_of).cast("int").alias("as_of"),
                         F.col("carry").cast(MONEY).alias("carry"),
                         F.col("current").cast(MONEY).alias("current"))


def classified_balance_sheet(fact: DataFrame, classes: DataFrame, presentation: DataFrame,
                             as_of: int) -> DataFrame:
    """Every heading of the three-level balance sheet with its subtotal at ``as_of``.

    ``classes`` holds the classified accounts (``from_pnl`` marks those that
    come from the P&L report) and ``presentation`` the report's rows without
    accounts. The result of the years before the cut-off's year, which P&L
    accounts still carry, moves to the line of prior years' results. Amounts
    of liabilities and equity are shown positive. Two closing rows give
    liabilities plus equity, and the assets less those.

    The fact is summed per path before anything else; the subtotals of all
    levels then come from one pass over those few rows, with the headings
    themselves as rows of 0, so that a heading without movements is shown.
    A heading's place is the first among the rows beneath it.
    """
    names = ["l1", "l2", "l3"]
    orders = [f"order_{n}" for n in names]
    classes = classes.filter(F.col("account_id").isNotNull())
    carried = F.col("from_pnl") & (F.year("period_start") < F.lit(as_of // 100))
    summed = (fact.filter(year_month(F.col("period_start")) <= F.lit(as_of))
              .join(bounded_broadcast(classes.select("account_id", "from_pnl", *names)), "account_id")
              .select("net", *[F.when(carried, F.lit(to)).otherwise(F.col(n)).alias(n)
                               for n, to in zip(names, PRIOR_RESULTS)])
              .groupBy(*names).agg(F.coalesce(F.sum("net"), _zero()).alias("net"))
              .withColumn("net", presentation_sign(F.col("l1"), F.col("net"), CREDIT_HEADINGS)))
    credit = F.col("l1").isin(*CREDIT_HEADINGS)
    none = F.lit(None).cast("string")
    closing = [summed.filter(rows).select(F.lit(name).alias("l1"), none.alias("l2"), none.alias("l3"), amount.alias("net"))
               for name, rows, amount in [
                   (CREDIT_TOTAL, credit, F.col("net")),
                   (BALANCE_DIFFERENCE, credit | (F.col("l1") == ASSET_HEADING),
                    F.when(credit, -F.col("net")).otherwise(F.col("net")))]]
    headings = classes.select(*names, *orders).unionByName(presentation.select(*names, *orders))
    rows = headings.withColumn("net", _zero())
    for part in (summed, *closing):
        rows = rows.unionByName(part, allowMissingColumns=True)
    # The smallest order beneath a heading counts, at every level further down.
    above = [Window.partitionBy(*names[:i + 1]) for i in range(3)]
    rows = rows.select("net", *names, *[F.min(o).over(w).alias(o) for o, w in zip(orders, above)])
    sheet = (rows.groupingSets([["l1"], ["l1", "l2"], ["l1", "l2", "l3"]], *names)
             .agg((F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
                  *[F.min(o).alias(o) for o in orders], F.sum("net").cast(MONEY).alias("balance")))
    # The closing rows have no headings below the first level.
    shown = (F.col("level") == 1) | (F.col("l2").isNotNull() & ((F.col("level") == 2) | F.col("l3").isNotNull()))
    return sheet.filter(shown).select(
        "level", *names,
        *[F.when(F.col("level") > i, F.col(o)).alias(o) for i, o in enumerate(orders)], "balance")


def cash_flow_statement(posted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each month's change in cash by what the money was received or spent for.

    ``posted`` holds posted lines with ``txn_id``, ``account_id``,
    ``period_start`` and ``amount``. Of every transaction that moves cash, the
    other lines tell what it was for: money received for them is positive.
    A month's 'imbalance' row holds what its transactions fail to net out, so
    that the rows always add up to the change in cash.

    Lines are summed per transaction and account type where the join left
    them, so the window that looks for cash sees a few rows per transaction.
    """
    types = accounts.select("account_id", "account_type")
    kind, amount = F.col("account_type"), F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    is_cash = kind.eqNullSafe(F.lit(CASH_TYPE))
    moved = (posted.join(bounded_broadcast(types), "account_id", "left")
             .groupBy("txn_id", "period_start", "account_type").agg(F.sum(amount).alias("amount"))
             .withColumn("has_cash", F.max(is_cash).over(Window.partitionBy("txn_id")))
             .filter("has_cash")
             .groupBy("period_start", "account_type").agg(F.sum("amount").alias("amount")))
    activity = F.when(kind.isNull(), "unclassified").otherwise("operating")
    for name, members in CASH_ACTIVITIES.items():
        activity = F.when(kind.isin(*members), name).otherwise(activity)
    purpose = F.struct(activity.alias("activity"), kind.alias("account_type"), (-F.col("amount")).alias("cash_flow"))
    rest = F.struct(F.lit("imbalance").alias("activity"), F.lit(None).cast("string").alias("account_type"), F.col("amount").alias("cash_flow"))
    return (moved.select("period_start", F.explode(F.when(is_cash, F.array(rest)).otherwise(F.array(purpose, rest))).alias("row"))
            .groupBy("period_start", "row.activity", "row.account_type")
            .agg(F.sum("row.cash_flow").cast(MONEY).alias("cash_flow")))
