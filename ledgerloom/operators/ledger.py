"""The general ledger: posted lines, monthly movements and ledger checks.

The ledger is three large tables (lines, accounting amounts, transaction
headers) plus small lookups (periods, chart of accounts, subsidiaries).

Shuffle plan of the movement fact, which every statement reads:

1. Lines of the subsidiary are kept once per ``(txn_id, line_id)``: the
   extract delivers a line again only as an exact copy, so the key alone
   identifies it. A map-side partial aggregate drops copies before the one
   shuffle on the key, and the memo text is not read at all.
2. Amounts are summed per ``(txn_id, line_id)`` with a map-side partial
   aggregate; the result is already partitioned on the same keys, so the
   line-amount join needs no shuffle of its own.
3. The per-line rows meet the posted headers on ``txn_id``. Headers are
   first joined to the bounded period table by broadcast. A transaction
   with a very large number of lines is split by adaptive skew handling.
4. A partial aggregate per ``(account_id, period_start)`` runs before the
   last shuffle, so a busy account never concentrates raw rows in one task.

Memo text (up to tens of kilobytes) is read only where a job returns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import year_month
from ledgerloom.schemas import LEDGER, MONEY
from ledgerloom.workspace import bounded_broadcast

LINE_KEY = ["txn_id", "line_id"]


def shuffled(side: DataFrame) -> DataFrame:
    """Marks a join side that grows with the ledger to be shuffled, never broadcast.

    On a small extract the optimizer's estimate of a derived ledger side
    (per-line amounts, posted headers) can fall under the broadcast
    threshold, and collecting it on the driver to ship to every executor is
    slower than shuffling it; at full size it must shuffle anyway. Both
    sides are sorted and merged, which spills to disk where a hash table of
    the side would have to fit into memory.
    """
    return side.hint("merge")


def distinct_lines(lines: DataFrame, subsidiary_id: int | None = None,
                   accounts: DataFrame | None = None,
                   keep_memo: bool = False) -> DataFrame:
    """Each line once, partitioned on the line key.

    Rows that share ``(txn_id, line_id)`` are copies of one delivered line,
    so dropping repeats of the key is dropping exact repeats, without
    reading or comparing the memo. ``subsidiary_id`` and ``accounts`` (a
    frame with an ``account_id`` column) restrict the lines before any
    shuffle. With ``keep_memo`` the memo text is returned as well.
    """
    rows = lines
    if subsidiary_id is not None:
        rows = rows.filter(F.col("subsidiary_id") == F.lit(subsidiary_id))
    if accounts is not None:
        ids = accounts.select("account_id").filter(F.col("account_id").isNotNull())
        rows = rows.join(bounded_broadcast(ids.distinct()), "account_id", "left_semi")
    cols = ["txn_id", "line_id", "account_id", "subsidiary_id"]
    if keep_memo:
        cols.append("memo")
    return rows.select(*cols).dropDuplicates(LINE_KEY)


def posted_headers(transactions: DataFrame, periods: DataFrame,
                   known_at: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Posted headers with their posting period's name and start.

    ``known_at`` keeps only headers entered (``created_at``) by then;
    ``keep`` names further header columns to return.
    """
    hdr = transactions.filter(F.col("posting") == "T")
    if known_at is not None:
        hdr = hdr.filter(F.col("created_at") <= F.lit(known_at).cast("timestamp_ntz"))
    per = periods.select("period_id", "period_name", "period_start")
    return (hdr.select("txn_id", "period_id", *keep)
            .join(bounded_broadcast(per), "period_id", "left"))


def posted_ledger_lines(lines: DataFrame, transactions: DataFrame,
                        amounts: DataFrame, periods: DataFrame,
                        accounts: DataFrame, subsidiary_id: int = 2) -> DataFrame:
    """Every accounting amount of the posted lines of one subsidiary.

    One row per amount row of a line (repeated amount rows each count), or
    one row with a NULL amount when the line has none. Lines without a
    header drop out; the period is the header's posting period.
    """
    ln = distinct_lines(lines, subsidiary_id)
    amt = amounts.select("txn_id", "line_id", "amount")
    with_amt = ln.join(shuffled(amt), LINE_KEY, "left")
    hdr = posted_headers(transactions, periods)
    numbers = accounts.select("account_id", "account_number")
    joined = (with_amt.join(shuffled(hdr), "txn_id", "inner")
              .join(bounded_broadcast(numbers), "account_id", "left"))
    return joined.select(
        "txn_id", "line_id", "account_id", "account_number", "subsidiary_id",
        "period_id", "period_name", "period_start",
        F.col("amount").cast(MONEY).alias("amount"))


def line_totals(lines: DataFrame, transactions: DataFrame, amounts: DataFrame,
                periods: DataFrame, subsidiary_id: int = 2,
                accounts: DataFrame | None = None,
                known_at: str | None = None) -> DataFrame:
    """One row per posted line: account, period and its summed amount.

    ``amount`` is NULL when the line has no amount row or only NULL ones,
    so that sums over lines keep the NULL-versus-zero distinction.
    """
    ln = distinct_lines(lines, subsidiary_id, accounts)
    per_line = amounts.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount"))
    with_amt = ln.join(shuffled(per_line), LINE_KEY, "left")
    hdr = posted_headers(transactions, periods, known_at)
    return with_amt.join(shuffled(hdr), "txn_id", "inner")


def ledger_movements(lines: DataFrame, transactions: DataFrame,
                     amounts: DataFrame, periods: DataFrame,
                     subsidiary_id: int = 2, accounts: DataFrame | None = None,
                     known_at: str | None = None) -> DataFrame:
    """Net posted amount per account and posting-period start.

    NULL accounts and NULL period starts form groups of their own; a group
    whose amounts are all NULL or missing nets to NULL, not 0.
    """
    per_line = line_totals(lines, transactions, amounts, periods,
                           subsidiary_id, accounts, known_at)
    return (per_line.groupBy("account_id", "period_start")
            .agg(F.sum("amount").cast(MONEY).alias("net")))


def joined_ledger(lines: DataFrame, transactions: DataFrame, amounts: DataFrame,
                  periods: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every ledger line once, with its header, period, account and summed amount.

    Lines of every subsidiary stay, posted or not, with or without header;
    what a line's ids don't lead to is NULL. ``amount`` is NULL when the line
    has no amount row or only NULL ones. Stored once, these rows serve every
    report over ledger lines without a join of the large tables.
    """
    per_line = amounts.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount"))
    numbers = accounts.select("account_id", "account_number", "account_type")
    return (distinct_lines(lines, keep_memo=True)
            .join(shuffled(per_line), LINE_KEY, "left")
            .join(shuffled(transactions), "txn_id", "left")
            .join(bounded_broadcast(periods), "period_id", "left")
            .join(bounded_broadcast(numbers), "account_id", "left")
            .select(*[F.col(f.name).cast(f.dataType) for f in LEDGER.fields]))


def posted_lines(ledger: DataFrame, subsidiary_id: int = 2) -> DataFrame:
    """The posted lines of one subsidiary in a stored ledger."""
    return ledger.filter((F.col("posting") == "T") & (F.col("subsidiary_id") == F.lit(subsidiary_id)))


def stored_ledger_movements(ledger: DataFrame, subsidiary_id: int = 2) -> DataFrame:
    """``ledger_movements`` from a stored ledger: one scan and one small shuffle."""
    return (posted_lines(ledger, subsidiary_id).groupBy("account_id", "period_start")
            .agg(F.sum("amount").cast(MONEY).alias("net")))


def trial_balance(lines: DataFrame, transactions: DataFrame, amounts: DataFrame,
                  periods: DataFrame, accounts: DataFrame, as_of: int,
                  subsidiary_id: int | None = None) -> DataFrame:
    """Debit total, credit total and net per account up to a cut-off month.

    Every accounting amount of a posted line whose posting period starts in
    or before ``as_of`` (yyyymm) counts: positive amounts as debits, negative
    ones as credits (shown positive). Lines whose period is unknown fall
    outside every cut-off. Accounts with posted lines but no amounts show
    zeros. ``subsidiary_id`` None takes every subsidiary.
    """
    ln = distinct_lines(lines, subsidiary_id)
    amt = F.col("amount")
    per_line = amounts.groupBy(*LINE_KEY).agg(
        F.sum(F.when(amt > 0, amt)).alias("debit"),
        F.sum(F.when(amt < 0, -amt)).alias("credit"))
    hdr = (posted_headers(transactions, periods)
           .filter(year_month(F.col("period_start")) <= F.lit(as_of))
           .select("txn_id"))
    per_acct = (ln.join(shuffled(per_line), LINE_KEY, "left")
                .join(shuffled(hdr), "txn_id", "inner")
                .groupBy("account_id")
                .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit")))
    numbers = accounts.select("account_id", "account_number")
    zero = F.lit(0).cast(MONEY)
    debit = F.coalesce(F.col("debit"), zero)
    credit = F.coalesce(F.col("credit"), zero)
    return (per_acct.join(bounded_broadcast(numbers), "account_id", "left")
            .select("account_id", "account_number",
                    debit.cast(MONEY).alias("debit"), credit.cast(MONEY).alias("credit"),
                    (debit - credit).cast(MONEY).alias("net")))


def movements_by_subsidiary(lines: DataFrame, transactions: DataFrame,
                            amounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Net posted amount per subsidiary, account and period start, in one pass.

    The same rules as ``ledger_movements`` for every subsidiary at once, so
    the statements of several entities share one scan and one shuffle of
    the lines. NULL subsidiaries, accounts and period starts form groups of
    their own.
    """
    per_line = line_totals(lines, transactions, amounts, periods, subsidiary_id=None)
    return (per_line.groupBy("subsidiary_id", "account_id", "period_start")
            .agg(F.sum("amount").cast(MONEY).alias("net")))


def net_by_account_month(lines: DataFrame, transactions: DataFrame,
                         amounts: DataFrame, periods: DataFrame,
                         accounts: DataFrame, mapped: DataFrame,
                         subsidiary_id: int = 2) -> DataFrame:
    """Net posted amount per mapped account and posting period, by name.

    ``mapped`` holds the account ids to keep (NULL ids restrict nothing).
    Year-end adjustment periods share December's start but keep their own
    name, so they form rows of their own.
    """
    per_line = line_totals(lines, transactions, amounts, periods,
                           subsidiary_id, accounts=mapped)
    numbers = accounts.select("account_id", "account_number")
    grouped = (per_line.groupBy("account_id", "period_name", "period_start")
               .agg(F.sum("amount").alias("net")))
    return (grouped.join(bounded_broadcast(numbers), "account_id", "left")
            .groupBy("account_id", "account_number", "period_name",
                     F.year("period_start").alias("year"),
                     F.month("period_start").alias("month"))
            .agg(F.sum("net").cast(MONEY).alias("net")))


def period_month_keys(periods: DataFrame) -> DataFrame:
    """Year, month and yyyymm key of every accounting period."""
    d = F.col("period_start")
    return periods.select("period_id", "period_name", "period_start",
                          F.year(d).alias("year"), F.month(d).alias("month"),
                          year_month(d).alias("year_month"))


def lines_without_header(lines: DataFrame, transactions: DataFrame,
                         amounts: DataFrame) -> DataFrame:
    """Lines whose transaction header is missing, with their amount total.

    Exact repeated line rows count once. The anti-join runs before the
    amounts are attached, so only orphan lines reach the second join.
    """
    ln = distinct_lines(lines)
    orphans = ln.join(shuffled(transactions.select("txn_id")), "txn_id", "left_anti")
    per_line = amounts.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount_total"))
    return (orphans.join(shuffled(per_line), LINE_KEY, "left")
            .select("txn_id", "line_id", "account_id", "subsidiary_id",
                    F.col("amount_total").cast(MONEY).alias("amount_total")))


def repeated_ledger_lines(lines: DataFrame) -> DataFrame:
    """Line keys delivered in two or more rows, with the number of copies."""
    return (lines.groupBy(*LINE_KEY).agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


def ledger_reference_issues(lines: DataFrame, transactions: DataFrame,
                            accounts: DataFrame, subsidiaries: DataFrame,
                            periods: DataFrame) -> DataFrame:
    """Ledger rows pointing to accounts, subsidiaries or periods that do not exist.

    Issues: unknown_account, null_account, unknown_subsidiary,
    null_subsidiary (per distinct line key), unknown_period and null_period
    (per header, with a NULL line_id). ``value`` is the offending id.
    """
    acct = bounded_broadcast(accounts.select(F.col("account_id").alias("_acct")).distinct())
    subs = bounded_broadcast(subsidiaries.select(F.col("subsidiary_id").alias("_sub")).distinct())
    per = bounded_broadcast(periods.select(F.col("period_id").alias("_per")).distinct())
    ln = lines.select(*LINE_KEY, "account_id", "subsidiary_id")
    flagged = (ln.join(acct, F.col("account_id") == F.col("_acct"), "left")
               .join(subs, F.col("subsidiary_id") == F.col("_sub"), "left"))
    found = F.array(
        F.when(F.col("account_id").isNull(),
               F.struct(F.lit("null_account").alias("issue"),
                        F.lit(None).cast("bigint").alias("value"))),
        F.when(F.col("account_id").isNotNull() & F.col("_acct").isNull(),
               F.struct(F.lit("unknown_account").alias("issue"),
                        F.col("account_id").alias("value"))),
        F.when(F.col("subsidiary_id").isNull(),
               F.struct(F.lit("null_subsidiary").alias("issue"),
                        F.lit(None).cast("bigint").alias("value"))),
        F.when(F.col("subsidiary_id").isNotNull() & F.col("_sub").isNull(),
               F.struct(F.lit("unknown_subsidiary").alias("issue"),
                        F.col("subsidiary_id").alias("value"))))
    line_issues = (flagged.select(*LINE_KEY, F.explode(
        F.filter(found, lambda x: x.isNotNull())).alias("f"))
        .select(F.col("f.issue").alias("issue"), "txn_id", "line_id",
                F.col("f.value").alias("value"))
        .distinct())
    hdr = transactions.select("txn_id", "period_id")
    hdr_issues = (hdr.join(per, F.col("period_id") == F.col("_per"), "left")
                  .filter(F.col("period_id").isNull() | F.col("_per").isNull())
                  .select(F.when(F.col("period_id").isNull(), F.lit("null_period"))
                          .otherwise(F.lit("unknown_period")).alias("issue"),
                          "txn_id", F.lit(None).cast("bigint").alias("line_id"),
                          F.col("period_id").alias("value")))
    return line_issues.unionByName(hdr_issues)


def late_ledger_entries(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Posted headers entered on or after the first day after their period.

    A period ends with its month (year-end adjustment periods with their
    December). ``days_late`` counts whole days from the first day of the
    following month to the entry date.
    """
    per = periods.filter(F.col("period_start").isNotNull()) \
        .select("period_id", "period_start")
    return late_entries(transactions.filter(F.col("posting") == "T"),
                        bounded_broadcast(per))


def late_entries(headers: DataFrame, periods: DataFrame) -> DataFrame:
    """The late-entry test on any frame of headers (batch or stream)."""
    closed = F.add_months(F.col("period_start"), 1)
    return (headers.select("txn_id", "period_id", "created_at")
            .join(periods, "period_id", "inner")
            .filter(F.col("created_at") >= closed.cast("timestamp_ntz"))
            .select("txn_id", "period_id", "period_start", "created_at",
                    F.datediff(F.to_date("created_at"), closed)
                    .cast("int").alias("days_late")))


def restatement_deltas(lines: DataFrame, transactions: DataFrame,
                       amounts: DataFrame, periods: DataFrame, earlier: str,
                       later: str, subsidiary_id: int = 2) -> DataFrame:
    """How entries made between two moments changed each account-month.

    Both versions of the ledger come from one pass: each line counts toward
    ``before`` when its header was entered by ``earlier`` and toward
    ``after`` when entered by ``later``. A key with no rows, or only NULL
    amounts, in a version has a NULL net there; keys whose nets differ
    (NULL taken as 0) are returned.
    """
    lo = F.lit(earlier).cast("timestamp_ntz")
    hi = F.lit(later).cast("timestamp_ntz")
    ln = distinct_lines(lines, subsidiary_id)
    per_line = amounts.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount"))
    hdr = (transactions.filter((F.col("posting") == "T") & (F.col("created_at") <= F.greatest(lo, hi)))
           .select("txn_id", "period_id", "created_at")
           .join(bounded_broadcast(periods.select("period_id", "period_start")),
                 "period_id", "left"))
    rows = (ln.join(shuffled(per_line), LINE_KEY, "left")
            .join(shuffled(hdr), "txn_id", "inner"))
    agg = rows.groupBy("account_id", "period_start").agg(
        F.sum(F.when(F.col("created_at") <= lo, F.col("amount"))).alias("before"),
        F.count_if(F.col("created_at") <= lo).alias("_n_before"),
        F.sum(F.when(F.col("created_at") <= hi, F.col("amount"))).alias("after"),
        F.count_if(F.col("created_at") <= hi).alias("_n_after"))
    zero = F.lit(0).cast(MONEY)
    before = F.when(F.col("_n_before") > 0, F.col("before"))
    after = F.when(F.col("_n_after") > 0, F.col("after"))
    delta = F.coalesce(after, zero) - F.coalesce(before, zero)
    return (agg.select("account_id", "period_start",
                       before.cast(MONEY).alias("before"),
                       after.cast(MONEY).alias("after"),
                       delta.cast(MONEY).alias("delta"))
            .filter(F.col("delta") != 0))
