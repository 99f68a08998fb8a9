"""Reconciliation: where a ledger or a statement stops adding up, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from ledgerloom.functions.periods import year_month
from ledgerloom.operators.ledger import LINE_KEY, distinct_lines, posted_headers, shuffled
from ledgerloom.schemas import MONEY
from ledgerloom.spec import ASSET_HEADING, CREDIT_HEADINGS
from ledgerloom.workspace import bounded_broadcast, literal_rows, tasks_for

#: Size of the stored ledger lines and amounts, in bytes, that one task sums.
LEDGER_BYTES_PER_TASK = 8 << 20


def _or_zero(amount: F.Column) -> F.Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def unbalanced_transactions(lines: DataFrame, transactions: DataFrame,
                            amounts: DataFrame) -> DataFrame:
    """Posted transactions whose amounts don't net to zero within a subsidiary.

    ``txn_net`` is the net over all subsidiaries: 0 marks a transaction that
    balances only across them. Lines are summed per transaction and
    subsidiary before the window, so a window partition holds one row per
    subsidiary however many lines the transaction has.
    """
    per_line = amounts.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount"))
    nets = (distinct_lines(lines).join(shuffled(per_line), LINE_KEY, "left")
            .groupBy("txn_id", "subsidiary_id")
            .agg(F.count("*").alias("lines"), _or_zero(F.sum("amount")).alias("net"))
            .withColumn("txn_net", F.sum("net").over(Window.partitionBy("txn_id")))
            .filter(F.col("net") != 0))
    headers = (transactions.filter(F.col("posting") == "T")
               .select("txn_id", "tran_number", "period_id"))
    return (nets.join(shuffled(headers), "txn_id", "inner")
            .select("txn_id", "subsidiary_id", "tran_number", "period_id", "lines",
                    F.col("net").cast(MONEY).alias("net"),
                    F.col("txn_net").cast(MONEY).alias("txn_net")))


def transactions_entered_twice(lines: DataFrame, transactions: DataFrame,
                               amounts: DataFrame, days: int) -> DataFrame:
    """Posted transactions that repeat an alike one of at most ``days`` days before.

    Alike means the same type and the same lines by account, subsidiary and
    amount, each equally often; lines that net to 0 are left aside. Lines are
    compared by two 64-bit fingerprints of all of them, so no transaction is
    gathered in memory.

    Lines and amounts are dealt once, by transaction, over tasks whose number
    grows with the ledger, and only then summed. Their keys hardly repeat, so
    sums made while reading would hold every line of a task without saving any.

    A type of entry that recurs all the time makes one huge group of alike
    transactions. Each of its days is ordered on its own, and a day's first
    transaction follows the last one of the day before.
    """
    rows = (lines.select(*LINE_KEY, "account_id", "subsidiary_id", F.lit(True).alias("is_line"))
            .unionByName(amounts.select(*LINE_KEY, "amount"), allowMissingColumns=True)
            .filter(F.col("line_id").isNotNull()))
    per_line = (rows.repartition(tasks_for(rows, LEDGER_BYTES_PER_TASK), "txn_id").groupBy(*LINE_KEY)
                .agg(*[F.max(c).alias(c) for c in ("account_id", "subsidiary_id", "is_line")],
                     F.sum("amount").alias("amount"))
                .filter("is_line AND amount <> 0"))
    # A hash passes over NULLs, so it is also told where they are.
    hashed = ["account_id", "subsidiary_id", "amount", F.isnull("account_id"), F.isnull("subsidiary_id")]
    # Sums tell how often a line occurs. Those of half a hash stay within 64 bits.
    halves = [half for h in (F.xxhash64(*hashed), F.xxhash64(F.lit("second"), *hashed))
              for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    prints = [f"print_{i}" for i in range(len(halves))]
    headers = (transactions.filter(F.col("posting") == "T")
               .select("txn_id", "tran_type", "tran_number", "tran_date"))
    found = (per_line.groupBy("txn_id")
             .agg(*[F.sum(half).alias(name) for half, name in zip(halves, prints, strict=True)],
                  F.count("*").alias("lines"),
                  _or_zero(F.sum(F.when(F.col("amount") > 0, F.col("amount")))).alias("total"))
             .join(shuffled(headers), "txn_id", "inner"))
    alike = ["tran_type", *prints, "lines"]
    day = Window.partitionBy(*alike, "tran_date").orderBy("txn_id")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The first transactions of all days stand together, the others with their day.
    firsts = (Window.partitionBy(*alike, F.when(F.col("same_day").isNotNull(), F.col("tran_date")))
              .orderBy("tran_date"))
    apart = F.when(F.col("same_day").isNotNull(), 0).otherwise(F.datediff("tran_date", "before.tran_date"))
    return (found.withColumns({"same_day": F.lag("txn_id").over(day), "last": F.max("txn_id").over(whole_day)})
            .withColumn("before", F.lag(F.struct("tran_date", "last")).over(firsts))
            .select("txn_id", "tran_number", "tran_date",
                    F.coalesce("same_day", "before.last").alias("earlier_txn_id"),
                    apart.alias("days_apart"), "lines", F.col("total").cast(MONEY).alias("total"))
            .filter(F.col("days_apart") <= days))


def account_ledger_book(lines: DataFrame, transactions: DataFrame, amounts: DataFrame,
                        periods: DataFrame, subsidiary_id: int) -> DataFrame:
    """Every posted line of one subsidiary with its account's running balance."""
    per_line = amounts.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount"))
    headers = posted_headers(transactions, periods, keep=("tran_date", "tran_type", "tran_number"))
    return ledger_book(distinct_lines(lines, subsidiary_id, keep_memo=True)
                       .join(shuffled(per_line), LINE_KEY, "left")
                       .join(shuffled(headers), "txn_id", "inner"))


def ledger_book(rows: DataFrame) -> DataFrame:
    """Posted lines, joined or stored, in date order with a running balance per account.

    The balance runs within one account and day; what the account held before
    that day comes from its daily totals. A busy account is thus spread over
    many tasks instead of being sorted in one.
    """
    day = ["account_id", "period_start", "tran_date"]
    before = (Window.partitionBy("account_id")
              .orderBy(F.col("period_start").asc_nulls_last(), "tran_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    opening = (rows.groupBy(*day).agg(F.sum("amount").alias("total"))
               .select(*[F.col(c).alias(f"_{c}") for c in day],
                       _or_zero(F.sum("total").over(before)).alias("opening")))
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in day]
    so_far = (Window.partitionBy(*day).orderBy("txn_id", "line_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("within", _or_zero(F.sum("amount").over(so_far)))
            .join(shuffled(opening), same_day, "inner")
            .select("account_id", "period_start", "tran_date", "txn_id", "line_id",
                    "tran_type", "tran_number", "memo", F.col("amount").cast(MONEY).alias("amount"),
                    (F.col("opening") + F.col("within")).cast(MONEY).alias("balance")))


def _nets_by_account(fact: DataFrame, as_of: int) -> DataFrame:
    """Ledger and adjustment net per account up to a cut-off month."""
    def net(source: str) -> F.Column:
        return _or_zero(F.sum(F.when(F.col("source") == source, F.col("net")))).cast(MONEY)

    return (fact.filter(year_month(F.col("period_start")) <= F.lit(as_of))
            .groupBy("account_id")
            .agg(net("ledger").alias("ledger_net"), net("adjustment").alias("adjustment_net")))


def _rows_by_account(classified: DataFrame, name: str) -> DataFrame:
    return bounded_broadcast(classified.filter(F.col("account_id").isNotNull())
                             .groupBy("account_id").agg(F.count("*").alias(name)))


def summary_vs_statement(fact: DataFrame, resolved: DataFrame, dimension: DataFrame,
                         as_of: int) -> DataFrame:
    """Accounts that the sheet's summary and the hierarchy's statement count differently.

    The summary takes an account's ledger net once per complete sheet row; the
    statement takes ledger and adjustments once per dimension row.
    """
    sheet = resolved.filter("l1 is not null and l2 is not null and l3 is not null")
    both = F.col("ledger_net") + F.col("adjustment_net")
    return (_nets_by_account(fact.filter(F.col("account_id").isNotNull()), as_of)
            .join(_rows_by_account(sheet, "sheet_rows"), "account_id", "left")
            .join(_rows_by_account(dimension, "dimension_rows"), "account_id", "left")
            .fillna(0, ["sheet_rows", "dimension_rows"])
            .withColumn("summary_net", (F.col("ledger_net") * F.col("sheet_rows")).cast(MONEY))
            .withColumn("statement_net", (both * F.col("dimension_rows")).cast(MONEY))
            .withColumn("difference", (F.col("statement_net") - F.col("summary_net")).cast(MONEY))
            .filter(F.col("difference") != 0)
            .select("account_id", "ledger_net", "adjustment_net", "sheet_rows", "dimension_rows",
                    "summary_net", "statement_net", "difference"))


def balance_difference_causes(fact: DataFrame, dimension: DataFrame, as_of: int) -> DataFrame:
    """The balance sheet's difference, split by cause.

    'ledger' and 'adjustments' hold what their entries fail to net out to;
    'unclassified' takes back accounts under no balance heading, and
    'repeated' adds accounts under more than one. Together they equal the
    difference between assets and liabilities plus equity.
    """
    headed = dimension.filter(F.col("l1").isin(ASSET_HEADING, *CREDIT_HEADINGS))
    nets = (_nets_by_account(fact, as_of)
            .join(_rows_by_account(headed, "places"), "account_id", "left")
            .fillna(0, ["places"]))
    both = F.col("ledger_net") + F.col("adjustment_net")
    nobody = F.lit(None).cast("bigint")

    def part(cause: F.Column, account: F.Column, amount: F.Column) -> F.Column:
        return F.struct(cause.alias("cause"), account.alias("account_id"),
                        amount.cast(MONEY).alias("amount"))

    parts = F.array(
        part(F.lit("ledger"), nobody, F.col("ledger_net")),
        part(F.lit("adjustments"), nobody, F.col("adjustment_net")),
        part(F.when(F.col("places") == 0, "unclassified").otherwise("repeated"),
             F.col("account_id"), both * (F.col("places") - 1)))
    always = literal_rows(fact.sparkSession, [("ledger", None), ("adjustments", None)],
                          StructType([StructField("cause", StringType()),
                                      StructField("account_id", LongType())]))
    return (nets.select(F.inline(parts))
            .unionByName(always.withColumn("amount", F.lit(0).cast(MONEY)))
            .groupBy("cause", "account_id").agg(F.sum("amount").cast(MONEY).alias("amount"))
            .filter(F.col("cause").isin("ledger", "adjustments") | (F.col("amount") != 0)))
