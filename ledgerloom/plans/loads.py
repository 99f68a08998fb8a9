"""Load jobs: the adjustment load, stored movements, dimensions and exports.

Every load writes a new version of a published table and makes it visible
in one step (see ``ledgerloom.sinks.published``). Targets are folders on
the cluster's shared storage; when none is given, a new folder under the
session's ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import logging

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerloom.functions.periods import year_month
from ledgerloom.operators import ledger as L
from ledgerloom.operators import schedule as S
from ledgerloom.operators import statements as ST
from ledgerloom.operators.reconciliation import ledger_book
from ledgerloom.plans.accounts import resolve_flat_mapping
from ledgerloom.plans.hierarchies import report_dimension, report_dimension_4
from ledgerloom.plans.ledger import LEDGER_MOVEMENTS_SQL, SUBSIDIARY, ledger_movements
from ledgerloom.plans.schedules import ADJUSTMENT_POSTINGS_SQL, POST_DOUBLE_ENTRY_SQL
from ledgerloom.schemas import ADJUSTMENTS, LEDGER, TABLES
from ledgerloom.spec import AS_OF, REPORT_4
from ledgerloom.sinks import loads as W
from ledgerloom.sinks.published import publish, publish_all, read_current
from ledgerloom.sources.tables import Tables, read_table
from ledgerloom.workspace import bounded_broadcast, fresh_dir

log = logging.getLogger(__name__)


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target if target is not None else fresh_dir(spark, name)


def schedule_postings(spark: SparkSession, data_dir: str,
                      series: list[str] | None = None) -> DataFrame:
    """Postings of the chosen series (default: every series with a rule)."""
    t = Tables(spark, data_dir)
    rows = S.schedule_rows(t.schedule_sheet)
    if series is not None:
        rows = rows.filter(F.col("series").isin(*series))
    return S.post_double_entry(S.cumulative_to_movements(rows), t.adjustment_rules)


def refresh_adjustments(spark: SparkSession, data_dir: str, target: str,
                        series: list[str] | None = None,
                        quarantine: str | None = None,
                        allow_empty: bool = False) -> DataFrame:
    """Rebuilds the whole adjustments table from the schedule sheet and rules.

    Unparseable schedule rows are published to ``quarantine`` when given.
    The table is replaced in one step; empty postings raise and leave it
    unchanged. Returns the table's rows after the load.
    """
    if quarantine is not None:
        publish(S.schedule_quarantine(Tables(spark, data_dir).schedule_sheet),
                quarantine, allow_empty=True)
    staged = W.replace_adjustments(schedule_postings(spark, data_dir, series), target,
                                   allow_empty=allow_empty)
    log.info("adjustments loaded: %d rows into %s", staged.rows, target)
    return read_current(spark, target, ADJUSTMENTS)


def append_adjustments(spark: SparkSession, data_dir: str, target: str,
                       series: list[str] | None = None) -> DataFrame:
    """Appends the postings of the chosen series to the adjustments table."""
    from ledgerloom.spec import DEFAULT_SERIES
    postings = schedule_postings(spark, data_dir, series or [DEFAULT_SERIES])
    W.append_adjustments(spark, postings, target)
    return read_current(spark, target, ADJUSTMENTS)


def write_movements_table(spark: SparkSession, data_dir: str, target: str | None = None,
                          subsidiary_id: int = SUBSIDIARY,
                          known_at: str | None = None) -> DataFrame:
    """Stores the ledger movements partitioned by month; returns the table."""
    target = _target(spark, target, "movements")
    t = Tables(spark, data_dir)
    moves = L.ledger_movements(t.gl_lines, t.gl_transactions, t.gl_amounts,
                               t.gl_periods, subsidiary_id, known_at=known_at)
    W.write_movements_table(moves, target)
    return W.read_movements_table(spark, target)


def changed_period_starts(transactions: DataFrame, periods: DataFrame,
                          since: str) -> DataFrame:
    """Period starts of headers entered after ``since`` (NULL for no period)."""
    hdr = transactions.filter(F.col("created_at") > F.lit(since).cast("timestamp_ntz"))
    return (hdr.select("period_id").distinct()
            .join(bounded_broadcast(periods.select("period_id", "period_start")),
                  "period_id", "left")
            .select("period_start").distinct())


def headers_of_months(transactions: DataFrame, periods: DataFrame,
                      starts: DataFrame) -> DataFrame:
    """Headers whose posting period starts in the same month as one of the given days.

    Headers without a period, or with an unknown one, belong to the NULL start.
    """
    period = periods.select(F.col("period_id").alias("_id"), year_month(F.col("period_start")).alias("_month"))
    wanted = starts.select(year_month(F.col("period_start")).alias("_wanted")).distinct()
    # One row per accounting period and per month: bounded, however large the ledger.
    dated = transactions.join(F.broadcast(period), F.col("period_id") == F.col("_id"), "left")
    return (dated.join(F.broadcast(wanted), F.col("_month").eqNullSafe(F.col("_wanted")), "left_semi")
            .select(*transactions.columns))


def store_ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stores every ledger line with its header, period, account and amount.

    Reports then read finished lines instead of joining the three large tables
    (see ``stored_ledger_movements`` and ``stored_ledger_book``). Rows are
    sorted by subsidiary and period within each file, so a report skips most of
    what it doesn't need. The table is replaced in one step; if the load fails
    it stays as it was.
    """
    target = _target(spark, target, "ledger_lines")
    t = Tables(spark, data_dir)
    rows = L.joined_ledger(t.gl_lines, t.gl_transactions, t.gl_amounts, t.gl_periods, t.gl_accounts)
    publish(rows.sortWithinPartitions("subsidiary_id", "period_start"), target, allow_empty=True)
    return read_current(spark, target, LEDGER)


def stored_ledger_movements(spark: SparkSession, target: str,
                            subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Ledger movements from the table that ``store_ledger`` left at ``target``."""
    return L.stored_ledger_movements(read_current(spark, target, LEDGER), subsidiary_id)


def stored_ledger_book(spark: SparkSession, target: str,
                       subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """The ledger book from the table that ``store_ledger`` left at ``target``."""
    return ledger_book(L.posted_lines(read_current(spark, target, LEDGER), subsidiary_id))


def upsert_movements_for_periods(spark: SparkSession, data_dir: str, target: str,
                                 since: str, subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Refreshes the stored movements of the months touched since ``since``.

    Only headers of those months' periods meet the ledger's lines, and only
    those months' files are written.
    """
    t = Tables(spark, data_dir)
    changed = changed_period_starts(t.gl_transactions, t.gl_periods, since)
    headers = headers_of_months(t.gl_transactions, t.gl_periods, changed)
    now = L.ledger_movements(t.gl_lines, headers, t.gl_amounts, t.gl_periods, subsidiary_id)
    W.upsert_movements_for_periods(spark, target, now, changed)
    return W.read_movements_table(spark, target)


def refresh_dimensions(spark: SparkSession, data_dir: str, target3: str | None = None,
                       target4: str | None = None) -> DataFrame:
    """Rebuilds both report dimensions; returns rows written per table."""
    target3 = _target(spark, target3, "dimension_3")
    target4 = _target(spark, target4, "dimension_4")
    staged = W.refresh_dimensions(report_dimension(spark, data_dir),
                                  report_dimension_4(spark, data_dir), target3, target4)
    return W.written_counts(spark, list(zip(["dimension_3", "dimension_4"], staged)))


def export_statement_reports(spark: SparkSession, data_dir: str,
                             out_root: str | None = None, as_of: int = AS_OF,
                             movements: DataFrame | None = None,
                             adjustments: DataFrame | None = None,
                             dimension: DataFrame | None = None,
                             fmt: str = "csv") -> DataFrame:
    """Writes the balance summary and the statement detail for review.

    ``movements``, ``adjustments`` and ``dimension`` take the place of what
    the extract gives, e.g. the tables that a close has just stored; the
    ledger isn't joined again then.
    """
    out_root = _target(spark, out_root, "reports")
    if movements is None:
        movements = ledger_movements(spark, data_dir)
    if adjustments is None:
        adjustments = Tables(spark, data_dir).stored_adjustments
    if dimension is None:
        dimension = report_dimension_4(spark, data_dir)
    by_month = movements.select("account_id", "net", F.year("period_start").alias("year"),
                                F.month("period_start").alias("month"))
    fact = ST.ledger_with_adjustments(movements, ST.adjustments_as_movements(adjustments))
    staged = W.export_reports(
        ST.balance_summary(by_month, resolve_flat_mapping(spark, data_dir), as_of),
        ST.statement_detail(fact, dimension, REPORT_4), out_root, fmt)
    return W.written_counts(spark, staged)


# Tables the ledger load writes, besides the checked lines.
_LEDGER_COPIES = ["gl_transactions", "gl_amounts", "gl_periods", "gl_accounts",
                  "gl_subsidiaries"]


def ingest_ledger_extract(spark: SparkSession, data_dir: str,
                          out_root: str | None = None) -> DataFrame:
    """Loads the raw ledger extract into typed, validated tables.

    Every table is read with its declared schema and a mismatch fails the
    job before anything is written. Lines are kept once per line key
    and flagged ``valid`` when they have a header, a known account and a
    known subsidiary; invalid lines also go to ``quarantine`` with the
    reasons. All tables are published together.
    """
    out_root = _target(spark, out_root, "ledger").rstrip("/")
    src = {n: read_table(spark, data_dir, n, check=True)
           for n in ["gl_lines", *_LEDGER_COPIES]}
    lines = L.distinct_lines(src["gl_lines"], keep_memo=True)
    headers = src["gl_transactions"].select("txn_id").distinct() \
        .withColumn("_has_header", F.lit(True))
    accts = bounded_broadcast(
        src["gl_accounts"].select(F.col("account_id").alias("_a")).distinct())
    subs = bounded_broadcast(
        src["gl_subsidiaries"].select(F.col("subsidiary_id").alias("_s")).distinct())
    checked = (lines.join(L.shuffled(headers), "txn_id", "left")
               .join(accts, F.col("account_id") == F.col("_a"), "left")
               .join(subs, F.col("subsidiary_id") == F.col("_s"), "left"))
    reasons = F.concat_ws(",", F.filter(F.array(
        F.when(F.col("_has_header").isNull(), F.lit("no_header")),
        F.when(F.col("account_id").isNull(), F.lit("null_account")),
        F.when(F.col("account_id").isNotNull() & F.col("_a").isNull(), F.lit("unknown_account")),
        F.when(F.col("subsidiary_id").isNull(), F.lit("null_subsidiary")),
        F.when(F.col("subsidiary_id").isNotNull() & F.col("_s").isNull(),
               F.lit("unknown_subsidiary"))), lambda x: x.isNotNull()))
    checked = checked.select("txn_id", "line_id", "account_id", "subsidiary_id", "memo",
                             reasons.alias("reason")) \
        .withColumn("valid", F.col("reason") == "").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        items = [(checked.drop("reason"), f"{out_root}/lines"),
                 (checked.filter(~F.col("valid")).drop("valid"), f"{out_root}/quarantine")]
        items += [(src[n], f"{out_root}/{n}") for n in _LEDGER_COPIES]
        publish_all(items, allow_empty=True)
    finally:
        checked.unpersist()
    schema = StructType([*TABLES["gl_lines"].fields, StructField("valid", BooleanType())])
    return read_current(spark, f"{out_root}/lines", schema)


# The close's steps, in the order they run.
CLOSE_STEPS = ["refresh_adjustments", "refresh_dimensions", "write_movements_table",
               "export_statement_reports"]


def monthly_close_run(spark: SparkSession, data_dir: str, root: str, as_of: int = AS_OF,
                      run_id: str | None = None) -> DataFrame:
    """A month's close: adjustments, dimensions, movements, then the reports.

    Tables live under ``root``: ``adjustments``, ``dimension_3``,
    ``dimension_4``, ``movements`` and ``reports``. Each finished step
    leaves a marker under ``root/runs/<run_id>``; a run started again after
    a failure skips the finished steps and repeats from the first unfinished
    one, while a close after a complete one does all its work anew. The first
    failing step stops the run; later steps are reported as skipped. Schedule
    rows that don't parse go to ``schedule_quarantine``.
    """
    from ledgerloom.plans.close import StepLog
    root = root.rstrip("/")
    name = run_id or f"close-{as_of}"
    steps = next(log for log in (StepLog(spark, f"{root}/runs/{name}-{n}") for n in count(1))
                 if any(log.done(step) is None for step in CLOSE_STEPS))

    def adjustments() -> int:
        refresh_adjustments(spark, data_dir, f"{root}/adjustments",
                            quarantine=f"{root}/schedule_quarantine")
        return steps.rows_of(f"{root}/adjustments")

    def dimensions() -> int:
        counts = refresh_dimensions(spark, data_dir, f"{root}/dimension_3",
                                    f"{root}/dimension_4")
        return int(counts.agg(F.sum("rows")).first()[0])

    def movements() -> int:
        write_movements_table(spark, data_dir, f"{root}/movements")
        return steps.rows_of(f"{root}/movements")

    def reports() -> int:
        counts = export_statement_reports(
            spark, data_dir, f"{root}/reports", as_of,
            movements=W.read_movements_table(spark, f"{root}/movements"),
            adjustments=read_current(spark, f"{root}/adjustments", ADJUSTMENTS),
            dimension=read_current(spark, f"{root}/dimension_4"))
        return int(counts.agg(F.sum("rows")).first()[0])

    work = dict(zip(CLOSE_STEPS, [adjustments, dimensions, movements, reports]))
    return steps.run([(name, work[name]) for name in CLOSE_STEPS])


WRITE_MOVEMENTS_TABLE_SQL = f"""
select account_id, period_start, net,
       cast(year(period_start) * 100 + month(period_start) as integer) as year_month
from ({LEDGER_MOVEMENTS_SQL})
"""

REFRESH_ADJUSTMENTS_SQL = POST_DOUBLE_ENTRY_SQL

APPEND_ADJUSTMENTS_SQL = f"""
select report_id, period_start, account_id, cast(round(amount, 2) as decimal(19,2)) as amount,
       note
from stored_adjustments
union all
select * from ({ADJUSTMENT_POSTINGS_SQL})
"""

STORE_LEDGER_SQL = """
with l as (select distinct * from gl_lines),
a as (select txn_id, line_id, sum(amount) as amount from gl_amounts group by txn_id, line_id)
select l.txn_id, l.line_id, l.account_id, c.account_number, c.account_type, l.subsidiary_id,
  l.memo, t.posting, t.tran_type, t.tran_number, t.tran_date, t.created_at, t.period_id,
  p.period_name, p.period_start, cast(a.amount as decimal(19,2)) as amount
from l left join a on a.txn_id = l.txn_id and a.line_id = l.line_id
left join gl_transactions t on t.txn_id = l.txn_id
left join gl_periods p on p.period_id = t.period_id
left join gl_accounts c on c.account_id = l.account_id
"""

INGEST_LEDGER_EXTRACT_SQL = """
with l as (select distinct * from gl_lines)
select l.*, (exists (select 1 from gl_transactions t where t.txn_id = l.txn_id)
             and l.account_id in (select account_id from gl_accounts)
             and l.subsidiary_id in (select subsidiary_id from gl_subsidiaries)) is true
       as valid
from l
"""
