"""Jobs over the general ledger: the movement fact and ledger checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import ledger as L
from ledgerloom.plans.accounts import RESOLVE_FLAT_MAPPING_SQL, resolve_flat_mapping
from ledgerloom.sources.jdbc import JdbcSource, scan_query
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import AS_OF

# Default subsidiary of the statements.
SUBSIDIARY = 2

# Default moments for the as-known-at views: the books as they stood at the
# start of July 2026, and the year of entries before it.
KNOWN_AT = "2026-07-01 00:00:00"
EARLIER = "2025-07-01 00:00:00"
LATER = "2026-07-01 00:00:00"


def posted_ledger_lines(spark: SparkSession, data_dir: str,
                        subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Every accounting amount of the posted lines of one subsidiary."""
    t = Tables(spark, data_dir)
    return L.posted_ledger_lines(t.gl_lines, t.gl_transactions, t.gl_amounts,
                                 t.gl_periods, t.gl_accounts, subsidiary_id)


def ledger_movements(spark: SparkSession, data_dir: str,
                     subsidiary_id: int = SUBSIDIARY,
                     accounts: DataFrame | None = None) -> DataFrame:
    """Net posted amount per account and posting-period start."""
    t = Tables(spark, data_dir)
    return L.ledger_movements(t.gl_lines, t.gl_transactions, t.gl_amounts,
                              t.gl_periods, subsidiary_id, accounts)


def net_by_account_month(spark: SparkSession, data_dir: str,
                         subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Net posted amount per mapped account and period, with number and name."""
    t = Tables(spark, data_dir)
    mapped = resolve_flat_mapping(spark, data_dir).select("account_id")
    return L.net_by_account_month(t.gl_lines, t.gl_transactions, t.gl_amounts,
                                  t.gl_periods, t.gl_accounts, mapped, subsidiary_id)


def period_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and yyyymm key of every period."""
    return L.period_month_keys(Tables(spark, data_dir).gl_periods)


def lines_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines whose transaction header is missing."""
    t = Tables(spark, data_dir)
    return L.lines_without_header(t.gl_lines, t.gl_transactions, t.gl_amounts)


def repeated_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys the extract delivered more than once."""
    return L.repeated_ledger_lines(Tables(spark, data_dir).gl_lines)


def ledger_reference_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows pointing to accounts, subsidiaries or periods that do not exist."""
    t = Tables(spark, data_dir)
    return L.ledger_reference_issues(t.gl_lines, t.gl_transactions, t.gl_accounts,
                                     t.gl_subsidiaries, t.gl_periods)


def late_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted transactions entered after their posting period had ended."""
    t = Tables(spark, data_dir)
    return L.late_ledger_entries(t.gl_transactions, t.gl_periods)


def ledger_as_known_at(spark: SparkSession, data_dir: str, known_at: str = KNOWN_AT,
                       subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Ledger movements counting only transactions entered by ``known_at``."""
    t = Tables(spark, data_dir)
    return L.ledger_movements(t.gl_lines, t.gl_transactions, t.gl_amounts,
                              t.gl_periods, subsidiary_id, known_at=known_at)


def restatement_deltas(spark: SparkSession, data_dir: str, earlier: str = EARLIER,
                       later: str = LATER, subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """How entries made between two moments changed each account-month."""
    t = Tables(spark, data_dir)
    return L.restatement_deltas(t.gl_lines, t.gl_transactions, t.gl_amounts,
                                t.gl_periods, earlier, later, subsidiary_id)


def subsidiary_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger movements of every subsidiary, keyed by subsidiary."""
    t = Tables(spark, data_dir)
    return L.movements_by_subsidiary(t.gl_lines, t.gl_transactions, t.gl_amounts,
                                     t.gl_periods)


def trial_balance(spark: SparkSession, data_dir: str, as_of: int = AS_OF,
                  subsidiary_id: int | None = None) -> DataFrame:
    """Debit, credit and net per account up to a cut-off, all subsidiaries by default."""
    t = Tables(spark, data_dir)
    return L.trial_balance(t.gl_lines, t.gl_transactions, t.gl_amounts, t.gl_periods,
                           t.gl_accounts, as_of, subsidiary_id)


# Names of the ledger tables at the source, by their names in this library.
SOURCE_TABLES = {
    "gl_lines": "gl_lines",
    "gl_transactions": "gl_transactions",
    "gl_amounts": "gl_amounts",
    "gl_periods": "gl_periods",
}


def movements_query(subsidiary_id: int = SUBSIDIARY,
                    tables: dict[str, str] | None = None) -> str:
    """The ledger movements as one SQL statement for the source database.

    Lines of the subsidiary with exact repeats once, their posted headers,
    every accounting amount of each line and the posting period's start,
    summed per account and period start. The statement uses only standard
    SQL, so the ERP's own engine can run it next to the data.
    """
    t = {**SOURCE_TABLES, **(tables or {})}
    sub = int(subsidiary_id)
    return f"""
select l.account_id, p.period_start, cast(sum(a.amount) as decimal(19,2)) as net
from (select distinct txn_id, line_id, account_id, subsidiary_id, memo
      from {t['gl_lines']} where subsidiary_id = {sub}) l
join {t['gl_transactions']} h on h.txn_id = l.txn_id and h.posting = 'T'
left join {t['gl_amounts']} a on a.txn_id = l.txn_id and a.line_id = l.line_id
left join {t['gl_periods']} p on p.period_id = h.period_id
group by l.account_id, p.period_start
"""


def ledger_query_at_source(spark: SparkSession, source: JdbcSource,
                           subsidiary_id: int = SUBSIDIARY,
                           tables: dict[str, str] | None = None) -> DataFrame:
    """Ledger movements computed by the source database; only the result is read.

    The result has one row per account and period start, so it is small
    whatever the size of the ledger, and one reading task suffices.
    """
    return scan_query(spark, source, movements_query(subsidiary_id, tables))


# Lines of subsidiary 2 with exact repeats once, each with its posted header.
_POSTED_SQL = """
with l as (select distinct * from gl_lines where subsidiary_id = 2)
select l.txn_id, l.line_id, l.account_id, a.account_number, l.subsidiary_id,
       t.period_id, p.period_name, p.period_start, t.created_at,
       cast(am.amount as decimal(19,2)) as amount, am.txn_id as amount_txn
from l
join gl_transactions t on t.txn_id = l.txn_id and t.posting = 'T'
left join gl_amounts am on am.txn_id = l.txn_id and am.line_id = l.line_id
left join gl_periods p on p.period_id = t.period_id
left join gl_accounts a on a.account_id = l.account_id
"""

POSTED_LEDGER_LINES_SQL = f"""
select txn_id, line_id, account_id, account_number, subsidiary_id, period_id,
       period_name, period_start, amount
from ({_POSTED_SQL})
"""

LEDGER_MOVEMENTS_SQL = f"""
select account_id, period_start, cast(sum(amount) as decimal(19,2)) as net
from ({_POSTED_SQL}) group by account_id, period_start
"""

LEDGER_MOVEMENTS_WITH_AMOUNTS_SQL = f"""
select account_id, period_start, cast(sum(amount) as decimal(19,2)) as net
from ({_POSTED_SQL}) where amount_txn is not null group by account_id, period_start
"""

LEDGER_AS_KNOWN_AT_SQL = f"""
select account_id, period_start, cast(sum(amount) as decimal(19,2)) as net
from ({_POSTED_SQL}) where created_at <= timestamp '{KNOWN_AT}'
group by account_id, period_start
"""

RESTATEMENT_DELTAS_SQL = f"""
with b as (
  select account_id, period_start, sum(amount) as net from ({_POSTED_SQL})
  where created_at <= timestamp '{EARLIER}' group by account_id, period_start
), a as (
  select account_id, period_start, sum(amount) as net from ({_POSTED_SQL})
  where created_at <= timestamp '{LATER}' group by account_id, period_start
)
select coalesce(a.account_id, b.account_id) as account_id,
       coalesce(a.period_start, b.period_start) as period_start,
       cast(b.net as decimal(19,2)) as before, cast(a.net as decimal(19,2)) as after,
       cast(coalesce(a.net, 0) - coalesce(b.net, 0) as decimal(19,2)) as delta
from b full outer join a
  on a.account_id is not distinct from b.account_id
 and a.period_start is not distinct from b.period_start
where coalesce(a.net, 0) <> coalesce(b.net, 0)
"""

NET_BY_ACCOUNT_MONTH_SQL = """
select account_id, account_number, period_name,
       cast(year(period_start) as integer) as year,
       cast(month(period_start) as integer) as month,
       cast(sum(amount) as decimal(19,2)) as net
from ({posted})
where account_id in (select account_id from ({resolved}) where account_id is not null)
group by account_id, account_number, period_name, year(period_start), month(period_start)
""".format(posted=_POSTED_SQL, resolved=RESOLVE_FLAT_MAPPING_SQL)

PERIOD_MONTH_KEYS_SQL = """
select period_id, period_name, period_start,
       cast(year(period_start) as integer) as year,
       cast(month(period_start) as integer) as month,
       cast(year(period_start) * 100 + month(period_start) as integer) as year_month
from gl_periods
"""

LINES_WITHOUT_HEADER_SQL = """
with l as (select distinct txn_id, line_id, account_id, subsidiary_id from gl_lines)
select l.txn_id, l.line_id, l.account_id, l.subsidiary_id,
  (select cast(sum(amount) as decimal(19,2)) from gl_amounts am
   where am.txn_id = l.txn_id and am.line_id = l.line_id) as amount_total
from l where not exists (select 1 from gl_transactions t where t.txn_id = l.txn_id)
"""

REPEATED_LEDGER_LINES_SQL = """
select txn_id, line_id, count(*) as copies from gl_lines
group by txn_id, line_id having count(*) > 1
"""

LEDGER_REFERENCE_ISSUES_SQL = """
with l as (select distinct txn_id, line_id, account_id, subsidiary_id from gl_lines)
select distinct * from (
  select 'unknown_account' as issue, txn_id, line_id, account_id as value from l
  where account_id is not null
    and account_id not in (select account_id from gl_accounts where account_id is not null)
  union all
  select 'null_account', txn_id, line_id, cast(null as bigint) from l where account_id is null
  union all
  select 'unknown_subsidiary', txn_id, line_id, subsidiary_id from l
  where subsidiary_id is not null and subsidiary_id not in (
    select subsidiary_id from gl_subsidiaries where subsidiary_id is not null)
  union all
  select 'null_subsidiary', txn_id, line_id, cast(null as bigint) from l
  where subsidiary_id is null)
union all
select 'unknown_period', txn_id, cast(null as bigint), period_id from gl_transactions
where period_id is not null
  and period_id not in (select period_id from gl_periods where period_id is not null)
union all
select 'null_period', txn_id, cast(null as bigint), cast(null as bigint) from gl_transactions
where period_id is null
"""

LATE_LEDGER_ENTRIES_SQL = """
select t.txn_id, t.period_id, p.period_start, t.created_at,
  cast(date_diff('day', cast(p.period_start + interval 1 month as date),
                 cast(t.created_at as date)) as integer) as days_late
from gl_transactions t join gl_periods p on p.period_id = t.period_id
where t.posting = 'T' and p.period_start is not null
  and t.created_at >= cast(p.period_start + interval 1 month as timestamp)
"""

TRIAL_BALANCE_SQL = f"""
with l as (select distinct * from gl_lines),
x as (
  select l.account_id, am.amount
  from l
  join gl_transactions t on t.txn_id = l.txn_id and t.posting = 'T'
  join gl_periods p on p.period_id = t.period_id
  left join gl_amounts am on am.txn_id = l.txn_id and am.line_id = l.line_id
  where year(p.period_start) * 100 + month(p.period_start) <= {AS_OF}
)
select x.account_id, a.account_number,
  cast(coalesce(sum(case when x.amount > 0 then x.amount end), 0) as decimal(19,2)) as debit,
  cast(coalesce(-sum(case when x.amount < 0 then x.amount end), 0) as decimal(19,2)) as credit,
  cast(coalesce(sum(case when x.amount > 0 then x.amount end), 0)
       + coalesce(sum(case when x.amount < 0 then x.amount end), 0) as decimal(19,2)) as net
from x left join gl_accounts a on a.account_id = x.account_id
group by x.account_id, a.account_number
"""

SUBSIDIARY_MOVEMENTS_SQL = """
with l as (select distinct * from gl_lines)
select l.subsidiary_id, l.account_id, p.period_start,
       cast(sum(am.amount) as decimal(19,2)) as net
from l
join gl_transactions t on t.txn_id = l.txn_id and t.posting = 'T'
left join gl_amounts am on am.txn_id = l.txn_id and am.line_id = l.line_id
left join gl_periods p on p.period_id = t.period_id
group by l.subsidiary_id, l.account_id, p.period_start
"""
