"""Jobs that trace statement figures to their entries and explain differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import reconciliation as R
from ledgerloom.plans.accounts import RESOLVE_FLAT_MAPPING_SQL, resolve_flat_mapping
from ledgerloom.plans.hierarchies import REPORT_DIMENSION_4_SQL, report_dimension_4
from ledgerloom.plans.ledger import SUBSIDIARY
from ledgerloom.plans.statements import LEDGER_WITH_ADJUSTMENTS_SQL, ledger_with_adjustments
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import AS_OF

#: A transaction that repeats another within this many days is reported.
DAYS_BETWEEN_COPIES = 7


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted transactions that don't net to zero within a subsidiary."""
    t = Tables(spark, data_dir)
    return R.unbalanced_transactions(t.gl_lines, t.gl_transactions, t.gl_amounts)


def transactions_entered_twice(spark: SparkSession, data_dir: str,
                               days: int = DAYS_BETWEEN_COPIES) -> DataFrame:
    """Posted transactions that were booked a second time within days."""
    t = Tables(spark, data_dir)
    return R.transactions_entered_twice(t.gl_lines, t.gl_transactions, t.gl_amounts, days)


def account_ledger_book(spark: SparkSession, data_dir: str,
                        subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Every posted line of one subsidiary with its account's running balance."""
    t = Tables(spark, data_dir)
    return R.account_ledger_book(t.gl_lines, t.gl_transactions, t.gl_amounts, t.gl_periods,
                                 subsidiary_id)


def summary_vs_statement(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Accounts that the balance summary and the statement count differently."""
    return R.summary_vs_statement(ledger_with_adjustments(spark, data_dir),
                                  resolve_flat_mapping(spark, data_dir),
                                  report_dimension_4(spark, data_dir), as_of)


def balance_difference_causes(spark: SparkSession, data_dir: str,
                              as_of: int = AS_OF) -> DataFrame:
    """Why assets differ from liabilities plus equity at a cut-off."""
    return R.balance_difference_causes(ledger_with_adjustments(spark, data_dir),
                                       report_dimension_4(spark, data_dir), as_of)


UNBALANCED_TRANSACTIONS_SQL = """
with l as (select distinct * from gl_lines),
a as (select txn_id, line_id, sum(amount) as amount from gl_amounts group by txn_id, line_id),
x as (select l.txn_id, l.subsidiary_id, coalesce(a.amount, 0) as amount
      from l left join a on a.txn_id = l.txn_id and a.line_id = l.line_id),
t as (select txn_id, sum(amount) as txn_net from x group by txn_id)
select x.txn_id, x.subsidiary_id, h.tran_number, h.period_id, count(*) as lines,
  cast(sum(x.amount) as decimal(19,2)) as net, cast(t.txn_net as decimal(19,2)) as txn_net
from x join t on t.txn_id = x.txn_id
join gl_transactions h on h.txn_id = x.txn_id and h.posting = 'T'
group by x.txn_id, x.subsidiary_id, h.tran_number, h.period_id, t.txn_net
having sum(x.amount) <> 0
"""

TRANSACTIONS_ENTERED_TWICE_SQL = f"""
with l as (select distinct txn_id, line_id, account_id, subsidiary_id from gl_lines),
a as (select txn_id, line_id, sum(amount) as amount from gl_amounts
      group by txn_id, line_id having sum(amount) <> 0),
t as (
  select l.txn_id, count(*) as lines, coalesce(sum(amount) filter (where amount > 0), 0) as total,
    string_agg(concat(coalesce(cast(account_id as varchar), '-'), ':',
                      coalesce(cast(subsidiary_id as varchar), '-'), ':', amount), ','
               order by account_id, subsidiary_id, amount) as entries
  from l join a on a.txn_id = l.txn_id and a.line_id = l.line_id group by l.txn_id
),
x as (
  select t.*, h.tran_number, h.tran_date, lag(t.txn_id) over w as earlier_txn_id,
    h.tran_date - lag(h.tran_date) over w as days_apart
  from t join gl_transactions h on h.txn_id = t.txn_id and h.posting = 'T'
  window w as (partition by h.tran_type, t.entries order by h.tran_date, t.txn_id)
)
select txn_id, tran_number, tran_date, earlier_txn_id, days_apart, lines,
  cast(total as decimal(19,2)) as total
from x where days_apart <= {DAYS_BETWEEN_COPIES}
"""

ACCOUNT_LEDGER_BOOK_SQL = f"""
with l as (select distinct * from gl_lines where subsidiary_id = {SUBSIDIARY}),
a as (select txn_id, line_id, sum(amount) as amount from gl_amounts group by txn_id, line_id)
select l.account_id, p.period_start, h.tran_date, l.txn_id, l.line_id, h.tran_type,
  h.tran_number, l.memo, cast(a.amount as decimal(19,2)) as amount,
  cast(coalesce(sum(a.amount) over (
    partition by l.account_id
    order by p.period_start nulls last, h.tran_date, l.txn_id, l.line_id
    rows between unbounded preceding and current row), 0) as decimal(19,2)) as balance
from l join gl_transactions h on h.txn_id = l.txn_id and h.posting = 'T'
left join a on a.txn_id = l.txn_id and a.line_id = l.line_id
left join gl_periods p on p.period_id = h.period_id
"""

_NETS_SQL = f"""
select account_id,
  coalesce(sum(net) filter (where source = 'ledger'), 0) as ledger_net,
  coalesce(sum(net) filter (where source = 'adjustment'), 0) as adjustment_net
from ({LEDGER_WITH_ADJUSTMENTS_SQL})
where year(period_start) * 100 + month(period_start) <= {AS_OF}
group by account_id
"""

SUMMARY_VS_STATEMENT_SQL = f"""
with n as ({_NETS_SQL}),
s as (select account_id, count(*) as sheet_rows from ({RESOLVE_FLAT_MAPPING_SQL})
      where l1 is not null and l2 is not null and l3 is not null group by account_id),
d as (select account_id, count(*) as dimension_rows from ({REPORT_DIMENSION_4_SQL})
      group by account_id),
x as (
  select n.*, coalesce(sheet_rows, 0) as sheet_rows, coalesce(dimension_rows, 0) as dimension_rows
  from n left join s on s.account_id = n.account_id left join d on d.account_id = n.account_id
  where n.account_id is not null
)
select account_id, cast(ledger_net as decimal(19,2)) as ledger_net,
  cast(adjustment_net as decimal(19,2)) as adjustment_net, sheet_rows, dimension_rows,
  cast(ledger_net * sheet_rows as decimal(19,2)) as summary_net,
  cast((ledger_net + adjustment_net) * dimension_rows as decimal(19,2)) as statement_net,
  cast((ledger_net + adjustment_net) * dimension_rows - ledger_net * sheet_rows
       as decimal(19,2)) as difference
from x where (ledger_net + adjustment_net) * dimension_rows <> ledger_net * sheet_rows
"""

BALANCE_DIFFERENCE_CAUSES_SQL = f"""
with n as ({_NETS_SQL}),
d as (select account_id, count(*) as k from ({REPORT_DIMENSION_4_SQL})
      where l1 in ('Activos', 'Pasivos', 'Capital Contable') group by account_id),
x as (select n.account_id, ledger_net + adjustment_net as net, coalesce(k, 0) as k
      from n left join d on d.account_id = n.account_id)
select 'ledger' as cause, cast(null as bigint) as account_id,
  cast(coalesce(sum(ledger_net), 0) as decimal(19,2)) as amount from n
union all
select 'adjustments', null, cast(coalesce(sum(adjustment_net), 0) as decimal(19,2)) from n
union all
select 'unclassified', account_id, cast(-net as decimal(19,2)) from x where k = 0 and net <> 0
union all
select 'repeated', account_id, cast((k - 1) * net as decimal(19,2)) from x where k > 1 and net <> 0
"""
