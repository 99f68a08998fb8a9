"""Jobs that build the statements: detail, summaries and balance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import hierarchy as H
from ledgerloom.operators import statements as ST
from ledgerloom.operators.ledger import line_totals
from ledgerloom.plans.accounts import (
    RESOLVE_FLAT_MAPPING_SQL, RESOLVE_NEW_MAPPING_SQL, resolve_flat_mapping, resolve_new_mapping,
)
from ledgerloom.plans.hierarchies import (
    REPORT_DIMENSION_4_SQL, REPORT_DIMENSION_SQL, build_dimension, flatten_hierarchy_sql,
)
from ledgerloom.plans.ledger import (
    LEDGER_MOVEMENTS_SQL, NET_BY_ACCOUNT_MONTH_SQL, POSTED_LEDGER_LINES_SQL, SUBSIDIARY,
    ledger_movements, net_by_account_month,
)
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import AS_OF, REPORT_2, REPORT_4


def adjustments_as_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored adjustments in the shape of the movement fact."""
    return ST.adjustments_as_movements(Tables(spark, data_dir).stored_adjustments)


def ledger_with_adjustments(spark: SparkSession, data_dir: str,
                            subsidiary_id: int = SUBSIDIARY,
                            adjustments: DataFrame | None = None) -> DataFrame:
    """Ledger movements and adjustments stacked into one fact.

    ``adjustments`` (rows in the adjustments table's shape) replaces the
    stored adjustments of the extract, e.g. with a freshly loaded table.
    """
    adj = (ST.adjustments_as_movements(adjustments) if adjustments is not None
           else adjustments_as_movements(spark, data_dir))
    return ST.ledger_with_adjustments(ledger_movements(spark, data_dir, subsidiary_id), adj)


def statement_detail(spark: SparkSession, data_dir: str,
                     adjustments: DataFrame | None = None,
                     dimension: DataFrame | None = None) -> DataFrame:
    """Every movement and adjustment with its 4-level hierarchy and signed amount."""
    fact = ledger_with_adjustments(spark, data_dir, adjustments=adjustments)
    dim = dimension if dimension is not None else build_dimension(spark, data_dir, REPORT_4)
    return ST.statement_detail(fact, dim, REPORT_4)


def balance_summary(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Inception-to-date net per committee L1/L2/L3 at a cut-off."""
    return ST.balance_summary(net_by_account_month(spark, data_dir),
                              resolve_flat_mapping(spark, data_dir), as_of)


def mapping_change_impact(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """What the new mapping sheet would change in the balance summary, account by account."""
    return ST.mapping_change_impact(ledger_movements(spark, data_dir),
                                    resolve_flat_mapping(spark, data_dir),
                                    resolve_new_mapping(spark, data_dir), as_of)


def statement_balance_as_of(spark: SparkSession, data_dir: str,
                            as_of: int = AS_OF) -> DataFrame:
    """Signed balance per hierarchy path at a cut-off."""
    return ST.statement_balance_as_of(statement_detail(spark, data_dir), as_of)


def comparative_balance(spark: SparkSession, data_dir: str,
                        as_of: int = AS_OF) -> DataFrame:
    """Signed balance per hierarchy path at a cut-off and at the prior year end."""
    return ST.comparative_balance(statement_detail(spark, data_dir), as_of)


# Levels of the P&L report's hierarchy.
PNL_DEPTH = 3


def income_statement(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Year-to-date net per P&L leaf at a cut-off, against the prior year's same months."""
    t = Tables(spark, data_dir)
    pnl = REPORT_4.pnl_report_id
    return ST.income_statement(ledger_with_adjustments(spark, data_dir),
                               H.flatten_hierarchy(t.report_levels, pnl, PNL_DEPTH),
                               t.report_mapping, pnl, as_of, PNL_DEPTH)


def monthly_leaf_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of every hierarchy path at every month end."""
    return ST.monthly_leaf_balances(statement_detail(spark, data_dir))


def balance_check_totals(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Assets, liabilities plus equity and their difference at a cut-off."""
    return ST.balance_check_totals(statement_detail(spark, data_dir), as_of)


def prior_year_carry(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """P&L result of prior years and of the cut-off's year."""
    return ST.prior_year_carry(statement_detail(spark, data_dir),
                               Tables(spark, data_dir).report_mapping, as_of,
                               REPORT_4.pnl_report_id)


def classified_balance_sheet(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """The finished balance sheet at a cut-off: all headings with subtotals and closing rows."""
    t = Tables(spark, data_dir)
    classes = H.classified_accounts(t.gl_accounts, t.report_levels, t.report_mapping, REPORT_2,
                                    mark_pnl=True)
    return ST.classified_balance_sheet(ledger_with_adjustments(spark, data_dir), classes,
                                       H.presentation_rows(spark, REPORT_2), as_of)


def cash_flow_statement(spark: SparkSession, data_dir: str,
                        subsidiary_id: int = SUBSIDIARY) -> DataFrame:
    """Each month's change in cash, by what the money was received or spent for."""
    t = Tables(spark, data_dir)
    posted = line_totals(t.gl_lines, t.gl_transactions, t.gl_amounts, t.gl_periods, subsidiary_id)
    return ST.cash_flow_statement(posted, t.gl_accounts)


ADJUSTMENTS_AS_MOVEMENTS_SQL = """
select account_id, period_start, cast(round(amount, 2) as decimal(19,2)) as net
from stored_adjustments
"""

LEDGER_WITH_ADJUSTMENTS_SQL = f"""
select account_id, period_start, net, 'ledger' as source from ({LEDGER_MOVEMENTS_SQL})
union all
select account_id, period_start, net, 'adjustment' from ({ADJUSTMENTS_AS_MOVEMENTS_SQL})
"""

STATEMENT_DETAIL_SQL = f"""
with f as ({LEDGER_WITH_ADJUSTMENTS_SQL}), d as ({REPORT_DIMENSION_4_SQL})
select f.account_id, f.period_start, f.net, f.source, d.account_number, d.account_label,
  d.l1, d.l2, d.l3, d.l4, d.order_l1, d.order_l2, d.order_l3, d.order_l4,
  cast(year(f.period_start) * 100 + month(f.period_start) as integer) as year_month,
  cast(d.order_l1 as varchar) || '.' || d.l1 as label_l1,
  cast(d.order_l2 as varchar) || '.' || d.l2 as label_l2,
  cast(d.order_l3 as varchar) || '.' || d.l3 as label_l3,
  cast(d.order_l4 as varchar) || '.' || d.l4 as label_l4,
  cast(case when d.l1 in ('Pasivos', 'Capital Contable') then -f.net else f.net end
       as decimal(19,2)) as signed_net
from f left join d on f.account_id = d.account_id
"""

BALANCE_SUMMARY_SQL = f"""
with m as ({NET_BY_ACCOUNT_MONTH_SQL}),
r as (select * from ({RESOLVE_FLAT_MAPPING_SQL}) where account_id is not null)
select r.l1, r.l2, r.l3, cast(coalesce(sum(m.net), 0) as decimal(19,2)) as net
from m left join r on m.account_id = r.account_id
where m.year * 100 + m.month <= {AS_OF}
  and r.l1 is not null and r.l2 is not null and r.l3 is not null
group by r.l1, r.l2, r.l3
order by r.l1, r.l2, r.l3
"""

MAPPING_CHANGE_IMPACT_SQL = f"""
with tabs as (
  select account_id, l1, l2, l3, 1 as now, 0 as new from ({RESOLVE_FLAT_MAPPING_SQL})
  union all
  select account_id, l1, l2, l3, 0, 1 from ({RESOLVE_NEW_MAPPING_SQL})
),
n as (
  select account_id, sum(net) as net from ({LEDGER_MOVEMENTS_SQL})
  where year(period_start) * 100 + month(period_start) <= {AS_OF} group by account_id
),
c as (
  select account_id, l1, l2, l3, sum(now) as rows_now, sum(new) as rows_new from tabs
  where account_id is not null and l1 is not null and l2 is not null and l3 is not null
  group by account_id, l1, l2, l3 having sum(now) <> sum(new)
)
select c.account_id, l1, l2, l3, cast(rows_now as bigint) as rows_now,
  cast(rows_new as bigint) as rows_new, cast(coalesce(n.net, 0) as decimal(19,2)) as net,
  cast((rows_new - rows_now) * coalesce(n.net, 0) as decimal(19,2)) as change
from c left join n on n.account_id = c.account_id
"""

STATEMENT_BALANCE_AS_OF_SQL = f"""
select l1, l2, l3, l4, cast(sum(signed_net) as decimal(19,2)) as balance, count(*) as rows
from ({STATEMENT_DETAIL_SQL}) where year_month <= {AS_OF}
group by l1, l2, l3, l4
"""

COMPARATIVE_BALANCE_SQL = f"""
select l1, l2, l3, l4,
  cast(coalesce(sum(case when year_month <= {ST.prior_year_end(AS_OF)} then signed_net end), 0)
       as decimal(19,2)) as prior_balance,
  cast(coalesce(sum(signed_net), 0) as decimal(19,2)) as balance,
  cast(coalesce(sum(signed_net), 0)
       - coalesce(sum(case when year_month <= {ST.prior_year_end(AS_OF)} then signed_net end), 0)
       as decimal(19,2)) as change
from ({STATEMENT_DETAIL_SQL}) where year_month <= {AS_OF}
group by l1, l2, l3, l4
"""

INCOME_STATEMENT_SQL = f"""
with f as ({LEDGER_WITH_ADJUSTMENTS_SQL}),
v as ({flatten_hierarchy_sql(REPORT_4.pnl_report_id, PNL_DEPTH)}),
d as (
  select m.account_id, v.leaf_id, v.l1, v.l2, v.l3, v.order_l1, v.order_l2, v.order_l3
  from report_mapping m join v on m.leaf_id = v.leaf_id and m.report_id = v.report_id
  where m.report_id = {REPORT_4.pnl_report_id} and m.account_id is not null
),
r as (
  select d.*, f.net, year(f.period_start) * 100 + month(f.period_start) as ym
  from f join d on f.account_id = d.account_id
),
w as (
  select leaf_id, l1, l2, l3, order_l1, order_l2, order_l3,
    coalesce(sum(case when ym <= {AS_OF - 100} then net end), 0) as prior_ytd,
    coalesce(sum(case when ym >= {AS_OF // 100 * 100 + 1} then net end), 0) as ytd
  from r
  where ym between {AS_OF // 100 * 100 + 1} and {AS_OF}
     or ym between {(AS_OF // 100 - 1) * 100 + 1} and {AS_OF - 100}
  group by leaf_id, l1, l2, l3, order_l1, order_l2, order_l3
)
select leaf_id, l1, l2, l3, order_l1, order_l2, order_l3,
  cast(prior_ytd as decimal(19,2)) as prior_ytd, cast(ytd as decimal(19,2)) as ytd,
  cast(ytd - prior_ytd as decimal(19,2)) as change
from w
"""

MONTHLY_LEAF_BALANCES_SQL = f"""
with d as (select * from ({STATEMENT_DETAIL_SQL})
           where year_month is not null and l1 is not null),
m as (
  select l1, l2, l3, l4, year_month // 100 * 12 + year_month % 100 - 1 as mi,
         coalesce(sum(signed_net), 0) as movement
  from d group by l1, l2, l3, l4, year_month
), spans as (
  select l1, l2, l3, l4, min(mi) as lo, (select max(mi) from m) as hi
  from m group by l1, l2, l3, l4
), g as (
  select l1, l2, l3, l4, unnest(range(lo, hi + 1)) as mi from spans
), f as (
  select g.l1, g.l2, g.l3, g.l4, g.mi, coalesce(m.movement, 0) as movement
  from g left join m on g.l1 is not distinct from m.l1 and g.l2 is not distinct from m.l2
   and g.l3 is not distinct from m.l3 and g.l4 is not distinct from m.l4 and g.mi = m.mi
)
select l1, l2, l3, l4, cast(mi // 12 * 100 + mi % 12 + 1 as integer) as year_month,
  cast(movement as decimal(19,2)) as movement,
  cast(sum(movement) over (partition by l1, l2, l3, l4 order by mi
       rows between unbounded preceding and current row) as decimal(19,2)) as closing
from f
"""

BALANCE_CHECK_TOTALS_SQL = f"""
with d as (select * from ({STATEMENT_DETAIL_SQL}) where year_month <= {AS_OF}),
t as (
  select coalesce(sum(signed_net) filter (where l1 = 'Activos'), 0) as assets,
         coalesce(sum(signed_net) filter (where l1 in ('Pasivos', 'Capital Contable')), 0)
           as credit
  from d)
select cast({AS_OF} as integer) as as_of, cast(assets as decimal(19,2)) as assets,
  cast(credit as decimal(19,2)) as liabilities_plus_equity,
  cast(assets - credit as decimal(19,2)) as difference
from t
"""

PRIOR_YEAR_CARRY_SQL = f"""
with d as (
  select * from ({STATEMENT_DETAIL_SQL})
  where year_month <= {AS_OF} and account_id in (
    select account_id from report_mapping where report_id = 3 and account_id is not null))
select cast({AS_OF} as integer) as as_of,
  cast(coalesce(sum(signed_net) filter (where year(period_start) < {AS_OF // 100}), 0)
       as decimal(19,2)) as carry,
  cast(coalesce(sum(signed_net) filter (where year(period_start) = {AS_OF // 100}), 0)
       as decimal(19,2)) as current
from d
"""

CLASSIFIED_BALANCE_SHEET_SQL = f"""
with f as (select * from ({LEDGER_WITH_ADJUSTMENTS_SQL})
           where year(period_start) * 100 + month(period_start) <= {AS_OF}),
v as ({flatten_hierarchy_sql(REPORT_2.report_id, REPORT_2.depth)}),
known as (select account_id from gl_accounts union all select unnest([276000, 276001])),
maps as (
  select account_id, leaf_id, false as pnl from report_mapping where report_id = 2
  union all select account_id, 129, true from report_mapping where report_id = 3
  union all select 276000, 95, false
  union all select 276001, 93, false
),
hits as (
  select f.net, v.l1, v.l2, v.l3, m.pnl and year(f.period_start) < {AS_OF // 100} as old
  from f join maps m on f.account_id = m.account_id
  join known k on k.account_id = m.account_id join v on v.leaf_id = m.leaf_id
),
moved as (
  select case when old then 'Capital Contable' else l1 end as l1,
         case when old then 'Resultados Acumulados' else l2 end as l2,
         case when old then 'Resultados Acumulados' else l3 end as l3, net
  from hits
),
paths as (
  select l1, l2, l3,
    coalesce(sum(case when l1 in ('Pasivos', 'Capital Contable') then -net else net end), 0) as net
  from moved group by l1, l2, l3
),
d as ({REPORT_DIMENSION_SQL}),
heads as (
  select 1 as level, l1, null as l2, null as l3, min(order_l1) as o1, null as o2, null as o3
  from d group by l1
  union all
  select 2, l1, l2, null, (select min(order_l1) from d e where e.l1 = d.l1), min(order_l2), null
  from d where l2 is not null group by l1, l2
  union all
  select 3, l1, l2, l3, (select min(order_l1) from d e where e.l1 = d.l1),
    (select min(order_l2) from d e where e.l1 = d.l1 and e.l2 = d.l2), min(order_l3)
  from d where l3 is not null group by l1, l2, l3
),
t as (select coalesce(sum(net) filter (where l1 = 'Activos'), 0) as assets,
             coalesce(sum(net) filter (where l1 in ('Pasivos', 'Capital Contable')), 0) as credit
      from paths)
select cast(level as integer) as level, l1, cast(l2 as varchar) as l2, cast(l3 as varchar) as l3,
  cast(o1 as integer) as order_l1, cast(o2 as integer) as order_l2, cast(o3 as integer) as order_l3,
  cast(case l1 when 'Pasivo+Capital' then (select credit from t)
               when 'Diferencia de Balance' then (select assets - credit from t)
       else coalesce((select sum(net) from paths p where p.l1 = h.l1 and (level < 2 or p.l2 = h.l2)
                      and (level < 3 or p.l3 = h.l3)), 0) end as decimal(19,2)) as balance
from heads h
"""

CASH_FLOW_STATEMENT_SQL = f"""
with x as (
  select p.txn_id, p.period_start, a.account_type, coalesce(p.amount, 0) as amount
  from ({POSTED_LEDGER_LINES_SQL}) p left join gl_accounts a on a.account_id = p.account_id
),
m as (select * from x where txn_id in (select txn_id from x where account_type = 'Bank'))
select period_start,
  case when account_type is null then 'unclassified'
       when account_type in ('FixedAsset', 'OthAsset') then 'investing'
       when account_type in ('LongTermLiab', 'Equity') then 'financing'
       else 'operating' end as activity,
  account_type, cast(-sum(amount) as decimal(19,2)) as cash_flow
from m where account_type is distinct from 'Bank' group by period_start, account_type
union all
select period_start, 'imbalance', null, cast(sum(amount) as decimal(19,2)) from m group by period_start
"""
