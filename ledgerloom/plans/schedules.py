"""Jobs over the hand-kept schedules: typing, movements and postings.

Each job takes a Spark session and the folder of an extract, reads the
tables it needs and returns a lazy DataFrame. The SQL constants state the
same results in plain SQL over tables named as in the extract; the test
suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import schedule as S
from ledgerloom.sources.grid import scan_tabs_by_header
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import DEFAULT_SERIES

# Unicode white space, as a character class usable in SQL regular expressions.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every schedule tab; unparseable rows are left out."""
    return S.schedule_rows(Tables(spark, data_dir).schedule_sheet)


def schedule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows that cannot be typed, with the reason."""
    return S.schedule_quarantine(Tables(spark, data_dir).schedule_sheet)


def select_schedule_series(spark: SparkSession, data_dir: str,
                           series: str = DEFAULT_SERIES) -> DataFrame:
    """Typed schedule rows of one series, matched on exact text."""
    return S.select_series(schedule_rows(spark, data_dir), series)


def cumulative_to_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movements of every series from its cumulative balances."""
    return S.cumulative_to_movements(schedule_rows(spark, data_dir))


def post_double_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-entry postings of every series that has a rule."""
    t = Tables(spark, data_dir)
    return S.post_double_entry(cumulative_to_movements(spark, data_dir), t.adjustment_rules)


def adjustment_postings(spark: SparkSession, data_dir: str,
                        series: str = DEFAULT_SERIES) -> DataFrame:
    """Postings of one series from raw sheet to double entry."""
    t = Tables(spark, data_dir)
    rows = select_schedule_series(spark, data_dir, series)
    return S.post_double_entry(S.cumulative_to_movements(rows), t.adjustment_rules)


def movement_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows whose running sum of movements misses the balance."""
    return S.movement_roundtrip_check(schedule_rows(spark, data_dir))


def postings_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the postings net to zero per report and month."""
    return S.postings_balance_check(post_double_entry(spark, data_dir))


def series_without_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule series that no adjustment rule names, with near misses."""
    return S.series_without_rule(schedule_rows(spark, data_dir),
                                 Tables(spark, data_dir).adjustment_rules)


def stale_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored adjustment rows a fresh load would not write, and rows it would add."""
    return S.stale_adjustments(post_double_entry(spark, data_dir),
                               Tables(spark, data_dir).stored_adjustments)


def schedule_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each series' run of months."""
    return S.schedule_month_gaps(schedule_rows(spark, data_dir))


def schedule_repeated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months entered twice or with a blank balance, per series."""
    return S.schedule_repeated_months(schedule_rows(spark, data_dir))


def schedule_tabs_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schedule tab with field names taken from its header row."""
    return scan_tabs_by_header(Tables(spark, data_dir).schedule_sheet)


# Typed schedule rows in SQL: cells trimmed of Unicode white space (but the
# series), whole-number year and month, decimal balance, fault when invalid.
SCHEDULE_TYPED_SQL = rf"""
with cells as (
  select source_id, row_no, cells,
         regexp_replace(cells[1], '^{WS}+|{WS}+$', '', 'g') as y,
         regexp_replace(cells[2], '^{WS}+|{WS}+$', '', 'g') as m,
         cells[3] as series,
         regexp_replace(cells[4], '^{WS}+|{WS}+$', '', 'g') as c
  from schedule_sheet where row_no > 1
), typed as (
  select *,
    case when regexp_matches(y, '^[+-]?[0-9]+(\.0*)?$')
         then try_cast(regexp_replace(y, '\.0*$', '') as integer) end as year,
    case when regexp_matches(m, '^[+-]?[0-9]+(\.0*)?$')
         then try_cast(regexp_replace(m, '\.0*$', '') as integer) end as month,
    case when regexp_matches(c, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{{1,3}})?$')
         then try_cast(c as decimal(19,2)) end as cumulative
  from cells
)
select *, case
  when y is null or y = '' then 'year missing'
  when not regexp_matches(y, '^[+-]?[0-9]+(\.0*)?$') then 'year not a whole number'
  when year is null then 'year out of range'
  when m is null or m = '' then 'month missing'
  when not regexp_matches(m, '^[+-]?[0-9]+(\.0*)?$') then 'month not a whole number'
  when month is null or month < 1 or month > 12 then 'month outside 1-12'
  when c is not null and c <> ''
       and not regexp_matches(c, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{{1,3}})?$')
       then 'cumulative not a number'
  when c is not null and c <> '' and cumulative is null then 'cumulative out of range'
  end as fault
from typed
"""

SCHEDULE_ROWS_SQL = f"""
select source_id, row_no, year, month, series, cumulative
from ({SCHEDULE_TYPED_SQL}) where fault is null
"""

SCHEDULE_QUARANTINE_SQL = f"""
select source_id, row_no, cells, fault as reason
from ({SCHEDULE_TYPED_SQL}) where fault is not null
"""

SELECT_SCHEDULE_SERIES_SQL = f"""
select * from ({SCHEDULE_ROWS_SQL}) where series = 'Flotilla en arrendamiento, neto'
"""

CUMULATIVE_TO_MOVEMENTS_SQL = f"""
select source_id, row_no, series, make_date(year, month, 1) as period_start,
  cast(coalesce(cumulative - lag(cumulative) over (
         partition by series order by year, month, source_id, row_no),
       cumulative) as decimal(19,2)) as movement
from ({SCHEDULE_ROWS_SQL})
"""

POST_DOUBLE_ENTRY_SQL = f"""
with m as ({CUMULATIVE_TO_MOVEMENTS_SQL})
select r.report_id, m.period_start, r.asset_account_id as account_id,
       cast(-m.movement as decimal(19,2)) as amount, cast(null as varchar) as note
from m join adjustment_rules r on m.series = r.series
union all
select r.report_id, m.period_start, r.contra_account_id,
       cast(m.movement as decimal(19,2)), cast(null as varchar)
from m join adjustment_rules r on m.series = r.series
"""

ADJUSTMENT_POSTINGS_SQL = f"""
with m as (
  select source_id, row_no, series, make_date(year, month, 1) as period_start,
    cast(coalesce(cumulative - lag(cumulative) over (
           partition by series order by year, month, source_id, row_no),
         cumulative) as decimal(19,2)) as movement
  from ({SELECT_SCHEDULE_SERIES_SQL}))
select r.report_id, m.period_start, r.asset_account_id as account_id,
       cast(-m.movement as decimal(19,2)) as amount, cast(null as varchar) as note
from m join adjustment_rules r on m.series = r.series
union all
select r.report_id, m.period_start, r.contra_account_id,
       cast(m.movement as decimal(19,2)), cast(null as varchar)
from m join adjustment_rules r on m.series = r.series
"""

MOVEMENT_ROUNDTRIP_CHECK_SQL = f"""
with s as ({SCHEDULE_ROWS_SQL}),
m as (
  select s.*, make_date(year, month, 1) as period_start,
    coalesce(cumulative - lag(cumulative) over w, cumulative) as movement
  from s window w as (partition by series order by year, month, source_id, row_no)
), r as (
  select *, cast(sum(coalesce(movement, 0)) over (
      partition by series order by year, month, source_id, row_no
      rows between unbounded preceding and current row) as decimal(19,2)) as running
  from m
)
select source_id, row_no, series, period_start, cumulative, running
from r where cumulative is null or running <> cumulative
"""

POSTINGS_BALANCE_CHECK_SQL = f"""
select report_id, period_start, cast(sum(amount) as decimal(19,2)) as total,
  count(*) as legs, count(*) filter (where amount is null) as null_legs,
  coalesce(sum(amount) = 0 and count(*) filter (where amount is null) = 0, false) as balanced
from ({POST_DOUBLE_ENTRY_SQL}) group by report_id, period_start
"""

SCHEDULE_MONTH_GAPS_SQL = f"""
with present as (
  select distinct series, make_date(year, month, 1) as period_start
  from ({SCHEDULE_ROWS_SQL})
), spans as (
  select series, min(period_start) as lo, max(period_start) as hi
  from present group by series
), months as (
  select series, cast(unnest(generate_series(lo, hi, interval 1 month)) as date) as period_start
  from spans
)
select m.series, m.period_start,
  (select min(p.period_start) from present p
   where p.series is not distinct from m.series and p.period_start > m.period_start) as next_present
from months m
where not exists (select 1 from present p
                  where p.series is not distinct from m.series and p.period_start = m.period_start)
"""

SCHEDULE_REPEATED_MONTHS_SQL = f"""
with g as (
  select series, year, month, count(*) as rows,
    count(*) filter (where cumulative is null) as blanks,
    list_sort(list(source_id || ':' || cast(row_no as varchar))) as row_nos
  from ({SCHEDULE_ROWS_SQL}) group by series, year, month
)
select series, year, month, 'repeated' as issue, rows, row_nos from g where rows > 1
union all
select series, year, month, 'blank', rows, row_nos from g where blanks > 0
"""

SERIES_WITHOUT_RULE_SQL = rf"""
with s as (select series, count(*) as rows from ({SCHEDULE_ROWS_SQL}) group by series),
near as (
  select regexp_replace(series, '^{WS}+|{WS}+$', '', 'g') as k, min(series) as near_rule
  from adjustment_rules group by 1
)
select s.series, s.rows, near.near_rule
from s left join near on regexp_replace(s.series, '^{WS}+|{WS}+$', '', 'g') = near.k
where not exists (select 1 from adjustment_rules r where r.series = s.series)
"""

STALE_ADJUSTMENTS_SQL = f"""
select report_id, period_start, account_id, amount,
       case when sum(n) > 0 then 'stored_only' else 'fresh_only' end as side,
       cast(abs(sum(n)) as bigint) as copies
from (
  select report_id, period_start, account_id,
         cast(round(amount, 2) as decimal(19,2)) as amount, 1 as n
  from stored_adjustments
  union all
  select report_id, period_start, account_id, amount, -1 from ({POST_DOUBLE_ENTRY_SQL})
)
group by report_id, period_start, account_id, amount
having sum(n) <> 0
"""
