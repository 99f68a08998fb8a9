"""Jobs over the reporting hierarchies, mappings and account dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import hierarchy as H
from ledgerloom.operators import mapping as M
from ledgerloom.plans.accounts import ACCOUNT_CATALOG_SQL
from ledgerloom.sources.grid import scan_grid_range
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import REPORT_2, REPORT_4, ReportSpec, spec_for


def flatten_hierarchy(spark: SparkSession, data_dir: str, report_id: int = 2,
                      depth: int = 3) -> DataFrame:
    """One row per complete leaf of a report, with names, positions and orders."""
    return H.flatten_hierarchy(Tables(spark, data_dir).report_levels, report_id, depth)


def flatten_hierarchy_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-level balance report flattened to its complete leaves."""
    return flatten_hierarchy(spark, data_dir, REPORT_4.report_id, REPORT_4.depth)


def hierarchy_paths_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node walked up to its top, with its full path of names."""
    return H.hierarchy_paths(Tables(spark, data_dir).report_levels)


def compose_mapping(spark: SparkSession, data_dir: str, report_id: int = 2) -> DataFrame:
    """A balance report's mapping: own rows, P&L rows, adjustment accounts."""
    return H.compose_mapping(Tables(spark, data_dir).report_mapping, spec_for(report_id))


def dimension_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart accounts plus the two warehouse-only adjustment accounts."""
    return H.dimension_accounts(Tables(spark, data_dir).gl_accounts)


def build_dimension(spark: SparkSession, data_dir: str, spec: ReportSpec) -> DataFrame:
    """The dimension of one report spec."""
    t = Tables(spark, data_dir)
    return H.report_dimension(t.gl_accounts, t.report_levels, t.report_mapping, spec)


def report_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3-level balance dimension with its presentation rows."""
    return build_dimension(spark, data_dir, REPORT_2)


def report_dimension_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4-level balance dimension the statement detail uses."""
    return build_dimension(spark, data_dir, REPORT_4)


def orphan_hierarchy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy nodes no complete path reaches, with the issue."""
    return H.orphan_hierarchy_nodes(Tables(spark, data_dir).report_levels)


def unmapped_accounts(spark: SparkSession, data_dir: str, report_id: int = 4) -> DataFrame:
    """Live catalog accounts the report's dimension does not classify."""
    t = Tables(spark, data_dir)
    spec = spec_for(report_id)
    dim = build_dimension(spark, data_dir, spec)
    return H.unmapped_accounts(M.account_catalog(t.gl_accounts), t.report_mapping, dim, spec)


def accounts_mapped_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with more than one row in a balance dimension."""
    plain2 = ReportSpec(**{**REPORT_2.__dict__, "presentation_rows": ()})
    dims = [(s.report_id, build_dimension(spark, data_dir, s), s.depth)
            for s in (plain2, REPORT_4)]
    return H.accounts_mapped_twice(dims)


def mapping_sheet_vs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the chart-wide mapping tabs whose native headings differ from the dimension."""
    t = Tables(spark, data_dir)
    sheet = scan_grid_range(t.native_mapping_sheet, M.MAPPING_COLUMNS, M.MAPPING_FIRST_ROW,
                            keep_source=True)
    return M.sheet_against_dimension(
        sheet, M.account_catalog(t.gl_accounts),
        H.classified_accounts(t.gl_accounts, t.report_levels, t.report_mapping, REPORT_2))


def flatten_hierarchy_sql(report_id: int, depth: int) -> str:
    """SQL for the complete leaves of one report at a fixed depth."""
    joins = [f"from n l{depth}"]
    for lvl in range(depth - 1, 0, -1):
        joins.append(f"join n l{lvl} on l{lvl + 1}.parent_id = l{lvl}.node_id")
    names = ", ".join(f"l{i}.name as l{i}" for i in range(1, depth + 1))
    poss = ", ".join(f"l{i}.position as pos_l{i}" for i in range(2, depth + 1))
    keys = ", ".join(f"l{i}.position as p{i}, l{i}.node_id as i{i}" for i in range(1, depth + 1))
    orders = ["cast(p1 as integer) as order_l1"]
    for i in range(2, depth):
        k = ", ".join(f"p{j}, i{j}" for j in range(1, i + 1))
        orders.append(f"cast(dense_rank() over (order by {k}) as integer) as order_l{i}")
    leaf = ", ".join([f"p{j}" for j in range(1, depth + 1)] + [f"i{j}" for j in range(1, depth + 1)])
    orders.append(f"cast(row_number() over (order by {leaf}) as integer) as order_l{depth}")
    out_names = ", ".join(f"l{i}" for i in range(1, depth + 1))
    out_pos = ", ".join(f"pos_l{i}" for i in range(2, depth + 1))
    return f"""
with n as (select * from report_levels where report_id = {report_id}),
p as (
  select l{depth}.report_id, l{depth}.node_id as leaf_id, {names}, {poss}, {keys}
  {' '.join(joins)}
  where l{depth}.level = {depth}
)
select report_id, leaf_id, {out_names}, {out_pos}, {', '.join(orders)} from p
"""


def _compose_sql(spec: ReportSpec) -> str:
    return f"""
select account_id, report_id, leaf_id from report_mapping where report_id = {spec.report_id}
union all
select account_id, cast({spec.report_id} as bigint), cast({spec.result_leaf} as bigint)
from report_mapping where report_id = {spec.pnl_report_id}
union all
select * from (values (cast(276000 as bigint), cast({spec.report_id} as bigint),
                       cast({spec.asset_leaf} as bigint)),
                      (276001, {spec.report_id}, {spec.contra_leaf}))
"""


DIMENSION_ACCOUNTS_SQL = """
select account_id, account_number, account_name from gl_accounts
union all
select * from (values
  (cast(276000 as bigint), '15400000', 'Ajuste Activo por derecho de uso vehiculos'),
  (276001, '15400001', 'Ajuste Activo por derecho de uso vehiculos'))
"""


def _dimension_sql(spec: ReportSpec) -> str:
    levels = ", ".join(f"f.l{i}" for i in range(1, spec.depth + 1))
    orders = ", ".join(f"f.order_l{i}" for i in range(1, spec.depth + 1))
    body = f"""
select m.account_id, a.account_number, a.account_number || '-' || a.account_name as account_label,
       a.account_name, {levels}, {orders}
from ({_compose_sql(spec)}) m
join ({DIMENSION_ACCOUNTS_SQL}) a on m.account_id = a.account_id
join ({flatten_hierarchy_sql(spec.report_id, spec.depth)}) f
  on m.leaf_id = f.leaf_id and m.report_id = f.report_id
"""
    if not spec.presentation_rows:
        return body
    def lit(v, t):
        return "cast(null as %s)" % t if v is None else (
            f"cast({v} as {t})" if t != "varchar" else "'" + str(v).replace("'", "''") + "'")
    types = ["bigint", "varchar", "varchar", "varchar"] + ["varchar"] * spec.depth + \
        ["integer"] * spec.depth
    rows = [" union all select " + ", ".join(lit(v, t) for v, t in zip(r, types))
            for r in spec.presentation_rows]
    return body + "".join(rows)


FLATTEN_HIERARCHY_SQL = flatten_hierarchy_sql(2, 3)
FLATTEN_HIERARCHY_4_SQL = flatten_hierarchy_sql(4, 4)
COMPOSE_MAPPING_SQL = _compose_sql(REPORT_2)
REPORT_DIMENSION_SQL = _dimension_sql(REPORT_2)
REPORT_DIMENSION_4_SQL = _dimension_sql(REPORT_4)
REPORT_DIMENSION_PLAIN_SQL = _dimension_sql(ReportSpec(**{**REPORT_2.__dict__,
                                                          "presentation_rows": ()}))

HIERARCHY_PATHS_ANY_DEPTH_SQL = """
with recursive nodes as (
  select report_id, node_id, min(parent_id) as parent_id, min(name) as name
  from report_levels where report_id is not null and node_id is not null
  group by report_id, node_id
), start as (
  select row_number() over () as rid, * from report_levels
  where report_id is not null and node_id is not null
), walk(rid, report_id, node_id, top_id, nxt, path, seen, steps, fin) as (
  select rid, report_id, node_id, node_id, parent_id, [name], [node_id], 0,
         case when parent_id is null then 'complete' end
  from start
  union all
  select w.rid, w.report_id, w.node_id,
    case when n.node_id is null or list_contains(w.seen, w.nxt) then w.top_id else n.node_id end,
    case when n.node_id is null or list_contains(w.seen, w.nxt) then w.nxt else n.parent_id end,
    case when n.node_id is null or list_contains(w.seen, w.nxt) then w.path
         else list_prepend(n.name, w.path) end,
    case when n.node_id is null or list_contains(w.seen, w.nxt) then w.seen
         else list_append(w.seen, n.node_id) end,
    case when n.node_id is null or list_contains(w.seen, w.nxt) then w.steps else w.steps + 1 end,
    case when n.node_id is null or list_contains(w.seen, w.nxt) then 'incomplete'
         when n.parent_id is null then 'complete' end
  from walk w left join nodes n on n.report_id = w.report_id and n.node_id = w.nxt
  where w.fin is null
)
select report_id, node_id, cast(steps as integer) as steps, top_id,
       fin = 'complete' as complete, path
from walk where fin is not null
"""

ORPHAN_HIERARCHY_NODES_SQL = """
with r as (
  select *, case report_id when 2 then 3 when 4 then 4 else 3 end as depth from report_levels
), ids as (select distinct report_id, node_id from report_levels),
kids as (select distinct report_id, parent_id from report_levels where parent_id is not null),
up as (select distinct report_id, node_id, parent_id from report_levels),
chain as (
  select l.report_id, l.node_id, l.name, l.depth,
    max(p1.node_id is not null) as c1, max(p2.node_id is not null) as c2,
    max(p3.node_id is not null) as c3
  from r l
  left join up p1 on p1.report_id = l.report_id and p1.node_id = l.parent_id
  left join up p2 on p2.report_id = l.report_id and p2.node_id = p1.parent_id
  left join up p3 on p3.report_id = l.report_id and p3.node_id = p2.parent_id
  where l.level = l.depth
  group by l.report_id, l.node_id, l.name, l.depth
), found as (
  select report_id, node_id, 'missing_parent' as issue, name from r
  where parent_id is not null and not exists (
    select 1 from ids where ids.report_id = r.report_id and ids.node_id = r.parent_id)
  union all
  select report_id, node_id, 'childless', name from r
  where level < depth and not exists (
    select 1 from kids where kids.report_id = r.report_id and kids.parent_id = r.node_id)
  union all
  select report_id, node_id, 'short_branch', name from chain
  where not case depth - 1 when 0 then true when 1 then c1 when 2 then c2 else c3 end
  union all
  select report_id, node_id, 'repeated_row', name from report_levels
  group by all having count(*) > 1
)
select report_id, node_id, issue, min(name) as name from found group by all
"""

UNMAPPED_ACCOUNTS_SQL = f"""
with dim as ({REPORT_DIMENSION_4_SQL}),
maps as ({_compose_sql(REPORT_4)})
select c.account_id, c.account_number, c.account_name, c.account_type,
  case when exists (select 1 from maps m where m.account_id = c.account_id)
       then 'leaf_not_found' else 'no_mapping' end as reason
from gl_accounts c
where c.account_number is not null and c.account_id not in (623, 630, 643)
  and c.is_inactive = 'F'
  and not exists (select 1 from dim d where d.account_id = c.account_id)
"""

ACCOUNTS_MAPPED_TWICE_SQL = f"""
with d as (
  select cast(2 as bigint) as report_id, account_id, l3 as leaf from ({REPORT_DIMENSION_PLAIN_SQL})
  union all
  select cast(4 as bigint), account_id, l4 from ({REPORT_DIMENSION_4_SQL})
)
select report_id, account_id, count(*) as rows,
  list_sort(list(distinct leaf) filter (where leaf is not null)) as leaves
from d group by report_id, account_id having count(*) > 1
"""

MAPPING_SHEET_VS_DIMENSION_SQL = rf"""
with s as (
  select source_id, row_no, cells[1] as account_label, cells[3] as native_l1,
    cells[4] as native_l2, cells[5] as native_l3,
    regexp_replace(split_part(cells[1], '-', 1),
                   '^[\t\n\x{{0B}}\f\r\x{{85}}\p{{Z}}]+|[\t\n\x{{0B}}\f\r\x{{85}}\p{{Z}}]+$', '', 'g') as number
  from native_mapping_sheet where row_no > 4
),
p as (select distinct account_id, l1, l2, l3 from ({REPORT_DIMENSION_PLAIN_SQL}))
select s.source_id, s.row_no, s.account_label, c.account_id, s.native_l1, s.native_l2,
  s.native_l3, p.l1, p.l2, p.l3
from s join ({ACCOUNT_CATALOG_SQL}) c on c.account_number = s.number
join p on p.account_id = c.account_id
where (s.native_l1, s.native_l2, s.native_l3) is distinct from (p.l1, p.l2, p.l3)
"""
