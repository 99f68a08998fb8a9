"""Reporting hierarchies and the account dimensions built on them.

A hierarchy is a parent/child list per report. A report of depth ``d``
has its leaves at level ``d``; a leaf is complete when ``d - 1`` parents
can be followed from it within its report. Hierarchies and mappings are
bounded by the reports a business keeps (hundreds to a few thousand rows),
so ranking a whole report inside one window partition is safe here; these
frames are joined into the ledger fact only after they are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType,
)
from pyspark.sql.window import Window

from ledgerloom.functions.labels import account_label
from ledgerloom.spec import ADJUSTMENT_ACCOUNTS, ReportSpec
from ledgerloom.workspace import bounded_broadcast, literal_rows

# Depth of a report when it is not a known balance report.
DEFAULT_DEPTH = 3


def flatten_hierarchy(levels: DataFrame, report_id: int, depth: int) -> DataFrame:
    """One row per complete leaf with each level's name, position and order.

    Columns: report_id, leaf_id, l1..ld (top first), pos_l2..pos_ld,
    order_l1..order_ld. ``order_l1`` is the top node's raw position; the
    middle orders dense-rank the (position, node id) pairs of the levels
    above and at that level across the report; ``order_ld`` numbers leaves
    1..n by positions only, node ids breaking ties after all positions.
    A node row entered twice yields its paths twice.
    """
    nodes = levels.filter(F.col("report_id") == F.lit(report_id))
    leaf = nodes.filter(F.col("level") == F.lit(depth)).select(
        "report_id", F.col("node_id").alias(f"id{depth}"),
        F.col("parent_id").alias("_up"),
        F.col("position").alias(f"pos{depth}"), F.col("name").alias(f"n{depth}"))
    parents = bounded_broadcast(nodes.select("node_id", "parent_id", "position", "name"))
    path = leaf
    for lvl in range(depth - 1, 0, -1):
        p = parents.select(F.col("node_id").alias(f"id{lvl}"),
                           F.col("parent_id").alias("_up_next"),
                           F.col("position").alias(f"pos{lvl}"),
                           F.col("name").alias(f"n{lvl}"))
        path = (path.join(p, F.col("_up") == F.col(f"id{lvl}"), "inner")
                .drop("_up").withColumnRenamed("_up_next", "_up"))
    path = path.drop("_up")
    w = Window.partitionBy("report_id")
    out = [F.col("report_id"), F.col(f"id{depth}").alias("leaf_id")]
    out += [F.col(f"n{i}").alias(f"l{i}") for i in range(1, depth + 1)]
    out += [F.col(f"pos{i}").alias(f"pos_l{i}") for i in range(2, depth + 1)]
    orders = [F.col("pos1").cast("int").alias("order_l1")]
    for i in range(2, depth):
        keys = []
        for j in range(1, i + 1):
            keys += [f"pos{j}", f"id{j}"]
        orders.append(F.dense_rank().over(w.orderBy(*keys)).cast("int")
                      .alias(f"order_l{i}"))
    leaf_keys = [f"pos{j}" for j in range(1, depth + 1)] + \
        [f"id{j}" for j in range(1, depth + 1)]
    if depth > 1:
        orders.append(F.row_number().over(w.orderBy(*leaf_keys)).cast("int")
                      .alias(f"order_l{depth}"))
    return path.select(*out, *orders)


def hierarchy_paths(levels: DataFrame) -> DataFrame:
    """Every node walked up to its top, whatever the depth.

    One row per input row with non-NULL report and node ids: ``steps``
    parents followed, ``top_id`` the last node reached, ``complete`` when
    the walk ended at a node without parent, and ``path`` the names from
    the top down to the node. A walk ends incomplete at a parent id with
    no node, or when it would revisit a node. Each round of the walk is
    one join against the (bounded) node table; the number of rounds is the
    depth of the deepest chain.
    """
    rows = levels.filter(F.col("report_id").isNotNull() & F.col("node_id").isNotNull())
    nodes = (rows.groupBy("report_id", "node_id")
             .agg(F.min(F.struct("parent_id", "name")).alias("_n"))
             .select("report_id", F.col("node_id").alias("_pid"),
                     F.col("_n.parent_id").alias("_pparent"),
                     F.col("_n.name").alias("_pname")))
    nodes = bounded_broadcast(nodes)
    state = rows.select(
        "report_id", "node_id",
        F.col("node_id").alias("top_id"), F.col("parent_id").alias("_next"),
        F.array(F.col("name")).alias("path"),
        F.array(F.col("node_id")).alias("_seen"),
        F.lit(0).alias("steps"),
        F.when(F.col("parent_id").isNull(), F.lit("complete")).alias("_end"))
    spark = levels.sparkSession
    for i in count():
        active = state.filter(F.col("_end").isNull())
        if active.limit(1).count() == 0:
            break
        done = state.filter(F.col("_end").isNotNull())
        stepped = active.join(
            nodes.withColumnRenamed("report_id", "_r"),
            (F.col("report_id") == F.col("_r")) & (F.col("_next") == F.col("_pid")),
            "left")
        missing = F.col("_pid").isNull()
        cycle = F.array_contains(F.col("_seen"), F.col("_next"))
        stepped = stepped.select(
            "report_id", "node_id",
            F.when(missing | cycle, F.col("top_id")).otherwise(F.col("_pid")).alias("top_id"),
            F.when(missing | cycle, F.col("_next")).otherwise(F.col("_pparent")).alias("_next"),
            F.when(missing | cycle, F.col("path"))
            .otherwise(F.concat(F.array(F.col("_pname")), F.col("path"))).alias("path"),
            F.when(missing | cycle, F.col("_seen"))
            .otherwise(F.concat(F.col("_seen"), F.array(F.col("_pid")))).alias("_seen"),
            F.when(missing | cycle, F.col("steps")).otherwise(F.col("steps") + 1).alias("steps"),
            F.when(missing | cycle, F.lit("incomplete"))
            .when(F.col("_pparent").isNull(), F.lit("complete")).alias("_end"))
        state = done.unionByName(stepped)
        if (i + 1) % 8 == 0:
            state = _cut_lineage(spark, state)
    return state.select("report_id", "node_id", F.col("steps").cast("int").alias("steps"),
                        "top_id", (F.col("_end") == "complete").alias("complete"),
                        "path")


def _cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the session's checkpoint folder when one is set."""
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def compose_mapping(mapping: DataFrame, spec: ReportSpec,
                    mark_pnl: bool = False) -> DataFrame:
    """The report's account mapping, as a bag.

    The report's own rows unchanged; every row of the P&L report pointed at
    the result leaf; and the two adjustment accounts at their leaves. With
    ``mark_pnl`` the column ``from_pnl`` tells the P&L report's rows.
    """
    own = mapping.filter(F.col("report_id") == F.lit(spec.report_id)) \
        .select("account_id", "report_id", "leaf_id")
    pnl = mapping.filter(F.col("report_id") == F.lit(spec.pnl_report_id)).select(
        "account_id", F.lit(spec.report_id).cast("bigint").alias("report_id"),
        F.lit(spec.result_leaf).cast("bigint").alias("leaf_id"))
    spark = mapping.sparkSession
    (asset_id, _, _), (contra_id, _, _) = ADJUSTMENT_ACCOUNTS
    extra = literal_rows(
        spark, [(asset_id, spec.report_id, spec.asset_leaf),
                (contra_id, spec.report_id, spec.contra_leaf)],
        StructType([StructField("account_id", LongType()),
                    StructField("report_id", LongType()),
                    StructField("leaf_id", LongType())]))
    if not mark_pnl:
        return own.unionByName(pnl).unionByName(extra)
    no = F.lit(False)
    return (own.withColumn("from_pnl", no).unionByName(pnl.withColumn("from_pnl", F.lit(True)))
            .unionByName(extra.withColumn("from_pnl", no)))


def dimension_accounts(accounts: DataFrame) -> DataFrame:
    """Every chart account plus the two warehouse-only adjustment accounts."""
    spark = accounts.sparkSession
    extra = literal_rows(
        spark, list(ADJUSTMENT_ACCOUNTS),
        StructType([StructField("account_id", LongType()),
                    StructField("account_number", StringType()),
                    StructField("account_name", StringType())]))
    return accounts.select("account_id", "account_number", "account_name") \
        .unionByName(extra)


def presentation_rows(spark: SparkSession, spec: ReportSpec) -> DataFrame:
    """The report's rows without ledger accounts, in the dimension's shape."""
    fields = [StructField("account_id", LongType()),
              StructField("account_number", StringType()),
              StructField("account_label", StringType()),
              StructField("account_name", StringType())]
    fields += [StructField(n, StringType()) for n in spec.level_names]
    fields += [StructField(n, IntegerType()) for n in spec.order_names]
    return literal_rows(spark, list(spec.presentation_rows), StructType(fields))


def classified_accounts(accounts: DataFrame, levels: DataFrame, mapping: DataFrame,
                        spec: ReportSpec, mark_pnl: bool = False) -> DataFrame:
    """The composed mapping with its accounts and complete leaves.

    Rows failing either match drop. A repeated or double mapping gives
    repeated rows.
    """
    leaves = flatten_hierarchy(levels, spec.report_id, spec.depth)
    return (compose_mapping(mapping, spec, mark_pnl)
            .join(dimension_accounts(accounts), "account_id", "inner")
            .join(leaves, ["leaf_id", "report_id"], "inner"))


def report_dimension(accounts: DataFrame, levels: DataFrame, mapping: DataFrame,
                     spec: ReportSpec) -> DataFrame:
    """Every mapped account with number, label, hierarchy path and orders.

    The classified accounts, followed by the report's presentation rows.
    """
    joined = classified_accounts(accounts, levels, mapping, spec)
    cols = [F.col("account_id"), F.col("account_number"),
            account_label(F.col("account_number"), F.col("account_name"))
            .alias("account_label"), F.col("account_name")]
    cols += [F.col(n) for n in spec.level_names]
    cols += [F.col(n) for n in spec.order_names]
    dim = joined.select(*cols)
    if spec.presentation_rows:
        dim = dim.unionByName(presentation_rows(mapping.sparkSession, spec))
    return dim


def orphan_hierarchy_nodes(levels: DataFrame,
                           depths: dict[int, int] | None = None,
                           default_depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Nodes that no complete path reaches, with the reason.

    Issues: 'missing_parent' (a parent id with no node in the report),
    'short_branch' (a leaf-level node without a complete chain of parents),
    'childless' (a node above leaf level without children) and
    'repeated_row' (a row entered more than once).
    """
    depths = depths or {2: 3, 4: 4}
    depth_col = F.lit(default_depth)
    for rid, d in depths.items():
        depth_col = F.when(F.col("report_id") == F.lit(rid), F.lit(d)).otherwise(depth_col)
    rows = levels.withColumn("_depth", depth_col)
    node_ids = bounded_broadcast(rows.select(
        F.col("report_id").alias("_r"), F.col("node_id").alias("_n")).distinct())
    missing = (rows.filter(F.col("parent_id").isNotNull())
               .join(node_ids, (F.col("report_id") == F.col("_r")) &
                     (F.col("parent_id") == F.col("_n")), "left_anti")
               .select("report_id", "node_id", F.lit("missing_parent").alias("issue"), "name"))
    parents = bounded_broadcast(rows.filter(F.col("parent_id").isNotNull()).select(
        F.col("report_id").alias("_r"), F.col("parent_id").alias("_n")).distinct())
    childless = (rows.filter(F.col("level") < F.col("_depth"))
                 .join(parents, (F.col("report_id") == F.col("_r")) &
                       (F.col("node_id") == F.col("_n")), "left_anti")
                 .select("report_id", "node_id", F.lit("childless").alias("issue"), "name"))
    up = bounded_broadcast(rows.select(
        F.col("report_id").alias("_r"), F.col("node_id").alias("_n"),
        F.col("parent_id").alias("_p")).distinct())
    chain = rows.filter(F.col("level") == F.col("_depth")).select(
        "report_id", "node_id", "name", "_depth", F.col("parent_id").alias("_next"))
    max_depth = max([default_depth, *depths.values()])
    reached = []
    for k in range(1, max_depth):
        chain = (chain.join(up, (F.col("report_id") == F.col("_r")) &
                            (F.col("_next") == F.col("_n")), "left")
                 .withColumn(f"_c{k}", F.col("_n").isNotNull())
                 .drop("_next", "_r", "_n").withColumnRenamed("_p", "_next"))
        reached.append(k)
    complete = F.lit(True)
    for k in reached:
        complete = F.when(F.col("_depth") - 1 == F.lit(k), F.col(f"_c{k}")).otherwise(complete)
    short = (chain.groupBy("report_id", "node_id", "name", "_depth")
             .agg(F.max(complete).alias("_ok"))
             .filter(~F.col("_ok"))
             .select("report_id", "node_id", F.lit("short_branch").alias("issue"), "name"))
    repeated = (levels.groupBy(*levels.columns).agg(F.count("*").alias("_c"))
                .filter(F.col("_c") > 1)
                .select("report_id", "node_id", F.lit("repeated_row").alias("issue"), "name"))
    found = missing.unionByName(childless).unionByName(short).unionByName(repeated)
    return (found.groupBy("report_id", "node_id", "issue")
            .agg(F.min("name").alias("name")))


def unmapped_accounts(catalog: DataFrame, mapping: DataFrame,
                      dimension: DataFrame, spec: ReportSpec) -> DataFrame:
    """Live catalog accounts the report's dimension does not classify.

    reason 'no_mapping' when the composed mapping has no row for the
    account, else 'leaf_not_found'.
    """
    live = catalog.filter(F.col("is_inactive") == "F")
    in_dim = dimension.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    mapped = compose_mapping(mapping, spec).select("account_id").distinct() \
        .withColumn("_mapped", F.lit(True))
    return (live.join(bounded_broadcast(in_dim), "account_id", "left_anti")
            .join(bounded_broadcast(mapped), "account_id", "left")
            .select("account_id", "account_number", "account_name", "account_type",
                    F.when(F.col("_mapped"), F.lit("leaf_not_found"))
                    .otherwise(F.lit("no_mapping")).alias("reason")))


def accounts_mapped_twice(dimensions: Sequence[tuple[int, DataFrame, int]]) -> DataFrame:
    """Accounts with more than one row in a report's dimension.

    ``dimensions`` holds (report_id, dimension, depth) triples; presentation
    rows should be left out of the dimensions. ``leaves`` lists the sorted
    distinct names of the last level.
    """
    parts = []
    for report_id, dim, depth in dimensions:
        parts.append(dim.select(F.lit(report_id).cast("bigint").alias("report_id"),
                                "account_id", F.col(f"l{depth}").alias("_leaf")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return (allrows.groupBy("report_id", "account_id")
            .agg(F.count("*").alias("rows"),
                 F.array_sort(F.collect_set("_leaf")).alias("leaves"))
            .filter(F.col("rows") > 1))
