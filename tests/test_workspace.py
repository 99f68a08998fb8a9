"""Which join sides the size check marks for broadcast, and literal rows.

Automatic broadcasting is switched off in these tests, so a broadcast join
in the plan can only come from the mark the check puts on a side.
"""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from extract_checks import extract
from ledgerloom.sources.tables import Tables
from ledgerloom.workspace import (
    bounded_broadcast, estimated_bytes, input_bytes, literal_rows,
)


@pytest.fixture()
def no_auto_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, old)


def _broadcast_in_plan(df) -> bool:
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def _periods(spark):
    return Tables(spark, extract("sf0.01")).gl_periods


def test_small_scan_is_marked(spark, no_auto_broadcast):
    p = _periods(spark)
    assert estimated_bytes(p) < 1_000_000
    side = bounded_broadcast(p.select("period_id", "period_name"))
    assert _broadcast_in_plan(p.join(side, "period_id"))


def test_side_from_small_inputs_is_counted_then_marked(spark, no_auto_broadcast):
    p = _periods(spark)
    derived = (p.select("period_id", "period_name")
               .join(p.select("period_id", "period_start"), "period_id"))
    small = input_bytes(derived)
    assert estimated_bytes(derived) > small
    side = bounded_broadcast(derived, max_bytes=small)
    assert _broadcast_in_plan(p.select("period_id").join(side, "period_id"))
    too_many = bounded_broadcast(derived, max_bytes=small, max_rows=10)
    assert not _broadcast_in_plan(p.select("period_id").join(too_many, "period_id"))


def test_side_from_large_inputs_is_left_to_a_shuffle(spark, no_auto_broadcast):
    lines = Tables(spark, extract("sf0.01")).gl_lines
    side = bounded_broadcast(lines.select("txn_id", "line_id"), max_bytes=1000)
    assert not _broadcast_in_plan(lines.select("txn_id").join(side, "txn_id"))


def test_literal_rows_keep_types_nulls_and_a_small_estimate(spark):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    df = literal_rows(spark, [(1, "a"), (2, None)], schema)
    assert df.schema.simpleString() == schema.simpleString()
    assert sorted(df.collect()) == [(1, "a"), (2, None)]
    assert estimated_bytes(df) < 1000
