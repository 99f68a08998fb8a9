"""Training shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. The rank
divided by the source's size spreads every source evenly over 0 to 1, so
sorting by that fraction interleaves the sources in proportion, and equal cuts
of the order are shards with the same mixture.

Ranks are exact without sorting a source in one task: the hash and the
fraction are both spread evenly, so fixed ranges of them hold few rows each,
and a row's rank is its rank in its range plus the sizes of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

RANGE_ROWS = 20_000


def _ranked(rows: DataFrame, groups: list[str], spread: str, ties: list[str], ranges: int) -> DataFrame:
    """Adds `rank` from 0 within groups by `spread`, and the group's size `of`."""
    cut = rows.withColumn("range", F.least(F.floor(F.col(spread) * ranges), F.lit(ranges - 1)).cast("int"))
    sizes = cut.groupBy(*groups, "range").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*groups, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                         F.sum("rows").over(Window.partitionBy(*groups)).alias("of"))
    place = F.row_number().over(Window.partitionBy(*groups, "range").orderBy(spread, *ties))
    return (cut.withColumn("place", place).join(sizes, [*groups, "range"])
            .withColumn("rank", F.col("before") + F.col("place") - 1).drop("range", "place", "before"))


def _fraction(key: Column) -> Column:
    """A hash as an evenly spread number from 0 up to 1."""
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def interleaved(docs: DataFrame, shards: int = 16, seed: int = 1, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Puts every row into one of `shards` shards with the mixture of the whole.

    Returns doc_id, size (the text's UTF-8 bytes plus one), text_crc32, source,
    shard and slot, the row's place in its shard. Shards differ by one row at
    most, and each source's share of a shard by about one row. The same rows
    and seed give the same shards. Rows with a NULL source are a source of
    their own, a NULL text counts as empty, and repeated rows each take a slot.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    own = F.col(source).cast("string")
    rows = stored(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.coalesce(own, F.lit("")).alias("source"), own.isNull().alias("no_source"),
    ).withColumn("spread", _fraction(F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))), "shard-rows")
    ranges = rows.count() // RANGE_ROWS + 1
    ties = ["doc_id", "text_crc32", "size"]
    within = _ranked(rows, ["source", "no_source"], "spread", ties, ranges)
    # Each source starts at a place of its own, or all small ones would meet in the same shards.
    start = _fraction(F.xxhash64(F.lit(seed), "source", "no_source"))
    within = within.withColumn("share", (F.col("rank") + start) / F.col("of")).drop("rank", "of")
    whole = _ranked(within.withColumn("all", F.lit(0)), ["all"], "share", ["spread", *ties], ranges)
    return whole.select(
        "doc_id", "size", "text_crc32", F.when(~F.col("no_source"), F.col("source")).alias("source"),
        F.expr(f"int((rank * {shards}) div of)").alias("shard"), "rank", "of",
    ).withColumn("slot", F.expr(f"rank - (shard * of + {shards - 1}) div {shards}")).drop("rank", "of")
