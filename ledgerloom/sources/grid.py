"""Spreadsheet tabs exported as cell grids.

A grid table has one row per sheet row: ``source_id`` (the tab),
``row_no`` (1-based sheet row) and ``cells`` (text from column A on).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.cells import cell, strip_ws
from ledgerloom.workspace import bounded_broadcast


def scan_grid_range(grid: DataFrame, names: Sequence[str], first_row: int = 1,
                    last_row: int | None = None,
                    source_id: str | None = None,
                    keep_source: bool = False) -> DataFrame:
    """Rows of a bounded range, named by cell position.

    The range runs from ``first_row`` to ``last_row`` (open when None); its
    first row is the header and is dropped whatever it holds. Cell ``i`` of
    each remaining row becomes column ``names[i]``; cells beyond the names
    are ignored and missing cells are NULL. Text is kept as given.
    """
    rows = grid
    if source_id is not None:
        rows = rows.filter(F.col("source_id") == source_id)
    rows = rows.filter(F.col("row_no") > first_row)
    if last_row is not None:
        rows = rows.filter(F.col("row_no") <= last_row)
    keys = ["source_id", "row_no"] if keep_source else ["row_no"]
    return rows.select(*keys, *[cell("cells", i + 1).alias(n)
                                for i, n in enumerate(names)])


def scan_tabs_by_header(grid: DataFrame, header_row: int = 1) -> DataFrame:
    """Every tab read as a table whose field names come from its header row.

    Tabs differ in header wording, so each data row is returned with a map
    from its tab's trimmed header text to the cell below it:
    ``source_id, row_no, fields map<string,string>``. Header cells that are
    blank or repeated within a tab are named by position (``col<i>``).
    """
    headers = (grid.filter(F.col("row_no") == header_row)
               .select("source_id", F.posexplode("cells").alias("pos", "raw"))
               .withColumn("text", strip_ws(F.col("raw"))))
    w_dupes = F.count("*").over(Window.partitionBy("source_id", "text"))
    headers = (headers
               .withColumn("n_same", w_dupes)
               .withColumn("field", F.when(
                   (F.col("text").isNull()) | (F.col("text") == "") |
                   (F.col("n_same") > 1),
                   F.concat(F.lit("col"), (F.col("pos") + 1).cast("string")))
                   .otherwise(F.col("text")))
               .groupBy("source_id")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "field")))
                    .alias("hdr")))
    data = grid.filter(F.col("row_no") > header_row)
    joined = data.join(bounded_broadcast(headers), "source_id", "left")
    fields = F.transform(F.col("hdr"), lambda h: h["field"])
    values = F.transform(F.col("hdr"), lambda h: F.get(F.col("cells"), h["pos"]))
    return joined.select("source_id", "row_no",
                         F.map_from_arrays(fields, values).alias("fields"))
