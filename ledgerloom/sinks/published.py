"""Tables replaced in one step, on plain Parquet or CSV folders.

A published table is a folder holding numbered versions. A job writes a
whole new version next to the old ones and then publishes it by creating a
small commit marker; readers always take the newest committed version.
Until the marker exists nobody sees the new rows, so a job that fails part
way, or finds nothing to load, leaves the previous contents in place.
Creating one small file is atomic on HDFS and on object stores, which a
folder rename is not. Old versions are kept; retention is left to the
operator of the storage.

Layout: ``<root>/versions/<stamp>-<id>/`` holds the data files of one
version, and ``<root>/versions/<stamp>-<id>/_COMMITTED`` marks it published.
A table partitioned by a column may replace a few of its parts: the new version
then holds only those, and its marker lists the folder of every part, so files
of the others are neither read nor written. Earlier versions named there must
be kept as long as the version is.

Tables that change together share one marker: those of the others name the
first table's, and count only once it exists.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"


class EmptyLoad(RuntimeError):
    """A load computed no rows and was not allowed to publish an empty table."""


@dataclass(frozen=True)
class Staged:
    """A written, not yet published, version of a table."""

    root: str
    path: str
    rows: int


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _new_version(root: str) -> str:
    stamp = f"{int(time.time() * 1000):013d}"
    return f"{root.rstrip('/')}/versions/{stamp}-{uuid.uuid4().hex[:12]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of ``root``, or None."""
    vdir, fs = _jpath(spark, f"{root.rstrip('/')}/versions")
    if not fs.exists(vdir):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(vdir) if s.isDirectory()),
                   reverse=True)
    for name in names:
        path = f"{root.rstrip('/')}/versions/{name}"
        marker = read_marker(spark, f"{path}/{MARKER}")
        if marker and ("with" not in marker or read_marker(spark, marker["with"])):
            return path
    return None


def _parts(spark: SparkSession, version: str) -> dict[str, str]:
    """The partition folders of a version: name -> the version that holds it."""
    listed = read_marker(spark, f"{version}/{MARKER}")
    if listed and "parts" in listed:
        return listed["parts"]
    path, fs = _jpath(spark, version)
    return {s.getPath().getName(): version for s in fs.listStatus(path) if s.isDirectory()}


def replace_parts(df: DataFrame, root: str, column: str, gone: Sequence[str]) -> Staged:
    """Publishes new rows for some parts of a table partitioned by ``column``.

    ``gone`` names the partition folders whose former rows are left out, such as
    ``month=202401``. Parts that ``df`` has rows for are replaced as well; the
    files of all others stay where they are.
    """
    spark = df.sparkSession
    before = _parts(spark, current_version(spark, root))
    staged = stage(df, root, partition_by=[column], allow_empty=True)
    parts = {name: at for name, at in before.items() if name not in gone} | _parts(spark, staged.path)
    write_marker(spark, f"{staged.path}/{MARKER}",
                 {"rows": staged.rows, "committed_at": time.time(), "parts": parts})
    return staged


def read_current(spark: SparkSession, root: str, schema: StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """The rows of the newest committed version of a published table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    parts = (read_marker(spark, f"{path}/{MARKER}") or {}).get("parts")
    if not parts:
        return reader.load(path)
    # One scan per version that still holds parts, each with its partition column.
    scans = [reader.option("basePath", version).load([f"{version}/{name}" for name, at in parts.items() if at == version])
             for version in sorted(set(parts.values()))]
    return reduce(DataFrame.unionByName, scans)


def stage(df: DataFrame, root: str, partition_by: Sequence[str] = (),
          fmt: str = "parquet", allow_empty: bool = False) -> Staged:
    """Writes ``df`` as a new, unpublished version of ``root``.

    Rows are counted while they are written. An empty result raises
    ``EmptyLoad`` unless ``allow_empty``; a failed or empty write removes
    only the version folder this call created.
    """
    spark = df.sparkSession
    path = _new_version(root)
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.mode("errorifexists").save(path)
        rows = int(obs.get["rows"])
    except BaseException:
        _remove_own(spark, path)
        raise
    if rows == 0 and not allow_empty:
        _remove_own(spark, path)
        raise EmptyLoad(f"refusing to publish an empty version of {root}")
    return Staged(root, path, rows)


def commit(spark: SparkSession, first: Staged, *others: Staged) -> None:
    """Publishes staged versions in one step, by the marker of the first."""
    now, shared = time.time(), f"{first.path}/{MARKER}"
    for s in others:
        write_marker(spark, f"{s.path}/{MARKER}",
                     {"rows": s.rows, "committed_at": now, "with": shared})
    write_marker(spark, shared, {"rows": first.rows, "committed_at": now})


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = (),
            fmt: str = "parquet", allow_empty: bool = False) -> Staged:
    """Writes and publishes a new version of ``root``; returns it."""
    staged = stage(df, root, partition_by, fmt, allow_empty)
    commit(df.sparkSession, staged)
    return staged


def publish_all(items: Sequence[tuple[DataFrame, str]], **kwargs) -> list[Staged]:
    """Writes every table first, then publishes them all in one step.

    If the job fails or stops at any point, none of the tables changes.
    """
    staged = [stage(df, root, **kwargs) for df, root in items]
    commit(items[0][0].sparkSession, *staged)
    return staged


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The JSON body of a small marker file, or None if it isn't fully written."""
    p, fs = _jpath(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return json.loads(line) if line else None
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, body: dict, overwrite: bool = False) -> None:
    """Creates a small marker file holding ``body`` as JSON."""
    p, fs = _jpath(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(json.dumps(body).encode("utf-8")))
    finally:
        out.close()


def _remove_own(spark: SparkSession, path: str) -> None:
    """Removes a version folder created by the current call."""
    try:
        p, fs = _jpath(spark, path)
        if fs.exists(p):
            fs.delete(p, True)
    except Exception:
        pass
