"""Step bookkeeping of a restartable batch run.

Each finished step writes a small marker file holding its row count; a
run started again with the same run folder reports those steps as done
and continues with the first unfinished one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sinks.published import MARKER, current_version, read_marker, write_marker

log = logging.getLogger(__name__)


class StepLog:
    """Markers of finished steps under one run folder."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")

    def _marker(self, step: str) -> str:
        return f"{self.run_dir}/{step}.done"

    def done(self, step: str) -> int | None:
        """Rows recorded for a finished step, or None if it has not finished."""
        body = read_marker(self.spark, self._marker(step))
        return None if body is None else int(body["rows"])

    def finish(self, step: str, rows: int) -> None:
        write_marker(self.spark, self._marker(step), {"rows": rows}, overwrite=True)

    def rows_of(self, root: str) -> int:
        """Row count recorded when a table's current version was published."""
        return int(read_marker(self.spark, f"{current_version(self.spark, root)}/{MARKER}")["rows"])

    def run(self, steps: Sequence[tuple[str, Callable[[], int]]]) -> DataFrame:
        """Runs unfinished steps in order, stopping at the first failure."""
        report, failed = [], False
        for name, fn in steps:
            if failed:
                report.append((name, None, "skipped"))
                continue
            rows = self.done(name)
            if rows is None:
                try:
                    rows = int(fn())
                except Exception:
                    log.exception("step %s failed", name)
                    report.append((name, None, "failed"))
                    failed = True
                    continue
                self.finish(name, rows)
            report.append((name, rows, "ok"))
        return self.spark.createDataFrame(report, "step string, rows bigint, status string")
