"""Writers: tables replaced in one step, loads and report exports."""

from ledgerloom.sinks.published import (
    EmptyLoad, Staged, commit, current_version, publish, publish_all,
    read_current, stage,
)

__all__ = ["EmptyLoad", "Staged", "commit", "current_version", "publish",
           "publish_all", "read_current", "stage"]
