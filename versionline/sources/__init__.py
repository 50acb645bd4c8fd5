"""Readers and writers of the history tables."""

from versionline.sources.tables import (
    HISTORY_SCHEMA,
    UPDATES_SCHEMA,
    BATCHES_SCHEMA,
    DELIVERIES_SCHEMA,
    read_history,
    read_updates,
    read_batches,
    read_deliveries,
    table_path,
)
from versionline.sources.sinks import materialize, work_root, new_folder, write_snapshot

__all__ = [
    "HISTORY_SCHEMA",
    "UPDATES_SCHEMA",
    "BATCHES_SCHEMA",
    "DELIVERIES_SCHEMA",
    "read_history",
    "read_updates",
    "read_batches",
    "read_deliveries",
    "table_path",
    "work_root",
    "new_folder",
    "write_snapshot",
    "materialize",
]
