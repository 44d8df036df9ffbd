"""Readers, writers and the versioned table store used by the sync jobs."""

from syncframe.sources.tables import read_table, read_optional_table
from syncframe.sources.workspace import new_run_dir, work_root, write_table

__all__ = ["read_table", "read_optional_table", "new_run_dir", "work_root", "write_table"]
