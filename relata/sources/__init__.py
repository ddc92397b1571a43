"""Table loading, declared schemas, generated inputs and working folders."""

from relata.sources.tables import (
    SCHEMAS,
    read_table,
    staff,
    changes,
    orders,
    assignments,
)
from relata.sources.workdir import work_dir, new_work_path

__all__ = [
    "SCHEMAS",
    "read_table",
    "staff",
    "changes",
    "orders",
    "assignments",
    "work_dir",
    "new_work_path",
]
