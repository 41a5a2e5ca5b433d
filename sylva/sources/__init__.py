"""Reading declared tables and writing published ones."""

from sylva.sources.tables import (
    SourceTables, check_file_schema, read_delivered, read_table, register_tables, table_path,
)
from sylva.sources.sinks import (
    append_rows, finish_swap, overwrite_table, replace_partitions, read_published, swap_in,
)

__all__ = [
    "SourceTables", "read_delivered", "read_table", "register_tables", "table_path", "check_file_schema",
    "append_rows", "overwrite_table", "replace_partitions", "read_published", "swap_in",
    "finish_swap",
]
