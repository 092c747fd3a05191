"""Reading the shop's tables and writing snapshots and partitioned facts."""

from ovenbook.sources.tables import Tables, read_stream, read_table, stored_history
from ovenbook.sources.sinks import write_snapshot, write_table

__all__ = ["Tables", "read_table", "read_stream", "stored_history", "write_table", "write_snapshot"]
