"""Table readers, stream readers, JDBC extracts and sinks."""

from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.tables import Tables, load_tables, read_stream_table, read_table

__all__ = ["SCHEMAS", "Tables", "load_tables", "read_stream_table", "read_table"]
