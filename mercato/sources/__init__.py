"""Table schemas, readers and the cleaned table bundle."""

from mercato.sources.schemas import SCHEMAS, TABLE_KEYS
from mercato.sources.tables import Tables, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_KEYS", "Tables", "load_tables", "read_table"]
