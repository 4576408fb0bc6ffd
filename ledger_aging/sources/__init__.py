"""Table sources and sinks: typed scans, cleaning loaders, snapshots and merges."""

from ledger_aging.sources.tables import Tables, scan_table, table_path

__all__ = ["Tables", "scan_table", "table_path"]
