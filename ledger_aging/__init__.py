"""Receivables and inventory aging reports as PySpark DataFrame jobs.

``operators`` holds the report logic (DataFrame in, DataFrame out), ``sources`` the
typed table scans, loaders, snapshots and merges, ``functions`` shared column
expressions, ``plans`` ready-to-run jobs over a folder of tables, and ``streaming``
incremental versions of the ledger summaries.
"""

__version__ = "0.1.0"
