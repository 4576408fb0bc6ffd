"""Incremental (streaming) versions of the ledger summaries."""
