"""Structured Streaming forms of the ledger and fraud jobs."""
