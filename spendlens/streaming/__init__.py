"""Structured Streaming: applying the ledger change feed to the wide lake table."""
