"""Structured Streaming jobs over ledger line versions."""
