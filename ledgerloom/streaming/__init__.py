"""Structured Streaming jobs over arriving ledger files."""
