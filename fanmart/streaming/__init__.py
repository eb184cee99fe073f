"""Structured Streaming jobs over the ledger read as a stream of files."""
