"""Structured Streaming jobs over the incremental exports and the audit stream."""
