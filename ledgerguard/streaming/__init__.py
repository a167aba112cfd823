"""Structured Streaming versions of the ledger upsert, the ledger views and the spot price."""
