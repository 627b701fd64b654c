"""Readers and writers: declared ledger schemas, raw zone, curated catalog, loads."""
