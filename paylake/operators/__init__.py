"""Relational building blocks: joins, star schema, ledger arithmetic, checks, text, vectors."""
