"""paylake: Spark jobs for a payment ledger.

Loads operational payment tables into a Parquet lake, checks their integrity,
derives fees and monthly settlements, builds a star schema, computes conversion,
revenue, refund, gateway and merchant metrics, and chunks, embeds and searches
Markdown documentation. Every job is a DataFrame plan that Catalyst optimises.
"""

from paylake.sources.ledger import Ledger

__all__ = ["Ledger"]
