"""Business predicates, compared exactly as stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ok() -> Column:
    """A successful transaction."""
    return F.col("transaction_status") == "SUCCESS"


def bad() -> Column:
    """A failed or timed-out gateway attempt."""
    return F.col("attempt_status").isin("FAILED", "TIMEOUT")


def settled() -> Column:
    """A settlement that was paid out."""
    return F.col("settlement_status") == "SETTLED"
