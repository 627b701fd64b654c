"""Build small ledger folders from hand-written rows, filling unspecified columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paylake.sources.schemas import LEDGER_SCHEMAS, DOC_SCHEMAS

T0 = dt.datetime(2024, 6, 1, 10, 0, 0)

DEFAULTS = {
    "payment_methods": [("PMT_UPI", "UPI", "UPI", True), ("PMT_CC", "CREDIT_CARD", "CARD", True),
                        ("PMT_DC", "DEBIT_CARD", "CARD", True), ("PMT_W", "WALLET", "WALLET", True)],
    "banks": [("BNK_00001", "Bank One", "PUBLIC", "India", True)],
    "failure_codes": [("FUNDS_SHORT", "CUSTOMER_SIDE", "Balance too low.", False, T0),
                      ("ROUTER_SLOW", "GATEWAY_SIDE", "Gateway timed out.", True, T0)],
    "merchants": [("MER_00001", "Shop A", "retail", None, None, "India", dt.date(2024, 1, 1), "LOW",
                   True, T0, T0)],
    "customers": [("CUS_00001", None, None, "India", "NEW", T0, T0)],
}


def tx(tid, intent, status, amount="100.00", merchant="MER_00001", method="PMT_UPI", ts=T0,
       completed=None, updated=None, currency="INR", bank="BNK_00001", customer="CUS_00001"):
    if completed is None and status in ("SUCCESS", "FAILED"):
        completed = ts + dt.timedelta(seconds=5)
    return (tid, intent, merchant, customer, method, bank, Decimal(amount), currency, status, ts,
            completed, ts, updated or ts)


def att(aid, tid, status, gateway="gw_a", code=None, latency=100, at=T0):
    return (aid, tid, gateway, status, code, latency, at, at)


def write_ledger(spark, root: str, **tables) -> str:
    """Write every ledger table under ``root`` (given rows, defaults, or empty)."""
    schemas = {**LEDGER_SCHEMAS, **DOC_SCHEMAS}
    for name, schema in schemas.items():
        rows = tables.get(name, DEFAULTS.get(name, []))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
