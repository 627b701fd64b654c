"""Run a expected-result SQL text in DuckDB over a data folder and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

LEDGER = ["payment_methods", "banks", "failure_codes", "merchants", "customers", "payment_intents",
          "payment_transactions", "payment_attempts", "refunds", "settlements", "settlement_transactions", "semantic_docs",
          "retrieval_cases", "embeddings"]


def duck_rows(sql: str, folder: Path):
    con = duckdb.connect()
    for t in LEDGER:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
