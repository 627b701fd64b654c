"""Incremental updates of the curated facts equal a full rebuild and leave unchanged slices alone."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from paylake.plans import increments
from paylake.sources.ledger import Ledger
from tests.conftest import data_dir


def slices_of(rows, date):
    """Rows of a fact by currency and month."""
    out = defaultdict(Counter)
    for r in rows:
        day = r[date]
        out[r.currency, day and day.replace(day=1)][r] += 1
    return out


@pytest.mark.parametrize("folder, since", [("sf0.001", None), ("odd", datetime(2025, 3, 1))])
def test_an_update_equals_a_rebuild(spark, folder, since, tmp_root):
    lg = Ledger(spark, str(data_dir() / folder))
    if since is None:
        found = increments.curated_star_increment(spark, lg, None).collect()
        latest = max(r[0] for r in lg.table("payment_transactions").select("updated_at").collect() if r[0])
        since = datetime.fromordinal(latest.toordinal() - 1)
    old = increments.written_before(lg, since)
    increments.build_facts(spark, old, tmp_root)
    files = {p: p.stat().st_mtime_ns for p in Path(tmp_root).rglob("*.parquet")}
    report = increments.update_facts(spark, lg, tmp_root, since).collect()
    if folder == "sf0.001":
        assert Counter(found) == Counter(report)

    wanted, changed = set(), 0
    for name, (build, _, date) in increments.FACTS.items():
        rows = build(lg).collect()
        assert Counter(increments.read_fact(lg, tmp_root, name).collect()) == Counter(rows)
        before, after = slices_of(build(old).collect(), date), slices_of(rows, date)
        for key in before.keys() | after.keys():
            wanted.add((name, *key, after[key].total(), before[key] != after[key]))
            changed += before[key] != after[key]
    assert {tuple(r) for r in report} == wanted and len(report) == len(wanted) and changed
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())

    again = increments.update_facts(spark, lg, tmp_root, since).collect()
    assert {tuple(r)[:4] for r in again} == {w[:4] for w in wanted if w[3]} and not any(r.rewritten for r in again)
