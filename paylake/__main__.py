"""Run one query from the command line.

    python -m paylake QUERY ROOT [--out PATH] [--show N] [--master URL]

QUERY is the name of a function of (spark, root) in the metric, report,
check, account, refresh, retrieval or streaming modules; ROOT is the folder holding
the ledger tables. The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["paylake.plans.metrics", "paylake.plans.reports", "paylake.plans.checks",
           "paylake.plans.accounts", "paylake.plans.refresh", "paylake.plans.increments", "paylake.plans.summaries",
           "paylake.plans.retrieval", "paylake.streaming.jobs"]


def available_queries() -> dict:
    """Every public function that needs (spark, root) and nothing else."""
    out = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if needed == ["spark", "root"]:
                out[attr] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paylake", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="query name; omit to list them")
    parser.add_argument("root", nargs="?", help="folder holding the ledger tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    args = parser.parse_args(argv)
    queries = available_queries()
    if not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"unknown query {args.query!r} or missing ROOT")
    from pyspark.sql import SparkSession

    from paylake.session import build_session

    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, f"paylake-{args.query}")
    df = queries[args.query](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
