"""Command line: run one job over a raw source and show or store its result.

    python -m bazaar list
    python -m bazaar run reports.top_sellers_by_gmv /data/raw
    python -m bazaar run models.mart_monthly_gmv /data/raw --out /data/out/mart --master yarn

A job is named ``<module>.<function>`` from ``bazaar.plans`` (or
``bazaar.plans.<module>``); every such function takes a session and the
folder holding the raw tables.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["models", "customers", "quality", "audit", "reports", "approx", "incremental",
           "landing", "refresh", "adhoc"]


def jobs() -> dict[str, object]:
    """Every public ``(spark, source_dir)`` function of the plan modules."""
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"bazaar.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                out[f"{m}.{name}"] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:55s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job}; see 'python -m bazaar list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from bazaar.session import configure
    builder = SparkSession.builder.appName(f"bazaar {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    df = catalog[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
