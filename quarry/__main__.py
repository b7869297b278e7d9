"""Command line: list the jobs, or run one over a data folder and write its result.

    python -m quarry list
    python -m quarry run sales_by_year --root /data/shop --out /data/reports/sales_by_year [--format parquet]
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["sales", "staff", "weblog", "cells", "staff_graph", "messages", "slowlog", "models", "files",
                "streams", "extras"]


def jobs() -> dict[str, object]:
    """Every ``run_<name>(spark, root)`` of the plan modules, by name."""
    found = {}
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"quarry.plans.{mod}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == m.__name__:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding one Parquet dataset per table")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            print(name)
        return
    from quarry.session import build_session

    spark = build_session(f"quarry-{args.job}")
    result = registry[args.job](spark, args.root)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
