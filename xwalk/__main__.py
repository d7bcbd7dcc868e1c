"""Command-line runner: ``python -m xwalk JOB ROOT [--out FOLDER] [--format parquet|json|csv] [--show N]``.

Runs one job of ``xwalk.plans`` against the store root ROOT.  With
``--out`` the result is written to FOLDER (which must not exist yet);
otherwise the first rows are printed.  ``python -m xwalk --list`` names
every job with the first line of its description.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from xwalk.plans import activity, catalog, edits, imports
from xwalk.session import build_session

_MODULES = (catalog, activity, imports, edits)


def jobs() -> dict[str, object]:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m xwalk", description="Run a crosswalk job against a store root.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job or missing root: {args.job}")
    spark = build_session(args.master)
    df = registry[args.job](spark, args.root)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "json":
            from xwalk.sources.json_io import JSON_OPTIONS

            writer.options(**JSON_OPTIONS).json(args.out)
        elif args.format == "csv":
            from xwalk.sources.csv import WRITE_OPTIONS

            writer.options(**WRITE_OPTIONS).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
