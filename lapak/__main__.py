"""Run one job over a tables folder from the command line.

    python -m lapak JOB TABLES [--set NAME=VALUE]... [--out PATH] [--format parquet|csv] [--show N]

JOB is any job of ``lapak.plans.profit``, ``lapak.plans.live``,
``lapak.plans.costs`` or ``lapak.plans.reports`` (``python -m lapak --list``
prints them). Without ``--out`` the first rows are shown; with it the result
is written (replacing earlier output at that path). ``--set`` gives the job a
parameter; its value is read as JSON, or else taken as text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from lapak.plans import costs, live, profit, reports


def jobs() -> dict:
    """Job name -> function of (spark, tables)."""
    found = {}
    for module in (profit, live, costs, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def parameter(setting: str) -> tuple[str, object]:
    """Name and value of a ``NAME=VALUE`` setting."""
    name, equals, value = setting.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{setting!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lapak", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    if spark is None:
        from lapak.session import build_session
        spark = build_session()
    result = available[args.job](spark, args.tables, **dict(args.set))
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
