"""Command line: list the jobs, or run one against a tables folder.

    python -m paylake list
    python -m paylake run counterparty_risk /data/lake --show 20
    python -m paylake run churn_risk /data/lake --out /data/reports/churn --master local[8]

Every job is a ``run_<name>`` function of a module in ``paylake.plans``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import paylake.plans


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(paylake.plans.__path__):
        module = importlib.import_module(f"paylake.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paylake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    from paylake.session import build_session

    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m paylake list'")
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
