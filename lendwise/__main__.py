"""Run one job from the command line.

    python -m lendwise JOB DATA_DIR [--output PATH] [--format parquet|csv|json] [--show N]

JOB is a job name from ``lendwise.plans`` (see ``--list``). The result is written to
``--output`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from lendwise.plans import cleaning, dashboard, explore, models, operations, reports, servicing, warehouse

MODULES = (reports, operations, servicing, cleaning, explore, models, warehouse, dashboard)


def jobs() -> dict[str, object]:
    """Every public function of the plan modules taking (spark, data_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            params = list(sig.parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and returns_frame and rest_optional:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lendwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            first = " ".join((fn.__doc__ or "").split()).split(". ")[0]
            print(f"{name:32s} {first}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lendwise-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from lendwise.sources.files import write_csv

            write_csv(result, args.output)
        else:
            getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
