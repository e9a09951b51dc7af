"""Run one job over a tables folder and write its result.

    spark-submit --py-files pvfleet.zip pvfleet/__main__.py daily_energy /data/fleet /data/out/daily --as-of "2024-02-10 10:30:00"
    python -m pvfleet list

Under ``spark-submit`` the job uses the session the cluster configures; with
``--local N`` it starts a local session of N cores instead. The result is
written once to ``OUT`` (which must not exist) as Parquet, JSON or CSV.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pvfleet.plans import analytics, ingest, maintenance, registry
from pvfleet.streaming import ingest as stream_ingest
from pvfleet.streaming import stateful, views

MODULES = (analytics, ingest, registry, maintenance, stream_ingest, views, stateful)


def jobs() -> dict[str, object]:
    """Every public job of the plan and stream modules that takes (spark, base, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, job: str, base: str, out: str, fmt: str = "parquet", as_of: str | None = None, tz: str | None = None):
    """Run ``job`` over ``base`` and write its result to ``out``; returns the written path."""
    table = jobs()
    if job not in table:
        raise SystemExit(f"unknown job {job!r}; run 'python -m pvfleet list'")
    fn = table[job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if as_of is not None and "as_of" in accepted:
        kwargs["as_of"] = as_of
    if tz is not None and "tz" in accepted:
        kwargs["tz"] = tz
    fn(spark, base, **kwargs).write.mode("errorifexists").format(fmt).save(out)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pvfleet", description="Run one fleet job and write its result.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet for every table")
    parser.add_argument("out", nargs="?", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--as-of", dest="as_of", help="the instant the report is computed at (UTC)")
    parser.add_argument("--tz", help="zone of local days and months")
    parser.add_argument("--local", type=int, metavar="N", help="start a local session with N cores")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(jobs()))
        return 0
    if not args.base or not args.out:
        parser.error("a job needs a tables folder and an output folder")
    if args.local:
        from pvfleet.session import local_session

        spark = local_session(cores=args.local, shuffle_partitions=args.local)
    else:
        spark = SparkSession.builder.getOrCreate()
    run(spark, args.job, args.base, args.out, args.format, args.as_of, args.tz)
    return 0


if __name__ == "__main__":
    sys.exit(main())
