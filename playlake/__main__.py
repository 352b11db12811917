"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m playlake list
    python -m playlake run snapshot_audio_profile --tables /data/tables --out /data/out/profile

Every job is a function ``name(spark, tables_root)`` in ``playlake.plans``;
``run`` reads the input tables under ``--tables`` and writes the result to
``--out``, which must not exist yet (nothing is ever replaced).  Spark
settings come from ``spark-submit`` or the environment as usual;
``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from playlake.plans import (
    building_blocks,
    charts,
    facts,
    features,
    forecasts,
    histories,
    increments,
    ingest,
    jobs,
    learning,
    listening,
    models,
    sketches,
    stage,
    standin,
    tastes,
)

MODULES = [models, increments, ingest, stage, features, facts, listening, charts, sketches, learning, forecasts, histories, jobs, building_blocks, standin, tastes]


def available_jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding {name}.parquet input tables")
    run.add_argument("--out", required=True, help="new folder to write the result to, as Parquet")
    run.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m playlake list`", file=sys.stderr)
        return 2

    from playlake.session import build_session

    spark = build_session(master=args.master) if args.master else build_session_from_submit()
    result = registry[args.job](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.out)
    return 0


def build_session_from_submit():
    """A session that takes its master and settings from spark-submit."""
    from pyspark.sql import SparkSession

    from playlake.session import DEFAULT_CONF

    builder = SparkSession.builder.appName("playlake")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
