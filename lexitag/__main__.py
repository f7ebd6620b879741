"""Command-line runner: ``python -m lexitag <command> ...`` (or via spark-submit).

Commands:
  seed      start a lookup table from an existing export of lookup rows
  match     one incremental run over the named tables of a folder
  rebuild   match every key from scratch and replace the table
  replay    one keys-only run per load day of retail_menu
  backfill  append retail_archive month by month, resuming after a stop
  prune     remove names and matches that are no longer current
  compact   rewrite the lookup table into one data folder
  report    write one report of the folder's tables as Parquet

The session comes from the environment (spark-submit or defaults).  Jobs
checkpoint into ``spark.checkpoint.dir``, which must name a folder that
every executor can reach.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from lexitag.plans import (
    audits,
    curate,
    estimates,
    incremental,
    market,
    prune,
    refine,
    rematch,
    replay,
    shared_tables,
    shelf,
    stages,
)
from lexitag.sources.lookup_store import LookupTable
from lexitag.sources.tables import read_table

REPORT_MODULES = (stages, audits, estimates, shared_tables, market, refine, rematch, curate, shelf)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def _dictionary(spark: SparkSession, folder: str):
    return lambda: read_table(spark, folder, "master_strains", ["strain"])


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexitag", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    seed = sub.add_parser("seed")
    seed.add_argument("--source", required=True, help="folder holding strain_matches.parquet")
    seed.add_argument("--lookup", required=True, help="root folder of the lookup table")
    for name in ("match", "rebuild", "replay", "backfill", "prune"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True, help="folder of the named source tables")
        cmd.add_argument("--lookup", required=True, help="root folder of the lookup table")
        if name == "match":
            cmd.add_argument("--keys-only", action="store_true", help="collapse earlier rows")
            cmd.add_argument("--rewrite", action="store_true", help="write the whole table")
    compact = sub.add_parser("compact")
    compact.add_argument("--lookup", required=True)
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True, help="Parquet folder to create")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lexitag-{args.command}").getOrCreate()
    if args.command != "report" and spark.sparkContext.getCheckpointDir() is None:
        raise SystemExit("set spark.checkpoint.dir to a folder shared by all executors")
    out: dict = {"command": args.command}
    if args.command == "seed":
        table = LookupTable(spark, args.lookup)
        rows = read_table(spark, args.source, "strain_matches")
        out["version"] = incremental.seed_lookup_table(spark, table, rows).version
    elif args.command == "match":
        table = LookupTable(spark, args.lookup)
        result = incremental.run_incremental_match(
            spark, args.tables, table,
            history="keys_only" if args.keys_only else "preserve", rewrite=args.rewrite,
        )
        out.update(
            published=result.published, version=result.snapshot.version,
            pending=result.pending, new_rows=result.new_rows, stages=result.stages,
        )
    elif args.command == "rebuild":
        table = LookupTable(spark, args.lookup)
        out["version"] = incremental.rebuild_lookup_table(spark, args.tables, table).version
    elif args.command == "replay":
        table = LookupTable(spark, args.lookup)
        menu = read_table(spark, args.tables, "retail_menu", ["strain", "loaded_at"])
        out["version"] = replay.replay_daily_runs(table, menu, _dictionary(spark, args.tables)).version
    elif args.command == "backfill":
        table = LookupTable(spark, args.lookup)
        archive = read_table(spark, args.tables, "retail_archive", ["strain", "snapshot_date"])
        snap = replay.backfill_by_month(table, archive, _dictionary(spark, args.tables))
        out.update(version=snap.version, last_month=snap.last_txn("monthly-backfill"))
    elif args.command == "prune":
        out["version"] = prune.prune_lookup_table(spark, args.tables, LookupTable(spark, args.lookup)).version
    elif args.command == "compact":
        out["version"] = LookupTable(spark, args.lookup).compact().version
    elif args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        out["written"] = args.out
    print(json.dumps(out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
