"""Command line: run the batch load, or a report over a loaded warehouse.

    spark-submit -m airmart create --root /data/warehouse
    spark-submit -m airmart load   --sources /data/raw --root /data/warehouse
    spark-submit -m airmart append --sources /data/new --root /data/warehouse --delivery 2024-W07
    spark-submit -m airmart report airport_totals --root /data/warehouse [--param airport=QZH]
    python -m airmart list

``--sources`` is a folder of ``<source>_raw.parquet`` tables (and optional
``prior_dim_*`` tables); ``--source movements='/landing/traffic/*.xlsx'`` takes
one source from workbooks, JSON or another table instead; with all six named so,
the folder can be left out.  ``append`` adds the traffic rows of one delivery to
what is loaded and reads only movements and airports.  Report parameters are passed as ``name=value``;
integers are converted, and comma-separated values become lists.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from airmart.plans.reports.catalog import available_reports

def _value(text: str, default):
    """A parameter as its default's type: a list where the report takes several values."""
    values = [int(p) if p.lstrip("-").isdigit() else p for p in text.split(",")]
    return values if isinstance(default, (list, tuple)) else values[0]


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="airmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("create", help="create the tables that a warehouse root lacks").add_argument("--root", required=True)
    load = sub.add_parser("load", help="load sources into a warehouse root")
    append = sub.add_parser("append", help="add one delivery of traffic rows to a warehouse")
    append.add_argument("--delivery", required=True, help="its name; a delivery is loaded once")
    for command in (load, append):
        command.add_argument("--sources", help="a folder of <source>_raw.parquet tables")
        command.add_argument("--root", required=True)
        command.add_argument(
            "--source",
            action="append",
            default=[],
            metavar="NAME=LOCATION",
            help="read this source from elsewhere: .parquet, .json or .xlsx, also as a glob",
        )
    report = sub.add_parser("report", help="run a report over a loaded warehouse")
    report.add_argument("name")
    report.add_argument("--root", required=True)
    report.add_argument("--param", action="append", default=[])
    report.add_argument("--rows", type=int, help="print at most this many rows; all by default")
    report.add_argument("--output", help="write the whole result as CSV into this new folder instead")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    reports = available_reports()
    if args.command == "list":
        for name, fn in sorted(reports.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession

    from airmart.operators.materialize import temporary_copies
    from airmart.plans import deliveries, loader
    from airmart.plans.model import Warehouse
    from airmart.schemas import ALL_TABLES, SHEET_COLUMNS
    from airmart.sources.folder import read_prior_dimensions
    from airmart.sources.manifest import SourceSpec, extract_sources, folder_manifest

    if args.command in ("load", "append"):
        manifest = folder_manifest(args.sources) if args.sources else {}
        elsewhere = dict(s.partition("=")[::2] for s in args.source)
        if unknown := sorted(set(elsewhere) - set(SHEET_COLUMNS)):
            print(f"unknown sources: {', '.join(unknown)}", file=sys.stderr)
            return 2
        manifest |= {name: SourceSpec(location) for name, location in elsewhere.items()}
        needed = SHEET_COLUMNS if args.command == "load" else ("movements", "airports")
        if missing := sorted(set(needed) - set(manifest)):
            print(f"no location for: {', '.join(missing)}", file=sys.stderr)
            return 2
        manifest = {name: manifest[name] for name in needed}
    spark = SparkSession.builder.appName(f"airmart-{args.command}").getOrCreate()
    if args.command == "create":
        store = loader.TableStore(spark, args.root)
        store.create_missing()
        store.publish()
        return 0
    if args.command in ("load", "append"):
        prior = read_prior_dimensions(spark, args.sources) if args.sources else {}
    if args.command == "load":
        result = loader.run_load(spark, manifest, args.root, prior)
        for table, rows in result.written.items():
            print(f"{table}\t{rows}")
        return 0
    if args.command == "append":
        with temporary_copies(spark):
            raw = extract_sources(spark, manifest)
            counts = deliveries.append_traffic(spark, args.root, args.delivery, raw["movements"], raw["airports"], prior.get("dim_airport"))
        for name, rows in counts.asDict().items():
            print(f"{name}\t{rows}")
        return 0
    if args.name not in reports:
        print(f"unknown report {args.name}", file=sys.stderr)
        return 2
    store = loader.TableStore(spark, args.root)
    w = Warehouse.from_tables(spark, {t: store.read(t) for t in ALL_TABLES})
    known = inspect.signature(reports[args.name]).parameters
    params = dict(p.split("=", 1) for p in args.param)
    unknown = sorted(set(params) - set(known))
    if unknown:
        print(f"unknown parameters of {args.name}: {', '.join(unknown)}", file=sys.stderr)
        return 2
    result = reports[args.name](w, **{k: _value(v, known[k].default) for k, v in params.items()})
    if args.output:
        result.write.option("header", True).csv(args.output)
    else:
        result.show(result.count() if args.rows is None else args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
