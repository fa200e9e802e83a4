"""Command line: the nightly run, and any report written to a Parquet folder.

    python -m martforge nightly --tables /data/retail --root /shared/retail --run-id 2027-01-10
    python -m martforge report sales.store_growth --tables /data/retail --out /shared/out/store_growth

The session comes from ``spark-submit`` (or a local one when run directly); jobs that
write put their tables below ``--root`` or below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from martforge.session import build_session
from martforge.sources.storage import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martforge")
    commands = parser.add_subparsers(dest="command", required=True)
    nightly = commands.add_parser("nightly", help="ingest the catalogue, load the mart, refresh summaries")
    nightly.add_argument("--tables", required=True, help="folder of source tables ({name}.parquet)")
    nightly.add_argument("--root", required=True, help="folder for the published catalogue, mart and summaries")
    nightly.add_argument("--run-id", required=True, help="run name; a rerun with the same name resumes")
    report = commands.add_parser("report", help="run one report and write its rows")
    report.add_argument("name", help="module.report, for example sales.store_growth")
    report.add_argument("--tables", required=True, help="folder of source tables ({name}.parquet)")
    report.add_argument("--out", required=True, help="new folder for the report's rows")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "nightly":
        from martforge.plans.loads import nightly_refresh
        nightly_refresh(spark, args.tables, args.root, args.run_id).show(truncate=False)
    else:
        module, _, name = args.name.partition(".")
        job = getattr(importlib.import_module(f"martforge.plans.{module}"), f"{name}_job")
        write_table(job(spark, args.tables), args.out)


if __name__ == "__main__":
    main()
