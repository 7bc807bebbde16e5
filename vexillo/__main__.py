"""Command line: run a report, all reports or the ingest over delivered text files.

    python -m vexillo report circle_report /inbox/2026/*/*/*.txt /reports/circles
    python -m vexillo report largest_area_report /inbox/2026/*/*/*.txt /reports/se --set zone=2
    python -m vexillo all-reports /inbox/2026/*/*/*.txt /reports/2026
    python -m vexillo ingest /inbox/2026/*/*/*.txt /tables/records /tables/quarantine

Under spark-submit the session comes from the submission; run with plain
python, Spark starts locally. Output folders must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vexillo.plans import ingest, reports
from vexillo.sources import read_delivered_text


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m vexillo", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    one = sub.add_parser("report", help="write one report into a new folder")
    one.add_argument("report", choices=sorted(reports.REPORTS))
    one.add_argument("input", help="file, folder or glob of delivered comma-separated lines")
    one.add_argument("output", help="new folder for the report's tab-separated lines")
    one.add_argument("--single-file", action="store_true", help="write one part file (small reports)")
    one.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an integer report parameter: zone (largest_area_report), landmass (least_populous_report), k (bars_stripes_report)",
    )
    every = sub.add_parser("all-reports", help="write all twelve reports from one read")
    every.add_argument("input")
    every.add_argument("output_root", help="each report goes into <output_root>/<report>")
    every.add_argument("--single-file", action="store_true")
    typed = sub.add_parser("ingest", help="write typed records and the quarantine")
    typed.add_argument("input")
    typed.add_argument("records")
    typed.add_argument("quarantine")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    if spark is None:
        # spark-submit supplies the master; plain python starts a local one.
        spark = SparkSession.builder.appName("vexillo").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "report":
        params = {}
        for item in args.set:
            name, _, value = item.partition("=")
            params[name] = int(value)
        reports.run_report(spark, args.report, args.input, args.output, single_file=args.single_file, **params)
    elif args.command == "all-reports":
        reports.run_all_reports(spark, args.input, args.output_root, single_file=args.single_file)
    else:
        records, rejected = ingest.write_ingest(
            read_delivered_text(spark, args.input), args.records, args.quarantine, dedupe=False
        )
        print(f"records {records}, quarantined {rejected}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
