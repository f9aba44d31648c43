"""Run the SLA job over a folder of ticket tables.

    python -m deskpulse <table folder> [--out <folder for CSV results>] [--cores N]
    python -m deskpulse --csv <CSV export or folder of them> [--out ...]

Loads and stages the export, profiles it, cleans it, verifies the result and
prints each result's row count; with --out, all audits and reports are written
as CSV folders into a new subfolder of it named after the Spark application.
"""

from __future__ import annotations

import argparse

from deskpulse.plans import pipeline
from deskpulse.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder holding incident_export.parquet, or CSV exports with --csv")
    parser.add_argument("--csv", action="store_true", help="read the ticket export from CSV files")
    parser.add_argument("--out", help="folder for the CSV results")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    run = pipeline.run_csv_pipeline if args.csv else pipeline.run_pipeline
    results = run(spark, args.folder)
    for name, result in results.items():
        print(f"{name}\t{result.count()}")
    if args.out:
        run_folder = f"{args.out.rstrip('/')}/{spark.sparkContext.applicationId}"
        for name, path in pipeline.save_results(results, run_folder).items():
            print(f"wrote {name} -> {path}")
    spark.stop()


if __name__ == "__main__":
    main()
