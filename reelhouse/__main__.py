"""Command line: build the warehouse or convert raw files.

    python -m reelhouse build  --tables DIR --out DIR [--no-imdb] [--no-tmdb]
                               [--min-total-ratings N] [--min-active-months N]
                               [--min-release-year YEAR] [--fresh] [--single-file]
    python -m reelhouse ingest --out DIR source=path [source=path ...]
"""

from __future__ import annotations

import argparse

from reelhouse.plans import ingest, jobs
from reelhouse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build and publish the warehouse from typed input tables")
    b.add_argument("--tables", required=True, help="folder with one <name>.parquet per input")
    b.add_argument("--out", required=True, help="output root of this build")
    b.add_argument("--no-imdb", action="store_true", help="skip the title-database enrichment")
    b.add_argument("--no-tmdb", action="store_true", help="skip the detail-document enrichment")
    b.add_argument("--min-total-ratings", type=int, default=jobs.Thresholds.min_total_ratings)
    b.add_argument("--min-active-months", type=int, default=jobs.Thresholds.min_active_months)
    b.add_argument("--min-release-year", type=int, default=None)
    b.add_argument("--fresh", action="store_true", help="rebuild every stage instead of resuming")
    b.add_argument("--single-file", action="store_true", help="export each final table as one delimited file")
    i = sub.add_parser("ingest", help="convert raw files into typed Parquet tables")
    i.add_argument("--out", required=True)
    i.add_argument("sources", nargs="+", help="source=path, e.g. ratings=raw/ratings.csv")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        stages = jobs.build_warehouse(
            spark,
            jobs.RawInputs.from_tables(spark, args.tables),
            args.out,
            jobs.Thresholds(args.min_total_ratings, args.min_active_months, args.min_release_year),
            with_imdb=not args.no_imdb,
            with_tmdb=not args.no_tmdb,
            resume=not args.fresh,
            single_file=args.single_file,
        )
        for stage in stages.values():
            for name, report in stage.reports.items():
                print(name, report.first().asDict())
    else:
        locations = dict(s.split("=", 1) for s in args.sources)
        ingest.ingest_raw(spark, locations, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
