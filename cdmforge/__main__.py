"""Command line: run a release, or one job, over a folder of feeds.

    python -m cdmforge release --feeds DIR --root DIR [--previous DIR] [--name NAME]
                                     [--run-ts "YYYY-MM-DD HH:MM:SS"] [--cutoff YYYY-MM-DD]
                                     [--database NAME] [--history DIR]
    python -m cdmforge job NAME --feeds DIR --out DIR
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cdmforge import jobs
from cdmforge.config import ReleaseParams
from cdmforge.plans.release import run_release


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="cdmforge")
    sub = ap.add_subparsers(dest="command", required=True)
    rel = sub.add_parser("release", help="run a whole release and print its manifest")
    rel.add_argument("--feeds", required=True)
    rel.add_argument("--root", required=True)
    rel.add_argument("--previous")
    rel.add_argument("--published")
    rel.add_argument("--database", help="catalog database in which users query the published tables")
    rel.add_argument("--history", help="folder of the log of releases")
    rel.add_argument("--name", default=ReleaseParams().release_name)
    rel.add_argument("--run-ts", default=ReleaseParams().run_ts)
    rel.add_argument("--cutoff", default=ReleaseParams().cutoff.isoformat())
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--feeds", required=True)
    job.add_argument("--out", required=True)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("cdmforge").getOrCreate()
    if args.command == "release":
        cutoff = dt.date.fromisoformat(args.cutoff)
        params = ReleaseParams(release_name=args.name, run_ts=args.run_ts, cutoff=cutoff,
                               run_date=dt.date.fromisoformat(args.run_ts[:10]),
                               birth_year_cutoff=cutoff.year)
        run_release(spark, args.feeds, args.root, params, args.previous,
                    args.published, args.database, args.history).show(truncate=False)
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or not callable(fn):
            raise SystemExit(f"unknown job {args.name!r}")
        fn(spark, args.feeds).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
