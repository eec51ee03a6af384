"""Run the curation job from the command line.

    python -m frostline TABLES_DIR OUT_DIR [--overwrite] [--master local[*]]

TABLES_DIR holds the landed parquet tables; OUT_DIR receives the curated, enriched
and published tables. With --csv, TABLES_DIR holds the files feed_a.csv, feed_b.csv and curve.csv
as the providers deliver them, and OUT_DIR also receives seven named text files. On a cluster, submit with spark-submit and leave --master out.
"""

from __future__ import annotations

import argparse

from frostline.feeds import FEEDS
from frostline.plans import jobs
from frostline.plans.provider_files import OUTPUTS, run_provider_files
from frostline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="frostline", description="curate, enrich and publish inspection feeds")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--csv", action="store_true", help="start from provider files and deliver text files")
    args = parser.parse_args(argv)
    spark = build_session(args.master, None if args.master is None else 8)
    if args.csv:
        files = {name: f"{args.tables_dir}/feed_{name.lower()}.csv" for name in FEEDS}
        run_provider_files(spark, files, f"{args.tables_dir}/curve.csv", f"{args.out_dir}/tables", args.out_dir, args.overwrite)
        print(f"delivered {', '.join(OUTPUTS)} to {args.out_dir}")
        return
    layout = jobs.run_landed(spark, args.tables_dir, args.out_dir, overwrite=args.overwrite)
    print(f"published {jobs.read_published(spark, layout).count()} rows to {layout.published}")


if __name__ == "__main__":
    main()
