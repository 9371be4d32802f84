"""Command-line entry for the whole jobs.

    spark-submit tagatlas/cli.py top-tags RECORDS OUTPUT K --regions BOXES
    spark-submit tagatlas/cli.py top-tags-staged RECORDS COUNTS OUTPUT K --regions BOXES
    spark-submit tagatlas/cli.py word-count TEXT OUTPUT [--shards N]

RECORDS and TEXT are files or folders of text lines.  BOXES is a region
table: a headed CSV file (``.csv``) or a Parquet table with ``country_id``.
The top-tags jobs replace an earlier report at OUTPUT; the staged job's
COUNTS path and the word-count OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _regions(spark: SparkSession, path: str) -> DataFrame:
    from tagatlas.sources.regions import read_regions
    if path.endswith(".csv"):
        return read_regions(spark, path)
    return spark.read.parquet(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagatlas", description="Run a tagatlas job.")
    jobs = parser.add_subparsers(dest="job", required=True)
    one = jobs.add_parser("top-tags", help="K most used tags per country, one pass")
    one.add_argument("records")
    one.add_argument("output")
    one.add_argument("k", type=int)
    one.add_argument("--regions", required=True)
    staged = jobs.add_parser("top-tags-staged", help="K most used tags per country via a saved count table")
    staged.add_argument("records")
    staged.add_argument("counts")
    staged.add_argument("output")
    staged.add_argument("k", type=int)
    staged.add_argument("--regions", required=True)
    words = jobs.add_parser("word-count", help="word<TAB>count lines, one per distinct word")
    words.add_argument("text")
    words.add_argument("output")
    words.add_argument("--shards", type=int, default=None,
                       help="write this many files sorted by word, each word in one file")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    from tagatlas.session import build_session
    spark = spark or build_session(app_name=f"tagatlas-{args.job}")
    if args.job == "top-tags":
        from tagatlas.plans.line_queries import top_tags_job
        top_tags_job(spark, args.records, _regions(spark, args.regions), args.output, args.k)
    elif args.job == "top-tags-staged":
        from tagatlas.plans.line_queries import top_tags_staged_job
        top_tags_staged_job(spark, args.records, _regions(spark, args.regions), args.counts, args.output, args.k)
    else:
        from tagatlas.plans import text_queries
        from tagatlas.sources.text_files import read_lines
        if args.shards:
            text_queries.write_sharded_word_counts(read_lines(spark, args.text), args.output, args.shards)
        else:
            text_queries.write_word_counts(read_lines(spark, args.text), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
