"""Command-line entry, for ``spark-submit termweave/cli.py ...`` (with the
package on the Python path) or ``python -m termweave.cli ...``:

    build-index <input> <output> (--lexicon L | --stems T) [--shards N]
    build-daily-index <input> <output> (--lexicon L | --stems T)
    build-term-counts <input> <output> (--lexicon L | --stems T) [--stopwords S] [--shards N]
    index-from-term-counts <counts> <output> [--shards N]
    build-index-staged <input> <temp> <output> (--lexicon L | --stems T) [--stopwords S] [--shards N]
    validate-feed <input> <clean> <quarantine>
    quarantine-counts <counts> <quarantine>

Inputs are folders (or globs) of text files; every output folder must not
exist yet.  A stop-word path that cannot be read falls back to the 33 default
words with a warning."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from termweave.plans import jobs
from termweave.session import RECOMMENDED_CONF


def _add_stemming(job: argparse.ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--lexicon", help="Parquet table of headwords for the suffix rules")
    source.add_argument("--stems", help="Parquet table (term, stem) of another stemmer")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="termweave", description="Inverted-index jobs over feed text files.")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("build-index", help="first job: feed lines to 'term TAB postings'")
    a.add_argument("input")
    a.add_argument("output")
    _add_stemming(a)
    d = sub.add_parser("build-daily-index", help="first job by creation day, a folder for each day")
    d.add_argument("input")
    d.add_argument("output")
    _add_stemming(d)
    b1 = sub.add_parser("build-term-counts", help="second job, step 1: feed lines to saved term counts")
    b1.add_argument("input")
    b1.add_argument("output")
    _add_stemming(b1)
    b1.add_argument("--stopwords")
    b2 = sub.add_parser("index-from-term-counts", help="second job, step 2: saved counts to an index")
    b2.add_argument("counts")
    b2.add_argument("output")
    b = sub.add_parser("build-index-staged", help="second job: both steps through a temporary folder")
    b.add_argument("input")
    b.add_argument("temp")
    b.add_argument("output")
    _add_stemming(b)
    b.add_argument("--stopwords")
    for job in (a, b1, b2, b):
        job.add_argument("--shards", type=int, help="number of output files, each term in one of them")
    v = sub.add_parser("validate-feed", help="split feed lines into clean posts and quarantined rejects")
    v.add_argument("input")
    v.add_argument("clean")
    v.add_argument("quarantine")
    q = sub.add_parser("quarantine-counts", help="saved count lines an index build would drop, with reasons")
    q.add_argument("counts")
    q.add_argument("quarantine")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"termweave {args.command}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    if args.command == "build-index":
        jobs.run_build_index(spark, args.input, args.output, args.lexicon, args.stems, args.shards)
    elif args.command == "build-daily-index":
        jobs.run_build_daily_index(spark, args.input, args.output, args.lexicon, args.stems)
    elif args.command == "build-term-counts":
        jobs.run_build_term_counts(spark, args.input, args.output, args.lexicon, args.stopwords, None, args.stems, args.shards)
    elif args.command == "index-from-term-counts":
        jobs.run_index_from_term_counts(spark, args.counts, args.output, args.shards)
    elif args.command == "build-index-staged":
        jobs.run_build_index_staged(spark, args.input, args.temp, args.output, args.lexicon, args.stopwords, None, args.stems, args.shards)
    elif args.command == "validate-feed":
        jobs.run_validate_feed(spark, args.input, args.clean, args.quarantine)
    elif args.command == "quarantine-counts":
        jobs.run_quarantine_counts(spark, args.counts, args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())
