"""Command-line interface: ``python -m termselect <job> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, struct, to_json

from termselect import queries
from termselect.operators.selection import DEFAULT_TOP_N
from termselect.plans import file_jobs
from termselect.plans.deliveries import DeliveryCounts
from termselect.plans.ingest import ingest_reviews
from termselect.plans.resumable import ResumableSelection
from termselect.session import get_or_create_session
from termselect.sources.results import FORMATS, write_results
from termselect.sources.tables import read_text_table
from termselect.streaming.counts import CategoryCounts
from termselect.streaming.feeds import read_line_stream


def _print_records(df: DataFrame) -> None:
    """Print one JSON object per row, fetching one partition at a time."""
    records = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (record,) in records.toLocalIterator():
        print(record)


def _write_or_print(
    df: DataFrame, args: argparse.Namespace, *sort_cols: Column | str
) -> None:
    if args.output:
        write_results(df, args.output, args.format, args.replace)
    else:
        _print_records(df.orderBy(*sort_cols) if sort_cols else df)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    file_jobs.run_term_report(
        spark, args.input, args.stopwords, args.output, args.top_n
    )


def _run_count(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = file_jobs.count_categories(spark, args.input, args.output)
    if not args.output:
        _print_records(counts.orderBy("category"))


def _run_select(spark: SparkSession, args: argparse.Namespace) -> None:
    term_lists = file_jobs.select_term_lists(
        spark, args.input, args.stopwords, args.stats, args.top_n
    )
    _write_or_print(term_lists, args, "category")


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_print(
        file_jobs.count_words(spark, args.input), args, desc("n_occurrences"), "word"
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_reviews(read_text_table(spark, args.data, "review_lines"), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    count_store = DeliveryCounts(
        spark, args.state, file_jobs.stop_list(spark, args.stopwords)
    )
    count_store.merge_files(args.input)
    if args.output:
        file_jobs.write_report_from_counts(
            count_store.counts(), args.output, args.top_n
        )


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ResumableSelection(spark, args.data, args.state, args.top_n)
    _write_or_print(job.run(), args, "category", "rank")


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = CategoryCounts(spark, args.state, args.output)
    stream = read_line_stream(
        spark, args.folder, maxFilesPerTrigger=args.files_per_batch
    )
    if args.once:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_print(queries.get_query_catalogue()[args.name](spark, args.data), args)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job's subcommand sets ``run`` to its handler."""
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "input", nargs="+", help="files, folders or patterns, as paths or URIs"
    )

    scoring_parser = argparse.ArgumentParser(add_help=False)
    scoring_parser.add_argument(
        "--stopwords", help="a file with one word per line (default: no list)"
    )
    top_n_kwargs = {
        "type": _positive_int,
        "default": DEFAULT_TOP_N,
        "help": "list length (%(default)s)",
    }
    scoring_parser.add_argument("--top-n", **top_n_kwargs)

    state_parser = argparse.ArgumentParser(add_help=False)
    state_parser.add_argument(
        "--state", required=True, help="the folder that is kept between runs"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", "--output-path", help="a folder to save to, else print"
    )
    output_parser.add_argument(
        "--format", choices=FORMATS, default="json", help="default: %(default)s"
    )
    output_parser.add_argument(
        "--replace", action="store_true", help="replace an earlier result"
    )

    parser = argparse.ArgumentParser(
        "termselect", description="Chi-square term selection."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_job(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_job(
        "report",
        _run_report,
        "turn JSON reviews into the term report",
        input_parser,
        scoring_parser,
    )
    report.add_argument(
        "--output", default="output.txt", help="the report file (%(default)s)"
    )

    count = add_job(
        "count", _run_count, "count JSON reviews per category", input_parser
    )
    count.add_argument("--output", help="a statistics file to write, else print")

    select = add_job(
        "select",
        _run_select,
        "select terms by saved statistics",
        input_parser,
        scoring_parser,
        output_parser,
    )
    select.add_argument("--stats", required=True, help="the statistics file")

    add_job(
        "word-count",
        _run_word_count,
        "count the words of plain text",
        input_parser,
        output_parser,
    )

    merge = add_job(
        "merge",
        _merge,
        "add new files to stored counts",
        input_parser,
        scoring_parser,
        state_parser,
    )
    merge.add_argument("--output", help="a report file to write from the merged counts")

    watch = add_job(
        "watch", _run_watch, "keep statistics current as JSON files land", state_parser
    )
    watch.add_argument("folder", help="the folder in which the files land")
    watch.add_argument("--output", required=True, help="the statistics file")
    watch.add_argument(
        "--interval", default="1 minute", help="between batches (%(default)s)"
    )
    watch.add_argument(
        "--files-per-batch", type=_positive_int, default=1000, help="(%(default)s)"
    )
    watch.add_argument("--once", action="store_true", help="stop when no file is left")

    ingest = add_job(
        "ingest", _run_ingest, "load review_lines into a typed table and a quarantine"
    )
    ingest.add_argument("--output", required=True, help="the folder for both outputs")

    resume = add_job(
        "resume",
        _run_resume,
        "select terms in stages that outlast a stop",
        state_parser,
        output_parser,
    )
    resume.add_argument("--top-n", **top_n_kwargs)

    query = add_job("query", _run_query, "run a named query", output_parser)
    query.add_argument(
        "name",
        choices=queries.get_query_catalogue(),
        metavar="name",
        help="%(choices)s",
    )

    for job_parser in (ingest, resume, query):
        job_parser.add_argument("data", help="the folder that holds the Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, logging progress to stderr and printing any results to stdout."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("termselect").setLevel(logging.INFO)
    args.run(get_or_create_session(), args)
