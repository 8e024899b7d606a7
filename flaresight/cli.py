"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

import flaresight
from flaresight.jobs import (
    all_steps,
    flare_models,
    flares,
    ledger,
    matching,
    merges,
    month_models,
    posts,
)
from flaresight.jobs.result import JobResult
from flaresight.operators.validation import BadInputError
from flaresight.queries.catalog import all_queries
from flaresight.session import build_session
from flaresight.sources.folders import require_new_path
from flaresight.sources.tables import write_table
from flaresight.streaming import jobs as streams

MAX_DISPLAY_ROWS = 50


def query(spark: SparkSession, name: str, data: str, output: str = "") -> JobResult:
    """Run a named query on a data folder, show its first rows, and optionally write the result."""
    if output:
        require_new_path(spark, output)
    result_df = all_queries()[name](spark, data)
    if output:
        result_df = write_table(result_df, output)
    return JobResult(result_df, {name: result_df})


COMMANDS = (
    all_steps.run_all_steps,
    flare_models.classify_flares,
    posts.extract_posts,
    matching.match_flares,
    month_models.month_bagging,
    flare_models.tune_logistic,
    month_models.month_svm,
    flares.scan_cells,
    flares.label_workbooks,
    flares.check_catalogue_rows,
    flares.export_labels,
    posts.download_pages,
    posts.queue_unsettled_urls,
    posts.merge_scrapes,
    posts.date_posts,
    matching.count_catalogue_matches,
    matching.query_flares,
    month_models.load_matches,
    month_models.write_training_set,
    flare_models.train_on_reviews,
    flare_models.score_catalogue,
    flare_models.export_flare_model,
    merges.merge_flares,
    merges.merge_links,
    merges.merge_posts,
    ledger.update_match_ledger,
    streams.stream_labels,
    streams.stream_posts,
    streams.stream_daily_counts,
    streams.stream_link_queue,
    streams.stream_fetch_waits,
    streams.stream_matches,
    streams.stream_predictions,
    query,
)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        if job is query and parameter.name == "name":
            parser.add_argument(
                "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=parameter.annotation, required=True)
        else:
            default = parameter.default
            help_text = "default: %(default)s" if default else None
            parser.add_argument(
                flag, type=parameter.annotation, default=default, help=help_text
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="flaresight", description=flaresight.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in COMMANDS:
        doc = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its reports, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    try:
        result = job(build_session(f"flaresight {job.__name__}"), **options)
    except (BadInputError, FileExistsError, FileNotFoundError) as error:
        print(f"flaresight: {error}", file=sys.stderr)
        return 1
    for title, report in (result.reports if result else {}).items():
        print(title)
        report.show(MAX_DISPLAY_ROWS, truncate=80)
    return 0
