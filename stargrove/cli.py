"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import SparkSession

from stargrove.catalog import all_queries
from stargrove.jobs.ingest import run_ingest
from stargrove.jobs.merges import prediction_store, review_store
from stargrove.jobs.series import STANDARD_SERIES, run_ladder, run_series
from stargrove.jobs.subsets import DEFAULT_SUBSET_SIZES, plan_subsets, write_subset
from stargrove.jobs.training import (
    BY_CONTENT,
    BY_POSITION,
    HASHED,
    VOCABULARY,
    Variant,
    run_training,
)
from stargrove.runtime.session import get_session
from stargrove.settings import (
    DEFAULT_SETTINGS,
    LARGE_SETTINGS,
    LEARNERS,
    SETTING_KEYS,
    SPARSE,
    Settings,
)
from stargrove.sources.reports import store_table
from stargrove.sources.review_lines import read_first_lines
from stargrove.streaming.live import LIVE_JOBS, LiveSource, follow

_SPLITS = {"content": BY_CONTENT, "position": BY_POSITION}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments print the usage and exit with code 1 before Spark starts."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stargrove").setLevel(logging.INFO)
    options.run(get_session(f"stargrove {options.command}"), options)


def _build_settings(defaults: Settings, options: argparse.Namespace) -> Settings:
    return replace(defaults.with_arguments(options.settings), learner=options.learner)


def _run_train_command(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _build_settings(options.variant.defaults, options)
    variant = replace(options.variant, split=_SPLITS[options.split])
    run_training(spark, options.input, options.output, settings, variant).to_frame(
        spark
    ).show()


def _run_ingest_command(spark: SparkSession, options: argparse.Namespace) -> None:
    print(f"{run_ingest(spark, options.input, options.output).count()} reviews stored")


def _run_series_command(spark: SparkSession, options: argparse.Namespace) -> None:
    runs = {
        name: _build_settings(defaults, options)
        for name, defaults in STANDARD_SERIES.items()
    }
    run_series(spark, options.input, options.output, runs, options.only).show()


def _run_subsets_command(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_first_lines(spark, options.input, max(options.sizes))
    for subset in plan_subsets(lines, options.sizes):
        print(write_subset(lines, subset, options.output))


def _run_ladder_command(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_first_lines(spark, options.input, max(options.sizes))
    run_ladder(
        lines, options.output, _build_settings(LARGE_SETTINGS, options), options.sizes
    ).show()


def _run_compact_command(spark: SparkSession, options: argparse.Namespace) -> None:
    for store_factory in (review_store, prediction_store):
        store_factory(spark, options.output).compact()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    source = LiveSource(spark, options.input, options.data_dir, options.batch_bytes)
    follow(options.job, source, options.output, options.once)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.query).parameters
    kwargs = {}
    if "output" in parameters:
        kwargs["output"] = options.output
    if "settings" in parameters:
        kwargs["settings"] = replace(
            parameters["settings"].default, learner=options.learner
        )
    store_table(
        options.query(spark, options.data_dir, **kwargs), options.output, "result"
    ).show()


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.exit(1, f"{self.format_usage()}error: {message}\n")


class _SettingsAction(argparse.Action):
    def __call__(self, parser, options, values, option_string=None) -> None:
        try:
            DEFAULT_SETTINGS.with_arguments(values)
        except ValueError as error:
            parser.error(str(error))
        options.settings = values


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="stargrove", description="Predict star ratings from review text."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_command(
        name: str, help_text: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="a JSON Lines file, folder or glob")
        subparser.add_argument("output", help="the folder for the results")
        subparser.set_defaults(**defaults)
        return subparser

    for name, variant, help_text in (
        ("train", HASHED, "compare a tree and a forest on hashed features"),
        (
            "train-vocabulary",
            VOCABULARY,
            "compare regressors and classifiers on a vocabulary",
        ),
    ):
        _add_training_arguments(
            add_job_command(name, help_text, run=_run_train_command, variant=variant),
            variant,
        )

    add_job_command(
        "ingest",
        "store the usable lines as a table and quarantine the others",
        run=_run_ingest_command,
    )
    series_parser = add_job_command(
        "series",
        "do the small and the large run, skipping finished ones",
        run=_run_series_command,
    )
    series_parser.add_argument(
        "--only", choices=STANDARD_SERIES, help="do just this run"
    )
    _add_settings_arguments(series_parser, SETTING_KEYS)
    for name, handler, help_text in (
        ("subsets", _run_subsets_command, "cut nested subsets of the first lines"),
        ("ladder", _run_ladder_command, "train on nested subsets of the first lines"),
    ):
        subparser = add_job_command(name, help_text, run=handler)
        subparser.add_argument(
            "--sizes",
            type=_parse_size,
            nargs="+",
            default=DEFAULT_SUBSET_SIZES,
            help="in lines",
        )
        if handler is _run_ladder_command:
            _add_settings_arguments(
                subparser, map("=".join, LARGE_SETTINGS.by_key().items())
            )

    compact_parser = subparsers.add_parser(
        "compact", help="fold the changes of merged tables together"
    )
    compact_parser.add_argument("output", help="the folder that the merges wrote to")
    compact_parser.set_defaults(run=_run_compact_command)
    _add_stream_arguments(
        subparsers.add_parser("stream", help="run a streaming job on arriving files")
    )
    _add_query_subcommands(
        subparsers.add_parser("query", help="run a named query on a folder of tables")
    )
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, usage_entries: Iterable[str]
) -> None:
    parser.usage = f"%(prog)s input output {' '.join(f'[{text}]' for text in usage_entries)} [options]"
    parser.add_argument(
        "settings",
        nargs="*",
        default=[],
        action=_SettingsAction,
        help=argparse.SUPPRESS,
    )
    _add_learner_option(parser)


def _add_training_arguments(parser: argparse.ArgumentParser, variant: Variant) -> None:
    _add_settings_arguments(parser, map("=".join, variant.defaults.by_key().items()))
    parser.add_argument(
        "--split",
        choices=_SPLITS,
        default="content",
        help="draw each line's side from its content (default) or with Spark's randomSplit",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=LIVE_JOBS)
    parser.add_argument(
        "input", help="the folder to watch: JSON Lines for ingest, else Parquet"
    )
    parser.add_argument("output", help="the folder for the results and the checkpoints")
    parser.add_argument(
        "--data-dir", default=".", help="where stop words and saved models lie"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after the files that are there"
    )
    parser.add_argument(
        "--batch-bytes", type=_parse_size, help="how much one batch takes in at most"
    )
    parser.set_defaults(run=_stream)


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="name", required=True)
    for name, query in all_queries().items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument(
            "output", help="the folder for the result and any other files"
        )
        subparser.set_defaults(run=_run_query_command, query=query)
        if "settings" in inspect.signature(query).parameters:
            _add_learner_option(subparser)


def _add_learner_option(parser: argparse.ArgumentParser) -> None:
    help_text = "what grows any trees (default: %(default)s)"
    parser.add_argument("--learner", choices=LEARNERS, default=SPARSE, help=help_text)


def _parse_size(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)
