"""Command-line interface: ``python -m giftferry`` with ``list``, ``run JOB`` or ``show JOB``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from giftferry.catalog import all_jobs
from giftferry.operators.quality import DataQualityError
from giftferry.plans.job import current_table
from giftferry.plans.manifest import Manifest
from giftferry.session import build_session
from giftferry.settings import RunOptions, Settings
from giftferry.sources.clustered import PREVIEW_ROWS, preview, rows_for_key
from giftferry.sources.schemas import SchemaError
from giftferry.sources.storage import join_path

log = logging.getLogger(__name__)


def _load_settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="giftferry", description="Migrate a legacy donor database into a CRM."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the jobs")
    run = commands.add_parser(
        "run", help="run one job and print the folder that it wrote"
    )
    run.add_argument(
        "job", choices=job_names, metavar="JOB", help="for example full_migration_run"
    )
    run.add_argument(
        "--source",
        required=True,
        help="folder with the input tables, or a .json map of their locations",
    )
    run.add_argument(
        "--output",
        required=True,
        help="folder in which each job has a folder of its own",
    )
    run.add_argument(
        "--settings",
        type=_load_settings_file,
        default=Settings(),
        help="JSON file with the site's settings",
    )
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time that counts as now, in ISO format",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on any finding instead of reporting it",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="streams: the most files to read in one micro-batch",
    )
    run.add_argument(
        "--poll-interval",
        help="streams: keep running and look for files this often, e.g. '1 minute'",
    )
    run.add_argument(
        "--foreign-keys",
        help="table of declared links, in place of the field dictionary's",
    )
    run.add_argument(
        "--earlier",
        help="cutover: the output folder of the earlier loads; the source is the final one",
    )
    run.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    show = commands.add_parser(
        "show", help="print the first rows of a job's stored table, or those of one key"
    )
    show.add_argument(
        "job", choices=job_names, metavar="JOB", help="for example ledger_line_trace"
    )
    show.add_argument(
        "--output", required=True, help="the folder that the job was run with"
    )
    show.add_argument(
        "--where",
        nargs=2,
        metavar=("COLUMN", "VALUE"),
        help="only the rows with this value",
    )
    show.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="by default all columns, from the first on",
    )
    show.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="the most rows to print"
    )
    return parser


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> None:
    options = RunOptions(
        output_dir=args.output,
        settings=replace(args.settings, as_of=args.as_of or args.settings.as_of),
        strict=args.strict,
        files_per_batch=args.files_per_batch,
        poll_interval=args.poll_interval,
        foreign_keys=args.foreign_keys,
        earlier_output=args.earlier,
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(join_path(args.output, "_scratch"))
    result = job(spark, args.source, options)
    if args.show:
        preview(result, result.columns, args.show).show(args.show, truncate=40)
    print(Manifest(spark, args.output).current(args.job))


def _show_output(spark: SparkSession, args: argparse.Namespace) -> None:
    df = current_table(spark, args.output, args.job)
    sort_columns = args.order_by or df.columns
    if missing_columns := {*sort_columns, *(args.where or ())[:1]} - set(df.columns):
        raise SchemaError(
            f"{args.job} has no column {', '.join(sorted(missing_columns))}, only {', '.join(df.columns)}"
        )
    filtered_df = rows_for_key(df, *args.where) if args.where else df
    # Fetch one extra row so that show() reports when the output is truncated.
    preview(filtered_df, sort_columns, args.rows + 1).show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    jobs = all_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("giftferry").setLevel(logging.INFO)
    try:
        if args.command == "run":
            _run_job(build_session(), jobs[args.job], args)
        else:
            _show_output(build_session(), args)
    except (DataQualityError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0
