"""Command-line interface: ``leadline list`` and ``leadline run <job> --input <folder> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from leadline.catalog import JOBS
from leadline.session import build_session
from leadline.sources.tables import SourceError
from leadline.sources.versions import replace_table
from leadline.timeline.formulas import FormulaError
from leadline.timeline.graph import StageGraphError
from leadline.timeline.rules import RULE_SETS

# Job-specific options, as a mapping from job parameter name to CLI flag.
_JOB_OPTIONS = {
    "data_dir": "--input",
    "catalog": "--catalog",
    "sheet_dir": "--sheets",
    "stage_file": "--stage-file",
    "edits_file": "--edits-file",
    "rules_file": "--rules-file",
    "layout_file": "--layout-file",
    "first_date": "--first-date",
    "cut_off": "--cut-off",
    "rules": "--rules",
    "inbox": "--inbox",
    "run_id": "--run-id",
    "resume": "--resume",
    "export": "--export",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    job_params = inspect.signature(JOBS[args.job]).parameters
    for name, flag in _JOB_OPTIONS.items():
        if getattr(args, name) and name not in job_params:
            parser.error(f"{args.job} does not take {flag}")
        if (
            not getattr(args, name)
            and name in job_params
            and job_params[name].default is inspect.Parameter.empty
        ):
            parser.error(f"{args.job} needs {flag}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadline").setLevel(logging.INFO)
    options = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    try:
        result = JOBS[args.job](build_session(args.master), **options)
    except (SourceError, StageGraphError, FormulaError) as error:
        parser.exit(1, f"leadline: {error}\n")
    if args.output_dir and "output_dir" not in job_params:
        result = replace_table(result, f"{args.output_dir}/{args.job}")
    if args.show:
        result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadline", description="Purchase-order delivery tracking on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--input", dest="data_dir", help="folder of source tables")
    run.add_argument(
        "--catalog",
        help="catalog namespace of the source tables, such as warehouse.purchasing",
    )
    run.add_argument(
        "--sheets",
        dest="sheet_dir",
        help="folder of exported tracker and mapping sheets",
    )
    run.add_argument(
        "--output",
        dest="output_dir",
        help="folder for the results; without it nothing is kept",
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-MM-dd; default: today",
    )
    run.add_argument(
        "--stage-file",
        help="TOML, JSON or Parquet workflow to use in place of the stage_config table",
    )
    run.add_argument(
        "--edits-file",
        help="JSON or TOML rules that edit the report after those of the overrides sheet",
    )
    run.add_argument(
        "--rules-file",
        help="JSON or TOML rules for the daily run, in place of the overrides sheet",
    )
    run.add_argument(
        "--layout-file",
        help="TOML file that says what the exported sheets call their columns",
    )
    run.add_argument(
        "--first-date",
        type=date.fromisoformat,
        help="where a backfill up to the run date starts",
    )
    run.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        help="the past day whose projections a backtest judges",
    )
    run.add_argument(
        "--run-id", help="what names a document run, in place of its date and work list"
    )
    run.add_argument(
        "--export",
        action="store_true",
        help="let the daily run also write the whole report as CSV",
    )
    run.add_argument(
        "--rules",
        choices=RULE_SETS,
        help="the rule set for stage_timeline_from_formulas",
    )
    run.add_argument(
        "--inbox", help="for stream_ jobs: the folder in which new Parquet files arrive"
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="reuse the finished steps of a stopped daily run",
    )
    run.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    run.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print; default: 10",
    )
    return parser
