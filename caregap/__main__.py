"""CLI entry point: ``python -m caregap run|tier|query|list``. Also works with ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from caregap.catalog import get_builtin_queries
from caregap.errors import InputError
from caregap.jobs.imports import assign_tiers_to_imported_rates
from caregap.jobs.runner import Run
from caregap.jobs.stages import STAGES
from caregap.session import build_session
from caregap.settings import Settings
from caregap.sources.outputs import Kind, Outputs


def _run(args: argparse.Namespace) -> None:
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    run = Run(
        build_session(), args.input_folder, args.output_folder, settings, args.state
    )
    if args.stage:
        run.run_stage(args.stage)
    elif args.resume:
        run.resume()
    else:
        run.start()


def _tier(args: argparse.Namespace) -> None:
    settings = Settings(min_pop_65p=args.min_pop_65p, code_width=args.code_width)
    assign_tiers_to_imported_rates(
        args.rates, Outputs(build_session(), args.output_folder), settings
    )


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session()
    query = get_builtin_queries()[args.name]
    folders = [args.input_folder]
    if "output_folder" in inspect.signature(query).parameters:
        folders.append(args.output_folder)
    Outputs(spark, args.output_folder).write_table(
        Kind.ANSWER, args.name, query(spark, *folders)
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_builtin_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _add_tier_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-pop-65p",
        type=int,
        default=Settings.min_pop_65p,
        help="fewest residents aged 65+ that a ranked county has (default: %(default)s)",
    )
    parser.add_argument(
        "--code-width",
        type=int,
        default=Settings.code_width,
        help="digits of a county code, for restoring lost zeros (default: %(default)s)",
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--state", help="run for this state alone, for example TX")
    parser.add_argument(
        "--vintage",
        type=int,
        default=Settings.vintage,
        help="year of the population estimates (default: %(default)s)",
    )
    parser.add_argument(
        "--keep-key-letters",
        action="store_true",
        help="keep the letters of certification numbers",
    )
    parser.add_argument(
        "--offline",
        action="store_true",
        help="use the stored ZIP cache and no lookup responses",
    )
    parser.add_argument(
        "--reuse-cache",
        action="store_true",
        help="use the stored ZIP cache beside the responses",
    )
    parser.add_argument(
        "--override-patterns",
        action="store_true",
        help="read the address of a ZIP correction as a regular expression",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    mode_group.add_argument(
        "--stage", choices=[stage.name for stage in STAGES], help="run one stage"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caregap",
        description="Tier counties by care providers per older resident.",
    )
    subparsers = parser.add_subparsers(required=True)
    run_parser = subparsers.add_parser(
        "run", help="publish all datasets, reports and chart tables"
    )
    run_parser.set_defaults(command=_run)
    _add_run_options(run_parser)
    _add_tier_options(run_parser)
    tier_parser = subparsers.add_parser(
        "tier", help="tier the counties of a CSV table of rates"
    )
    tier_parser.set_defaults(command=_tier)
    tier_parser.add_argument(
        "rates", help="CSV file or folder, laid out like supply_demand_rates"
    )
    tier_parser.add_argument("output_folder", help="folder to write to")
    _add_tier_options(tier_parser)
    query_parser = subparsers.add_parser(
        "query", help="store the answer to one ready-made query"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="see 'list'"
    )
    for subparser in (run_parser, query_parser):
        subparser.add_argument(
            "input_folder", help="folder that holds the input tables"
        )
        subparser.add_argument("output_folder", help="folder to write to")
    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caregap").setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
