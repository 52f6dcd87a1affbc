"""Command-line interface to list jobs, run a job, or locate an output table's files."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args, get_type_hints

from gridtide.catalog import JOBS_BY_AREA, JOBS, Job
from gridtide.session import build_session
from gridtide.sinks.tables import Table
from gridtide.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command; see ``--help``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)

    if args.command == "list":
        _list_jobs()
    elif args.command == "files":
        table = Table(build_session(args.master, dict(args.conf)), args.table)
        print(
            *(table.superseded_folders() if args.superseded else table.folders()),
            sep="\n",
        )
    else:
        try:
            options = parse_job_options(JOBS[args.job], dict(args.set))
        except ValueError as error:
            parser.error(str(error))
        try:
            _run(args, options)
        except FileNotFoundError as error:
            parser.exit(1, f"{parser.prog}: error: {error}\n")


def parse_job_options(job: Job, raw_options: dict[str, str]) -> dict[str, Any]:
    """A job's keyword arguments from texts such as ``weeks=26`` or ``terms.auction_cost=20``."""
    option_types = _get_option_types(job)
    options: dict[str, Any] = {}
    for name, text in raw_options.items():
        if name not in option_types:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(option_types) or 'none'}"
            )
        value = _convert_option_value(text, option_types[name])
        parameter, _, field = name.partition(".")
        if field:
            settings = options.get(
                parameter, inspect.signature(job).parameters[parameter].default
            )
            value = dataclasses.replace(settings, **{field: value})
        options[parameter] = value
    return options


def _run(args: argparse.Namespace, options: dict[str, Any]) -> None:
    job = JOBS[args.job]
    spark = build_session(args.master, dict(args.conf))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output
    result = job(spark, args.input, **options)

    workspace = Workspace(spark, args.input, args.output)
    if args.save:
        name = f"results/{args.job}"
        target = workspace.export(name) if args.save == "csv" else workspace.table(name)
        result = target.replace(result)
        print("saved to", target.path)
    result.show(args.show, truncate=False)


def _list_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(f"\n{area}")
        for name, job in jobs.items():
            summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
            print(f"  {name:32}{summary}")
            if options := _get_option_types(job):
                print(f"  {'':32}options: {', '.join(options)}")


def _get_option_types(job: Job) -> dict[str, Any]:
    types = {}
    for name, param_type in get_type_hints(job).items():
        if dataclasses.is_dataclass(param_type):
            types |= {
                f"{name}.{field}": field_type
                for field, field_type in get_type_hints(param_type).items()
            }
        elif name not in ("spark", "input_dir", "output_dir", "return"):
            types[name] = param_type
    return types


def _convert_option_value(text: str, kind: Any) -> Any:
    kind = (get_args(kind) or [kind])[0]
    if kind is bool:
        if text not in ("true", "false"):
            raise ValueError(f"expected true or false, not {text}")
        return text == "true"
    if kind is datetime:
        ts = datetime.fromisoformat(text)
        return (
            ts.astimezone(timezone.utc)
            if ts.tzinfo
            else ts.replace(tzinfo=timezone.utc)
        )
    return date.fromisoformat(text) if kind is date else kind(text)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    common.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    parser = argparse.ArgumentParser(
        prog="gridtide", description="Electricity-market analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and their options")

    run_cmd = commands.add_parser("run", parents=[common], help="run a job")
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument("--input", required=True, help="the folder of landed tables")
    run_cmd.add_argument(
        "--output",
        help="the folder for written tables; by default a new one in the shared folder",
    )
    run_cmd.add_argument("--set", help="an option of the job", **key_value_kwargs)
    run_cmd.add_argument(
        "--save",
        choices=["parquet", "csv"],
        help="also write the returned rows to the output folder",
    )
    run_cmd.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    files_cmd = commands.add_parser(
        "files",
        parents=[common],
        help="print the folders that hold a table's current rows",
    )
    files_cmd.add_argument(
        "table", help="the table's path, such as OUTPUT/daily_summary"
    )
    files_cmd.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders no longer in use instead",
    )
    return parser
