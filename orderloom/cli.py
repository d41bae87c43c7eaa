"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from orderloom import plans, streaming
from orderloom.plans.sync.poll import take_recorded_work
from orderloom.session import build_session
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.erp import LiveErp
from orderloom.sources.landing import load_response_files
from orderloom.sources.store import write_table
from orderloom.streaming.runner import Pace

Job = Callable[..., DataFrame]

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[str] | None: {"nargs": "+"},
}


def jobs() -> dict[str, Job]:
    """Discover public functions whose parameters start with ``spark, data_dir``, keyed by name."""
    jobs_by_name = {
        job.__name__: job for job in (load_response_files, take_recorded_work)
    }
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to all those found by ``jobs``."""
    parser = argparse.ArgumentParser(prog="orderloom")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=True, help="the folder to publish to"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [option for option in parameters if option.kind is option.KEYWORD_ONLY]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.name == "settings":
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
            help="defaults to now; give that of a stopped run to finish it",
        )
        subparser.add_argument("--audit-user", default=DEFAULTS.audit_user)
        subparser.add_argument(
            "--manufactured", nargs="+", default=DEFAULTS.manufactured_categories
        )
        subparser.add_argument(
            "--warehouse-alias",
            nargs=2,
            action="append",
            metavar=("ERP_NAME", "PICKED_BY"),
            help="replaces the default aliases; may be repeated",
        )
    elif option.name == "erp":
        subparser.add_argument(
            "--transport",
            type=pkgutil.resolve_name,
            required=option.default is option.empty,
            help="module:function through which to call the live ERP",
        )
        subparser.add_argument(
            "--calls-per-second", type=float, default=LiveErp.calls_per_second
        )
        subparser.add_argument("--connections", type=int, default=LiveErp.connections)
    elif option.name == "pace":
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        subparser.add_argument("--files-per-batch", type=int)
    else:
        flag = "--" + option.name.replace("_", "-")
        common_kwargs = {
            "default": option.default,
            "required": option.default is option.empty,
        }
        subparser.add_argument(
            flag, **common_kwargs, **_ARGPARSE_KWARGS_BY_TYPE[option.annotation]
        )


def _get_option_value(name: str, args: argparse.Namespace) -> object:
    if name == "settings":
        aliases = tuple(map(tuple, args.warehouse_alias or DEFAULTS.warehouse_aliases))
        return Settings(
            args.run_time, args.audit_user, tuple(args.manufactured), aliases
        )
    if name == "erp":
        return args.transport and LiveErp(
            args.transport, args.calls_per_second, args.connections
        )
    if name == "pace":
        return Pace(args.every, args.files_per_batch)
    return getattr(args, name)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job and show its first rows, writing the result if the job takes no output path."""
    args = build_parser(offered).parse_args(argv)
    options = {
        option.name: _get_option_value(option.name, args)
        for option in _get_job_options(args.job)
    }
    spark = build_session()
    takes_output = len(inspect.signature(args.job).parameters) - len(options) == 3
    if takes_output:
        result = args.job(spark, args.input, args.output, **options)
    else:
        result = write_table(
            args.output, args.job.__name__, args.job(spark, args.input, **options)
        )
    result.show()
