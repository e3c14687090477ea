"""Run any job from the command line: ``python -m tillwise JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from tillwise.plans import discover_jobs
from tillwise.session import build_session
from tillwise.sources.scratch import scratch_scope

Jobs = Mapping[str, Callable]


def _scalar_type(hint: Any) -> type:
    """Unwrap an optional or sequence type hint to its scalar type."""
    return _scalar_type(get_args(hint)[0]) if get_args(hint) else hint


def _get_defaults(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_options(
    parser: argparse.ArgumentParser,
    target: Any,
    defaults: Mapping[str, Any],
    prefix: str = "",
) -> None:
    """Add a CLI option for each parameter, expanding dataclasses into one option per field."""
    hints = get_type_hints(target)
    for name, default in defaults.items():
        flag = f"--{prefix}{name}".replace("_", "-")
        if dataclasses.is_dataclass(default):
            _add_options(parser, type(default), vars(default), f"{prefix}{name}_")
        elif hints[name] is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            required = default is inspect.Parameter.empty
            parser.add_argument(
                flag,
                type=_scalar_type(hints[name]),
                nargs="+" if get_origin(hints[name]) is Sequence else None,
                default=default,
                required=required,
                help=None if required else "default: %(default)r",
            )


def _build_job_kwargs(
    options: Mapping[str, Any], defaults: Mapping[str, Any], prefix: str = ""
) -> dict:
    """Build the job's keyword arguments from parsed options, reconstructing any dataclasses."""
    return {
        name: (
            type(default)(
                **_build_job_kwargs(options, vars(default), f"{prefix}{name}_")
            )
            if dataclasses.is_dataclass(default)
            else options[f"{prefix}{name}"]
        )
        for name, default in defaults.items()
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        _add_options(subparser, job, _get_defaults(job))
    return parser


def _run_job(job: Callable, options: argparse.Namespace) -> None:
    spark = build_session()
    with scratch_scope(spark):
        result = job(
            spark,
            options.data_dir,
            **_build_job_kwargs(vars(options), _get_defaults(job)),
        )
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(truncate=40)


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    jobs = jobs or discover_jobs()
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    try:
        _run_job(jobs[options.job], options)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
