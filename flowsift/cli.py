"""Run a job from the command line: ``python -m flowsift JOB --data DIR [--output DIR] [--set KEY=VALUE]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules
from typing import Any

import yaml
from pyspark.sql import DataFrame

from flowsift import plans, streaming
from flowsift.errors import MissingInputError, MissingTargetError, UnknownModelError
from flowsift.runtime import build_session
from flowsift.sources.output import Output

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs exported through ``__all__`` by the modules in the job packages, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if name in getattr(module, "__all__", ())
    }


def get_default_options(job: Job) -> dict[str, Any]:
    """Return a job's options (its keyword-only parameters) and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def merge_options(
    defaults: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Return ``overrides`` with each nested mapping recursively merged into its default dataclass or mapping."""
    if unknown := sorted(overrides.keys() - defaults.keys()):
        raise ValueError(
            f"Unknown option {', '.join(unknown)}; known are: {', '.join(defaults) or 'none'}"
        )
    options = dict(overrides)
    for name, value in overrides.items():
        default = defaults[name]
        if is_dataclass(default):
            field_defaults = {
                field.name: getattr(default, field.name) for field in fields(default)
            }
            options[name] = replace(default, **merge_options(field_defaults, value))
        elif isinstance(default, Mapping):
            options[name] = {**default, **merge_options({**value, **default}, value)}
    return options


def read_options(config_file: str | None, overrides: Sequence[str]) -> dict[str, Any]:
    """Load a YAML or JSON config and apply overrides such as ``settings.cleaning.z_threshold=4``."""
    options = (
        yaml.safe_load(Path(config_file).read_text()) if config_file else None
    ) or {}
    for override in overrides:
        key_path, _, value = override.partition("=")
        *section_names, name = key_path.split(".")
        section = options
        for section_name in section_names:
            section = section.setdefault(section_name, {})
        section[name] = yaml.safe_load(value)
    return options


def _build_parser(
    jobs: Mapping[str, Job], program: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            epilog="job options:\n"
            + "\n".join(
                f"  {option} = {value!r}"
                for option, value in get_default_options(job).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--data", help="folder of the input tables")
        subparser.add_argument(
            "--output",
            help="folder for all output; without it the result is only shown",
        )
        subparser.add_argument(
            "--config", help="YAML or JSON file with data, output and job options"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="set one job option",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a network-flow job and return the exit code."""
    return run_command(
        discover_jobs(),
        "flowsift",
        "Spark jobs for a network-flow classifier.",
        arguments,
    )


def run_command(
    jobs: Mapping[str, Job],
    program: str,
    description: str,
    arguments: Sequence[str] | None,
) -> int:
    """Run the selected job, write its ``result`` table if an output directory is set, and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsift").setLevel(logging.INFO)
    parser = _build_parser(jobs, program, description)
    args = parser.parse_args(arguments)
    job = jobs[args.job]
    overrides = read_options(args.config, args.set)
    config_dirs = {name: overrides.pop(name, None) for name in ("data", "output")}
    data_dir = args.data or config_dirs["data"]
    output_dir = args.output or config_dirs["output"]
    if not data_dir:
        parser.error("name the input folder with --data or in the configuration")
    try:
        options = merge_options(get_default_options(job), overrides)
    except ValueError as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir

    spark = build_session(f"flowsift {args.job}")
    try:
        result = job(spark, data_dir, **options)
    except (MissingInputError, MissingTargetError, UnknownModelError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    (
        Output(spark, output_dir).write_table("result", result)
        if output_dir
        else result
    ).show()
    return 0
