"""Run any job from the command line, with its keyword arguments as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from haulmap import jobs
from haulmap.runtime.scratch import scratch_scope
from haulmap.runtime.session import RECOMMENDED_SETTINGS

REQUIRED_ARGUMENTS = {
    "data_dir": "the folder of input tables",
    "url": "the JDBC address of the database",
    "dump": "a Parquet table with geometry in extended well-known binary, as bytes or in hexadecimal",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the modules in ``haulmap.jobs``, keyed by name."""
    module_names = (
        f"{jobs.__name__}.{module.name}"
        for module in pkgutil.iter_modules(jobs.__path__)
        if not module.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then show its result or write it to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"haulmap {job_name}").config(
        map=RECOMMENDED_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    with scratch_scope(spark):
        result = discover_jobs()[job_name](spark, **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulmap", description="Supply-chain cost analysis over road networks."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the result, instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, help=REQUIRED_ARGUMENTS[parameter.name]
                )
                continue
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_options = _get_argument_options(parameter.annotation)
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    return parser


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing an option with this type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"type": json.loads if origin is Mapping else annotation}
