"""Command-line interface: ``python -m tallystick JOB --input FOLDER [--output FOLDER] [options]``.

Every public function in the plan modules is exposed as a job, with its parameters as command-line options.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallystick.plans import (
    audit,
    breaks,
    estimates,
    intake,
    ledger,
    monitors,
    predictions,
    reconciliation,
    reports,
    services,
)
from tallystick.schemas import INPUT_TABLE_SCHEMAS
from tallystick.session import build_session
from tallystick.sources.inputs import LOCATION_SETTING
from tallystick.sources.message_log import FileLog, KafkaLog
from tallystick.sources.tables import save_version
from tallystick.streaming.runner import Pace

JOB_MODULES = (
    services,
    intake,
    ledger,
    audit,
    reconciliation,
    breaks,
    reports,
    monitors,
    estimates,
    predictions,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


_KEY_VALUE_ARG_OPTIONS = {"type": _setting, "action": "append", "default": []}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the command-line options for one job parameter. Some parameters can only be set from Python."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "output_dir":
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for the job's tables",
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--interval", help="keep running, with a batch every e.g. '10 seconds'"
        )
        parser.add_argument(
            "--rows-per-batch",
            type=int,
            help="batch size of a job that needs its rows in order",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="batch size, for each input, of any other job",
        )
        parser.add_argument(
            "--skip-late",
            action="store_true",
            help="set late rows aside instead of failing",
        )
    elif parameter.name in ("log", "target"):
        source_group = parser.add_mutually_exclusive_group()
        if parameter.name == "log":
            source_group.add_argument(
                "--log",
                nargs="+",
                metavar="FOLDER",
                help="read the messages in these folders",
            )
        source_group.add_argument(
            "--kafka", metavar="SERVERS", help="exchange messages through Kafka"
        )
        parser.add_argument(
            "--kafka-option",
            **_KEY_VALUE_ARG_OPTIONS,
            metavar="NAME=VALUE",
            help="an option of the connector",
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, int | float | str):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallystick", description="Run a trade-lifecycle job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder with the input tables",
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="save the result instead of previewing it",
        )
        subparser.add_argument(
            "--table",
            **_KEY_VALUE_ARG_OPTIONS,
            metavar="NAME=PATH",
            help="take one input table from elsewhere",
        )
        subparser.add_argument(
            "--conf",
            **_KEY_VALUE_ARG_OPTIONS,
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if not dict(options["table"]).keys() <= INPUT_TABLE_SCHEMAS.keys():
        parser.error(f"--table takes one of {', '.join(INPUT_TABLE_SCHEMAS)}")
    trigger_options = {
        field.name: options.get(field.name) for field in dataclasses.fields(Pace)
    }
    options["pace"] = Pace(
        **{name: value for name, value in trigger_options.items() if value is not None}
    )
    if options.get("log"):
        options["log"] = FileLog(*options["log"])
    elif options.get("kafka"):
        options["log"] = options["target"] = KafkaLog(
            options["kafka"], dict(options["kafka_option"])
        )
    location_conf = {
        LOCATION_SETTING.format(table=table): path for table, path in options["table"]
    }
    options["spark"] = build_session(dict(options["conf"]) | location_conf)

    job = jobs()[options["job"]]
    result_df = job(
        **{
            name: options[name]
            for name in inspect.signature(job).parameters
            if name in options
        }
    )
    if options["save_result"]:
        save_version(result_df, options["save_result"])
    else:
        result_df.show(truncate=40)
