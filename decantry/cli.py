"""Run any job from the command line. Its keyword-only parameters are exposed as CLI options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from decantry.catalog import Job, all_jobs
from decantry.errors import MigrationError
from decantry.plans.migration.family import FamilyMapping
from decantry.session import build_session
from decantry.spec import Field

_PLAIN_TYPES = {"str": str, "str | None": str, "int": int, "float": float}
_JSON_TYPES = {
    "Sequence[str]": json.loads,
    "Sequence[int]": json.loads,
    "Sequence[TextRule]": json.loads,
    "Sequence[TextRule] | None": json.loads,
    "Mapping[str, Sequence]": json.loads,
    "Sequence[Field]": lambda text: [Field(**field) for field in json.loads(text)],
    "Mapping[str, str]": json.loads,
    "FamilyMapping": FamilyMapping.from_json,
}
_OPTION_HELP = {
    "out_dir": "where to write; by default a new folder under spark.checkpoint.dir",
    "work_dir": "the folder for extract files, intermediate tables and reports",
    "target_dir": "the folder of the target tables",
    "strict": "fail on faulty rows instead of reporting them",
    "plate_limit": "how many plates a vehicle may have; default: %(default)s",
    "fuel_rules": 'ordered rules as JSON, such as [["EV", ["ELEC", "BATTERY"], ["EV"]]]',
    "interval": 'keep running, with a batch this often, such as "1 minute"',
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="decantry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for param in inspect.signature(job).parameters.values():
        if param.kind is not param.KEYWORD_ONLY:
            continue
        if param.annotation == "bool":
            kwargs = {"action": "store_true"}
        elif param.annotation in _PLAIN_TYPES:
            help_text = None if param.default is None else "default: %(default)s"
            kwargs = {"type": _PLAIN_TYPES[param.annotation], "help": help_text}
        elif param.annotation in _JSON_TYPES:
            kwargs = {"type": _JSON_TYPES[param.annotation], "help": "as JSON"}
        else:
            continue
        if param.name in _OPTION_HELP:
            kwargs["help"] = _OPTION_HELP[param.name]
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}", default=param.default, **kwargs
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv``. Return exit code 0 on success or 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    job, num_rows, save_path = (options.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("decantry").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **options)
    except (MigrationError, FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"{job.__name__} failed: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(num_rows, truncate=False)
    return 0
