"""The `flatstar` CLI: build a warehouse, run a job or query the cube."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flatstar.cube.queries import cube_adhoc_query
from flatstar.cube.requests import CubeRequest
from flatstar.cube.store import ATTRIBUTES
from flatstar.jobs import PACKAGES, all_jobs, get_package_jobs
from flatstar.plans.build import ALL_STEPS, STEPS, build_warehouse, control_totals
from flatstar.schemas import CITY_STATUSES, REJECTS, STAGING, STAR_TABLES
from flatstar.session import create_session
from flatstar.star.dimensions import Geography
from flatstar.star.facts import EXACT_RULES, LOOSE_RULES
from flatstar.star.load import LoadOptions
from flatstar.star.model import MEASURES
from flatstar.streaming.feeds import StreamOptions

log = logging.getLogger(__name__)

LOOKUPS = {"loose": LOOSE_RULES, "exact": EXACT_RULES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on any failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flatstar").setLevel(logging.INFO)
    try:
        options.command(options)
    except Exception as error:
        log.error("%s", error, exc_info=options.debug)
        return 1
    return 0


def _build(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    statuses = (
        spark.read.schema(CITY_STATUSES.ddl).parquet(options.capitals)
        if options.capitals
        else None
    )
    load_options = LoadOptions(
        geography=Geography(statuses, options.country),
        rules=LOOKUPS[options.lookups],
        overwrite=options.overwrite,
        strict_months=options.strict_months,
        strict_widths=options.strict_widths,
        ignore_case=options.ignore_case,
    )
    warehouse = build_warehouse(
        spark,
        options.source,
        options.target,
        options.step,
        database=options.database,
        options=load_options,
    )
    control_totals(warehouse, (STAGING, REJECTS, *STAR_TABLES)).show(truncate=False)


def _list_jobs(options: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(f"{package}:")
        for name, job in get_package_jobs(package).items():
            parameters = list(inspect.signature(job).parameters)[2:]
            print(
                f"  {name}({', '.join(parameters)})\n      {inspect.getdoc(job).splitlines()[0]}"
            )


def _run_job(options: argparse.Namespace) -> None:
    parameters = {name: _value(text) for name, text in options.set}
    if "pace" in parameters:
        parameters["pace"] = StreamOptions(**parameters["pace"])
    if options.target:
        parameters["target"] = options.target
    _output_result(
        all_jobs()[options.job](_get_session(options), options.data, **parameters),
        options,
    )


def _query_cube(options: argparse.Namespace) -> None:
    filters: dict[str, list] = {}
    for attribute, text in options.where:
        filters.setdefault(attribute, []).append(
            text if ATTRIBUTES.get(attribute) == "string" else _value(text)
        )
    request = CubeRequest(options.by, dict(options.drill), filters, options.measures)
    _output_result(
        cube_adhoc_query(_get_session(options), options.data, options.target, request),
        options,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.options(header=True, escape='"').save(
            options.output, format=options.format
        )
    else:
        result.show(options.rows, truncate=False)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(options.master)


def _value(text: str) -> Any:
    """Parse `text` as JSON (e.g. a number, boolean or list), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flatstar", description="A warehouse for housing offers on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the submit command decides"
    )
    parser.add_argument(
        "--debug", action="store_true", help="show the traceback of an error"
    )
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser("build", help="load CSV exports into a star schema")
    build.set_defaults(command=_build)
    build.add_argument(
        "--source", help="a CSV file or a folder of them; needed for the import step"
    )
    build.add_argument("--target", required=True, help="the warehouse folder")
    build.add_argument(
        "--step",
        default=ALL_STEPS,
        help=f"{ALL_STEPS} (default), or one of {', '.join(STEPS)}",
    )
    build.add_argument(
        "--database", help="also register the tables in this catalog database"
    )
    build.add_argument(
        "--lookups",
        choices=LOOKUPS,
        default="loose",
        help="how offers are matched to members",
    )
    build.add_argument(
        "--capitals",
        help="a Parquet table of city statuses, in place of the built-in list",
    )
    build.add_argument("--country", default=Geography.country)
    build.add_argument(
        "--overwrite", action="store_true", help="replace a star that is already loaded"
    )
    build.add_argument(
        "--strict-months",
        action="store_true",
        help="fail if a month name can't be read",
    )
    build.add_argument(
        "--strict-widths",
        action="store_true",
        help="fail if a label is too long for its column",
    )
    build.add_argument(
        "--ignore-case",
        action="store_true",
        help="merge labels that differ only in case",
    )

    subparsers.add_parser(
        "jobs", help="list the jobs and their parameters"
    ).set_defaults(command=_list_jobs)

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="the folder of tables to read")
    io_parser.add_argument(
        "--target",
        help="the warehouse folder for the tables that are stored on the way",
    )
    io_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    io_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    io_parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    key_value_kwargs = {
        "nargs": "+",
        "action": "extend",
        "type": _parse_key_value,
        "default": [],
    }

    run = subparsers.add_parser("run", parents=[io_parser], help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--set", metavar="PARAMETER=VALUE", **key_value_kwargs)

    cube = subparsers.add_parser(
        "cube", parents=[io_parser], help="ask the stored cube"
    )
    cube.set_defaults(command=_query_cube)
    cube.add_argument("--by", nargs="+", default=(), metavar="ATTRIBUTE")
    cube.add_argument("--drill", metavar="HIERARCHY=LEVEL", **key_value_kwargs)
    cube.add_argument("--where", metavar="ATTRIBUTE=MEMBER", **key_value_kwargs)
    cube.add_argument("--measures", nargs="+", default=MEASURES, metavar="MEASURE")
    return parser
