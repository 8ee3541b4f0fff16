"""Find rescheduled order lines that may miss their promised date."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from slipwatch.catalog import get_query_catalog
from slipwatch.functions.rules import LEAD_DAYS
from slipwatch.jobs.workbook_runs import (
    UnreadableExportError,
    run_workbook_days,
    run_workbook_pair,
)
from slipwatch.operators.messages import NoticeSettings
from slipwatch.schema import TABLE_SCHEMAS
from slipwatch.session import get_session, create_local_df
from slipwatch.sources.folders import read_workbook_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("slipwatch").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, FileNotFoundError, UnreadableExportError) as exc:
        raise SystemExit(str(exc)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slipwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query or job over a folder of input tables"
    )
    run_parser.add_argument(
        "name",
        choices=get_query_catalog(),
        metavar="NAME",
        help="a name shown by 'list'",
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder, not the screen"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="such as lead_days=12, run_date=2024-03-18 or output_dir=/srv/notices",
    )
    run_parser.set_defaults(command=_run_query)

    notice_parser = argparse.ArgumentParser(add_help=False)
    notice_parser.add_argument(
        "--output", required=True, help="the job's folder; keep it between runs"
    )
    notice_parser.add_argument(
        "--sender", required=True, help="the address in the From field"
    )
    notice_parser.add_argument(
        "--recipients", required=True, help="addresses joined by ', '"
    )
    notice_parser.add_argument(
        "--sheet", type=_sheet, default=0, help="a tab's position from 0, or name"
    )
    notice_parser.add_argument("--lead-days", type=int, default=LEAD_DAYS)

    compare_parser = subparsers.add_parser(
        "compare", parents=[notice_parser], help="run the job for one export"
    )
    compare_parser.add_argument(
        "current", help="today's workbook, or a folder of today's workbooks"
    )
    compare_parser.add_argument(
        "--previous", help="yesterday's; by default the stored baseline"
    )
    compare_parser.add_argument("--date", type=date.fromisoformat, default=date.today())
    compare_parser.set_defaults(command=_run_compare)

    catch_up_parser = subparsers.add_parser(
        "catch-up", parents=[notice_parser], help="run it for all new days"
    )
    catch_up_parser.add_argument(
        "folder", help="workbooks whose paths hold their day as yyyy-MM-dd"
    )
    catch_up_parser.set_defaults(command=_run_catch_up)
    return parser


def _list_queries(options: argparse.Namespace) -> None:
    for name, function in get_query_catalog().items():
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    function = get_query_catalog()[options.name]
    _, _, *extra_parameters = inspect.signature(function).parameters.values()
    parameters = {parameter.name: parameter for parameter in extra_parameters}
    kwargs = {"run_date": date.today()} if "run_date" in parameters else {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(
                f"{options.name} has no parameter {name}; it has {list(parameters)}"
            )
        kwargs[name] = _parse_parameter(raw_value, parameters[name])
    result = function(get_session(), options.data, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _run_compare(options: argparse.Namespace) -> None:
    spark = get_session()
    previous_files = (
        read_workbook_folder(spark, options.previous) if options.previous else None
    )
    messages = run_workbook_pair(
        previous_files,
        read_workbook_folder(spark, options.current),
        _build_mailing_list(spark, options),
        options.date,
        options.output,
        NoticeSettings(lead_days=options.lead_days),
        options.sheet,
    )
    messages.select("subject", "page", "line_count", "to_header").orderBy("page").show(
        truncate=60
    )


def _run_catch_up(options: argparse.Namespace) -> None:
    spark = get_session()
    reports = run_workbook_days(
        read_workbook_folder(spark, options.folder),
        _build_mailing_list(spark, options),
        options.output,
        NoticeSettings(lead_days=options.lead_days),
        options.sheet,
    )
    row_counts = reports.groupBy("snapshot_date", "baseline_date").count()
    row_counts.orderBy("snapshot_date", ascending=False).show()


def _build_mailing_list(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rows = [(1, options.sender, options.recipients)]
    return create_local_df(spark, rows, TABLE_SCHEMAS["mailing_lists"])


def _sheet(text: str) -> int | str:
    return int(text) if text.isdecimal() else text


def _parse_parameter(text: str, parameter: inspect.Parameter) -> object:
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        str | None: str,
        int | str: _sheet,
    }
    try:
        return parsers[parameter.annotation](text)
    except (KeyError, ValueError):
        raise SystemExit(f"Cannot set {parameter.name} to {text!r}") from None
