"""Catalog of the queries and jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slipwatch.jobs import backfill, ingest, line_tables, notices, resume, workbook_runs
from slipwatch.models import lead_time, reschedule, unusual_days
from slipwatch.plans import (
    comparison,
    daily_report,
    estimates,
    export_checks,
    input_checks,
    line_history,
    notice_history,
    rule_checks,
)
from slipwatch.streaming import line_streams, notice_stream, workbook_streams

_MODULES = (
    notices,
    workbook_runs,
    backfill,
    daily_report,
    comparison,
    rule_checks,
    notice_history,
    ingest,
    resume,
    input_checks,
    export_checks,
    line_tables,
    line_history,
    estimates,
    notice_stream,
    line_streams,
    workbook_streams,
    lead_time,
    reschedule,
    unusual_days,
)


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose signature starts with ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
