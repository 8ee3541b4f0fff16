"""Filter, sort and render the late-change report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    date_format,
    element_at,
    expr,
    size,
    sort_array,
    struct,
)

from slipwatch.functions import html
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk, is_rescheduled
from slipwatch.operators.calendar import RUN_KEY, RUN_SCHEMA, Comparison
from slipwatch.operators.diff import (
    change_pairs,
    filter_compared_exports,
    history_pairs,
)
from slipwatch.operators.partitioning import apply_with_shared_shuffle
from slipwatch.operators.ranking import add_row_numbers
from slipwatch.schema import ORDER_LINE_ROLES, ColumnRoles
from slipwatch.session import checkpoint
from slipwatch.sizing import small_shuffle_tasks

# Report columns in display order, mapped to the headers used by the sales team.
REPORT_LABELS = {
    "sales_id": "業務編號",
    "order_date": "訂單日期",
    "order_no": "訂單號碼",
    "line_no": "項次",
    "promised_date": "約定交貨日",
    "scheduled_date_old": "原排定交貨日",
    "scheduled_date_new": "新排定交貨日",
    "offline_date_new": "預計下機日",
}

DATED_REPORT_SCHEMA = (
    f"{RUN_SCHEMA}, row_no bigint, sales_id string, order_date timestamp_ntz, order_no string, "
    "line_no bigint, promised_date timestamp_ntz, scheduled_date_old timestamp_ntz, "
    "scheduled_date_new timestamp_ntz, offline_date_new timestamp_ntz"
)


@dataclass(frozen=True)
class PageStyle:
    """HTML rendering options. Disable ``escape`` only if the cells contain trusted markup."""

    lines_per_page: int = 1_000
    date_pattern: str = "yyyy-MM-dd"
    escape: bool = True

    def __post_init__(self) -> None:
        if self.lines_per_page < 1:
            raise ValueError("A page must hold at least one line")


def find_late_changes(
    stacked: DataFrame,
    by: Sequence[str] = (),
    roles: ColumnRoles = ORDER_LINE_ROLES,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Return the rescheduled lines that are at risk given their new off-machine date, unsorted."""
    return _filter_late_changes(change_pairs(stacked, by, roles), lead_days)


def dated_late_pairs(
    history: DataFrame,
    runs: Sequence[Comparison],
    roles: ColumnRoles = ORDER_LINE_ROLES,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Return the ``find_late_changes`` result for multiple comparisons over an export history.

    Each task replicates its diff rows to all their comparisons and sorts them, so this runs eagerly
    with small shuffle partitions and checkpoints the small result.
    """
    with small_shuffle_tasks(filter_compared_exports(history, runs)):
        return checkpoint(
            _find_late_changes_in_history(history, runs, roles, lead_days)
        )


def _filter_late_changes(pairs: DataFrame, lead_days: int) -> DataFrame:
    return pairs.filter(
        is_rescheduled() & is_at_risk("offline_date_new", lead_days=lead_days)
    )


def add_report_row_numbers(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``row_no``, ordered by salesperson and order number (nulls last), then export order.

    Sorting reads its input twice, once to sample range bounds, so the small input is checkpointed.
    """
    sort_keys = [
        asc_nulls_last(name) for name in ("sales_id", "order_no") if name not in by
    ]
    return add_row_numbers(checkpoint(pairs), [*sort_keys, "position"], by).drop(
        "position"
    )


def build_late_report(
    stacked: DataFrame,
    by: Sequence[str] = (),
    roles: ColumnRoles = ORDER_LINE_ROLES,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Build the numbered report for each comparison in ``stacked``."""
    return _build_report(find_late_changes(stacked, by, roles, lead_days), by)


def dated_reports(
    history: DataFrame,
    runs: Sequence[Comparison],
    roles: ColumnRoles = ORDER_LINE_ROLES,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Build the reports for multiple comparisons over an export history in one batch."""
    with small_shuffle_tasks(filter_compared_exports(history, runs)):
        return checkpoint(
            _build_report(
                _find_late_changes_in_history(history, runs, roles, lead_days), RUN_KEY
            )
        )


def _find_late_changes_in_history(
    history: DataFrame, runs: Sequence[Comparison], roles: ColumnRoles, lead_days: int
) -> DataFrame:
    """Find late changes, shuffling each row once before replicating it to blocks and comparisons.

    Both aggregations group by the leading key column, the order number, so they share that shuffle.
    """
    # Keep columns that rarely vary within an order adjacent for better compression.
    columns = [
        "snapshot_date",
        *roles.key,
        *roles.position,
        *roles.tracked,
        *roles.context,
    ]
    exports = filter_compared_exports(history, runs).select(*columns)
    pairs = apply_with_shared_shuffle(
        exports, roles.key[:1], lambda df: history_pairs(df, runs, roles)
    )
    return _filter_late_changes(pairs, lead_days)


def _build_report(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    numbered = add_report_row_numbers(pairs.select(*by, *REPORT_LABELS, "position"), by)
    return numbered.select(*by, "row_no", *REPORT_LABELS)


def render_html_pages(
    report: DataFrame, by: Sequence[str] = (), style: PageStyle = PageStyle()
) -> DataFrame:
    """Render a numbered report as one HTML table per page. An empty report produces no pages.

    Rows are only collected per page, so ``style.lines_per_page`` bounds the group size.
    """
    dtypes = dict(report.dtypes)
    cells = [
        _format_cell(name, dtypes[name], style) for name in ("row_no", *REPORT_LABELS)
    ]
    line = struct("row_no", "order_no", html.render_table_row(cells).alias("markup"))
    page = expr(f"(row_no - 1) div {style.lines_per_page:d} + 1")
    pages = report.groupBy(*by, page.alias("page")).agg(
        sort_array(collect_list(line)).alias("lines")
    )
    first = element_at("lines", 1)
    last = element_at("lines", -1)
    return pages.select(
        *by,
        "page",
        first["row_no"].alias("first_row_no"),
        last["row_no"].alias("last_row_no"),
        size("lines").cast("bigint").alias("line_count"),
        first["order_no"].alias("first_order_no"),
        last["order_no"].alias("last_order_no"),
        html.render_table(["", *REPORT_LABELS.values()], col("lines.markup")).alias(
            "html"
        ),
    )


def _format_cell(name: str, dtype: str, style: PageStyle) -> Column:
    if dtype.startswith("timestamp"):
        return date_format(name, style.date_pattern)
    if dtype == "string" and style.escape:
        return html.escape(col(name))
    return col(name).cast("string")
