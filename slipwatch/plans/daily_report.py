"""Daily report of rescheduled, at-risk lines, as a table and as HTML."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from slipwatch.functions.columns import all_of
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk, is_rescheduled
from slipwatch.operators.diff import change_pairs
from slipwatch.operators.messages import parse_mailing_lists
from slipwatch.operators.report import (
    REPORT_LABELS,
    PageStyle,
    render_html_pages,
    find_late_changes,
    build_late_report,
    add_report_row_numbers,
)
from slipwatch.schema import ORDER_LINE_ROLES, VALUE_FIELDS
from slipwatch.sources.tables import read_export_pair, read_table

_KEY_ONLY_ROLES = replace(ORDER_LINE_ROLES, context=(), tracked=VALUE_FIELDS)


def late_changes(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Build the report of lines rescheduled since yesterday that may miss their promised date.

    Includes lines rescheduled to an earlier date. Rows are numbered by salesperson and order.
    """
    return build_late_report(read_export_pair(spark, data_dir), lead_days=lead_days)


def late_changes_key_only(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Build the daily report, matching old and new versions on the line key only.

    Includes lines that the standard report omits because their promised date, order date or
    salesperson also changed. These are flagged with ``context_changed``.
    """
    context_cols = ORDER_LINE_ROLES.context
    pairs = change_pairs(
        read_export_pair(spark, data_dir), roles=_KEY_ONLY_ROLES
    ).withColumnsRenamed({f"{name}_new": name for name in context_cols})
    same_context = all_of(
        col(name).eqNullSafe(col(f"{name}_old")) for name in context_cols
    )
    late_lines = pairs.filter(
        is_rescheduled() & is_at_risk("offline_date_new", lead_days=lead_days)
    ).select(
        *REPORT_LABELS,
        "sales_id_old",
        "promised_date_old",
        (~same_context).alias("context_changed"),
        "position",
    )
    return add_report_row_numbers(late_lines)


def report_labels(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return the daily report with the sales team's Chinese headers, for spreadsheet export."""
    return late_changes(spark, data_dir, lead_days).withColumnsRenamed(REPORT_LABELS)


def html_report(
    spark: SparkSession,
    data_dir: str,
    lead_days: int = LEAD_DAYS,
    style: PageStyle = PageStyle(),
) -> DataFrame:
    """Render the daily report as paginated HTML tables with column labels and row numbers."""
    pages = render_html_pages(late_changes(spark, data_dir, lead_days), style=style)
    return pages.select("page", "first_row_no", "last_row_no", "line_count", "html")


def salesperson_report_pages(
    spark: SparkSession,
    data_dir: str,
    lead_days: int = LEAD_DAYS,
    style: PageStyle = PageStyle(),
) -> DataFrame:
    """Render the daily report as HTML pages per salesperson, so each sees only their own lines."""
    late_lines = find_late_changes(
        read_export_pair(spark, data_dir), lead_days=lead_days
    )
    report = add_report_row_numbers(
        late_lines.select(*REPORT_LABELS, "position"), ["sales_id"]
    )
    return render_html_pages(report, ["sales_id"], style).select(
        "sales_id", "page", "line_count", "first_order_no", "last_order_no", "html"
    )


def recipient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailing list's recipients exactly as used in messages, to verify its config."""
    mailing_lists = parse_mailing_lists(read_table(spark, data_dir, "mailing_lists"))
    recipients = mailing_lists.select(
        "*", posexplode("recipients").alias("index", "recipient")
    )
    recipient_no = (col("index") + 1).cast("bigint").alias("recipient_no")
    return recipients.select(
        "list_id", recipient_no, "sender", "recipient", "to_header"
    )
