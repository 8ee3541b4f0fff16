"""Build outbox messages, one per mailing list and page of each day's report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from slipwatch.functions import mail
from slipwatch.functions.rules import LEAD_DAYS
from slipwatch.operators.joins import fits_broadcast
from slipwatch.operators.ranking import add_row_numbers
from slipwatch.operators.report import PageStyle, render_html_pages

OUTBOX_SCHEMA = (
    "snapshot_date date, list_id bigint, page bigint, message_id string, sender string, "
    "recipients array<string>, to_header string, subject string, body_text string, "
    "body_html string, line_count bigint"
)


@dataclass(frozen=True)
class NoticeSettings:
    """Configurable settings for a team's email notices.

    If ``body_text`` is unset, the message describes the rule using the configured ``lead_days``.
    """

    lead_days: int = LEAD_DAYS
    title: str = mail.NOTICE_TITLE
    body_text: str | None = None
    page_style: PageStyle = PageStyle()


def parse_mailing_lists(mailing_lists: DataFrame) -> DataFrame:
    """Return the non-empty mailing lists with their parsed ``recipients`` and ``to_header``."""
    recipients = mail.split_recipients("recipients_raw")
    return mailing_lists.filter(col("recipients_raw") != "").select(
        "list_id",
        "sender",
        recipients.alias("recipients"),
        mail.format_to_header(recipients).alias("to_header"),
    )


def compose_messages(
    reports: DataFrame,
    mailing_lists: DataFrame,
    settings: NoticeSettings = NoticeSettings(),
) -> DataFrame:
    """Build one message per day, mailing list and report page. Empty reports produce none."""
    pages = render_html_pages(reports, ["snapshot_date"], settings.page_style)
    return _cross_join_mailing_lists(pages, parse_mailing_lists(mailing_lists)).select(
        "snapshot_date",
        "list_id",
        "page",
        mail.message_id("snapshot_date", "list_id", "page").alias("message_id"),
        "sender",
        "recipients",
        "to_header",
        mail.format_subject("snapshot_date", settings.title).alias("subject"),
        lit(settings.body_text or mail.format_notice_text(settings.lead_days)).alias(
            "body_text"
        ),
        col("html").alias("body_html"),
        "line_count",
    )


def _cross_join_mailing_lists(pages: DataFrame, mailing_lists: DataFrame) -> DataFrame:
    """Cross join pages with lists: map-side if the lists are small, otherwise by list number."""
    if fits_broadcast(mailing_lists):
        all_lists = mailing_lists.agg(
            collect_list(struct(*mailing_lists.columns))
        ).scalar()
        return pages.withColumn("_lists", all_lists).select(
            *pages.columns, inline("_lists")
        )
    numbered = add_row_numbers(mailing_lists, ["list_id"], name="_list_no")
    list_numbers = sequence(lit(1), lit(max(numbered.count(), 1)).cast("bigint"))
    return pages.withColumn("_list_no", explode(list_numbers)).join(
        numbered, "_list_no"
    )
