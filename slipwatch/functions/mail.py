"""Helpers for building the fields of a notice email."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    date_format,
    lit,
    sha2,
    split,
)

from slipwatch.functions.columns import ColumnOrName, as_column

# The notice title ("order delivery date change notice") and a one-sentence summary of the rule.
NOTICE_TITLE = "訂單交期更改通知"
NOTICE_TEXT = "偵測到訂單排定交貨日更改，且預計下機日與約定交貨日差距小於{lead_days}天，請確認以下訂單："


def format_notice_text(lead_days: int) -> str:
    """Format the sentence above the table that explains why the order lines are listed."""
    return NOTICE_TEXT.format(lead_days=lead_days)


def split_recipients(recipients: ColumnOrName) -> Column:
    """Split a recipients string on ``", "`` without trimming or filtering the entries."""
    return split(recipients, ", ")


def format_to_header(recipients: ColumnOrName) -> Column:
    """Format the ``To`` header by joining recipients with a comma and no space."""
    return array_join(recipients, ",")


def format_subject(day: ColumnOrName, title: str = NOTICE_TITLE) -> Column:
    """Format the subject as the ``MM/dd`` date followed by the title, with no separator."""
    return concat(date_format(day, "MM/dd"), lit(title))


def message_id(*parts: ColumnOrName) -> Column:
    """Build a deterministic ID from ``parts`` so that a mailer can detect replayed messages."""
    return sha2(
        concat_ws("/", *(as_column(part).cast("string") for part in parts)), 256
    )
