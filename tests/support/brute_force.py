"""Pure-Python reference implementation of the daily report and its messages."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from html.parser import HTMLParser

from slipwatch.schema import FIELDS

HEADINGS = [
    "",
    "業務編號",
    "訂單日期",
    "訂單號碼",
    "項次",
    "約定交貨日",
    "原排定交貨日",
    "新排定交貨日",
    "預計下機日",
]
RULE_TEXT = (
    "偵測到訂單排定交貨日更改，且預計下機日與約定交貨日差距小於10天，請確認以下訂單："
)


def build_report(previous, current):
    """Build numbered report rows from two lists of order lines, each in export order."""
    rows = [*previous, *current]
    row_counts = Counter(tuple(row[field] for field in FIELDS) for row in rows)
    positions_by_key = defaultdict(list)
    for position, row in enumerate(rows):
        if row_counts[tuple(row[field] for field in FIELDS)] == 1:
            key = None if row["order_no"] is None else (row["order_no"], row["line_no"])
            positions_by_key[key].append(position)
    changes = sorted(
        (
            _nulls_last_key(rows[last]["sales_id"]),
            _nulls_last_key(rows[last]["order_no"]),
            last,
            first,
        )
        for first, last in (
            (positions[0], positions[-1]) for positions in positions_by_key.values()
        )
        if first != last and _is_reported(rows[first], rows[last])
    )
    shared_fields = ("sales_id", "order_date", "order_no", "line_no", "promised_date")
    return [
        (
            row_no,
            *(rows[last][field] for field in shared_fields),
            rows[first]["scheduled_date"],
            rows[last]["scheduled_date"],
            rows[last]["offline_date"],
        )
        for row_no, (_, _, last, first) in enumerate(changes, start=1)
    ]


def paginate(report_rows, size=1_000):
    """Split numbered report rows into a ``{page: rows}`` mapping."""
    rows = sorted(report_rows, key=lambda row: row[0])
    return {
        start // size + 1: rows[start : start + size]
        for start in range(0, len(rows), size)
    }


def expected_cells(report_rows):
    """Return the expected cell text for a report page, starting with the header row."""

    def format_cell(value):
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d}"
        return "" if value is None else str(value)

    return (tuple(HEADINGS), *(tuple(map(format_cell, row)) for row in report_rows))


def parse_html_table(markup):
    """Parse an HTML table into rows of cell text."""
    parser = _TableParser()
    parser.feed(markup)
    return tuple(map(tuple, parser.rows))


def build_messages(report_date, report_rows, mailing_lists, size=1_000):
    """Build the expected messages for a date, in the format returned by ``parse_outbox``."""
    return [
        (
            mailing_list["list_id"],
            page,
            mailing_list["sender"],
            mailing_list["recipients_raw"].split(", "),
            mailing_list["recipients_raw"].replace(", ", ","),
            f"{report_date:%m/%d}訂單交期更改通知",
            RULE_TEXT,
            len(rows),
            expected_cells(rows),
        )
        for mailing_list in mailing_lists
        if mailing_list["recipients_raw"]
        for page, rows in paginate(report_rows, size).items()
    ]


def parse_outbox(outbox_df):
    """Collect outbox rows and parse their HTML, asserting that message IDs are unique."""
    rows = outbox_df.collect()
    assert len({row.message_id for row in rows}) == len(rows)
    columns = (
        "list_id page sender recipients to_header subject body_text line_count".split()
    )
    return [
        (*(row[name] for name in columns), parse_html_table(row.body_html))
        for row in rows
    ]


def _nulls_last_key(text):
    return text is None, text or ""


def _is_reported(old, new):
    match_fields = ("line_no", "promised_date", "order_date", "sales_id")
    return (
        all(old[field] == new[field] for field in match_fields)
        and (
            new["scheduled_date"] is None
            or old["scheduled_date"] != new["scheduled_date"]
        )
        and None not in (new["offline_date"], new["promised_date"])
        and new["offline_date"] + timedelta(days=10) > new["promised_date"]
    )


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self._in_cell = [], False

    def handle_starttag(self, tag, attributes):
        self._in_cell = tag in ("td", "th")
        if tag == "tr":
            self.rows.append([])
        elif self._in_cell:
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self._in_cell = False

    def handle_data(self, text):
        if self._in_cell:
            self.rows[-1][-1] += text
