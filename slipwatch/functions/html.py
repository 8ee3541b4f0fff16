"""HTML tables built from column expressions."""

import html
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, lit, replace

# Characters that would not round-trip through an HTML parser. The ampersand must be escaped first.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def escape(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _render_element(tag: str, content: Column) -> Column:
    return concat(lit(f"<{tag}>"), coalesce(content, lit("")), lit(f"</{tag}>"))


def render_table_row(cells: Iterable[Column]) -> Column:
    """Render a ``<tr>`` from already escaped cell values. Nulls render as empty cells."""
    return _render_element(
        "tr", concat(*(_render_element("td", cell) for cell in cells))
    )


def render_table(labels: Iterable[str], rows: Column) -> Column:
    """Render a table with a centred header from an array of rendered rows."""
    header = "".join(f"<th>{html.escape(label)}</th>" for label in labels)
    table_prefix = f'<table border="1">\n<thead><tr style="text-align: center;">{header}</tr></thead>\n'
    return concat(
        lit(f"{table_prefix}<tbody>\n"),
        array_join(rows, "\n"),
        lit("\n</tbody>\n</table>"),
    )
