"""Order line fields, column roles and input table schemas."""

from dataclasses import dataclass

FIELD_TYPES = {
    "order_no": "string",
    "line_no": "bigint",
    "promised_date": "timestamp_ntz",
    "scheduled_date": "timestamp_ntz",
    "order_date": "timestamp_ntz",
    "sales_id": "string",
    "offline_date": "timestamp_ntz",
}
FIELDS = tuple(FIELD_TYPES)

# Maps each field to its column header in the order system's export.
SHEET_HEADERS = {
    "order_no": "OEB01",
    "line_no": "OEB03",
    "promised_date": "OEB15",
    "scheduled_date": "OEB16",
    "order_date": "OEA02",
    "sales_id": "OEA14",
    "offline_date": "TC_SFA104",
}

KEY_FIELDS = ("order_no", "line_no")
VALUE_FIELDS = tuple(field for field in FIELDS if field not in KEY_FIELDS)


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles used when comparing two exports.

    ``key`` identifies a line. ``context`` must match for two versions of a line to be paired.
    ``tracked`` is expected to change and is output as old and new values. ``position`` is the
    unique sort key within an export and is excluded from row equality.
    """

    key: tuple[str, ...]
    context: tuple[str, ...]
    tracked: tuple[str, ...]
    position: tuple[str, ...] = ("row_pos",)

    @property
    def fields(self) -> tuple[str, ...]:
        """The columns compared for row equality."""
        return (*self.key, *self.context, *self.tracked)


ORDER_LINE_ROLES = ColumnRoles(
    key=KEY_FIELDS,
    context=("promised_date", "order_date", "sales_id"),
    tracked=("scheduled_date", "offline_date"),
)

LINE_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in FIELD_TYPES.items()
)
EXPORT_SCHEMA = f"row_pos bigint, {LINE_SCHEMA}"
HISTORY_SCHEMA = f"row_pos bigint, snapshot_date date, {LINE_SCHEMA}"

TABLE_SCHEMAS = {
    "previous_export": EXPORT_SCHEMA,
    "current_export": EXPORT_SCHEMA,
    "export_history": HISTORY_SCHEMA,
    "export_markers": "snapshot_date date, arrived_at timestamp_ntz",
    "line_completions": "order_no string, line_no bigint, completed_at timestamp_ntz",
    "workbook_files": (
        "file_id bigint, file_name string, snapshot_date date, arrived_at timestamp_ntz, "
        "content binary"
    ),
    "load_log": "file_id bigint, logged_at timestamp_ntz, status string",
    "sheet_rows": "sheet_id bigint, row_pos bigint, cells array<string>",
    "mailing_lists": "list_id bigint, sender string, recipients_raw string",
}
