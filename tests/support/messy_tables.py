"""Generators for small random tables with frequent and varied data quality issues.

All data is synthetic, including the email addresses, invalid cells and corrupt files.
"""

import random
from datetime import date, datetime, time, timedelta

from slipwatch.schema import FIELDS
from tests.support.tables import make_export, make_history
from tests.support.workbooks import (
    HEADERS,
    sheet,
    make_workbook,
    make_workbook_file_row,
)

# This time falls in a daylight saving gap, so it does not exist in the test session's time zone.
_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
_ONE_MICROSECOND = timedelta(microseconds=1)

# Keep cardinality low so that ties, exact boundaries and reverted values are frequent.
_FIELD_CHOICES = {
    "order_no": [
        "A",
        "a",
        " A",
        "Ａ",
        "A_1",
        "ß",
        "SS",
        "<b>&",
        "𠮷",
        "￥",
        "",
        "B",
        "C",
        None,
    ],
    "line_no": [1, 2, 3, 4, 10, -1, None],
    "promised_date": [
        datetime(2024, 3, 15),
        _DST_GAP_TIME,
        _DST_GAP_TIME + timedelta(10),
        None,
    ],
    "scheduled_date": [
        _DST_GAP_TIME,
        _DST_GAP_TIME + _ONE_MICROSECOND,
        datetime(2024, 3, 12, 23),
        None,
    ],
    "order_date": [
        datetime(2024, 1, 29),
        datetime(2024, 2, 29),
        datetime(2024, 3, 12, 9),
        None,
    ],
    "sales_id": ["S1", "S1", "S1", "s1", "", " ", "nan", "𠮷組", "Ｓ1", "<b>&\r", None],
    "offline_date": [
        datetime(2024, 2, 20),
        datetime(2024, 3, 5),
        datetime(2024, 3, 5) + _ONE_MICROSECOND,
        _DST_GAP_TIME,
        datetime(2024, 3, 30),
        datetime(2099, 12, 31),
        None,
    ],
}
_CHANGE_RATES = {
    "promised_date": 0.05,
    "scheduled_date": 0.45,
    "order_date": 0.03,
    "sales_id": 0.05,
    "offline_date": 0.25,
}
_TEXT_CELLS = [
    *(
        "2024-03-05",
        "2024/03/05",
        " 2024-03-10 02:30:00 ",
        "2024/02/29 23:59:59",
        "1500-01-01",
    ),
    *("2023-02-29", "2024-03/05", "2024-3-5", "0000-01-01", "2024-03-05 24:00:00"),
    *("2024-03-05 23:59:60", "2024-03-05T01:00:00", "2024-03-05\n", "\t7", "7\n"),
    *(
        "7",
        " 007.00 ",
        "9" * 18,
        "9" * 19,
        "7.5",
        "-7",
        "７",
        "1e3",
        "待確認",
        "",
        "  ",
        None,
    ),
]


def generate_messy_tables(seed):
    rng = random.Random(seed)
    days = sorted(
        rng.sample([date(2024, 2, 20) + timedelta(offset) for offset in range(42)], 20)
    )
    days += [days[-1] + timedelta(31), days[-1] + timedelta(63)]
    exports = _random_exports(rng, days)
    tables = {
        "previous_export": make_export(exports[days[0]]),
        "current_export": make_export(exports[days[1]]),
        "export_history": make_history(exports),
        "export_markers": _random_markers(rng, days),
        "line_completions": [
            _random_line(rng)
            | {"completed_at": rng.choice(_FIELD_CHOICES["offline_date"])}
            for _ in range(150)
        ],
        "workbook_files": _random_workbook_files(rng, dict(list(exports.items())[:6])),
        "sheet_rows": _random_sheet_rows(rng),
        "mailing_lists": _mailing_lists(),
    }
    tables["load_log"] = _random_load_log(rng, tables["workbook_files"])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_line(rng):
    return {field: rng.choice(values) for field, values in _FIELD_CHOICES.items()}


def _random_exports(rng, days):
    lines = [
        _random_line(rng) | {"order_no": order_no, "line_no": line_no}
        for order_no in _FIELD_CHOICES["order_no"]
        for line_no in _FIELD_CHOICES["line_no"][: 7 if order_no is not None else 1]
    ]
    exports = {}
    for day in days:
        for row in lines:
            fields_to_update = [
                field for field, rate in _CHANGE_RATES.items() if rng.random() < rate
            ]
            row.update(
                {field: rng.choice(_FIELD_CHOICES[field]) for field in fields_to_update}
            )
        rows = [dict(row) for row in lines if rng.random() < 0.9]
        rows += rng.choices(rows, k=6) + [_random_line(rng) for _ in range(3)]
        rows += [
            row | {"scheduled_date": datetime(2024, 3, 1)}
            for row in rng.sample(rows, 8)
        ]
        rows += [dict.fromkeys(FIELDS)] * rng.randrange(3)
        exports[day] = rng.sample(rows, len(rows))
    exports[days[7]] = []
    exports[days[10]] = exports[days[9]][::-1]
    for day in days[13:18]:
        exports[day] = exports[day][:35]
    return exports


def _random_markers(rng, days):
    marker_days = [day for day in days if day != days[5]] + rng.choices(days[6:], k=4)
    delays = {days[3]: 9, days[11]: 12, days[12]: 9}
    return [
        {
            "snapshot_date": day,
            "arrived_at": datetime.combine(day, time(6))
            + timedelta(delays.get(day, index % 2)),
        }
        for index, day in enumerate(marker_days)
    ]


def _random_headers(rng):
    headers = HEADERS + rng.sample(
        ["備註", "oeb16", "OEB01 ", "OEA14", "", None], rng.randrange(3)
    )
    return rng.sample(headers, len(headers) - (rng.random() < 0.2))


def _random_workbook_files(rng, exports):
    files = []
    for day, rows in exports.items():
        for site in range(4):
            cells = sheet(rows[site::4], _random_headers(rng))
            for bad_value in ("待確認", 1.5, "3"):
                rng.choice(cells[1:])[rng.randrange(6)] = bad_value
            sheets = [("orders", cells), ("notes", [["note"], ["call back"]])]
            sheets = rng.choice(
                [
                    sheets,
                    sheets,
                    sheets[:1],
                    sheets[:1],
                    sheets[::-1],
                    [("Orders", cells)],
                ]
            )
            files.append(
                (
                    day,
                    make_workbook(dict(sheets), rng.random() < 0.3, rng.random() < 0.5),
                )
            )
    days = list(exports)
    files += [files[5], files[5], (days[4], files[12][1])]
    truncated = files[0][1][:-30]
    files += [
        (days[2], bad_content)
        for bad_content in (None, None, b"", b"", b"junk", truncated, truncated)
    ]
    file_ids = rng.sample(range(100), len(files))
    return [
        make_workbook_file_row(file_id, day, content)
        for file_id, (day, content) in zip(file_ids, files)
    ]


def _random_load_log(rng, files):
    delays = [
        -_ONE_MICROSECOND,
        timedelta(0),
        timedelta(seconds=1.9),
        timedelta(1),
        timedelta(1) + _ONE_MICROSECOND,
    ]
    entries = [
        {
            "file_id": file["file_id"] + rng.choice([0, 0, 0, 500]),
            "logged_at": file["arrived_at"] + rng.choice(delays),
            "status": rng.choice(
                ["started", "started", "done", "done", "Done", "failed"]
            ),
        }
        for file in rng.choices(files, k=90)
    ]
    return entries + entries[:15]


def _random_sheet_rows(rng):
    rows = []
    for sheet_id in range(14):
        cells = {0: None if sheet_id == 1 else _random_headers(rng)} if sheet_id else {}
        for row_pos in range(1, 0 if sheet_id == 2 else 25):
            cells[row_pos] = rng.choices(
                _TEXT_CELLS, k=rng.choice([0, 5, 7, 8, 8, 9, 12])
            )
        if sheet_id % 3 == 0:
            cells[99] = None
        rows += [
            {"sheet_id": sheet_id, "row_pos": pos, "cells": row}
            for pos, row in cells.items()
        ]
    return rows + rng.choices(rows, k=80)


def _mailing_lists():
    recipient_strings = [
        "a@example.com, b@example.com",
        "a@example.com, b@example.com",
        "a@example.com,b@example.com;c@example.com,  外銷 <d@example.com> , , ",
        " ",
        "",
        None,
    ]
    return [
        {
            "list_id": list_id,
            "sender": "plan@example.com" if list_id else None,
            "recipients_raw": recipients,
        }
        for list_id, recipients in enumerate(recipient_strings)
    ]
