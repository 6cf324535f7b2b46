"""Test data for a small lakehouse in which nearly every row is an edge case.

All data is synthetic, including the secrets, session IDs and malformed documents.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

NAN, INF = float("nan"), float("inf")

# Month ends, leap days, and the days around New Year and the start of the fiscal year.
EDGE_CASE_DATES = [
    date(year, month, 1) + timedelta(days=offset)
    for year, month, offset in product(
        range(2019, 2026), (1, 2, 3, 5, 6, 8, 10, 12), (-2, -1, 0, 1, 14, 15)
    )
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ("0.00", "10.00", "-10.00", "0.10", "0.20", "-0.30", "125.50", "4000.01"),
    ),
]
ORDER_TYPES = [
    None,
    "",
    "Online",
    "online",
    "Online ",
    "Standard",
    "DO NOT USE",
    "do not use",
]
EDGE_CASE_DATE_KEYS = [
    None,
    0,
    -1,
    99999999,
    20230229,
    20231301,
    20239950,
    20240100,
    2024011,
    20240201,
    2147483647,
]

RAW_DATES = [
    None,
    "",
    "NULL",
    "2024-02-29",
    " 2021-12-26 ",
    "2023-02-29",
    "2024-1-5",
    "3/4/2024",
    "0000-01-01",
]
RAW_DATES += ["2030-01-01\n", "\t2031-01-01", "2032-01-01T00:00"]
RAW_UNITS = [None, "", "7", " +007 ", "-2147483648", "2147483648", "1.0", "１２", "ten"]
RAW_AMOUNTS = [
    None,
    "",
    "NULL",
    ".5",
    "7.",
    "1.5e3",
    " -12.34 ",
    "1.005",
    "1,250.00",
    "$75",
    "NaN",
    "inf",
    "30d",
]
RAW_AMOUNTS += [
    "1e999",
    "1e-999",
    ".",
    "+",
    "5\n",
    "9999999999999999.99",
    "10000000000000000",
    "0x10",
]

MARKUP_STRINGS = [
    None,
    "",
    "plain",
    "a&b <c> \"d\" 'e' ]]> &amp;",
    " tab\tline\nreturn\r ",
    "é漢😀",
    "bell\x07",
]

XML_BODIES = [
    None,
    "",
    "  ",
    "<r/>",
    "<sessionid>the root does not count</sessionid>",
    "<r><a><sessionid> made-up &amp; <![CDATA[<raw>]]><!-- c -->tail <b/>after</sessionid></a></r>",
    "<r><sessionid/><sessionid>later</sessionid></r>",
    "<r><!-- <sessionid>no</sessionid> --><SessionId>case</SessionId><![CDATA[<x/>]]></r>",
    "<?xml version='1.0' encoding='ISO-8859-1'?><r><n z='1' a='' É='é &lt;'/><n/>text</r>",
    "<r xmlns='urn:a' xmlns:p='urn:p'><p:item p:k='v'/><sessionid>in a namespace</sessionid></r>",
    "<r><vendor><RECORDNO> 007 </RECORDNO><CONTACT><NAME>inner</NAME></CONTACT><NAME>\n A &amp; B\t</NAME></vendor>"
    "<vendor><RECORDNO>7</RECORDNO><VENDORID/><VENDORID>second</VENDORID><name>case</name></vendor></r>",
    "<vendor><RECORDNO>-1</RECORDNO><vendor><RECORDNO>9223372036854775807</RECORDNO></vendor></vendor>",
    "<r><vendor><RECORDNO>9223372036854775808</RECORDNO></vendor></r>",
    "<r><vendor><RECORDNO>７</RECORDNO></vendor><vendor/></r>",
    "<r><vendor><RECORDNO>7</RECORDNO><NAME>older answer</NAME></vendor></r>",
    "<r><vendor><RECORDNO>8</RECORDNO></vendor>",
    "<r>a & b</r>",
    "<r/><r/>",
    "<r>&nbsp;</r>",
]
JSON_BODIES = [
    None,
    "",
    "{}",
    '{"AuthKey": "made-up"}',
    '\n{\r\n  "AuthKey": " a\\"\\u00e9\\\\ "\n}\n',
    '{"AuthKey": ""}',
    '{"AuthKey": "first", "AuthKey": "last"}',
    '{"AuthKey": "first", "AuthKey": null}',
    '{"AuthKey": 42}',
    '{"__end_of_text__": "x", "AuthKey": "k"}',
    '{"a:1": ["b: 2", 3], "AuthKey": "|1|"}',
    '{"AuthKey": "long number", "n": ' + "9" * 1200 + "}",
    '{"n": ' + "[" * 1100 + "]" * 1100 + ', "AuthKey": "deep"}',
    '{"AuthKey": 1e999}',
    '{"AuthKey": {"a": 1, "a": 2}}',
    '{"AuthKey": [1 2]}',
    '{"authkey": "case", "Old": {"AuthKey": "nested"}}',
    '{"AuthKey": "cut',
    '{"AuthKey": "x"} trailing',
    '{"AuthKey": "x"}]',
    '{"AuthKey": "x"},{"AuthKey": "y"}',
    '{"AuthKey": "x",}',
    '{"AuthKey": "x", "n": NaN}',
    "{'AuthKey': 'x'}",
    '[{"AuthKey": "x"}]',
    "null",
]

JSON_RECORD = b'{"invoice_id": 1, "line_no": 2, "sale_date": "2024-02-29", "order_type": "Rush", "amount": 1.005}'
JSON_LINES = [
    JSON_RECORD,
    JSON_RECORD + b"\r",
    b"",
    b" \t\r",
    b"{}",
    b'{"invoice_id": "1", "line_no": 3000000000, "sale_date": "2023-02-29", "order_type": 5, "amount": "1.5"}',
    b'{"invoice_id": 1.5, "line_no": true, "sale_date": "2024-1-5", "order_type": "", "amount": -2.675}',
    b'{"invoice_id": 9223372036854775807, "sale_date": 20240101, "order_type": {"a": 1}, "amount": 1e2}',
    b'{"invoice_id": 9223372036854775808, "sale_date": " 2024-01-01", "amount": 9999999999999999.99}',
    b'{"line_no": 3.0, "amount": 99999999999999999, "Amount": 1, "tender": {"amount": 7}, "tags": ["a"]}',
    '{"order_type": "d\\u00e9pôt \N{LINE SEPARATOR}",\r"amount": 5, "amount": 6}'.encode(),
    b'{"invoice_id": 1e10, "line_no": 1e-3, "order_type": 1e999, "amount": 1e999}',
    b'{"invoice_id": 100.0, "line_no": -0, "sale_date": "\\u0032024-01-01", "amount": 1005e-3}',
    b'{"invoice_id": 1e30, "line_no": null, "sale_date": "0000-01-01", "amount": 1e-30}',
    b'{"invoice_id": 9007199254740993.5, "line_no": 1.00000000000000000001, "amount": 1234567890123456.785e0}',
    b'{"invoice_id": 9007199254740993e0, "line_no": 1200E-2, "amount": 0.004999999999999999999999999999999999999999}',
    b'{"invoice_id": 0e99, "line_no": 1e-999999, "amount": -0.0e999999, "__end_of_text__": 1, "${env:PATH}": 5}',
    b'{"order_type": "\xff"}',
    JSON_RECORD[:-9],
    JSON_RECORD + JSON_RECORD,
    b"[" + JSON_RECORD + b"]",
    b"42",
    b"export interrupted",
]
JSON_DOCUMENTS = [
    JSON_RECORD,
    b"\n[\r\n" + b",\n".join(JSON_LINES[4:11]) + b"\n]\n",
    b"[" + JSON_RECORD + b"," + JSON_RECORD + b"]",
    b"[ ]",
    b"",
    None,
    b"[" + JSON_RECORD + b", null]",
    b"[" + JSON_RECORD + b", 1]",
    b"[" + JSON_RECORD + b",]",
    b"[" + JSON_RECORD + b"],[" + JSON_RECORD + b"]",
    b"[[" + JSON_RECORD + b"]]",
    b"[" + JSON_RECORD,
    JSON_RECORD + b"\n" + JSON_RECORD,
]
EDGE_CASE_FILE_NAMES = [
    "_SUCCESS",
    ".lock",
    "a b%20c",
    "é_.tar.gz",
    "x[1]{2}*?:#",
    "ends_",
    "dot.",
    "__",
    "line\nbreak",
    "k=v",
]


def build_edge_case_datasets(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    base_time = datetime(2024, 12, 20, 8, 30)

    def make_invoice_line(num_invoices: int) -> tuple:
        sale_date = choice([None, *EDGE_CASE_DATES])
        date_key = (
            choice(EDGE_CASE_DATE_KEYS)
            if sale_date is None or rng.random() < 0.2
            else int(f"{sale_date:%Y%m%d}")
        )
        dimension_ids = [choice([None, 1, 2, 3, 99]) for _ in range(3)]
        invoice_id = choice(
            [None, 1, *rng.sample(range(num_invoices), 4), (1 << 20) * rng.randrange(4)]
        )
        return (
            invoice_id,
            choice([None, 1, 1, 2]),
            sale_date,
            date_key,
            *dimension_ids,
            choice(ORDER_TYPES),
            choice([None, 1]),
            choice(AMOUNTS),
        )

    invoice_lines = [
        (*make_invoice_line(200), choice([None, "", "m" * 3000, "m" * 3001]), base_time)
        for _ in range(900)
    ]
    invoice_lines.append(
        (
            500,
            1,
            None,
            None,
            7,
            7,
            7,
            "undated only",
            1,
            Decimal("5.00"),
            None,
            base_time,
        )
    )
    invoice_lines.append(
        (
            501,
            1,
            date(2020, 2, 29),
            20200229,
            8,
            8,
            8,
            "",
            1,
            Decimal("9999999999999999.99"),
            None,
            base_time,
        )
    )
    source_systems = [None, "webshop", "😀" * 50, "x" * 51, "x" * 50 + " "]
    feed_rows = [
        (row_id, *make_invoice_line(300), choice(source_systems), base_time)
        for row_id in rng.sample(range(1000), 200)
    ]
    stock_rows = [
        (
            row_id,
            choice([None, *EDGE_CASE_DATES]),
            choice([None, 1, 2, 4, 8]),
            choice([None, 1, 2, 4, 8]),
            1,
            choice(AMOUNTS),
        )
        for row_id in range(400)
    ]
    period_labels = [
        None,
        "",
        "qtd",
        "Last Month",
        "Last 3 Months",
        "Last 12 Months",
        "QTD",
        "Calendar YTD",
        "Fiscal YTD",
    ]
    anchor_dates = [
        None,
        date(2024, 2, 29),
        date(2025, 2, 28),
        date(2024, 1, 1),
        date(2024, 5, 30),
    ]
    anchor_dates += rng.sample(EDGE_CASE_DATES, 5)
    text_values = [None, "", " ", "A", "a", "D", "D ", "Retail", "retail"]
    raw_combinations = product(RAW_DATES, RAW_UNITS, RAW_AMOUNTS)
    timestamps = [
        base_time,
        base_time.replace(microsecond=120000),
        base_time.replace(microsecond=1),
        datetime(2024, 3, 10, 2, 30),
    ]
    bodies = [("application/xml", body) for body in XML_BODIES] + [
        ("application/json", body) for body in JSON_BODIES
    ]
    bodies += [(None, XML_BODIES[5]), ("Application/XML", XML_BODIES[10])]

    return {
        "invoice_lines": invoice_lines
        + invoice_lines[:40]
        + invoice_lines[:10]
        + invoice_lines[-1:],
        "invoice_feed": feed_rows + feed_rows[:30],
        "stock_snapshots": stock_rows + stock_rows[:10],
        "products": [
            (1, "a", "Tools", None),
            (2, "a", "tools", None),
            (3, None, None, None),
            (4, "", "", None),
        ],
        "branches": [
            (1, "a", "North"),
            (2, "b", None),
            (3, "c", "North"),
            (4, "d", "Îles"),
        ],
        "slicer_picks": [
            (row_id, choice([None, *EDGE_CASE_DATES[::40]]), *selection)
            for row_id, selection in enumerate(product(anchor_dates, period_labels))
        ],
        "budget_sheet": [
            (row_id, raw_date, *rng.choices(text_values, k=5), units, amount)
            for row_id, (raw_date, units, amount) in enumerate(raw_combinations)
        ],
        "tracks": _make_track_rows(rng),
        "gauge_readings": _make_reading_rows(rng),
        "landed_files": _make_file_rows(),
        "xml_files": _make_xml_file_rows(),
        "api_calls": [
            (
                row_id,
                ("login", "query", "Login")[row_id % 3],
                choice(timestamps),
                *rng.choices(MARKUP_STRINGS, k=10),
            )
            for row_id in range(60)
        ],
        "api_responses": [
            (
                row_id,
                3 if row_id < 25 else choice([1, 2, 6, 999]),
                base_time - timedelta(hours=row_id // 2),
                200,
                *body,
            )
            for row_id, body in enumerate(bodies)
        ],
    }


def _make_track_rows(rng: random.Random) -> list[tuple]:
    column_values = (
        [None, "", "song"],
        [None, "artist"],
        [
            None,
            date(2025, 1, 15),
            date(2025, 1, 20),
            date(1970, 1, 1),
            date(2024, 2, 29),
        ],
        [None, 0, 1, 2024, 9999, 10000],
        [None, -1, *range(14)],
        [None, -5, 0, 7, 7, 900, 6_000_000_000],
        [None, "", "C", "c", "Ｃ", "😀"],
        [None, -21, -20, -1, 0, 19, 20, 999],
    )
    return [
        (row_id, *map(rng.choice, column_values))
        for row_id in rng.sample(range(1000), 300)
    ]


def _make_reading_rows(rng: random.Random) -> list[tuple]:
    values_by_group = {
        (1, "normal"): [rng.gauss(10, 1) for _ in range(200)]
        + [25.0, 60.0, -400.0, None, NAN, INF, -INF],
        (1, "NORMAL"): [0.1] * 21,
        (1, None): [2.5],
        (None, "no values"): [None, NAN],
        (None, None): [1.0, 3.0],
        (2, "large"): [1e6 + rng.gauss(0, 0.5) for _ in range(50)],
        (2, "on three sigma"): [0.3] * 9 + [1.7],
        (2, "peels slowly"): [0.0] * 30 + [4.0**power for power in range(12)],
    }
    timestamps = [
        datetime(2024, 9, 30, 23, 59, 59),
        datetime(2024, 10, 1),
        datetime(2025, 1, 1),
    ]
    limits = [None, NAN, INF, -1.0, 2.0]
    readings = [
        (*group, rng.choice(timestamps), value, rng.choice(limits), rng.choice(limits))
        for group, values in values_by_group.items()
        for value in values
    ]
    rows = [(row_id, *reading) for row_id, reading in enumerate(readings)]
    return rows + rows[195:210] + rows[203:206]


def _make_file_rows() -> list[tuple]:
    early_mtime = datetime(2024, 3, 10, 2, 30, 0, 999999)
    late_mtime = datetime(2024, 12, 31, 23, 59, 59, 500000)
    latest_mtime = late_mtime + timedelta(microseconds=1)
    all_lines = b"\n".join(JSON_LINES)
    folders = ["till_1", "till 2%", "_hidden", "empty", "retry.jsonl"]
    entries = [("inbox", name, True, latest_mtime, None) for name in folders]
    entries += [
        ("library", "Finance", True, late_mtime, None),
        ("library/Finance", "budget final", True, late_mtime, None),
    ]
    entries += [
        ("inbox", name, False, early_mtime, bytes(range(256)) * size)
        for size, name in enumerate(EDGE_CASE_FILE_NAMES)
    ]
    entries += [
        ("inbox/till_1", f"{name}.jsonl", False, early_mtime, JSON_RECORD + b"\n")
        for name in EDGE_CASE_FILE_NAMES
    ]
    entries += [
        ("inbox/till_1", f"d{index}.json", False, late_mtime, text)
        for index, text in enumerate(JSON_DOCUMENTS)
    ]
    entries += [
        ("inbox", "no content", False, late_mtime, None),
        ("inbox/till_1", "b.jsonl", False, late_mtime, JSON_RECORD),
        ("inbox/till_1", "B.jsonl", False, late_mtime, all_lines),
        ("inbox/till_1", "newest.JSONL", False, latest_mtime, JSON_RECORD),
        ("inbox/till 2%", "a.jsonl", False, late_mtime, all_lines),
        ("inbox/till 2%", "newer but empty.jsonl", False, latest_mtime, b""),
        ("inbox/_hidden", ".jsonl", False, late_mtime, all_lines + b"\n"),
        (
            "library/Finance/budget final",
            "budget final",
            False,
            late_mtime,
            b"in a subfolder",
        ),
    ]
    names = [
        "BUDGET semiFINAL",
        "budgetfinal",
        " budget final",
        "budget fİnal",
        "budget draft",
    ]
    entries += [("library/Finance", name, False, late_mtime, None) for name in names]
    return [(row_id, *entry) for row_id, entry in enumerate(entries)]


def _make_xml_file_rows() -> list[tuple]:
    vendor_template = "<vendor><RECORDNO>7</RECORDNO><NAME> Pé &amp; Co </NAME><STATUS>{}</STATUS></vendor>"
    vendors_xml = f"<r>{''.join(map(vendor_template.format, ['active', 'active', 'Active', '']))}</r>"

    def with_xml_declaration(encoding: str) -> str:
        return f"<?xml version='1.0' encoding='{encoding}'?>{vendors_xml}"

    contents = [
        None,
        vendors_xml.encode(),
        vendors_xml.encode()[:-2],
        vendors_xml.encode("latin-1"),
        vendors_xml.encode("utf-8-sig"),
    ]
    contents += [
        with_xml_declaration(encoding).encode("latin-1")
        for encoding in ("ISO-8859-1", "windows-1252", "US-ASCII", "unheard-of")
    ]
    contents += [
        f"\ufeff{with_xml_declaration('UTF-16')}".encode(encoding)
        for encoding in ("utf-16-le", "utf-16-be")
    ]
    contents += [
        vendor_template.format("active").encode(),
        with_xml_declaration("windows-1252").encode("latin-1").replace(b"P", b"\x81"),
    ]
    entries = [
        ("exports", f"{index}.xml", False, content)
        for index, content in enumerate(contents)
    ]
    entries += [
        ("exports/_old.xml", name, False, contents[1])
        for name in (".xml", "_a 100%.xml", "b.XML", "c.xml.tmp")
    ]
    entries += [("exports", "_old.xml", True, None)]
    return [
        (row_id, *entry[:3], datetime(2025, 1, 1), entry[3])
        for row_id, entry in enumerate(entries)
    ]
