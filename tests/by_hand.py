"""Naive reference implementations of the library's calculations, evaluated per day, line or document."""

import json
import math
import re
import statistics
from calendar import monthrange
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from xml.dom import expatbuilder
from xml.dom.minidom import Element
from xml.parsers.expat import ExpatError

ONE_DAY = timedelta(days=1)


def days(start: date, end: date) -> list[date]:
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def subtract_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def back(day: date, months: int) -> date:
    """Subtract months like `subtract_months`, but map a month end to the end of the target month."""
    shifted = subtract_months(day, months)
    return month_end(shifted) if day == month_end(day) else shifted


def to_date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def safe_divide(dividend, divisor) -> float | None:
    return None if dividend is None or not divisor else float(dividend) / float(divisor)


def times(*factors) -> float | None:
    return None if None in factors else math.prod(map(float, factors))


def growth(current, base) -> float | None:
    return safe_divide((current or 0) - (base or 0), base)


def mean(values: Iterable) -> float | None:
    non_null = [value for value in values if value is not None]
    return float(sum(non_null)) / len(non_null) if non_null else None


class Series:
    """Time series of daily totals for a single group."""

    def __init__(self, entries: Iterable[tuple]):
        self.totals = {}
        for day, value in entries:
            if day and value is not None:
                self.totals[day] = self.totals.get(day, 0) + value

    def on(self, day: date):
        return self.totals.get(day)

    def where(self, predicate: Callable[[date], bool]):
        values = [value for day, value in self.totals.items() if predicate(day)]
        return sum(values) if values else None

    def between(self, start: date, end: date):
        return self.where(lambda day: start <= day <= end)

    def trailing(self, anchor: date, months: int):
        return self.between(back(anchor, months) + ONE_DAY, anchor)

    def growth_factor(self, anchor: date) -> float | None:
        two_year_ratio = (
            safe_divide(self.trailing(anchor, 12), self.trailing(back(anchor, 24), 12))
            or 0.0
        )
        return math.sqrt(two_year_ratio) if two_year_ratio >= 0 else None


def sigma_clip(values: Iterable[float], k: int = 3) -> tuple:
    """Sigma-clip with exact arithmetic and return (iterations, retained count, outlier count, mean, stddev)."""
    retained = [Fraction(value) for value in values]
    total_count, iterations = len(retained), 0
    while True:
        average = sum(retained) / len(retained)
        variance = sum((value - average) ** 2 for value in retained) / len(retained)
        inliers = [
            value for value in retained if (value - average) ** 2 <= k * k * variance
        ]
        if len(inliers) == len(retained):
            return (
                iterations,
                len(retained),
                total_count - len(retained),
                float(average),
                statistics.pstdev(retained),
            )
        retained, iterations = inliers, iterations + 1


def parse_strict_json(text: bytes | str | None):
    """Parse a JSON text, returning None if it is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text or ""
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None


def parse_json_lines(content: bytes | None) -> list:
    return [
        parse_strict_json(line)
        for line in (content or b"").split(b"\n")
        if line.strip(b" \t\r")
    ]


def line_records(content: bytes | None) -> list[tuple]:
    return [
        exported_line(value)
        for value in parse_json_lines(content)
        if isinstance(value, dict)
    ]


def document_records(content: bytes | None) -> list[tuple] | None:
    value = parse_strict_json(content)
    objects = value if isinstance(value, list) else [value]
    return (
        list(map(exported_line, objects))
        if all(isinstance(item, dict) for item in objects)
        else None
    )


def exported_line(members: dict) -> tuple:
    def get_field(name: str, expected_type: type):
        return members[name] if isinstance(members.get(name), expected_type) else None

    def get_integer(name: str, bits: int) -> int | None:
        number = get_field(name, Decimal)
        return (
            int(number)
            if number is not None
            and number == int(number)
            and -(2**bits) <= number < 2**bits
            else None
        )

    try:
        sale_date = date.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d", get_field("sale_date", str))[0]
        )
    except (TypeError, ValueError):
        sale_date = None
    amount = get_field("amount", Decimal)
    in_range = amount is not None and abs(amount) < 10**16
    amount = amount.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
    return (
        get_integer("invoice_id", 63),
        get_integer("line_no", 31),
        sale_date,
        get_field("order_type", str),
        amount,
    )


def parse_xml_root(body: str | bytes | None) -> Element | None:
    try:
        return expatbuilder.parseString(body or "", namespaces=False).documentElement
    except (ExpatError, LookupError):
        return None


def xml_children(element: Element) -> list[Element]:
    return [child for child in element.childNodes if isinstance(child, Element)]


def xml_elements(element: Element) -> list[Element]:
    return [
        element,
        *(
            descendant
            for child in xml_children(element)
            for descendant in xml_elements(child)
        ),
    ]


def xml_text(element: Element) -> str:
    text = ""
    for node in element.childNodes:
        if isinstance(node, Element):
            break
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            text += node.data
    return text


def xml_fields(
    document: bytes | None, row_tag: str, tags: Iterable[str]
) -> list[tuple]:
    """Return one tuple per XML record: its record number, then the text of each requested child tag."""

    def get_field(record: Element, tag: str) -> str | None:
        texts = [
            xml_text(child).strip(" \t\r\n")
            for child in xml_children(record)
            if child.tagName == tag
        ]
        return texts[0] or None if texts else None

    def parse_record_number(record: Element) -> int | None:
        digits = re.fullmatch("[0-9]+", get_field(record, "RECORDNO") or "")
        return int(digits[0]) if digits and int(digits[0]) < 2**63 else None

    root = parse_xml_root(document)
    records = (
        [element for element in xml_elements(root) if element.tagName == row_tag]
        if root
        else []
    )
    return [
        (parse_record_number(record), *(get_field(record, tag) for tag in tags))
        for record in records
    ]


def expected_merged_exports(
    lines: Iterable[dict], files: Iterable[tuple], loaded_at: object
) -> list[tuple]:
    """Return the sales lines after upserting the inbox files. Each file is (folder, name, timestamp, content)."""
    latest_by_key, null_key_rows = {}, []
    for folder, name, _, content in sorted(
        files, key=lambda file: (file[2], f"{file[0]}/{file[1]}")
    ):
        parse = {"jsonl": line_records, "json": document_records}.get(
            name.rpartition(".")[2] if "." in name else ""
        )
        for invoice_id, line_no, day, order_type, amount in (
            parse and folder.split("/")[0] == "inbox" and parse(content) or []
        ):
            row = (
                invoice_id,
                line_no,
                day,
                None,
                None,
                None,
                None,
                order_type,
                None,
                amount,
                None,
                loaded_at,
            )
            if None in row[:2]:
                null_key_rows.append(row)
            else:
                latest_by_key[row[:2]] = row
    rows = [tuple(line.values()) for line in lines]
    new_keys = latest_by_key.keys() - {row[:2] for row in rows}
    return (
        [latest_by_key.get(row[:2], row) for row in rows]
        + [latest_by_key[key] for key in new_keys]
        + null_key_rows
    )
