"""Plain-Python reference implementations of the cell and file parsing rules, used to verify the Spark expressions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import unicodedata
from dataclasses import dataclass
from decimal import Decimal
from itertools import groupby


def strip_accents(text: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", text)
        if not unicodedata.category(c).startswith("M")
    )


def slug(text: str | None) -> str | None:
    return (
        "_".join(strip_accents(text).lower().split()) if text and text.strip() else None
    )


def display_name(text: str | None) -> str:
    normalized = " ".join(unicodedata.normalize("NFC", text or "").split()).replace(
        "_", " "
    )
    return "".join(
        "".join(run).capitalize() for _, run in groupby(normalized, str.isalpha)
    )


def number(cell: str | None, decimal_comma: bool = False) -> Decimal | None:
    text = (cell or "").strip().replace("," if decimal_comma else ".", ".")
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text)):
        return Decimal(text)
    return None


def parse_measure(cell: str | None, decimal_comma: bool = False) -> float | None:
    value = number(cell, decimal_comma)
    return None if value is None else float(value)


def count(cell: str | None, decimal_comma: bool = False) -> int:
    value = int(number(cell, decimal_comma) or 0)
    return value if -(2**63) <= value < 2**63 else 0


def date(cell: str | None, day_first: bool | None = None) -> dt.date | None:
    """Parse an ISO date, or a slash-separated date if ``day_first`` is specified."""
    text = (cell or "").strip()
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            return dt.date(*map(int, text.split("-")))
        if day_first is not None and re.fullmatch(
            r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text
        ):
            first, second, year = map(int, text.split("/"))
            return (
                dt.date(year, second, first)
                if day_first
                else dt.date(year, first, second)
            )
    except ValueError:
        pass
    return None


def parse_dates_by_majority(cells: list[str | None]) -> list[dt.date | None]:
    day_first = sum(date(cell, False) is None for cell in cells) > len(cells) / 2
    return [
        date(cell, day_first) or date(re.sub("[^0-9W-]", "", cell or ""))
        for cell in cells
    ]


def week_start(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


@dataclass
class CsvFile:
    encoding: str
    delimiter: str
    header: list[str]
    lines: list[list[str | None]]

    def column(self, index: int | None) -> list[str | None]:
        return [None if index is None else line[index] for line in self.lines]

    def find(self, *aliases: str) -> int | None:
        names = [name.lower() for name in self.header]
        return next((names.index(alias) for alias in aliases if alias in names), None)

    def counts(self, index: int | None) -> list[int]:
        return [count(cell, self.delimiter == ";") for cell in self.column(index)]


def has_unclosed_quote(text: str, delimiter: str) -> bool:
    """Return whether a quoted cell is unterminated, or spans lines and has its closing quote in mid-cell."""
    matches = re.finditer(
        rf'(?<![^{delimiter}\n])"((?:[^"]|"")*+)("?)(?=(\r\n|.?))', text, re.DOTALL
    )
    return any(
        not match[2]
        or "\n" in match[1]
        and match[3] not in (delimiter, "\n", "\r\n", "")
        for match in matches
    )


def read_csv(content: bytes) -> CsvFile:
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    delimiter = ";" if text[:4096].count(";") > text[:4096].count(",") else ","
    parts = re.split(r"\r?\n", text) if has_unclosed_quote(text, delimiter) else [text]
    readers = (
        csv.reader(io.StringIO(part, newline=""), delimiter=delimiter) for part in parts
    )
    header, *lines = [line for reader in readers for line in reader if line] or [[]]
    padded = [
        [cell or None for cell in (line + [""] * len(header))[: len(header)]]
        for line in lines
    ]
    return CsvFile(encoding, delimiter, [name.strip() for name in header], padded)
