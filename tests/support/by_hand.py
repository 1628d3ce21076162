"""Pure Python reference implementations of jobs that SQL cannot express, run row by row and file by file."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

import regex

from starload.functions.text import MISSING_MARKERS
from starload.schema import FEED_FIELDS, FEED_HEADERS
from tests.support.snapshots import BOM, read_rows


def present(text: str | None) -> str | None:
    return None if text in MISSING_MARKERS else text


def month(text: str) -> date | None:
    match = regex.fullmatch(r"[1-9][0-9]{3}-(0[1-9]|1[0-2])", text)
    return date(int(text[:4]), int(text[5:]), 1) if match else None


def province_key(dguid: str) -> int | None:
    return int(dguid[-2:]) if regex.fullmatch("[0-9]+", dguid[-2:]) else None


def code(industry: str) -> str | None:
    match = regex.search(r" \[(.*?)\]", industry)
    return match[1] if match else None


def label(industry: str) -> str:
    return regex.sub(
        r"\A\p{White_Space}+|\p{White_Space}+\Z",
        "",
        regex.sub(r"\p{White_Space}* \[.*\]", "", industry),
    )


def amount(text: str) -> float | None:
    match = regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    )
    return float(text) if match and math.isfinite(float(text)) else None


def six_fields(row) -> tuple:
    return tuple(getattr(row, field) for field in FEED_FIELDS)


def filter_complete_rows(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if all(map(present, row))]


def parse_coded_rows(rows: Iterable[tuple]) -> set[tuple]:
    """Parse complete rows with a NAICS code into (month, province, variant, code, amount).

    Fields that fail to parse are ``None``.
    """
    return {
        (month(ref_date), province_key(dguid), variant, code(naics), amount(value))
        for ref_date, _, dguid, variant, naics, value in filter_complete_rows(rows)
        if code(naics) is not None
    }


def read_valid_facts(folder: str) -> list:
    facts = read_rows(folder, "fact_sales")
    return [
        fact
        for fact in facts
        if None not in vars(fact).values() and math.isfinite(fact.value)
    ]


def read_place_coordinates(folder: str) -> dict[str, tuple[str, str]]:
    coords_by_name = defaultdict(set)
    for place in read_rows(folder, "place_coordinates"):
        if None not in vars(place).values():
            coords_by_name[place.name].add((place.latitude, place.longitude))
    return {
        name: min(coords) for name, coords in coords_by_name.items() if len(coords) == 1
    }


class ReferenceLoader:
    """In-memory reference warehouse that starts from a snapshot and loads one file at a time."""

    def __init__(self, folder: str, reject_long_names: bool = True):
        self.folder = folder
        self.reject_long_names = reject_long_names
        self.places = read_place_coordinates(folder)
        self.provinces = {row.id: row.name for row in read_rows(folder, "dim_province")}
        self.industries = {row.id: row.name for row in read_rows(folder, "dim_naics")}
        self.variants = {
            row.name for row in read_rows(folder, "dim_seasonal_adjustment")
        }
        self.facts: list[tuple] = []
        self.outcomes: dict[str, str] = {}
        self.reports: list[tuple] = []

    def load_pending(self, max_files: int | None = None) -> ReferenceLoader:
        logged_files = {row.file_name for row in read_rows(self.folder, "dim_file_log")}
        landing_files = sorted(
            (row.modified_at, row.file_name)
            for row in read_rows(self.folder, "landing_files")
        )
        rows_by_file = defaultdict(list)
        for row in read_rows(self.folder, "landing_rows"):
            rows_by_file[row.file_name].append(six_fields(row))
        for file_name in [
            name
            for _, name in landing_files
            if name.endswith(".csv") and name not in logged_files
        ][:max_files]:
            self.load(file_name, rows_by_file[file_name])
        return self

    def load(self, file_name: str, raw_rows: list[tuple]) -> None:
        rows = filter_complete_rows(raw_rows)
        provinces = {
            (province_key(row[2]), row[1]) for row in rows if row[1] in self.places
        }
        provinces = {
            (key, geo)
            for key, geo in provinces
            if key is not None and key not in self.provinces
        }
        industries = {(code(row[4]), label(row[4])) for row in rows}
        industries = {
            (key, text)
            for key, text in industries
            if key is not None and key not in self.industries
        }
        variants = {row[3] for row in rows} - self.variants
        facts = parse_coded_rows(rows)
        check_results = {
            "bad_type": all(None not in fact for fact in facts),
            "key_conflict": len(dict(provinces)) == len(provinces)
            and len(dict(industries)) == len(industries),
            "too_long": (len(file_name) <= 100 or not self.reject_long_names)
            and all(
                len(geo) <= 50 and max(map(len, self.places[geo])) <= 20
                for _, geo in provinces
            )
            and all(len(key) <= 10 and len(text) <= 100 for key, text in industries)
            and all(len(variant) <= 50 for variant in variants),
            "unknown_province": {fact[1] for fact in facts}
            <= self.provinces.keys() | dict(provinces).keys(),
        }
        is_valid = all(check_results.values())
        outcome = next(
            (check for check in check_results if not check_results[check]),
            "loaded" if facts else "no_facts",
        )
        insert_counts = (
            len(new_rows) * is_valid
            for new_rows in (facts, provinces, industries, variants)
        )
        self.reports.append(
            (
                file_name,
                outcome,
                len(raw_rows),
                len(rows),
                len(set(rows)),
                *insert_counts,
            )
        )
        self.outcomes[file_name] = "loaded" if is_valid else "rejected"
        if is_valid:
            self.provinces.update(provinces)
            self.industries.update(industries)
            self.variants |= variants
            self.facts += [
                (
                    file_name,
                    ref_date,
                    key,
                    self.provinces[key],
                    variant,
                    naics,
                    self.industries[naics],
                    value,
                )
                for ref_date, key, variant, naics, value in facts
            ]


def parse_csv_records(content: str) -> tuple[list[list[str]], bool]:
    """Return the records parsed before the first quoting error, and whether the CSV is well formed."""
    records = []
    record = []
    field = ""
    state = "fresh"
    for char in content.removeprefix(BOM) + "\n":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "plain":
                return records, False
            state, field = "quoted", field + '"' * (state == "closed")
        elif char in ",\r\n":
            if char == "," or record or state != "fresh":
                record.append(field)
            if char != "," and record:
                records.append(record)
                record = []
            state, field = "fresh", ""
        elif state == "closed":
            return records, False
        else:
            state, field = "plain", field + char
    return records, state != "quoted"


def parse_upload_rows(content: str) -> list[tuple] | None:
    """Return the six feed fields of each data record, or ``None`` if the CSV is malformed or lacks a feed header."""
    records, is_well_formed = parse_csv_records(content)
    if not (
        is_well_formed and records and set(FEED_HEADERS.values()) <= set(records[0])
    ):
        return None
    column_indices = [records[0].index(name) for name in FEED_HEADERS.values()]
    return [
        tuple(present(record[i]) if i < len(record) else None for i in column_indices)
        for record in records[1:]
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
