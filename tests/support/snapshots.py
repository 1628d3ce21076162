"""Small test snapshots. All names, values and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from starload.schema import FEED_HEADERS
from starload.sources.snapshot import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EMOJI = "\N{GRINNING FACE}"
BOM = "\N{BYTE ORDER MARK}"
LONG_PLACE_NAME = "P" * 51

PLACES = [
    ("Avon", "45.0", "-70"),
    ("Avon", "45.0", "-70"),
    ("Brel", "46", "-71.5"),
    ("Brel", None, "0"),
    ("Côte, Haute", "47", "-72"),
    ("Dun", "48", "-73"),
    ("Esk", "49", "-74"),
    (f"Fa{EMOJI}", "50", "-75"),
    ("Twice", "1", "1"),
    ("Twice", "1", "2"),
    ("Half", "1", None),
    (None, "2", "2"),
    ("", "3", "3"),
    (LONG_PLACE_NAME, "4", "4"),
    ("Fine", "5." + "0" * 20, "5"),
]
PROVINCES = [
    (10, "Avon", "45.0", "-70.0"),
    (7, "Brel", " 46 ", "west"),
    (24, None, None, "1e999"),
    (30, "Avon", "1", "1"),
    (31, LONG_PLACE_NAME, "1", "1"),
    (32, EMOJI * 50, "1", "1"),
]
INDUSTRIES = [
    ("", "Empty"),
    ("3", "All goods"),
    ("31-33", "Making"),
    ("311", "Food mills"),
    ("3111", "Food pellets"),
    ("31119", None),
    ("3112", "Food mills"),
    ("321", "Wood mills"),
    ("32111", "Wood planks"),
    ("é1", "Accent"),
    ("é12", "Accent too"),
    ("44", "N" * 101),
    ("55555555555", "Long code"),
    ("9", "Unused"),
]
VARIANTS = [
    (1, "Unadjusted"),
    (2, "Seasonally adjusted"),
    (5, "Unadjusted"),
    (7, None),
    (8, "V" * 51),
]

_TYPICAL_VALUES = {
    "place": [
        ("Avon", "2016A10"),
        ("Brel", "2016A07"),
        ("Brel", "7"),
        ("Côte, Haute", "2016A24"),
    ],
    "variant": ["Unadjusted", "Seasonally adjusted"],
    "naics": [
        "Food mills [311]",
        "Food pellets [3111]",
        "Wood mills [321]",
        "Making [31-33]",
    ],
    "value": ["100", "100.0", "7", "12.25", "0", "-3"],
}
_BENIGN_EDGE_VALUES = {
    "place": [
        ("avon", "X10"),
        ("Nowhere", "X10"),
        ("Twice", "X07"),
        ("Half", "X24"),
        ("NA", "X10"),
        ("Dunn", "10"),
        ("Avon", None),
        ("Dun", "X40"),
        (f"Fa{EMOJI}", "X42"),
        (f"FA{EMOJI}{EMOJI}", "X10"),
        (" ", "X10"),
    ],
    "variant": ["Trend", "unadjusted", "Unadjusted ", "n/a", None, 'Say "x", y'],
    "naics": [
        "No code",
        "Tight[9]",
        "Open [3",
        "Empty []",
        "A [1] mid [2] end",
        "\tFood mills\xa0 [311] ",
        "Two\nlines [322]",
        "Cut [3\n] again [323]",
        "Re\rturn [32\r4]",
        "Wood sheds [3219]",
        "null",
        "Food products [311]",
        "Back\\slash [325]",
        "Accent [é1]",
        " [326]",
        EMOJI * 100 + " [327]",
    ],
    "value": [None, "", "NA", "#N/A N/A", " 12 ", "1E3", "+.5", "5.", "-0", "1e-400"],
}
_INVALID_VALUES = {
    "place": [
        ("Esk", "X40"),
        ("Nowhere", "X41"),
        ("Esk", "X41"),
        (LONG_PLACE_NAME, "X43"),
        ("Fine", "X44"),
        ("Avon", "XX"),
        ("Avon", "X 1"),
        ("Avon", "X-1"),
        ("Avon", "X1\n"),
        ("Avon", "١٢"),
    ],
    "variant": ["W" * 51],
    "naics": ["Wood huts [3219]", "L" * 101 + " [328]", "Code [12345678901]"],
    "value": [
        "12d",
        "1,000",
        "Infinity",
        "1e999",
        "..",
        " ",
        "\t1",
        "1\n",
        "0x10",
        "na",
    ],
}
_INVALID_MONTHS = [
    "2022-13",
    "2022-1",
    "2022-01-15",
    "0999-01",
    "2022-01\n",
    " 2022-01",
]
_NOTES = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\",
    "line\nbreak",
    "crlf\r\nand\rcr",
    "#x",
    "\0",
    BOM,
    "NULL",
]


def write_snapshot(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the given rows as a Parquet snapshot. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def generate_feed_rows(
    rng: random.Random, month: str, count: int, error_rate: float = 0.0
) -> list[tuple]:
    """Generate six-field feed rows. ``error_rate`` is the probability of drawing a value that can fail a load."""

    def draw(field: str):
        p = rng.random()
        return rng.choice(
            (
                _INVALID_VALUES
                if p < error_rate
                else _BENIGN_EDGE_VALUES if p > 0.8 else _TYPICAL_VALUES
            )[field]
        )

    def draw_month():
        p = rng.random()
        return rng.choice(
            _INVALID_MONTHS
            if p < error_rate / 2
            else ["2021-11", "NaN", None] if p > 0.93 else [month]
        )

    return [
        (draw_month(), *draw("place"), draw("variant"), draw("naics"), draw("value"))
        for _ in range(count)
    ]


def _generate_facts(rng: random.Random) -> list[tuple]:
    rows = []
    for province in (10, 7, 24):
        for variant in (1, 2):
            for code in ("3", "311", "3111", "31119", "3112", "32111", "", "é12"):
                level, phase = rng.randint(50, 900), len(code)
                for step in range(rng.choice([0, 0, 0, 20, 40]), 48):
                    value = float(
                        round(
                            level
                            * (1 + step / 100)
                            * (1 + math.sin((step + phase) * math.pi / 6) / 4)
                        )
                    )
                    value = rng.choices(
                        [value, value * 1000, 0.0, -value, 100.0, 7.0],
                        [90, 1, 1, 1, 4, 3],
                    )[0]
                    sales_date = date(
                        2018 + step // 12,
                        step % 12 + 1,
                        rng.choices([1, 17], [9, 1])[0],
                    )
                    rows += [
                        (sales_date, province, variant, code, value)
                    ] * rng.choices([1, 0, 2], [92, 3, 5])[0]
    edge_values = [
        [None, date(2016, 2, 29), date(2021, 11, 1), date(2021, 12, 31)],
        [None, 10, 30, 31, 99],
        [None, 1, 5, 7, 8, 99],
        [None, "311", "44", "55555555555", "777", "é1"],
        [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 100.0, -8.0],
    ]
    edge_rows = [tuple(map(rng.choice, edge_values)) for _ in range(250)]
    constant_series = [
        (date(2021, month, 1), 30, 1, "321", 5.0) for month in range(1, 13)
    ]
    return rows + edge_rows + edge_rows[:60] + constant_series


def _generate_uploads(rng: random.Random) -> list[tuple]:
    header = ",".join(FEED_HEADERS.values())
    texts = [
        "",
        BOM,
        "\n\r\n",
        header,
        f"\n\n{header}\n\n",
        f'{header}\n""\n \n,',
        header.lower(),
        f'"{header}',
        f'{header},"x"y\n1',
        f"{header},VALUE,,\n2022-01,Avon,10,U,A [1],5,6\n{header}",
        header.replace(",", ";"),
        f"{BOM}{BOM}{header}",
        f'{header}\n2022-01,A"von',
        f'{header}\n"' + 'x""\n' * 30_000 + '"',
    ]
    for _ in range(50):
        column_order = rng.sample(range(7), 7)
        records = [(*FEED_HEADERS.values(), "NOTE")]
        records += [
            (*row, rng.choice(_NOTES))
            for row in generate_feed_rows(rng, "2022-01", 12, rng.choice([0, 0, 0.05]))
        ]
        buffer = io.StringIO()
        for record in records:
            line = io.StringIO()
            fields = [record[index] for index in column_order][
                : rng.choices([7, 4], [30, 1])[0]
            ]
            csv.writer(
                line, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            ).writerow(fields)
            buffer.write(
                line.getvalue()[:-2] + rng.choice(["\n", "\r\n", "\r", "\n\n"])
            )
        content = rng.choice(["", BOM]) + buffer.getvalue()
        texts.append(
            content[: rng.choice([None, None, None, -1, rng.randrange(len(content))])]
        )
    return [
        (rng.choice(["", "in/a b/"]) + f"2022-{index}.csv", text)
        for index, text in enumerate(texts)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every snapshot table, with a high proportion of edge cases."""
    rng = random.Random(seed)
    error_rates = {
        "2021-10": 0.03,
        "2021-11": 0,
        "2021-12": 0,
        "2022-01": 0,
        "2022-02": 0.1,
        "2022-03": 0,
        "2022-05": 0,
    }
    source_rows = [
        (
            *row[:5],
            "thousands",
            None,
            row[5],
            rng.choice(["A", "", None]),
            rng.choice(_NOTES),
        )
        for month, error_rate in error_rates.items()
        for row in generate_feed_rows(rng, month, 150, error_rate)
    ]
    file_names = [
        "2022-01.csv",
        "2021-11_r1.csv",
        "2021-12.csv",
        "2022-02 (é+%41).csv",
        "2021-11_r2.csv",
        "_a:b[1]{x}*.csv",
        "2022-03.CSV",
        "notes.txt",
        "empty.csv",
        "2021-10/x.csv",
        "n" * 101 + ".csv",
        *(
            f"2022-{month:02}_{suffix}.csv"
            for month in range(9, 3, -1)
            for suffix in "ba"
        ),
    ]
    rows_by_file = {
        name: generate_feed_rows(
            rng,
            name[:7] if name[0] == "2" else "2022-06",
            25,
            0.015 if index % 3 == 2 else 0,
        )
        for index, name in enumerate([*file_names, "unlisted.csv"])
        if name != "empty.csv"
    }
    rows_by_file["copy.csv"] = rows_by_file["2022-01.csv"][::-1] * 2
    start = datetime(2022, 12, 25)
    return {
        "source_observations": source_rows + source_rows[::9] + [(None,) * 10],
        "extract_cursors": [
            ("fresh", "2021-11", "0000-00"),
            ("a/b c", "x", "2021-12"),
            ("stalled", "2021-10", "2022-03"),
            ("bad start", "2022-13", "0000-00"),
            ("bad cursor", "2021-10", "2022-1"),
            ("007", "x", "2022-04"),
            ("far", "x", "9999-12"),
            ("", "2022-03", "0000-00"),
        ],
        "landing_files": [
            (name, start + timedelta(days=index // 2, microseconds=index % 4 == 1))
            for index, name in enumerate([*file_names, "copy.csv"])
        ],
        "landing_rows": [
            (name, 3 * index + 1, *row, rng.choice(["A", None]))
            for name, rows in rows_by_file.items()
            for index, row in enumerate(rows)
        ],
        "csv_uploads": _generate_uploads(rng),
        "place_coordinates": PLACES,
        "dim_province": PROVINCES,
        "dim_naics": INDUSTRIES,
        "dim_seasonal_adjustment": VARIANTS,
        "dim_file_log": [
            (1, "2021-10", "2021-10.csv", datetime(2021, 3, 14, 2, 30), "Processed"),
            (2, "2021-11", None, None, None),
            (4, "2021-12", "2021-12.csv", start, "Processed"),
            (9, "2021-12", "2021-12.csv", start, "S" * 21),
            (6, None, "lost.csv", start, "Processed"),
            (7, "2015-06", "2015-06.csv", start, "Processed"),
        ],
        "fact_sales": _generate_facts(rng),
    }
