"""Small synthetic datasets and helpers for building test inputs."""

from __future__ import annotations

import csv
import datetime
import io
import random
from collections import namedtuple
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schema import SALES, SALES_COLUMNS
from tallyhouse.sources.inputs import INPUT_TABLES, input_path

NAN = float("nan")
HEADER = ",".join(SALES_COLUMNS)

Sale = namedtuple(
    "Sale",
    SALES_COLUMNS,
    defaults=("O1", "2024-01-15", "C1", "Tools", "Saw", 1, 10.0, 10.0, "East", "Rep A"),
)

# Thirteen rows that together cover every cleaning rule. Expected results are computed by hand.
WORKED_EXAMPLE = [
    Sale("O1", "2023-11-05", "C1", "Tools", "Saw", 2, 10.00, 20.00, "East", "Rep A"),
    Sale("O1", "2023-11-05", "C1", "Tools", "Axe", 1, 10.25, 10.25, "East", "Rep A"),
    Sale("O2", "2023-11-20", "C2", "Tools", None, 4, None, None, "West", "Rep B"),
    Sale("O3", "2023-12-01", "C1", "Toys", "Kite", 3, 5.00, None, "East", "Rep A"),
    Sale("O4", "2023-12-31", "C2", "Toys", "Kite", 1, NAN, 26.75, "West", "Rep B"),
    Sale("O5", "2024-02-10", "C3", "Misc", None, 2, None, None, "West", "Rep C"),
    Sale("O6", "2024-02-29", "C1", None, "Rope", 1, 30.00, 30.00, "East", "Rep A"),
    Sale("O7", "2024-03-01", "C3", "Toys", "Ball", None, 7.00, None, "West", "Rep C"),
    Sale("O8", "2024-03-15", None, "Toys", "Ball", 2, 8.00, 16.00, None, None),
    Sale("O9", "2024-03-31", "C2", "Toys", "Kite", 1, None, NAN, "West", "Rep B"),
    Sale("O10", "2024-03-31", "C3", None, None, 1, None, None, "West", "Rep C"),
    Sale(None, "2024-03-20", "C4", "Toys", "Ball", 1, 9.00, 9.00, "East", "Rep A"),
    Sale("O11", None, "C4", "Toys", "Kite", 1, 11.00, 11.00, "East", "Rep A"),
]


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(
    path: Path | str, rows: Iterable[Sequence], schema: StructType
) -> None:
    """Write ``rows`` to a single Parquet file."""
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(folder: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to ``folder``; those missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(input_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def feed_record(record_id: int, received_at: str, **overrides: object) -> tuple:
    """Build a ``sales_feed`` row."""
    return (record_id, datetime.datetime.fromisoformat(received_at), *Sale(**overrides))


def correction_record(
    correction_id: int,
    issued_at_iso: str,
    kind: str,
    order_id: str,
    date: str | None = None,
    lines: list[tuple | None] | None = None,
) -> tuple:
    """Build an ``order_corrections`` row."""
    issued_at = datetime.datetime.fromisoformat(issued_at_iso)
    return (
        correction_id,
        issued_at,
        kind,
        order_id,
        date,
        "C9",
        "North",
        "Rep Z",
        lines,
    )


def csv_line(fields: Iterable[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize one record with ``csv.writer``, omitting the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def numbered_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build ``sales_csv`` rows from a mapping of file names to lines."""
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def random_sales(count: int, seed: int, months: Sequence[str]) -> list[Sale]:
    """Generate dirty, low-cardinality sales with many ties, zero totals and duplicates.

    The keys are skewed: one order and one customer each account for about a third of the rows.
    String columns include empty values, spelling variants, and two characters whose UTF-16 sort
    order differs from their code point order.
    """
    rng = random.Random(seed)

    def choose_or_null(*values: object) -> object:
        return None if rng.random() < 0.08 else rng.choice(values)

    rows = [
        Sale(
            choose_or_null(
                "O0", f"O{rng.randrange(count // 3)}", f"O{rng.randrange(count // 3)}"
            ),
            choose_or_null(f"{rng.choice(months)}-{rng.choice(['01', '02', '28'])}"),
            choose_or_null(
                "C0", f"C{rng.randrange(count // 8)}", f"C{rng.randrange(count)}"
            ),
            choose_or_null(
                "Tools", "Tools", "Tools", "tools ", "Café", "Cafe\u0301", "ALL"
            ),
            choose_or_null("Saw", "Axe", 'Rule, 12"', " saw", "\uff5e", "\U0001f528"),
            choose_or_null(1, 1, -1, 0, 3),
            choose_or_null(10.0, 10.25, 0.0, 2.675, -4.0, 1.005, NAN),
            choose_or_null(10.0, -10.0, 0.0, 1234.5, 0.125, NAN),
            choose_or_null("East", "West", "east", ""),
            choose_or_null("Rep A", "Rep B", "REP A", "", "\uff5e", "\U0001f528"),
        )
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 20)


def edge_case_tables() -> dict[str, list]:
    """Build input tables of dirty data, including date gaps and groups with all-null values."""
    months = [
        f"{year}-{month:02d}" for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    sparse_sale = Sale(
        "O-bare", "2024-02-29", "C-bare", "Bare", None, None, None, None, "Bare", "Bare"
    )
    raw_sales = random_sales(600, 1, [month for month in months if month != "2022-03"])
    raw_sales += [sparse_sale, Sale("O-last", "2024-04-30", None), Sale(*[None] * 10)]

    rng = random.Random(2)
    arrival_times = [
        "2024-03-31T23:59:59.999999",
        "2024-04-01",
        "2024-05-15T12:00",
        "2024-07-01",
    ]
    feed = [
        feed_record(2**62 + index, rng.choice(arrival_times), **sale._asdict())
        for index, sale in enumerate(
            random_sales(150, 3, ["2020-12", "2022-03", *months[-2:]])
        )
    ]

    line_item = ("Tools", "Saw", 2, NAN, 5.0)
    corrections = [
        correction_record(
            1, "2024-05-01", "replace", "O0", "2024-04-02", [line_item, line_item, None]
        ),
        correction_record(2, "2024-05-02", "cancel", "O1"),
        correction_record(3, "2024-05-01", "replace", "O1", "2021-01-01", [line_item]),
        correction_record(4, "2024-05-03", "cancel", "O2"),
        correction_record(5, "2024-05-03", "replace", "O2", None, [line_item]),
        correction_record(6, "2024-05-04", "Cancel", "O3"),
        correction_record(7, "2024-05-04", "replace", "O-bare", "2024-02-29", []),
        correction_record(
            8, "2024-05-04", "replace", "O-unknown", "2019-01-01", [line_item]
        ),
    ]

    returns = [
        (
            index,
            [sale.date, "2024-01-02", "2021-06-01"][index % 3],
            *sale[2:5],
            quantity,
        )
        for index, (sale, quantity) in enumerate(
            zip(raw_sales, [-1, -1, -1, -2, -5, 0, 1, None] * 40)
        )
    ]

    csv_sales = random_sales(90, 4, months)
    # These lines are intentionally malformed.
    malformed_lines = [
        csv_line(Sale(date="2023-02-30")),
        csv_line(Sale(quantity="1.5")),
        csv_line(Sale(revenue="$3")),
        csv_line([*Sale(), "extra"]),
        "",
        "O1,2023-01-01",
        HEADER,
    ]
    files = {
        "plain.csv": [HEADER, *map(csv_line, csv_sales[:40]), malformed_lines[0]],
        "back wards+.csv": [
            csv_line(row[::-1], csv.QUOTE_ALL) for row in [SALES_COLUMNS, *csv_sales]
        ],
        "faulty.csv": [HEADER, *malformed_lines],
        "incomplete.csv": ["order_id,date", "O1,2023-01-01"],
        "header_only.csv": [HEADER],
    }
    return {
        "sales_raw": raw_sales,
        "sales_feed": feed + rng.choices(feed, k=30),
        "order_corrections": corrections + corrections[:2],
        "sales_returns": returns + returns[:9],
        "sales_csv": [*numbered_lines(files), ("headless.csv", 2, csv_line(Sale()))],
        "product_catalog": [
            ("Saw", "Tools", 2.675, 10.0),
            ("Axe", "Tools", 10.25, 10.25),
            ("Saw", "Café", 0.0, 5.0),
            ("Unsold", "Toys", 1.0, 2.0),
        ],
        "rep_roster": [("Rep A", "East"), ("", "West"), ("Idle", "North")],
    }
