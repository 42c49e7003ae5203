"""Build small Bronze exports for tests from explicit rows or randomly sampled edge-case values.

All values here, including the malformed ones, are synthetic test data.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakemart.catalog import SOURCES, ColumnType, Source

LOAD_TIMES = [
    datetime(2018, 11, 4, 0, 30),
    datetime(2022, 6, 30, 23, 59, 59, 999999),
    datetime(2022, 7, 1),
    datetime(2022, 7, 1, 8),
    datetime(2022, 12, 1),
    datetime(2023, 1, 9, 3, 4, 5, 678),
]
FILE_NAMES = ["a.csv", "B.csv", "é [1] 50%.csv", "_x=1,y*.csv"]

PADDING = [" ", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "\r\n"]
NUMBERS = [
    "1",
    "2",
    "5",
    "10.50",
    "+3",
    ".5",
    "2.",
    "1e2",
    "1.005",
    "-2.675",
    "0",
    "0.001",
    "-10.5",
]
INVALID_NUMBERS = [
    "1d",
    "NaN",
    "Infinity",
    "12,50",
    "0x1F",
    "１２",
    "1e",
    ".",
    "-",
    "1 0",
]
INTEGER_INPUTS = ["1", "2", "3", "4", "5", "6", "1.0", "2e0", "+3", "-0", "0", "2.5"]
INVALID_TIMESTAMPS = [
    "2022-02-30",
    "2022-8-1",
    "2022",
    "2022-08-01 24:00:00",
    "2022-08-01 23:59:60",
    "2022-08-01 10",
    "2022-08-01T10:00:00Z",
    "2022-08-01 10:00:00.1234567",
    "01/08/2022 10:00",
    "1677-12-31",
    "9999-12-31 00:00:00",
]
FREE_TEXTS = [
    "fine thanks",
    'say "hi", twice',
    "a\\",
    "two\nlines",
    "cr\rlf\r\n",
    " 😀 ",
    "#1",
    "12",
]
CITIES = ["são pio", "sa\u0303o pio", "SAO PIO", "Sao Pio", "vila", "\uff56ila", "😀"]
LABELS = {
    "order_status": [
        "delivered",
        "delivered",
        "Delivered",
        "shipped",
        "canceled",
        "out_of_stock",
    ],
    "payment_type": ["wallet", "Wallet", "voucher", 'a,"b"\nc'],
    "product_category_name": ["toys", "Toys", "tools", "unknown", "books"],
    "product_category_name_english": ["fun", "fun", "tools", "unknown"],
    "campaign_date": ["2022-08-28", "2022-08-30", "2022-09-02", "2018-11-04", "soon"],
    "spend": ["12", "12.00", "300", "0", "-5", "free"],
    "zip_code_prefix": ["01234", "1234", "55555", "77777", "90000"],
    "state": ["AA", "AA", "aa", "BB", "CC"],
    "city": CITIES,
    "lat": ["-23.5", "-23.51", "-23.9", "-20", "0", "-0.0", "90", "-127.7"],
    "lng": ["-46.6", "-46.61", "-46.2", "179.99", "-180", "0", "181"],
}
ID_COUNTS = {
    "order_id": 60,
    "customer_id": 30,
    "customer_unique_id": 70,
    "seller_id": 8,
}

RECORDS_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "source_name": pa.string(),
        "source_file": pa.string(),
        "received_at": pa.timestamp("us"),
        "header_text": pa.string(),
        "record_text": pa.string(),
    }
)


def write_export(
    output_dir: Path,
    tables: Mapping[str, Sequence[Mapping]],
    records: Sequence[Mapping] = (),
) -> str:
    """Write all export tables. By default, row IDs follow list order and rows share one load."""
    for source in SOURCES:
        rows = []
        for row_id, row in enumerate(tables.get(source.name, ())):
            ingested_at = row.get("ingestion_timestamp", LOAD_TIMES[0])
            defaults = {
                "row_id": row_id,
                "ingestion_timestamp": ingested_at,
                "ingestion_date": ingested_at.date(),
                "source_file": f"{source.name}.csv",
                "data_source": source.domain,
            }
            rows.append({**defaults, **row})
        table = pa.Table.from_pylist(rows, _arrow_schema(source))
        pq.write_table(table, output_dir / f"bronze_{source.name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(records, RECORDS_SCHEMA),
        output_dir / "csv_records.parquet",
    )
    return str(output_dir)


def write_dirty_export(output_dir: Path, seed: int) -> str:
    """Write an export with nulls, blanks, padding, duplicates, replays and malformed values."""
    rng = random.Random(seed)
    tables = {source.name: _dirty_history(rng, source) for source in SOURCES}
    return write_export(output_dir, tables, _dirty_records(rng))


def _arrow_schema(source: Source) -> pa.Schema:
    return pa.schema(
        {
            **({"row_id": pa.int64()} if source.business_key else {}),
            **dict.fromkeys(source.columns, pa.string()),
            "ingestion_timestamp": pa.timestamp("us"),
            "ingestion_date": pa.date32(),
            "source_file": pa.string(),
            "data_source": pa.string(),
        }
    )


def _dirty_history(rng: random.Random, source: Source) -> list[dict]:
    num_rows = {"orders": 150, "items": 400, "sellers": 20, "categories": 12}.get(
        source.name, 90
    )
    rows = []
    for _ in range(num_rows):
        values = (
            rng.choice(rows)
            if rows and rng.random() < 0.15
            else _dirty_row(rng, source)
        )
        ingested_at = rng.choice(LOAD_TIMES)
        ingestion_date = ingested_at.date() - timedelta(days=rng.choice([0, 0, 0, 400]))
        lineage = {"ingestion_timestamp": ingested_at, "ingestion_date": ingestion_date}
        rows.append({**values, **lineage, "source_file": rng.choice(FILE_NAMES)})
    rows += [
        {**row, "source_file": "again.csv"}
        for row in rows
        if row["source_file"] == "a.csv"
    ]
    row_ids = rng.sample(range(-(2**40), 2**40), len(rows))
    return [
        {**row, "row_id": row_id} for row, row_id in zip(rows, row_ids, strict=True)
    ]


def _dirty_row(rng: random.Random, source: Source) -> dict[str, str | None]:
    return {
        name: _dirty_value(rng, name, column_type)
        for name, column_type in source.columns.items()
    }


def _dirty_value(
    rng: random.Random, column_name: str, column_type: ColumnType
) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, None, "", " "])
    value = _random_value(rng, column_name, column_type)
    if rng.random() < 0.15:
        return rng.choice(PADDING) + value + rng.choice(["", *PADDING])
    return value


def _random_value(rng: random.Random, column_name: str, column_type: ColumnType) -> str:
    use_invalid = rng.random() < 0.08
    for suffix, labels in LABELS.items():
        if column_name.endswith(suffix):
            return rng.choice(labels)
    match column_type:
        case ColumnType.TEXT:
            return f"{column_name[0]}{rng.randrange(ID_COUNTS.get(column_name, 20))}"
        case ColumnType.NUMBER:
            return rng.choice(INVALID_NUMBERS if use_invalid else NUMBERS)
        case ColumnType.WHOLE:
            return rng.choice(INVALID_NUMBERS if use_invalid else INTEGER_INPUTS)
        case ColumnType.TIME:
            return (
                rng.choice(INVALID_TIMESTAMPS)
                if use_invalid
                else _random_timestamp(rng)
            )
        case _:
            return rng.choice(FREE_TEXTS)


def _random_timestamp(rng: random.Random) -> str:
    # The first hour of 4 November 2018 does not exist in the test session's time zone (DST gap).
    start = rng.choice([datetime(2018, 11, 3), *[datetime(2022, 8, 27)] * 4])
    timestamp = start + timedelta(
        days=rng.randrange(10),
        seconds=rng.choice([0, 0, 1800, 43_200.25, 86_399.999999]),
    )
    return timestamp.isoformat(rng.choice(" T"), "microseconds")[
        : rng.choice([10, 16, 19, 21, 26])
    ]


def _dirty_records(rng: random.Random) -> list[dict]:
    records = []
    for source in rng.sample(SOURCES, len(SOURCES) - 1) + [SOURCES[0]]:
        for _ in range(3):
            file_metadata = {
                "source_name": rng.choice([source.name] * 9 + [source.name.upper()]),
                "source_file": rng.choice([*FILE_NAMES, "new.csv", "new.csv", ""]),
                "received_at": rng.choice(LOAD_TIMES),
            }
            headers = [_dirty_header(rng, source) for _ in range(rng.choice([1, 1, 2]))]
            for _ in range(rng.choice([1, 25, 25])):
                header_text, column_names = rng.choice(headers)
                text = _dirty_record(rng, source, column_names)
                records.append(
                    {**file_metadata, "header_text": header_text, "record_text": text}
                )
    unknown_source_record = {**records[0], "source_name": "notes", "header_text": "a,b"}
    records += [
        {**unknown_source_record, "record_text": text}
        for text in ('1,12" box', '1,"open', '"a"b,2', "1\n,2")
    ]
    records.append(
        {**unknown_source_record, "header_text": 'a,"b', "record_text": "1,2"}
    )
    row_ids = rng.sample(range(-(2**40), 2**40), len(records))
    return [
        {**row, "row_id": row_id} for row, row_id in zip(records, row_ids, strict=True)
    ]


def _dirty_header(rng: random.Random, source: Source) -> tuple[str, list[str]]:
    extra_columns = [
        "export_note",
        "Export_Note",
        "source_file",
        "row_id",
        ' a.b`,"c',
        list(source.columns)[-1].upper(),
    ]
    column_names = [name for name in source.columns if rng.random() < 0.95]
    column_names += rng.sample(
        extra_columns, rng.choice([0, 1, 2]) if column_names else 1
    )
    rng.shuffle(column_names)
    return rng.choice(["", "\ufeff"]) + _csv_line(rng, column_names), column_names


def _dirty_record(
    rng: random.Random, source: Source, column_names: Sequence[str]
) -> str:
    if rng.random() < 0.1:
        return rng.choice(["", "", " ", ",", '""', "\ufeff"])
    values = [
        (
            rng.choice(["NA", "null", "#N/A N/A", " NA", "Null"])
            if rng.random() < 0.05
            else _dirty_value(rng, name, source.columns.get(name, ColumnType.FREE))
            or ""
        )
        for name in column_names
    ]
    num_fields = len(values) + rng.choice([0, 0, 0, 0, -1, 1])
    return _csv_line(rng, [*values, "extra"][:num_fields])


def _csv_line(rng: random.Random, values: Sequence[str]) -> str:
    def format_field(value: str) -> str:
        must_quote = any(char in value for char in '",\r\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else value
        )

    return ",".join(map(format_field, values))
