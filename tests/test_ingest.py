"""Tests for CSV ingestion into Bronze. The ragged and misquoted records are synthetic."""

import bz2
import gzip
import random
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import pandas as pd
import pytest

from lakemart.catalog import ITEMS, MARKETING, ORDERS, REVIEWS, SOURCES
from lakemart.functions.csv_text import NULL_TOKENS
from lakemart.plans import bronze, silver
from lakemart.sources import deliveries
from lakemart.sources.deliveries import CsvFile, find_files
from lakemart.sources.location import Location
from lakemart.sources.records import RECORDS_SCHEMA, parse_records, unpack_records
from tests.comparison import executed_plan
from tests.shop import FIRST_RUN, SECOND_RUN, get_file_mtimes, write_shop


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a factory that writes a CSV file and returns its CsvFile metadata."""

    def write_csv(content, name="file.csv", source=MARKETING, received_at=FIRST_RUN):
        compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(
            Path(name).suffix, bytes
        )
        (tmp_path / name).write_bytes(compress(content.encode()))
        return CsvFile.inspect(
            Location(spark, str(tmp_path / name)), source, received_at
        )

    return write_csv


def collect_in_arrival_order(lake, source, *columns):
    df = lake.read_bronze(source).orderBy(
        "ingestion_timestamp", "source_file", "row_id"
    )
    return [tuple(row[name] for name in columns) for row in df.collect()]


@pytest.mark.parametrize(
    ("line_end", "name"), [("\n", "a.csv"), ("\r\n", "b [1].csv.gz")]
)
def test_ingest_preserves_field_text(lake, deliver, line_end, name):
    lines = [
        '\ufeff"a",b',
        '" x ","two\r\nlines\n"',
        "",
        '"say ""hi""",c:\\',
        "short",
        "1,2,extra",
        " ",
    ]
    bronze.ingest(lake, [deliver(line_end.join(lines), name)], [MARKETING])
    assert collect_in_arrival_order(lake, MARKETING, "a", "b") == [
        (" x ", "two\r\nlines\n"),
        ('say "hi"', "c:\\"),
        ("short", None),
        ("1", "2"),
        (" ", None),
    ]


def test_only_exact_null_tokens_become_null(lake, deliver):
    values = [*NULL_TOKENS, " NA", "Null"]
    bronze.ingest(
        lake, [deliver("a\n" + "\n".join(f'"{text}"' for text in values))], [MARKETING]
    )
    assert collect_in_arrival_order(lake, MARKETING, "a") == [(None,)] * 19 + [
        (" NA",),
        ("Null",),
    ]


def test_ingest_adds_lineage_partitions_by_date_and_aligns_columns_by_name(
    lake, deliver
):
    bronze.ingest(lake, [deliver("order_id,price\no1,5\n", "one.csv", ITEMS)], [ITEMS])
    mtimes_before = get_file_mtimes(lake.root)
    drifted_file = deliver(
        "note,Price,source_file,order_id\nn,6.5,mine,o2\n", "two.csv", ITEMS, SECOND_RUN
    )
    assert bronze.ingest(lake, [drifted_file], [ITEMS]) == {"items": 1}

    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    assert (lake.root / "raw/ecommerce/items/ingestion_date=2023-03-15").exists()
    columns = (
        "order_id",
        "price",
        "note",
        "ingestion_timestamp",
        "ingestion_date",
        "source_file",
    )
    assert collect_in_arrival_order(lake, ITEMS, *columns) == [
        ("o1", "5", None, FIRST_RUN, date(2023, 3, 1), "one.csv"),
        ("o2", None, "n", SECOND_RUN, date(2023, 3, 15), "two.csv"),
    ]
    renamed_columns = sorted(
        name for name in lake.read_bronze(ITEMS).columns if "~" in name
    )
    assert collect_in_arrival_order(lake, ITEMS, *renamed_columns)[1] == ("6.5", "mine")


def test_ingest_keeps_fields_with_duplicate_reserved_or_invalid_column_names(
    lake, deliver
):
    header = "a,a,A,,row_id,_corrupt_record,${env:HOME}"
    bronze.ingest(lake, [deliver(f"{header}\n1,2,3,4,5,6,7\n")], [MARKETING])
    bronze_df = lake.read_bronze(MARKETING)
    assert bronze_df.first()[1:8] == tuple("1234567")
    assert bronze_df.columns[1] == "a" and bronze_df.columns[7].startswith(
        "_{env:HOME}~"
    )


def test_retry_is_idempotent_but_redelivery_appends_rows(lake, deliver):
    for received_at in (FIRST_RUN, FIRST_RUN, FIRST_RUN + timedelta(hours=1)):
        bronze.ingest(lake, [deliver("a\n1\n", received_at=received_at)], [MARKETING])
    assert lake.read_bronze(MARKETING).count() == 2


def test_retry_with_extra_file_appends_only_that_file(lake, deliver):
    old = deliver("a\n1\n", "one.csv")
    new = deliver("a\n2\n3\n", "other.csv")
    results = [
        bronze.ingest(lake, files, [MARKETING]) for files in ([old], [old, new], [new])
    ]
    assert [row_counts["marketing"] for row_counts in results] == [1, 3, 2]
    assert collect_in_arrival_order(lake, MARKETING, "a") == [("1",), ("2",), ("3",)]


def test_incremental_ingest_loads_each_file_name_once(lake, deliver):
    bronze.ingest(lake, [deliver("a\nold\n", "old.csv")], [MARKETING])
    files = [
        deliver("a\nold\n", "old.csv", received_at=SECOND_RUN),
        deliver("a\nnew\n", "new.csv", received_at=SECOND_RUN + timedelta(hours=1)),
        deliver("a\nnew\n", "new.csv", received_at=SECOND_RUN),
    ]
    assert list(bronze.ingest_new_files(lake, files).values()) == [
        "in_bronze",
        "repeat",
        "loaded",
    ]
    mtimes_before = get_file_mtimes(lake.root)
    assert set(bronze.ingest_new_files(lake, files).values()) == {"in_bronze"}
    assert get_file_mtimes(lake.root) == mtimes_before
    assert collect_in_arrival_order(lake, MARKETING, "a") == [("old",), ("new",)]


def test_missing_file_raises_before_any_write(spark, lake, deliver, tmp_path):
    missing = CsvFile(
        "reviews", "gone.csv", FIRST_RUN, str(tmp_path / "gone.csv"), ("review_id",)
    )
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        bronze.ingest(lake, [deliver("a\n1\n"), missing])
    with pytest.raises(FileNotFoundError, match="reviews"):
        find_files(Location(spark, str(tmp_path)), [REVIEWS], FIRST_RUN)
    assert not lake.root.exists()


def test_file_name_matching_multiple_sources_is_rejected(spark, tmp_path):
    input_dir = Location(spark, write_shop(tmp_path))
    (tmp_path / "ecommerce/orders_items.csv").write_text("order_id\n")
    with pytest.raises(ValueError, match="orders_items.csv"):
        find_files(input_dir, SOURCES, FIRST_RUN)


@pytest.mark.parametrize(
    ("field", "value", "line_end"),
    [
        ('"a,""b"""', 'a,"b"', "\n"),
        ('"a\n\n""b"",\r\nc"', 'a\n\n"b",\r\nc', "\n"),
        ('"a\n\n""b"",\r\nc"', 'a\n\n"b",\r\nc', "\r\n"),
        ('12" box', '12" box', "\n"),
        ('12" box,"x\ny"', '12" box', "\n"),
    ],
)
def test_large_file_is_split_across_tasks_regardless_of_quoting(
    lake, deliver, settings, field, value, line_end
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "128KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbers = [f"{number:020d}" for number in range(24_000)]
    lines = [f"{number},{field}" if "7" in number else number for number in numbers]
    bronze.ingest(
        lake, [deliver(line_end.join(['\ufeff"a",b', "", *lines]))], [MARKETING]
    )
    assert len(lake.read_bronze(MARKETING).inputFiles()) > 3
    expected = [(number, value if "7" in number else None) for number in numbers]
    assert collect_in_arrival_order(lake, MARKETING, "a", "b") == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_edge_cases_parse_identically_across_split_sizes(
    spark, deliver, settings, line_end
):
    rng = random.Random(line_end)
    literal = [
        "a",
        "b",
        " ",
        "\t",
        '12" box',
        'a""b',
        "#",
        "\\",
        '"a"b',
        '"a,b"c"d',
        ' "x',
    ]
    literal += ["\x00", "a\uffffb", "\ufffeF\ufffe\uffff", "a\rb"]
    plain = dict(zip(literal, literal)) | {
        "": None,
        "NA": None,
        '"a,b"': "a,b",
        '"""hi"""': '"hi"',
    }
    multiline = plain | {
        '"one\ntwo"': "one\ntwo",
        '"\r\n \r\n"': "\r\n \r\n",
        '"\n""\n,"': '\n"\n,',
    }
    files, expected = [], []
    for index, suffix in enumerate(["", ".gz", ".bz2", "", "", ""] * 2):
        values = multiline if index < 6 else plain
        records = [rng.choices(list(values), k=rng.randrange(5)) for _ in range(40)]
        records = [*records, [" "], [" "] * 2] * (500 if index % 3 == 0 else 1)
        header = ["a,b,c", '\ufeff"a",b,c', f"{line_end}a,b,c", "a,b,c"][index % 4]
        lines = [header, *map(",".join, records)]
        files.append(deliver(line_end.join(lines), f"{index:02d}.csv{suffix}"))
        expected += [
            (*map(values.get, row), None, None)[:3] for row in records if ",".join(row)
        ]
    files.append(deliver(line_end.join(["a,b,c"] * 2), "repeated header.csv"))

    for split_size in ("128MB", "64KB"):
        settings({"spark.sql.files.maxPartitionBytes": split_size})
        df = deliveries.read_files(spark, MARKETING, files).orderBy(
            "source_file", "row_id"
        )
        assert df.select(*"abc").collect() == [*expected, tuple("abc")]


def test_single_line_records_are_parsed_once_without_shuffle(spark, deliver):
    df = deliveries.read_files(spark, MARKETING, [deliver('a,b,c\n1,12" box,"x,y"\n')])
    plan = executed_plan(df).partition("Initial Plan")[0]
    assert plan.count("from_csv") == 1 and "Exchange hashpartitioning" not in plan
    assert "rangepartitioning" not in plan and "FileScan text" in plan


def test_long_header_preserves_all_columns(spark, deliver):
    columns = tuple(f"é {number} {'x' * 100}" for number in range(3000))
    df = deliveries.read_files(
        spark, MARKETING, [deliver(f"{','.join(columns)}\r\n" * 2)]
    )
    assert tuple(df.columns[1:-4]) == columns
    assert df.select(columns[-1]).collect() == [(columns[-1],)]


def test_spark_job_count_is_independent_of_file_count(spark, deliver, settings):
    settings({"spark.sql.adaptive.enabled": "false"})

    def count_jobs(num_files):
        records = ["1,2", '1,"two\nlines"']
        files = [
            deliver(f"a,b\n{records[n % 2]}\n", f"{n}.csv") for n in range(num_files)
        ]
        spark.sparkContext.setJobGroup(job_group := uuid4().hex, "reading large files")
        assert deliveries.read_files(spark, MARKETING, files).count() == num_files
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(20) == count_jobs(2)


def test_large_archived_file_is_unpacked_in_parts(lake, table):
    texts = [f'{number},"line\n{number}"' for number in range(300)] + [
        '300,"never closed',
        "301,x",
    ]
    rows = [
        (n, "marketing", "big.csv", FIRST_RUN, "a,b", text)
        for n, text in enumerate(texts)
    ]
    records_df = table(RECORDS_SCHEMA, rows)
    (file,) = unpack_records(records_df, lake.landing, part_bytes=1000)
    assert len(list(Path(file.path).glob("part=*"))) == 5

    bronze.ingest(lake, [file], [MARKETING])
    expected = [(str(n), f"line\n{n}") for n in range(300)] + [
        ("300", '"never closed'),
        ("301", "x"),
    ]
    assert collect_in_arrival_order(lake, MARKETING, "a", "b") == expected
    parsed_df = parse_records(records_df, MARKETING)
    assert sorted(parsed_df.collect()) == sorted(lake.read_bronze(MARKETING).collect())


def test_imports_lake_with_inferred_types(spark, lake, tmp_path):
    loads = {
        FIRST_RUN: {"order_id": [7, 7], "order_status": ["placed", "shipped"]},
        SECOND_RUN: {"order_id": ["7", "x"], "note": [0.5, None]},
    }
    for ts, columns in loads.items():
        partition = tmp_path / f"old/raw/ecommerce/orders/ingestion_date={ts.date()}"
        partition.mkdir(parents=True)
        lineage = {
            "ingestion_date": ts.date(),
            "source_file": "o.csv",
            "data_source": "ecommerce",
        }
        load_pdf = pd.DataFrame({**columns, "ingestion_timestamp": ts, **lineage})
        load_pdf.to_parquet(partition / "orders.parquet", index=False)

    bronze.import_typed_lake(lake, Location(spark, str(tmp_path / "old")), [ORDERS])
    silver_df = silver.rebuild_snapshot(lake, ORDERS).rows.select(
        "order_id", "order_status"
    )
    assert sorted(map(tuple, silver_df.collect())) == [("7", "placed"), ("x", None)]
