"""Tests for column expressions. The malformed values are synthetic test data."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from lakemart.functions import casts, csv_text, geo, money, text, times


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to strings and maps inputs to results."""

    def evaluate(column_fn, values):
        result_df = table("`a.b` string", [(value,) for value in values]).select(
            column_fn("a.b")
        )
        return dict(zip(values, (row[0] for row in result_df.collect()), strict=True))

    return evaluate


def test_strip_removes_only_surrounding_unicode_whitespace(apply):
    expected = {
        f"{text.WHITESPACE}Ab  c{text.WHITESPACE}": "Ab  c",
        "\u200bx\ufeff": "\u200bx\ufeff",
        " \t": "",
        None: None,
    }
    assert len(text.WHITESPACE) == 29
    assert apply(text.strip, expected) == expected


def test_fold_ignores_case_accents_and_unicode_form(apply):
    expected = {"S\u00e3o": "sao", "SA\u0303O": "sao", "\u00d8l": "\u00f8l", None: None}
    assert apply(text.fold, expected) == expected


def test_words_tokenizes_any_script(apply):
    expected = {'Olá, "МИР"\n2x!': ["olá", "мир", "2x"], " ": [], None: []}
    assert apply(text.words, expected) == expected


def test_to_number_parses_strictly(apply):
    valid = {"+3": 3.0, ".5": 0.5, "2.": 2.0, "1e3": 1000.0, "\u3000-1.5E-1\t": -0.15}
    invalid = [
        "1d",
        "7f",
        "NaN",
        "Infinity",
        "12,50",
        "0x1F",
        "1e",
        ".",
        "",
        "1 0",
        "٣",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert apply(casts.to_number, expected) == expected


def test_to_whole_parses_integers_in_decimal_and_scientific_notation(apply):
    expected = {
        "3": 3,
        "3.0": 3,
        " 3e0 ": 3,
        "0.5e1": 5,
        "-0": 0,
        "2.5": None,
        "1e30": None,
    }
    assert apply(casts.to_whole, expected) == expected


def test_to_time_parses_each_value_independently(apply):
    valid = {
        "2022-03-01": datetime(2022, 3, 1),
        " 2022-03-01T10:20\u00a0": datetime(2022, 3, 1, 10, 20),
        "2022-03-01 10:20:30.25": datetime(2022, 3, 1, 10, 20, 30, 250_000),
    }
    invalid = [
        "2022",
        "2022-02-30",
        "2022-03-01 24:00",
        "2022-03-01T10:20Z",
        "01/03/2022",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert apply(casts.to_time, expected) == expected


def test_to_time_returns_null_for_out_of_range_years(apply):
    parsed = apply(casts.to_time, [f"{year:04d}-06-01" for year in range(10_000)])
    assert [ts.year for ts in parsed.values() if ts] == list(range(1678, 2262))


def test_elapsed_seconds_ignores_dst_gap(table):
    start = datetime(2018, 11, 3, 23)
    end = datetime(2018, 11, 4, 0, 30, 0, 1)
    df = table("a timestamp_ntz, b timestamp_ntz", [(start, end)])
    actual = df.select(
        times.elapsed_seconds("a", "b"), times.timestamp_ntz_literal(end)
    ).first()
    assert tuple(actual) == (Decimal("5400.000001"), end)


def test_cents_round_decimal_value_half_away_from_zero(table):
    amounts_df = table("amount double", [(1.005,), (-2.675,), (0.004,), (None,)])
    actual = amounts_df.select(money.sum_as_cents("amount")).collect()
    assert [row[0] for row in actual] == [101, -268, 0, None]


def test_totals_do_not_depend_on_partitioning(table):
    amounts_df = table(
        "amount double", [(0.1,), (1e11,), (0.2,), (-1e11,), (0.000001,)] * 50
    )
    for num_partitions in (1, 7):
        exact_df = amounts_df.repartition(num_partitions).withColumn(
            "amount", money.exact("amount")
        )
        assert exact_df.agg(money.total("amount")).first()[0] == 15.00005


def test_great_circle_distance(table):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (1.0, 2.0, 1.0, 2.0),
    ]
    df = table(
        "a double, b double, c double, d double", [*pairs, (None, 0.0, 0.0, 0.0)]
    )
    actual = [row[0] for row in df.select(geo.haversine_km(*"abcd")).collect()]
    assert actual == [pytest.approx(111.1949), pytest.approx(20015.087), 0, None]


def test_csv_fields_round_trip_with_python_csv_writer(apply):
    rng = random.Random(3)
    expected = {}
    for _ in range(500):
        values = [
            "".join(rng.choices('a ,"\r\n\\', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(values)
        expected[buffer.getvalue().removesuffix("\r\n")] = values
    assert apply(csv_text.fields, expected) == expected
    assert all(apply(csv_text.is_well_formed, expected).values())


def test_csv_patterns_handle_very_long_records(apply):
    record = '"' + 'a""' * 200_000 + '"' + "," * 50_000
    assert apply(csv_text.is_well_formed, [record])[record]
    assert apply(csv_text.field_count, [record])[record] == 50_001


def test_misquoted_records_are_detected_and_escaped(apply):
    expected = {
        '1,12" box': '"1","12"" box"',
        '1,"open': '"1","""open"',
        "a\nb": '"a\nb"',
    }
    assert not any(apply(csv_text.is_well_formed, expected).values())
    assert apply(csv_text.defused, expected) == expected
