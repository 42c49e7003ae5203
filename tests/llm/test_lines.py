from lakemart.definitions import load_definition
from lakemart.llm import queries
from lakemart.llm.lines import drop_duplicate_lines
from tests.comparison import assert_same_rows
from tests.llm.texts import assert_matches_corpus_sql

FOOTER = "All rights are reserved"


def test_corpus_matches_sql(spark, medium_data):
    result_df = queries.line_dedup(spark, medium_data)
    assert_matches_corpus_sql(
        result_df, load_definition("lines_kept_per_document"), medium_data
    )


def test_dedup_keys_normalize_only_ascii_whitespace_and_case(corpus):
    accented = "É" * 20
    rows = [
        (1, f"one\n\x0b {FOOTER.upper()}\r\nshort\n{accented}"),
        (2, f"{FOOTER}\nshort\n{FOOTER}\n{accented.lower()}\n"),
        (3, f"{FOOTER}\nshort\n{FOOTER}\n{accented}"),
        (4, f"\u00a0{FOOTER}"),
    ]
    expected = [
        (1, f"one\nshort\n{accented}", 4, 1),
        (2, f"short\n{accented.lower()}\n", 5, 2),
        (*rows[2], 4, 0),
        (*rows[3], 1, 0),
    ]
    assert_same_rows(drop_duplicate_lines(corpus(rows)).collect(), expected)


def test_line_length_is_measured_in_code_points(corpus):
    docs_df = corpus((doc_id, f"{'😀' * 19}\n{'😀' * 20}") for doc_id in range(3))
    assert sorted(row.n_dropped for row in drop_duplicate_lines(docs_df).collect()) == [
        0,
        1,
        1,
    ]


def test_null_and_duplicate_rows(corpus):
    rare_line = "Only two documents have this line"
    rows = [(1, FOOTER), (1, FOOTER), (1, f"{rare_line}\n{FOOTER}"), (1, rare_line)]
    rows += [(2, f"{FOOTER}\n{rare_line}")]
    rows += [(3, FOOTER), (None, FOOTER), (None, rare_line), (4, None), (5, "")]
    expected = [
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, rare_line, 2, 1),
        (1, rare_line, 1, 0),
        (2, rare_line, 2, 1),
    ]
    expected += [(3, FOOTER, 1, 0), (None, FOOTER, 1, 0), (None, rare_line, 1, 0)]
    expected += [(4, "", 1, 0), (5, "", 1, 0)]
    assert_same_rows(drop_duplicate_lines(corpus(rows)).collect(), expected)


def test_very_long_text(corpus):
    long_text = "\n".join(f"{FOOTER}\nline {i}" for i in range(100_000))
    result_df = drop_duplicate_lines(
        corpus([(1, long_text), (2, FOOTER), (3, FOOTER)])
    ).filter("doc_id = 1")
    assert result_df.first()[1:] == (
        long_text.replace(f"{FOOTER}\n", ""),
        200_000,
        100_000,
    )


def test_column_name_collisions_and_empty_table(table):
    schema = (
        "doc_id long, text string, row_key int, Dropped int, `a.b` int, n_lines string"
    )
    result_df = drop_duplicate_lines(table(schema, [(1, "x", 2, 3, 4, "old")]))
    assert result_df.collect() == [(1, "x", 2, 3, 4, 1, 0)]
    assert drop_duplicate_lines(table(schema, [])).collect() == []
