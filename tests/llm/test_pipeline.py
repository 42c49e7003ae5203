from collections import Counter

import pytest

import corpus_pipeline
from lakemart.llm import bpe
from lakemart.llm.lines import drop_duplicate_lines
from lakemart.llm.pieces import get_tokenizer_path
from lakemart.llm.settings import ENCODING_RANKS
from lakemart.llm.tables import read_table
from lakemart.sources.scratch import materialize
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.texts import EDGE_CASE_TEXTS, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, small_data):
    stage_dfs = [read_table(spark, small_data, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_data)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    _, filtered, cleaned, deduped, mixed = (df.collect() for df in stage_dfs)

    labels = dict(
        read_table(spark, small_data, "labels").select("doc_id", "quality").collect()
    )
    retained_ids = {row.doc_id for row in filtered}
    assert (
        sum((doc_id in retained_ids) != quality for doc_id, quality in labels.items())
        <= 2
    )
    line_deduped = drop_duplicate_lines(stage_dfs[1]).collect()
    assert sorted(row[:2] for row in cleaned) == sorted(
        row[:2] for row in line_deduped if row.text.strip()
    )
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sum(row.n_chars for row in cleaned) < sum(row.n_chars for row in filtered)
    clusters = brute_force_clusters([row[:2] for row in cleaned], 5, 0.8)
    assert sorted(row.doc_id for row in deduped) == sorted(
        {root for _, _, root, _ in clusters}
    )
    assert len(deduped) < len(cleaned)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)

    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, small_data), get_tokenizer_path(ENCODING_RANKS)
    )
    actual = Counter((row.doc_id, row.decoded.decode()) for row in decoded_df.collect())
    assert actual == Counter(row[:2] for row in mixed)
    assert decoded_df.filter("NOT decodes_exactly").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, table, small_data, name, stage
):
    schema = f"{DOCUMENTS_SCHEMA}, n_lines int, keep int, original int, size int, copies int, `a.b` int"
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10**6)
    ]
    rows += [(None, "A row without an id.", "en", "src0", -1)]
    docs_df = table(schema, [(*row, *[7] * 6) for row in rows * 2])
    result_df = stage(spark, docs_df, small_data)
    assert name == "byte_level_bpe" or result_df.dtypes == docs_df.dtypes
    passthrough_df = result_df.select(
        "n_lines", "keep", "original", "size", "copies", "`a.b`"
    )
    assert passthrough_df.distinct().collect() == [(7,) * 6]
    assert stage(spark, table(schema, []), small_data).collect() == []
