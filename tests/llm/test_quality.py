# The low-quality texts in these tests are synthetic and deliberately garbled.
import random

import numpy as np
import pytest

from lakemart.llm.quality import CoTraining
from lakemart.llm.tables import load_document_metadata, read_table
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, random_words

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_and_calibration(spark, large_data):
    docs_df, labels_df = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    metadata_df = load_document_metadata(docs_df, large_data)
    scores_df = CoTraining().score(
        docs_df, metadata_df, labels_df.where("doc_id % 3 = 0")
    )
    holdout = scores_df.join(labels_df.where("doc_id % 3 <> 0"), "doc_id").toPandas()
    assert scores_df.count() == docs_df.count()
    assert holdout.keep[holdout.quality == 1].mean() > 0.995
    assert holdout.keep[holdout.quality == 0].mean() < 0.05
    assert np.mean((holdout.score - holdout.quality) ** 2) < 0.01
    for score_col in ("text_score", "metadata_score"):
        assert holdout[score_col].mean() == pytest.approx(
            holdout.quality.mean(), abs=0.03
        )


def test_text_view_learns_unlabeled_noise_pattern_from_metadata_pseudo_labels(table):
    rng = random.Random(0)

    def make_text(suffix=""):
        return " ".join(
            word + suffix for word in random_words(rng, rng.randrange(40, 200))
        )

    rows = [(i, make_text(), "library") for i in range(1000)]
    rows += [
        (i, make_text("#" if i < 1300 else "~"), "farm") for i in range(1000, 1600)
    ]
    docs_df = table("doc_id long, text string, source string", rows)
    labels_df = table(
        LABELS_SCHEMA, [(i, int(i < 1000)) for i in (*range(300), *range(1000, 1300))]
    )
    holdout_df = table(
        "doc_id long, text string", [(i, make_text("~")) for i in range(50)]
    )

    def count_false_positives(n_rounds):
        model = CoTraining(n_rounds).fit(docs_df, docs_df.drop("text"), labels_df)
        assert all(model.pseudo_labels.values()) == bool(n_rounds)
        return (
            model.score(holdout_df, holdout_df.select("doc_id"))
            .where("text_score > 0.5")
            .count()
        )

    assert (count_false_positives(0), count_false_positives(2)) == (50, 0)


def test_scores_do_not_depend_on_partitioning(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    trainer = CoTraining(exchanges=2, exchange_size=100, max_labels=300)
    single_partition_df, multi_partition_df = (
        trainer.score(docs_df.repartition(n), docs_df.drop("text"), labels_df)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df.collect(), multi_partition_df.collect())


@pytest.mark.parametrize(
    ("labels", "keeps"),
    [
        ([], True),
        ([(3, 1), (4, None), (None, 0), (99, 0)], True),
        ([(3, 1), (3, 0)], False),
    ],
)
def test_edge_case_rows_with_few_labels(table, labels, keeps):
    schema = "doc_id long, text string, keep string, good double"
    blank_rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS[:3])]
    text_rows = [
        (i, text, "x", -1.0)
        for i, text in enumerate([*EDGE_CASE_TEXTS[3:], "a b " * 10**5], 3)
    ]
    null_id_rows = [(None, "text", "x", 0.0)]
    docs_df = table(schema, blank_rows + text_rows * 2 + null_id_rows)
    result_df = CoTraining().filter(
        docs_df, docs_df.drop("text"), table(LABELS_SCHEMA, labels)
    )
    assert_same_rows(result_df.collect(), text_rows * 2 * keeps + null_id_rows)


def test_empty_table(corpus, table):
    docs_df = corpus([])
    assert (
        CoTraining()
        .score(docs_df, docs_df.drop("text"), table(LABELS_SCHEMA, [(1, 1)]))
        .collect()
        == []
    )
