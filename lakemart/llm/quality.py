"""Document quality classification using co-training.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One model
uses the text and another the metadata. In every round, each scores all unlabelled documents and
passes its most confident predictions to the other as pseudo-labels. Both are calibrated on a
holdout set, and a final regression on that set combines the two calibrated views.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from lakemart.llm.corpus import get_texts_by_id
from lakemart.llm.logistic import LogisticModel, sigmoid
from lakemart.llm.quality_views import (
    content_matrix,
    build_metadata_view,
    build_text_view,
    trait_matrix,
)
from lakemart.llm.workers import Batches, map_batches
from lakemart.sources.literals import lookup_table
from lakemart.sources.scratch import ScratchTables, materialize

# Maps each view's column to its feature matrix builder and ridge penalty.
VIEWS = {"content": (content_matrix, 0.02), "traits": (trait_matrix, 3.0)}
STUDENT_VIEWS = {"content": "traits", "traits": "content"}

# Hold out every Nth label per class for calibration, if each class yields at least MIN_HELD_OUT.
HOLD_OUT_EVERY = 4
MIN_HELD_OUT = 2

SCORE_SCHEMA = (
    "doc_id long, text_score double, metadata_score double, score double, keep boolean"
)


@dataclass(frozen=True)
class Examples:
    """A feature matrix for one view, with a binary quality label per document."""

    features: np.ndarray
    good: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> "Examples":
        return Examples(self.features[mask], self.good[mask])

    def __add__(self, other: "Examples") -> "Examples":
        features = np.vstack((self.features, other.features))
        return Examples(features, np.append(self.good, other.good))


@dataclass(frozen=True)
class QualityModel:
    """A calibrated model per view, the model that combines them, and pseudo-label counts per view."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    pseudo_labels: dict[str, int]

    def score(
        self, docs: DataFrame, metadata: DataFrame, keep_from: float = 0.5
    ) -> DataFrame:
        """Score new documents, with the same output as :meth:`CoTraining.score`."""
        return self.score_views(build_feature_views(docs, metadata), keep_from)

    def score_views(self, views: DataFrame, keep_from: float) -> DataFrame:
        def score_batches(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                margins = _predict_margins(self.views, batch)
                has_words = batch["n_words"].to_numpy() > 0
                combined = sigmoid(self.combination.margins(margins)) * has_words
                yield {
                    "doc_id": batch["doc_id"],
                    "text_score": sigmoid(margins[:, 0]),
                    "metadata_score": sigmoid(margins[:, 1]),
                    "score": combined,
                    "keep": has_words & (combined >= keep_from),
                }

        return map_batches(views, score_batches, SCORE_SCHEMA)


@dataclass(frozen=True)
class CoTraining:
    """Trains on ``labels`` (``doc_id``; ``quality`` 1 or 0) and on the unlabelled documents.

    ``metadata`` has a ``doc_id`` and any other columns, in any number of rows per document. The
    models are fitted on at most ``max_labels`` labelled documents, sampled by a hash of the id. In
    each of ``exchanges`` rounds, a view produces at most ``exchange_size`` pseudo-labels that meet
    ``confidence``, with class quotas proportional to the labels. Nothing else is collected to the
    driver, so its memory use does not grow with the corpus.

    Ids are read as in :func:`get_texts_by_id`. A text without words scores 0 and is never kept. Null
    labels are ignored, and conflicting ones count as negative. Null or missing metadata carries no
    signal. Without labels, all other documents score 0.5 and are kept; with labels of one class,
    they are assigned that class. Confidence ties are broken deterministically, so runs are
    reproducible.
    """

    exchanges: int = 3
    exchange_size: int = 1000
    confidence: float = 0.95
    max_labels: int = 10_000
    keep_from: float = 0.5

    def fit(
        self, docs: DataFrame, metadata: DataFrame, labels: DataFrame
    ) -> QualityModel:
        with ScratchTables() as scratch:
            return self._fit(
                scratch.store(
                    _join_labels(build_feature_views(docs, metadata), labels)
                ),
                scratch,
            )

    def score(
        self, docs: DataFrame, metadata: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Return each document's per-view and combined quality probabilities, and a ``keep`` flag."""
        with ScratchTables() as scratch:
            views = scratch.store(
                _join_labels(build_feature_views(docs, metadata), labels)
            )
            return materialize(
                self._fit(views, scratch).score_views(views, self.keep_from)
            )

    def filter(
        self, docs: DataFrame, metadata: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Drop rejected documents and return the rest unchanged. Rows with a null id are kept."""
        rejected = (
            self.score(docs, metadata, labels).filter("NOT keep").select("doc_id")
        )
        return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")

    def _fit(self, views: DataFrame, scratch: ScratchTables) -> QualityModel:
        labelled_ids = (
            views.filter("good IS NOT NULL")
            .select("doc_id")
            .orderBy(xxhash64("doc_id"))
        )
        sample = _collect_by_ids(
            views, labelled_ids.limit(self.max_labels).toArrow()["doc_id"].to_pylist()
        )
        labels = sample["good"].to_numpy(zero_copy_only=False)
        is_holdout = _select_holdout(labels)
        labelled = {
            view: Examples(build_matrix(sample[view]), labels)
            for view, (build_matrix, _) in VIEWS.items()
        }
        training = {view: examples[~is_holdout] for view, examples in labelled.items()}
        pseudo_labelled_ids: dict[str, set[int]] = {view: set() for view in VIEWS}

        def fit_views() -> dict[str, LogisticModel]:
            return {
                view: _fit_calibrated_model(
                    view, training[view], labelled[view][is_holdout]
                )
                for view in VIEWS
            }

        models = fit_views()
        for _ in range(self.exchanges if is_holdout.any() else 0):
            pseudo_labels = self._confident(
                models, views, pseudo_labelled_ids, labels.mean(), scratch
            )
            if not pseudo_labels:
                break
            rows = _collect_by_ids(views, {doc_id for _, doc_id in pseudo_labels})
            for student, (build_matrix, _) in VIEWS.items():
                student_labels = [
                    pseudo_labels.get((student, doc_id))
                    for doc_id in rows["doc_id"].to_pylist()
                ]
                new_examples = Examples(
                    build_matrix(rows[student]), np.array(student_labels, np.bool_)
                )
                training[student] += new_examples[
                    np.array([label is not None for label in student_labels])
                ]
                pseudo_labelled_ids[student] |= {
                    doc_id for view, doc_id in pseudo_labels if view == student
                }
            models = fit_views()

        combination = LogisticModel(np.array([1.0, 0.0]), 0.0)
        if is_holdout.any():
            combination = LogisticModel.calibration(
                _predict_margins(models, sample)[is_holdout], labels[is_holdout]
            )
        return QualityModel(
            models,
            combination,
            {view: len(ids) for view, ids in pseudo_labelled_ids.items()},
        )

    def _confident(
        self,
        models: dict[str, LogisticModel],
        views: DataFrame,
        pseudo_labelled_ids: dict[str, set[int]],
        positive_rate: float,
        scratch: ScratchTables,
    ) -> dict[tuple[str, int], bool]:
        """Return the most confident new pseudo-labels, keyed by student view and document id."""
        min_margin = np.log(self.confidence / (1 - self.confidence))
        n_positive = round(self.exchange_size * positive_rate)
        quotas = {True: n_positive, False: self.exchange_size - n_positive}

        def propose_pseudo_labels(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                for teacher, margins in zip(VIEWS, _predict_margins(models, batch).T):
                    is_new = ~np.isin(
                        ids, list(pseudo_labelled_ids[STUDENT_VIEWS[teacher]])
                    )
                    is_candidate = is_new & (np.abs(margins) >= min_margin)
                    students = pa.repeat(STUDENT_VIEWS[teacher], is_candidate.sum())
                    yield {
                        "pupil": students,
                        "doc_id": ids[is_candidate],
                        "margin": margins[is_candidate],
                    }

        schema = "pupil string, doc_id long, margin double"
        candidates = scratch.store(
            map_batches(views.filter("good IS NULL"), propose_pseudo_labels, schema)
        )
        top_candidates = (
            candidates.filter(
                (col("pupil") == student) & ((col("margin") > 0) == label)
            )
            .orderBy(F.abs("margin").desc(), "doc_id")
            .limit(quota)
            for student in VIEWS
            for label, quota in quotas.items()
        )
        selected = reduce(DataFrame.union, top_candidates).collect()
        return {(row.pupil, row.doc_id): row.margin > 0 for row in selected}


def build_feature_views(docs: DataFrame, metadata: DataFrame) -> DataFrame:
    return build_text_view(get_texts_by_id(docs)).join(
        build_metadata_view(metadata), "doc_id", "left"
    )


def _join_labels(views: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        expr("every(double(quality) > 0) AS good")
    )
    return views.join(doc_labels, "doc_id", "left")


def _collect_by_ids(views: DataFrame, ids: list[int] | set[int]) -> pa.RecordBatch:
    """Collect the rows for a bounded set of ids, in a deterministic pseudo-random order."""
    id_lookup = lookup_table(views.sparkSession, zip(ids), "doc_id long")
    rows = (
        views.join(id_lookup, "doc_id").withColumn("draw", xxhash64("doc_id")).toArrow()
    )
    ordered = rows.sort_by("draw")
    return pa.record_batch(
        [column.combine_chunks() for column in ordered.columns], rows.schema
    )


def _select_holdout(labels: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask for calibration, all false if either class is too small."""
    class_ranks = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    has_enough_labels = (
        min(labels.sum(), (~labels).sum()) >= HOLD_OUT_EVERY * MIN_HELD_OUT
    )
    return (class_ranks % HOLD_OUT_EVERY == 0) & has_enough_labels


def _fit_calibrated_model(
    view: str, training: Examples, holdout: Examples
) -> LogisticModel:
    model = LogisticModel.fit(training.features, training.good, ridge=VIEWS[view][1])
    if not len(holdout.good):
        return model
    scaling = LogisticModel.calibration(
        model.margins(holdout.features)[:, None], holdout.good
    )
    return LogisticModel(
        model.weights * scaling.weights, model.bias * scaling.weights[0] + scaling.bias
    )


def _predict_margins(
    models: dict[str, LogisticModel], batch: pa.RecordBatch
) -> np.ndarray:
    """Return the calibrated log odds of each row, one column per view."""
    columns = [
        models[view].margins(build_matrix(batch[view]))
        for view, (build_matrix, _) in VIEWS.items()
    ]
    return np.column_stack(columns)
