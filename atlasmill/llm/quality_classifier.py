"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content features and another its page features (source metadata
and layout). In each round both score all documents outside the training set, and each supplies
high-confidence pseudo-labels to the other. The final prediction combines their calibrated log odds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, struct, xxhash64

from atlasmill.llm.arrays import RaggedArray
from atlasmill.llm.logistic import (
    Classifier,
    Examples,
    fit_calibrated,
    probability,
    fit_logistic_regression,
)
from atlasmill.llm.quality_views import content_terms, hash_metadata, page_terms
from atlasmill.llm.tasks import ColumnBatch, stored, with_computed_columns
from atlasmill.operators.frames import create_local_dataframe, union_all

VIEWS = ("content", "page")


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters, which also bound the number of rows held in memory.

    Training uses at most ``max_labelled`` labelled rows, sampled by a hash of their id, plus up to
    ``guesses`` pseudo-labels per round, defect, view and class. A pseudo-label needs a calibrated
    probability of at least ``confidence``, and has weight ``guess_weight`` relative to a true label.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    rounds: int = 2
    guesses: int = 250
    confidence: float = 0.95
    guess_weight: float = 0.25


@dataclass(frozen=True)
class Detector:
    """The per-view classifiers for one defect, and the weights and bias that combine them."""

    views: Mapping[str, Classifier]
    blend: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    detectors: Mapping[str, Detector]
    metadata: Sequence[str]


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a detector for each boolean defect column in ``labels`` (all except ``doc_id``).

    Null labels are treated as unlabelled, and conflicting labels resolve to true. Labels with no
    matching document are ignored, as are null ids. Rows are deduplicated by id and by content. A
    defect with no positive examples is never detected.
    """
    defects = [name for name in labels.columns if name != "doc_id"]
    doc_labels = labels.groupBy("doc_id").agg(
        array(*map(F.max, defects)).alias("labels")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labelled
    )
    sample = _collect_views(docs, sampled_labels, config)
    states = {
        defect: _CoTrainingState(
            [row | {"label": row["labels"][index]} for row in sample]
        )
        for index, defect in enumerate(defects)
    }

    def fit_model() -> QualityModel:
        detectors = {
            defect: state.fit(config.guess_weight) for defect, state in states.items()
        }
        return QualityModel(detectors, config.metadata)

    model = fit_model()
    training_ids = {row["doc_id"] for row in sample}
    for _ in range(config.rounds):
        training_ids_df = broadcast(
            create_local_dataframe(
                docs.sparkSession, zip(training_ids), "doc_id bigint"
            )
        )
        unlabelled = docs.filter(col("doc_id").isNotNull()).join(
            training_ids_df, "doc_id", "left_anti"
        )
        pseudo_labels = _collect_views(
            docs, _select_pseudo_labels(unlabelled, model, config), config
        )
        if not pseudo_labels:
            break
        training_ids.update(row["doc_id"] for row in pseudo_labels)
        for defect, state in states.items():
            state.receive([row for row in pseudo_labels if row["fault"] == defect])
        model = fit_model()
    return model


def classify(docs: DataFrame, model: QualityModel, max_risk: float = 0.5) -> DataFrame:
    """Add ``kept`` and, per defect, ``p_<defect>``, ``p_<defect>_content`` and ``p_<defect>_page``.

    A document is kept unless the probability of any defect exceeds ``max_risk``. Texts are scored
    in full, without a shuffle. A null text has no content terms, and null metadata is treated as
    a distinct value. Duplicate rows get the same scores, and empty input produces empty output.
    Other columns pass through, unless a result column replaces them.
    """

    def compute(texts: pa.Array, metadata: pa.Array) -> ColumnBatch:
        terms = _terms_by_view(texts, metadata)
        predictions = {"kept": np.ones(len(texts), bool)}
        for defect, detector in model.detectors.items():
            log_odds = [detector.views[view].log_odds(terms[view]) for view in VIEWS]
            combined = detector.blend[:-1] @ log_odds + detector.blend[-1]
            predictions |= zip(
                _probability_columns(defect),
                map(probability, [combined, *log_odds]),
                strict=True,
            )
            predictions["kept"] &= probability(combined) <= max_risk
        return predictions

    probability_fields = (
        f"`{name}` double"
        for defect in model.detectors
        for name in _probability_columns(defect)
    )
    schema = ", ".join(["kept boolean", *probability_fields])
    return with_computed_columns(
        docs, compute, schema, "text", hash_metadata(docs, model.metadata)
    )


class _CoTrainingState:
    """The labelled and pseudo-labelled training examples of each view for one defect."""

    def __init__(self, sample: Sequence[dict]) -> None:
        rows = _deduplicate_by_content(
            row for row in sample if row["label"] is not None
        )
        self._labelled = {view: _build_examples(rows, view) for view in VIEWS}
        self._guessed = {view: _build_examples([], view) for view in VIEWS}

    def receive(self, pseudo_labels: Sequence[dict]) -> None:
        for view in VIEWS:
            rows = _deduplicate_by_content(
                row for row in pseudo_labels if row["learner"] == view
            )
            self._guessed[view] = self._guessed[view].followed_by(
                _build_examples(rows, view)
            )

    def fit(self, pseudo_label_weight: float) -> Detector:
        fits = [
            fit_calibrated(self._labelled[v], self._guessed[v], pseudo_label_weight)
            for v in VIEWS
        ]
        classifiers, held_out_log_odds = zip(*fits, strict=True)
        blend = fit_logistic_regression(
            np.column_stack(held_out_log_odds), self._labelled[VIEWS[0]].labels
        )
        return Detector(dict(zip(VIEWS, classifiers, strict=True)), blend)


def _select_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, config: CoTrainingConfig
) -> DataFrame:
    """For each defect, learner view and class, select the pseudo-labels the learner scores lowest.

    The teacher view must be confident and the combined prediction must agree, so that a weak view
    cannot degrade a strong one.
    """
    score_columns = [
        name for defect in model.detectors for name in _probability_columns(defect)
    ]
    scored = stored(classify(unlabelled, model).select("doc_id", *score_columns))
    selections = []
    for defect, learner, label in product(model.detectors, VIEWS, (True, False)):
        p_combined, *p_by_view = (
            col(p) if label else 1 - col(p) for p in _probability_columns(defect)
        )
        p_learner, p_teacher = p_by_view if learner == VIEWS[0] else reversed(p_by_view)
        candidates = scored.filter(
            (p_teacher >= config.confidence)
            & (p_combined > 0.5)
            & (p_learner < p_teacher)
        )
        selected = (
            candidates.orderBy(p_learner, xxhash64("doc_id"))
            .limit(config.guesses)
            .select("doc_id")
        )
        tags = {"fault": lit(defect), "learner": lit(learner), "label": lit(label)}
        selections.append(selected.withColumns(tags))
    return union_all(selections)


def _collect_views(
    docs: DataFrame, selected: DataFrame, config: CoTrainingConfig
) -> list[dict]:
    """Collect the ``selected`` rows with the terms of both views. The config bounds their count."""
    metadata_hashes = hash_metadata(docs, config.metadata).alias("metadata")
    document = struct("text", metadata_hashes).alias("document")
    joined = docs.select("doc_id", document).join(broadcast(stored(selected)), "doc_id")
    deduplicated = joined.groupBy(*selected.columns).agg(
        F.min("document").alias("document")
    )

    def compute(texts: pa.Array, metadata: pa.Array) -> ColumnBatch:
        return {
            view: terms.to_lists()
            for view, terms in _terms_by_view(texts, metadata).items()
        }

    schema = ", ".join(f"{view} array<int>" for view in VIEWS)
    features = with_computed_columns(
        deduplicated, compute, schema, "document.text", "document.metadata"
    )
    batches = features.drop("document").toArrow().to_batches()
    return sorted(
        (row for batch in batches for row in _rows_of(batch)), key=itemgetter("doc_id")
    )


def _terms_by_view(texts: pa.Array, metadata: pa.Array) -> dict[str, RaggedArray]:
    return {"content": content_terms(texts), "page": page_terms(texts, metadata)}


def _probability_columns(defect: str) -> list[str]:
    return [f"p_{defect}", *(f"p_{defect}_{view}" for view in VIEWS)]


def _rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows whose terms are zero-copy slices of the batch, so training holds them only once."""
    terms = {view: RaggedArray.from_lists(batch[view]) for view in VIEWS}
    for index, row in enumerate(batch.drop_columns(list(VIEWS)).to_pylist()):
        yield row | {view: terms[view][index] for view in VIEWS}


def _deduplicate_by_content(rows: Iterable[dict]) -> list[dict]:
    """Return the first row for each distinct set of content terms."""
    first_rows: dict[bytes, dict] = {}
    for row in rows:
        first_rows.setdefault(
            hashlib.blake2b(row["content"], digest_size=16).digest(), row
        )
    return list(first_rows.values())


def _build_examples(rows: Sequence[dict], view: str) -> Examples:
    return Examples(
        [row[view] for row in rows], np.array([row["label"] for row in rows], bool)
    )
