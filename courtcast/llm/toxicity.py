"""Toxicity scoring by weak supervision.

1. Extend the seed lexicons and patterns with lexicons mined from a bounded sample of labelled texts.
2. Apply them as labelling functions (LFs) to every training text, and count the distinct vote patterns in Spark.
3. Fit a generative label model on those counts to estimate the accuracies and correlations of the LFs.
4. Label a bounded sample of texts with its posteriors and fit a logistic regression on it. The features include both
   LF hits and terms associated with the posteriors, so the classifier generalises to abuse that no LF covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from courtcast.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    labelled_sample,
    valid_utf8_text,
)
from courtcast.llm.descent import optimize_adam, sigmoid
from courtcast.llm.label_model import LabelModel
from courtcast.llm.voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    TermCounts,
    LabellingFunctions,
    mine_lexicons,
)

# Feature values are clipped at this multiple of a labelling function's firing threshold.
_SATURATION = 3.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `sample_documents` caps each of the two samples; the number of mined terms is not capped."""

    seeds: LabellingFunctions = LabellingFunctions(SEED_LEXICONS, SEED_PATTERNS)
    sample_documents: int = 20_000
    penalty: float = 0.3
    steps: int = 400


class _SparseMatrix(NamedTuple):
    """A text-by-feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns])


@dataclass(frozen=True)
class FeatureSet:
    """Classifier features: an intercept, plus the strength of each LF in `groups` and of each term in `terms`."""

    groups: LabellingFunctions
    terms: list[str]

    @property
    def names(self) -> list[str]:
        return ["", *self.groups.names, *self.terms]

    def of(self, texts: pa.Array) -> _SparseMatrix:
        term_counts = TermCounts.of(texts)
        dense = np.column_stack(
            [np.ones(len(texts)), self.groups.strengths(texts, term_counts)]
        )
        (row, column), (term_rows, codes, strengths) = (
            dense.nonzero(),
            term_counts.among(self.terms).strengths(),
        )
        rows = np.append(row, term_rows)
        columns = np.append(column, dense.shape[1] + codes)
        values = np.minimum(np.append(dense[row, column], strengths), _SATURATION)
        order = np.lexsort([columns, rows])
        return _SparseMatrix(rows[order], columns[order], values[order])


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabellingFunctions
    label_model: LabelModel
    features: FeatureSet
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit on text features only. `labels` has doc_id and `label` (1 for toxic) for a subset of the documents.

        Null labels are ignored, and sampled texts are deduplicated. With no labels, only the seed labelling functions
        vote; with no documents, every score is 0.5.
        """
        texts = documents.select(valid_utf8_text())
        labelled = labelled_sample(documents, labels, settings.sample_documents)
        lfs = _add_lexicons(settings.seeds, mine_lexicons(labelled, "labelled"))
        label_model = _fit_label_model(
            labelled.unionByName(texts, allowMissingColumns=True), lfs
        )
        weakly_labelled = _with_posteriors(
            bounded_sample(texts, settings.sample_documents), lfs, label_model
        )
        expanded_lfs = _add_lexicons(
            lfs, mine_lexicons(weakly_labelled, "related", lfs.terms)
        )
        features = FeatureSet(expanded_lfs, expanded_lfs.terms)
        return cls(
            lfs,
            label_model,
            features,
            _fit_classifier(weakly_labelled, features, settings),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id and a `score` in [0, 1] for each row. Null or empty texts score like texts with no hits."""
        features, weights = self.features, self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                scores = sigmoid(features.of(chunk["text"]).times(weights))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        return select_id_and_text(documents).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def _add_lexicons(
    lfs: LabellingFunctions, lexicons: dict[str, list[str]]
) -> LabellingFunctions:
    return LabellingFunctions({**lfs.lexicons, **lexicons}, lfs.patterns)


def _fit_label_model(texts: DataFrame, lfs: LabellingFunctions) -> LabelModel:
    """Fit the label model on vote pattern counts. The rows collected are bounded by the number of LFs, not of texts."""
    num_lfs = len(lfs.names)

    def apply_lfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            vote_patterns = pack_binary(
                lfs.votes(chunk["text"]).ravel(), np.arange(len(chunk) + 1) * num_lfs
            )
            yield pa.record_batch({"votes": vote_patterns, "label": chunk["label"]})

    text_votes = texts.mapInArrow(apply_lfs, "votes binary, label double").withColumn(
        "label", F.round("label")
    )
    table = (
        text_votes.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    votes = unpack_binary(table["votes"], np.uint8)[0].reshape(-1, num_lfs)
    return LabelModel.fit(votes, table["count"].to_numpy(), table["label"].to_numpy())


def _with_posteriors(
    sample: DataFrame, lfs: LabellingFunctions, label_model: LabelModel
) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "text": chunk["text"],
                    "label": label_model.posterior(lfs.votes(chunk["text"])),
                }
            )

    return stage(sample.mapInArrow(label_batches, "text string, label double"))


def _fit_classifier(
    sample: DataFrame, features: FeatureSet, settings: ToxicitySettings
) -> np.ndarray:
    """Minimise the expected log loss under the posterior labels, with a ridge penalty.

    All weights except the intercept are constrained to be non-negative, so a hit never lowers the toxicity score.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            entries = features.of(chunk["text"])
            offsets = pa.array(sizes_to_offsets(np.bincount(entries.rows)), pa.int32())
            columns, values = (
                pa.ListArray.from_arrays(offsets, part)
                for part in (entries.columns, entries.values)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "label": chunk["label"],
                    "columns": columns,
                    "values": values,
                }
            )

    schema = "key bigint, label double, columns array<bigint>, values array<double>"
    table = (
        sample.withColumn("key", F.xxhash64("text"))
        .mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by("key")
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    matrix = _SparseMatrix(
        *map(
            np.asarray,
            (columns.value_parent_indices(), columns.flatten(), values.flatten()),
        )
    )
    labels = table["label"].to_numpy()
    weights = np.zeros(len(features.names))
    lower_bounds = np.append(-np.inf, np.zeros(len(weights) - 1))

    def compute_gradient() -> list[np.ndarray]:
        np.maximum(weights, lower_bounds, out=weights)
        error = sigmoid(matrix.times(weights)) - labels
        loss_gradient = np.bincount(
            matrix.columns, matrix.values * error[matrix.rows], len(weights)
        )
        return [loss_gradient + settings.penalty * weights]

    optimize_adam([weights], compute_gradient, settings.steps, rate=0.2)
    return np.maximum(weights, lower_bounds)
