"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order, and each model takes the probabilities of the preceding ones as
inputs alongside the text features. Training uses out-of-fold probabilities, from models that have
not seen the row, so their weights reflect how reliable they are on unseen documents.

Binary features indicate which words and word prefixes occur in a text, once or repeatedly. They are
not normalised by length, so an abusive paragraph contributes equally in long and short documents.
An L1 penalty drives most weights to zero, so length alone does not increase the score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from newsloom.llm.corpus import unique_column_name, with_derived_columns
from newsloom.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    find_runs,
    stable_argsort,
    to_list_array,
)
from newsloom.llm.words import normalise_texts, split_words, word_hashes

THRESHOLD = 0.5

_FEATURE_BITS = 24
_FEATURES = 1 << _FEATURE_BITS

# Word prefixes approximate stems, so that word forms unseen in training still match.
_STEM_BYTES = (4, 6)

_SCREENED_FEATURES = 4096
_L1, _L2 = 0.3, 0.01
_SWEEPS = 40
_ENTRIES_AT_ONCE = 1 << 20


class _IncidenceMatrix(NamedTuple):
    """A sparse binary matrix with ``height`` rows, stored as unique (row, feature) pairs."""

    height: int
    rows: np.ndarray
    features: np.ndarray

    def slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the rows and features in slices to keep temporary arrays small."""
        n_slices = len(self.rows) // _ENTRIES_AT_ONCE + 1
        return zip(
            np.array_split(self.rows, n_slices), np.array_split(self.features, n_slices)
        )


@dataclass(frozen=True)
class LinearModel:
    """A logistic model over sorted ``features`` and the probabilities of earlier categories."""

    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def predict(self, texts: _IncidenceMatrix, earlier: np.ndarray) -> np.ndarray:
        rows, feature_indices = _select_feature_entries(texts, self.features)
        margin = np.bincount(rows, self.weights[feature_indices], texts.height)
        return _sigmoid(margin + earlier @ self.chain_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    models: dict[str, LinearModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``<category>_probability`` column per category, computed from the full ``text``.

        Rows are scored independently without a shuffle, so duplicate rows, null ids and other
        columns pass through; existing columns with an output name are replaced. Null texts and
        texts without words get probability 0 in every category. Empty input returns no rows.
        """
        schema = ", ".join(
            f"`{category}_probability` double" for category in self.models
        )
        return with_derived_columns(
            docs, ["text"], lambda texts: list(self._predict(texts).T), schema
        )

    def drop_rejected(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = THRESHOLD
    ) -> DataFrame:
        """Drop rows scoring above ``threshold`` in any of ``categories``; keep the rest as is."""
        category_indices = [
            list(self.models).index(category) for category in categories
        ]
        rejected_col = unique_column_name(docs, "_rejected")

        def flag_rejected(texts: pa.Array) -> list[np.ndarray]:
            return [(self._predict(texts)[:, category_indices] > threshold).any(axis=1)]

        flagged = with_derived_columns(
            docs, ["text"], flag_rejected, f"{rejected_col} boolean"
        )
        return flagged.filter(~col(rejected_col)).drop(rejected_col)

    def _predict(self, texts: pa.Array) -> np.ndarray:
        model_features = np.concatenate(
            [model.features for model in self.models.values()]
        )
        incidence, has_words = _extract_features(texts, model_features)
        probabilities = np.zeros((len(texts), len(self.models)), order="F")
        for i, model in enumerate(self.models.values()):
            probabilities[:, i] = (
                model.predict(incidence, probabilities[:, :i]) * has_words
            )
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    sample_rows: int = 10_000,
    sample_features: int = 10_000_000,
) -> ClassifierChain:
    """Train a classifier chain on the binary (0/1) ``categories`` columns of ``labels``.

    Training uses a deterministic sample of at most ``sample_rows`` labelled documents with at most
    ``sample_features`` features in total. Duplicate texts count once. Conflicting labels resolve to
    1, and a null label excludes the row from that category only. A category with no positive
    examples is never predicted, so a chain trained without labels rejects nothing.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    sample = _sample_labelled_docs(
        docs, labels, categories, sample_rows, sample_features
    ).toArrow()
    lengths = pc.list_value_length(sample["features"]).to_numpy()
    rows = np.repeat(
        np.arange(len(sample), dtype=np.min_scalar_type(len(sample))), lengths
    )
    incidence = _IncidenceMatrix(
        len(sample), rows, pc.list_flatten(sample["features"]).to_numpy()
    )
    fold_ids = np.arange(incidence.height) % folds
    out_of_fold = np.zeros((incidence.height, len(categories)))
    models = {}
    for i, category in enumerate(categories):
        targets = sample[f"label{i}"].to_numpy().astype(float)
        is_labelled = ~np.isnan(targets)
        earlier_probabilities = out_of_fold[:, :i]
        models[category] = _fit(
            incidence, earlier_probabilities, targets == 1, is_labelled
        )
        for fold in range(folds if i + 1 < len(categories) else 0):
            held_out = fold_ids == fold
            model = _fit(
                incidence, earlier_probabilities, targets == 1, is_labelled & ~held_out
            )
            out_of_fold[held_out, i] = model.predict(incidence, earlier_probabilities)[
                held_out
            ]
    return ClassifierChain(models)


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_features: int,
) -> DataFrame:
    def extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
        incidence, _ = _extract_features(texts)
        return [
            to_list_array(
                incidence.features, np.bincount(incidence.rows, minlength=len(texts))
            )
        ]

    label_cols = [f"label{i}" for i in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    doc_labels = labels.select(
        "doc_id", *[col(category).cast("int") for category in categories]
    )
    doc_labels = (
        doc_labels.toDF("doc_id", *label_cols).groupBy("doc_id").agg(*label_aggs)
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample_key = xxhash64("doc_id")
    sampled_labels = matched_labels.orderBy(sample_key, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = with_derived_columns(
        texts, ["text"], extract_feature_lists, "features array<int>"
    )
    deduplicated = examples.groupBy("features").agg(
        F.min(sample_key).alias("ticket"), *label_aggs
    )
    running_total = F.sum(size("features")).over(Window.orderBy("ticket"))
    return deduplicated.withColumn("so_far", running_total).filter(
        col("so_far") <= max_features
    )


def _extract_features(
    texts: pa.Array, feature_subset: np.ndarray | None = None
) -> tuple[_IncidenceMatrix, np.ndarray]:
    """Return the hashed feature matrix and a mask of the texts that contain words.

    An even feature id indicates that a term occurs, and the next odd id that it occurs repeatedly.
    If ``feature_subset`` is given, only the terms of those features are extracted.
    """
    words = split_words(normalise_texts(texts))
    word_rows = parent_indices(words.counts)
    pairs = []
    stems = [
        words._replace(ends=np.minimum(words.ends, words.starts + n))
        for n in _STEM_BYTES
    ]
    lookup = (
        None if feature_subset is None else _build_feature_lookup(feature_subset & ~1)
    )
    for term_type, spans in enumerate([words, *stems]):
        terms = (2 * (word_hashes(spans) + term_type) % _FEATURES).astype(np.int32)
        selection = slice(None) if feature_subset is None else lookup[terms]
        pairs.append(word_rows[selection] << _FEATURE_BITS | terms[selection])
    pairs = np.sort(np.concatenate(pairs))
    pairs[1:] += pairs[1:] == pairs[:-1]
    rows, features = np.divmod(pairs[find_runs(pairs)[0]], _FEATURES)
    return (
        _IncidenceMatrix(len(texts), rows, features.astype(np.int32)),
        words.counts > 0,
    )


def _build_feature_lookup(features: np.ndarray) -> np.ndarray:
    lookup = np.zeros(_FEATURES, bool)
    lookup[features] = True
    return lookup


def _select_feature_entries(
    texts: _IncidenceMatrix, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each matching entry's row and its index in ``features``, which must be sorted."""
    lookup = _build_feature_lookup(features)
    entries = []
    for rows, feature_ids in texts.slices():
        mask = lookup[feature_ids]
        entries.append(
            (rows[mask], np.searchsorted(features, feature_ids[mask]).astype(np.int16))
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _screen_features(
    texts: _IncidenceMatrix, positive: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Return the sorted features whose positive rate differs most significantly from chance."""
    is_train_positive = used & positive
    positive_features = np.concatenate(
        [feature_ids[is_train_positive[rows]] for rows, feature_ids in texts.slices()]
    )
    features, positive_counts = np.unique(positive_features, return_counts=True)
    total_counts = np.zeros_like(positive_counts)
    for rows, feature_ids in texts.slices():
        feature_ids = np.sort(feature_ids[used[rows]])
        total_counts += np.searchsorted(
            feature_ids, features, "right"
        ) - np.searchsorted(feature_ids, features)
    scores = (positive_counts - positive[used].mean() * total_counts) / np.sqrt(
        total_counts
    )
    return np.sort(
        features[np.argsort(-np.abs(scores), kind="stable")[:_SCREENED_FEATURES]]
    )


def _fit(
    texts: _IncidenceMatrix, earlier: np.ndarray, positive: np.ndarray, used: np.ndarray
) -> LinearModel:
    """Fit an elastic-net logistic regression on the ``used`` rows by coordinate descent."""
    if not positive[used].any():
        return LinearModel(
            np.zeros(0, np.int32), np.zeros(0), np.zeros(earlier.shape[1]), -np.inf
        )
    features = _screen_features(texts, positive, used)
    rows, feature_indices = _select_feature_entries(texts, features)
    rows, feature_indices = rows[used[rows]], feature_indices[used[rows]]
    offsets = lengths_to_offsets(np.bincount(feature_indices, minlength=len(features)))
    rows_by_feature = rows[stable_argsort(feature_indices)]
    train_rows = np.flatnonzero(used)
    weights = np.zeros(len(features))
    chain_weights = np.zeros(earlier.shape[1])
    bias = np.log(positive[used].sum() / (1 + (~positive[used]).sum()))
    margin = np.full(texts.height, bias)

    def update_coordinate(
        weight: float, row_indices: np.ndarray, values: np.ndarray | float, l1: float
    ) -> float:
        probabilities = _sigmoid(margin[row_indices])
        curvature = (probabilities * (1 - probabilities) * values**2).sum()
        linear_term = (
            curvature * weight
            - ((probabilities - positive[row_indices]) * values).sum()
        )
        proposed_weight = (
            np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (curvature + _L2)
        )
        step = min(max(proposed_weight - weight, -1), 1)
        margin[row_indices] += step * values
        return weight + step

    for _ in range(_SWEEPS):
        abs_gradients = np.abs(
            np.bincount(
                feature_indices, (_sigmoid(margin) - positive)[rows], len(features)
            )
        )
        # Activate only the features with the largest gradients, to keep merely correlated ones out.
        active = np.flatnonzero(
            (weights != 0)
            | (abs_gradients > max(_L1, abs_gradients.max(initial=0) / 2))
        )
        for j in active[np.argsort(-abs_gradients[active])]:
            weights[j] = update_coordinate(
                weights[j], rows_by_feature[offsets[j] : offsets[j + 1]], 1.0, _L1
            )
        for j, values in enumerate(earlier[train_rows].T):
            chain_weights[j] = update_coordinate(
                chain_weights[j], train_rows, values, _L1
            )
        bias = update_coordinate(bias, train_rows, 1.0, 0.0)
    return LinearModel(
        features[weights != 0], weights[weights != 0], chain_weights, bias
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
