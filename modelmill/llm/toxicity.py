"""Toxicity scores from averaged subword embeddings and a linear softmax (Joulin et al. 2017).

A text is represented as a bag of its distinct words and their character n-grams, so a misspelt
insult shares most of its embeddings with the correct spelling. Each hashed subword has an embedding
and a pooling weight, learned jointly with the softmax layer. Non-toxic subwords get low weights, so
a few insults in a long text are not diluted by the averaging.
"""

from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from modelmill.functions.columns import column
from modelmill.llm.corpus import (
    add_computed_columns,
    bounded_slices,
    filter_by_predicate,
    release_memory,
)
from modelmill.llm.sampling import LabelledSample, sample_labelled_texts
from modelmill.llm.storage import Storable
from modelmill.llm.subwords import Bags, SubwordHasher
from modelmill.models.losses import probabilities

SUBWORDS = SubwordHasher(shortest=3, longest=6, bits=21)
FIT_BATCH_BYTES = 256 << 10
MAX_EPOCHS = 30
SKETCH_SIZE = 8
BASELINE_WEIGHT = 0.003
# Likelihood-ratio (G-test) statistic at which a subword has a 50% probability of depending on the
# label. About 1 in 1,000 subwords exceeds it by chance.
EVEN_EVIDENCE = 11.0
# Smoothing: every average includes a zero vector of this weight, so no single subword dominates.
NEUTRAL_WEIGHT = 500.0
# Adagrad epsilon. Smaller gradients give proportionally small steps, so rare subwords don't overfit.
DAMPING = 1e-3


class TrainingBatch(NamedTuple):
    """A batch of labelled texts whose bags hold indices into `subwords`."""

    subwords: np.ndarray
    bags: Bags
    labels: np.ndarray


class Gradients(NamedTuple):
    """Gradients of the loss with respect to each `ToxicityModel` parameter."""

    embeddings: np.ndarray
    salience: np.ndarray
    output: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class ToxicityModel(Storable):
    """Per-subword embeddings and log pooling weights (`salience`), plus the softmax layer."""

    embeddings: np.ndarray
    salience: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_rows: int = 8000,
        max_bytes: int = 16 << 20,
        seed: int = 0,
        **train_kwargs,
    ) -> "ToxicityModel":
        """Train on a sample of at most `max_rows` labelled texts totalling at most `max_bytes`.

        Labels other than 0 and 1 are ignored. With no labels, every score is 0.1; with only one
        class, every text is predicted to be of that class.
        """
        labels = labels.withColumn(label, column(label).try_cast("double"))
        sample = sample_labelled_texts(
            docs,
            labels.filter(column(label).isin(0, 1)),
            key=key,
            text=text,
            label=label,
            max_rows=max_rows,
            max_bytes=max_bytes,
            seed=seed,
        )
        model = cls.from_sample(sample, seed=seed, **train_kwargs)
        release_memory()
        return model

    @classmethod
    def from_sample(
        cls,
        sample: LabelledSample,
        *,
        width: int = 4,
        steps: int = 200,
        rate: float = 0.3,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train all parameters jointly with mini-batch Adagrad on class-weighted cross-entropy."""
        keep_mask = _near_dedup_mask(sample.texts, sample.labels)
        texts = sample.texts.filter(keep_mask)
        labels = sample.labels[keep_mask].astype(np.intp)
        batch_slices = bounded_slices(texts, FIT_BATCH_BYTES)
        batches = [
            TrainingBatch(*_to_subword_bags(texts[rows]).compacted(), labels[rows])
            for rows in batch_slices
        ]
        prior = np.array(
            [sample.class_sizes.get(0, 0) + 0.9, sample.class_sizes.get(1, 0) + 0.1]
        )
        prior = prior / prior.sum()
        class_counts = np.bincount(labels, minlength=2)
        model = cls(
            np.zeros((SUBWORDS.buckets, width), np.float32),
            _initial_salience(batches, class_counts),
            np.random.default_rng(seed)
            .normal(0, width**-0.5, (width, 2))
            .astype(np.float32),
            np.log(prior),
        )
        if class_counts.all():
            # The sample is balanced, so use class weights to restore the true class distribution.
            model._train(batches, len(batches) * prior / class_counts, steps, rate)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _score_texts(self._projected(), texts)

    def transform(
        self, docs: DataFrame, *, text: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Add the columns `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

        Every row is scored independently on its full text, including duplicate rows and rows
        without an id. Null and empty texts get the score of an empty bag. Existing columns with
        the same names are overwritten, and empty input gives empty output.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self._projected())

        def predict(texts):
            scores = _score_texts(broadcast_params.value, texts)
            return scores, scores >= threshold

        return add_computed_columns(docs, text, predict, "score double, predicted int")

    def keep_harmless(
        self, docs: DataFrame, *, text: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Return the rows that `transform` would not flag as toxic, unchanged."""
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self._projected())
        return filter_by_predicate(
            docs,
            text,
            lambda texts: _score_texts(broadcast_params.value, texts) < threshold,
        )

    def gradients(
        self, bags: Bags, labels: np.ndarray, class_weights: np.ndarray
    ) -> Gradients:
        """Compute the gradients of the summed cross-entropy loss, weighted by `class_weights`."""
        weights, weighted_log_odds, intercept = self._projected()
        means, total_weights = _mean_log_odds(bags, weights, weighted_log_odds)
        errors = class_weights[labels] * (probabilities(means + intercept) - labels)
        scatter_add = partial(bags.spread_over_subwords, count=len(weights))
        log_odds_grads = (weights * scatter_add(errors / total_weights)).astype(
            weights.dtype
        )
        class_signs = np.array((-1, 1), weights.dtype)
        return Gradients(
            np.outer(log_odds_grads, self.output @ class_signs),
            weighted_log_odds / weights * log_odds_grads
            - weights * scatter_add(errors * means / total_weights),
            np.outer(log_odds_grads @ self.embeddings, class_signs),
            errors.sum() * class_signs,
        )

    def _projected(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each subword's weight and weighted log-odds, and the log-odds of an empty bag.

        Averaging and the output layer are linear, so these score the same as the full embeddings.
        """
        weights = np.exp(self.salience)
        log_odds = self.embeddings @ np.diff(self.output)[:, 0]
        return weights, weights * log_odds, self.bias[1] - self.bias[0]

    def _train(
        self,
        batches: list[TrainingBatch],
        class_weights: np.ndarray,
        steps: int,
        learning_rate: float,
    ) -> None:
        """Run sparse Adagrad in place. Each step uses a submodel of only its batch's subwords."""
        parameters = list(vars(self).values())
        accumulators = [np.zeros(len(param), np.float32) for param in parameters]
        for subwords, bags, labels in islice(
            cycle(batches), min(steps, MAX_EPOCHS * len(batches))
        ):
            row_indices = [
                subwords,
                subwords,
                np.arange(len(self.output)),
                np.arange(len(self.bias)),
            ]
            batch_params = [
                param.take(idx, axis=0) for param, idx in zip(parameters, row_indices)
            ]
            grads = ToxicityModel(*batch_params).gradients(bags, labels, class_weights)
            for param, acc, idx, batch_param, grad in zip(
                parameters, accumulators, row_indices, batch_params, grads
            ):
                grad_rows = grad.reshape(len(grad), -1)
                acc[idx] = sum_squares = acc.take(idx) + np.einsum(
                    "ij,ij->i", grad_rows, grad_rows
                )
                grad_rows *= (learning_rate / (np.sqrt(sum_squares) + DAMPING))[:, None]
                param[idx] = batch_param - grad


def _to_subword_bags(texts: pa.Array) -> Bags:
    return SUBWORDS.bags(texts).without_repeats()


def _mean_log_odds(
    bags: Bags, weights: np.ndarray, weighted_log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weighted mean log-odds and the total weight of its bag."""
    total_weights = bags.sum_subwords(weights) + NEUTRAL_WEIGHT
    return bags.sum_subwords(weighted_log_odds) / total_weights, total_weights


def _score_texts(
    projected_params: tuple[np.ndarray, np.ndarray, float], texts: pa.Array
) -> np.ndarray:
    weights, weighted_log_odds, intercept = projected_params
    return probabilities(
        _mean_log_odds(_to_subword_bags(texts), weights, weighted_log_odds)[0]
        + intercept
    )


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that are not near-duplicates of an earlier text with their label.

    Without deduplication, every word of a frequently copied toxic text would be learned as toxic.
    """
    seen = {0: set(), 1: set()}
    keep_mask = np.zeros(len(texts), bool)
    for i, (text, label) in enumerate(zip(texts, labels)):
        shingles = map(
            b" ".join, pairwise(map(b" ".join, pairwise(text.as_py().split())))
        )
        sketch = sorted(set(map(xxh3_64_intdigest, shingles)))[:SKETCH_SIZE]
        signatures = set(pairwise(sketch)) or {xxh3_64_intdigest(text.as_py())}
        keep_mask[i] = 2 * len(signatures & seen[label]) < len(signatures)
        seen[label] |= signatures
    return keep_mask


def _initial_salience(
    batches: list[TrainingBatch], class_counts: np.ndarray
) -> np.ndarray:
    """Return the initial log pooling weight of each subword.

    The weight is a baseline plus the squared log ratio of the subword's document frequencies in
    the two classes, scaled by the confidence that the difference is significant.
    """
    doc_freq = np.zeros((2, SUBWORDS.buckets), np.int32)
    for subwords, bags, labels in batches:
        text_idx, subword_idx = bags.members()
        np.add.at(
            doc_freq.ravel(),
            labels[text_idx] * SUBWORDS.buckets + subwords[subword_idx],
            np.int32(1),
        )
    candidates = np.flatnonzero(doc_freq[0] + doc_freq[1] > 2)
    doc_freq = doc_freq[:, candidates].astype(np.float32)
    class_sizes = class_counts.astype(np.float32)[:, None]

    g_statistic = np.zeros(len(candidates))
    n_texts = max(class_counts.sum(), 1)
    for observed in (doc_freq, class_sizes - doc_freq):
        expected = observed.sum(axis=0) * class_sizes / n_texts
        g_statistic += 2 * (
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
        ).sum(axis=0)
    confidence = probabilities((g_statistic - EVEN_EVIDENCE) / 2)
    clean_rate, toxic_rate = doc_freq / np.maximum(class_sizes, 1) + 1 / n_texts
    weights = np.full(SUBWORDS.buckets, BASELINE_WEIGHT, np.float32)
    weights[candidates] += confidence * np.log(toxic_rate / clean_rate) ** 2
    return np.log(weights)
