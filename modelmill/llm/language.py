"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model is trained by stochastic gradient descent on passages of varying length. Held-out texts
are then used to calibrate its confidence and its rejection thresholds.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelmill.llm.corpus import add_computed_columns, filter_by_predicate
from modelmill.llm.sampling import LabelledSample, sample_labelled_texts
from modelmill.llm.storage import Storable
from modelmill.llm.subwords import Bags, SubwordHasher, softmax

UNDETERMINED = "und"
SUBWORDS = SubwordHasher(shortest=2, longest=4, bits=19)
MAX_PASSAGE_LENGTH = 64
CALIBRATION_PASSAGES = 4000
CALIBRATION_INTERVAL = 5
# Caps the calibrated `min_score`, so that clean calibration data cannot make it too strict.
CONFIDENCE_THRESHOLD = 0.6


@dataclass(frozen=True)
class LanguageModel(Storable):
    """Embeddings of the `trained` hash buckets, the softmax layer and its calibration parameters.

    The logits of a text with n letters are multiplied by `sharpness * n ** growth`.
    """

    languages: tuple[str, ...]
    trained: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "lang",
        max_rows: int = 4000,
        max_bytes: int = 4 << 20,
        seed: int = 0,
        **train_kwargs,
    ) -> "LanguageModel":
        """Fit on a sample of at most `max_rows` labelled texts totalling at most `max_bytes`.

        Rows with no label or no letters are ignored. If no rows remain, the model has no
        languages and predicts `und` for every text.
        """
        sample = sample_labelled_texts(
            docs,
            docs,
            key=key,
            text=text,
            label=label,
            max_rows=max_rows,
            max_bytes=max_bytes,
            seed=seed,
        )
        return cls.from_sample(sample, seed=seed, **train_kwargs)

    @classmethod
    def from_sample(
        cls,
        sample: LabelledSample,
        *,
        width: int = 16,
        steps: int = 1000,
        batch: int = 32,
        rate: float = 0.5,
        max_loss: float = 0.002,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on 80% of each language's texts and calibrate on the rest.

        The rejection thresholds are set to reject at most a fraction `max_loss` of the correctly
        classified calibration texts.
        """
        bags = SUBWORDS.bags(sample.texts)
        has_letters = bags.sum_words(bags.word_letters) > 0
        languages = tuple(sorted(set(sample.labels[has_letters])))
        if not languages:
            return cls(
                (), np.zeros(0, np.intp), np.zeros((0, width)), np.zeros((width, 0))
            )
        indices_by_language = [
            np.flatnonzero(has_letters & (sample.labels == language))
            for language in languages
        ]
        holdout_slice = slice(CALIBRATION_INTERVAL - 1, None, CALIBRATION_INTERVAL)
        train_indices = [
            np.delete(indices, holdout_slice) for indices in indices_by_language
        ]
        rng = np.random.default_rng(seed)

        embeddings = np.zeros((SUBWORDS.buckets, width), np.float32)
        output_weights = rng.normal(0, width**-0.5, (width, len(languages))).astype(
            np.float32
        )
        counted_bags = bags.tallied()
        for step in range(steps):
            passages, labels = _sample_passages(counted_bags, train_indices, batch, rng)
            _sgd_step(
                embeddings, output_weights, passages, labels, rate * (1 - step / steps)
            )
        trained_buckets = np.flatnonzero(embeddings.any(axis=1))
        model = cls(
            languages, trained_buckets, embeddings[trained_buckets], output_weights
        )

        holdout_indices = [indices[holdout_slice] for indices in indices_by_language]
        if not any(map(len, holdout_indices)):
            return model
        model = model._tempered(
            *_sample_passages(bags, holdout_indices, CALIBRATION_PASSAGES, rng)
        )
        labels = np.repeat(
            np.arange(len(languages)), [len(indices) for indices in holdout_indices]
        )
        holdout_bags = SUBWORDS.bags(sample.texts.take(np.concatenate(holdout_indices)))
        return model._bounded(holdout_bags, labels, max_loss)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and a rejection flag."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if len(self.languages):
            has_letters, logits, letter_counts, coverage = self._measure(
                SUBWORDS.bags(texts)
            )
            probabilities = _calibrate(
                logits, letter_counts, self.sharpness, self.growth
            )
            predictions[has_letters], scores[has_letters] = logits.argmax(
                axis=1
            ), probabilities.max(axis=1)
            low_confidence = scores[has_letters] < self.min_score
            rejected[has_letters] = low_confidence | (coverage < self.min_familiarity)
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            scores,
            rejected,
        )

    def transform(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add `lang_pred`, its calibrated probability `score`, and `rejected`.

        A text with low confidence or low subword coverage is rejected but still gets a
        prediction. A text that is null or has no letters is `und`, scores 0 and is rejected. Ties
        go to the language that sorts first. Every row is scored independently on its untruncated
        text, including duplicate rows and rows without an id. Existing columns with the same names
        are replaced, and empty input returns no rows.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return add_computed_columns(docs, text, self.predict, schema)

    def keep_accepted(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Return the rows that `transform` would not reject, without adding columns."""
        return filter_by_predicate(docs, text, lambda texts: ~self.predict(texts)[2])

    def _measure(self, bags: Bags) -> tuple[np.ndarray, ...]:
        """Return a mask of texts with letters, and their logits, letter counts and coverage.

        Coverage is the fraction of a text's subwords that hash to trained buckets.
        """
        letter_counts = bags.sum_words(bags.word_letters)
        has_letters = letter_counts > 0
        subword_counts = bags.sum_words(np.diff(bags.word_offsets))[has_letters]
        bucket_values = np.zeros(SUBWORDS.buckets, np.float32)
        averages = []
        # Pooling and projection are both linear, so average per-bucket logits instead of embeddings.
        for values in (*(self.embeddings @ self.output).T, 1.0):
            bucket_values[self.trained] = values
            averages.append(
                bags.sum_subwords(bucket_values)[has_letters] / subword_counts
            )
        return (
            has_letters,
            np.stack(averages[:-1], axis=1),
            letter_counts[has_letters],
            averages[-1],
        )

    def _tempered(self, passages: Bags, labels: np.ndarray) -> "LanguageModel":
        """Return a copy with temperature scaling fitted by grid search to minimize log loss."""
        has_letters, logits, letter_counts, _ = self._measure(passages)
        labels = labels[has_letters]

        def log_loss(params):
            true_class_probs = _calibrate(logits, letter_counts, *params)[
                np.arange(len(labels)), labels
            ]
            return -np.log(true_class_probs + 1e-4).mean()

        param_grid = [(2 ** (i / 2), j / 10) for i in range(-10, 7) for j in range(8)]
        sharpness, growth = min(param_grid, key=log_loss)
        return replace(self, sharpness=sharpness, growth=growth)

    def _bounded(
        self, bags: Bags, labels: np.ndarray, max_loss: float
    ) -> "LanguageModel":
        """Return a copy with rejection thresholds that nearly all correctly classified texts pass."""
        _, logits, letter_counts, coverage = self._measure(bags)
        is_correct = logits.argmax(axis=1) == labels
        if not is_correct.any():
            return self
        scores = _calibrate(logits, letter_counts, self.sharpness, self.growth).max(
            axis=1
        )
        metrics = [scores[is_correct], coverage[is_correct]]
        score_cutoff, coverage_cutoff = np.quantile(
            metrics, max_loss, axis=1, method="lower"
        ).tolist()
        # Unknown scripts have near-zero subword coverage, so set that threshold halfway to zero.
        return replace(
            self,
            min_score=min(score_cutoff, CONFIDENCE_THRESHOLD),
            min_familiarity=coverage_cutoff / 2,
        )


def _calibrate(
    logits: np.ndarray, letter_counts: np.ndarray, sharpness: float, growth: float
):
    return softmax(logits * sharpness * letter_counts[:, None] ** growth)


def _sample_passages(
    bags: Bags,
    indices_by_language: list[np.ndarray],
    count: int,
    rng: np.random.Generator,
) -> tuple[Bags, np.ndarray]:
    """Sample passages and their labels, uniformly across languages and favouring short passages."""
    class_sizes = np.array([len(indices) for indices in indices_by_language])
    labels = rng.choice(np.flatnonzero(class_sizes), count)
    positions = (np.cumsum(class_sizes) - class_sizes)[labels] + rng.integers(
        class_sizes[labels]
    )
    text_indices = np.concatenate(indices_by_language)[positions]
    starts = bags.text_offsets[text_indices]
    ends = bags.text_offsets[text_indices + 1]
    lengths = np.minimum(MAX_PASSAGE_LENGTH ** rng.random(count), ends - starts).astype(
        np.int64
    )
    return bags.passages(rng.integers(starts, ends - lengths + 1), lengths), labels


def _sgd_step(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    passages: Bags,
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Take one in-place SGD step on the cross-entropy loss of passages from `Bags.tallied`.

    The embedding update is sparse: only buckets that occur in the passages change.
    """
    passage_indices, bucket_counts = passages.occurrences()
    (active_buckets, bucket_indices), frequencies = (
        np.unique(bucket_counts[:, 0], return_inverse=True),
        bucket_counts[:, 1],
    )
    counts = np.bincount(
        passage_indices * len(active_buckets) + bucket_indices,
        frequencies,
        len(labels) * len(active_buckets),
    )
    counts = counts.reshape(len(labels), len(active_buckets)).astype(np.float32)
    pooling_weights = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    hidden = pooling_weights @ embeddings[active_buckets]
    grad_logits = softmax(hidden @ output_weights)
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits *= learning_rate / len(labels)
    # Mean pooling shrinks each embedding's gradient, so scale the step by the mean bag size.
    embeddings[active_buckets] -= (
        int(frequencies.sum())
        / len(labels)
        * (pooling_weights.T @ (grad_logits @ output_weights.T))
    )
    output_weights -= hidden.T @ grad_logits
