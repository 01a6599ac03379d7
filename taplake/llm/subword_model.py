"""Binary text classifier over bags of character n-grams (Joulin et al., 2017; Bojanowski et al., 2017).

Each n-gram of each word, including word boundaries, is hashed to an embedding. A text is represented by the mean of
its embeddings, and a linear softmax layer converts that to probabilities. A misspelt or inflected word shares most of
its n-grams, and therefore most of its embeddings, with the form seen in training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from taplake.llm.batches import SLICE_BYTES, chunk_by_size
from taplake.llm.folding import GAP, SPACE, Folded, ngram_hashes

GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 20

# Pseudocounts added to the class counts, so that class 0 is more likely when there is no training data.
_PRIOR_COUNTS = (2, 1)
_CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for jointly training the embeddings and the softmax layer with Adam.

    Only a few percent of the words determine a label, so with a uniform learning rate the many uninformative n-grams
    would overfit. Each embedding's updates are therefore scaled by how strongly its n-gram is associated with a class:
    they are halved when the G statistic of its counts, capped at ``evidence_per_text`` per text, is ``half_evidence``.
    N-grams that occur in fewer than ``min_texts`` texts keep a zero embedding.
    """

    dimensions: int = 8
    steps: int = 120
    texts_per_step: int = 256
    learning_rate: float = 0.2
    half_evidence: float = 40
    evidence_per_text: int = 8
    min_texts: int = 3
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Embedding ``vectors`` for the trained hash ``buckets``, plus the softmax ``weights`` and ``bias``."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of class 1 for each text. A text with no words has a zero embedding."""
        sums, counts = np.zeros((2, len(texts)))
        for text_indices, buckets in hash_subwords(texts):
            sums += np.bincount(text_indices, self._log_odds.take(buckets), len(texts))
            counts += np.bincount(text_indices, minlength=len(texts))
        return _positive_class_probability(
            sums / np.maximum(counts, 1) + self.bias @ _CONTRAST
        )

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Log-odds per bucket. Averaging commutes with the linear layer, so each embedding is projected only once."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.vectors @ self.weights @ _CONTRAST
        return table


def hash_subwords(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of text indices and hash buckets for all n-grams in ``texts``, in bounded-size chunks."""
    folded = Folded.of(texts)
    for start in range(0, len(folded.points), SLICE_BYTES):
        code_points = folded.points[start : start + SLICE_BYTES + max(GRAM_SIZES) - 1]
        boundaries = np.clip(folded.starts[1:-1] - start, 0, len(code_points))
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(boundaries, prepend=0, append=len(code_points)),
        )
        is_letter = (code_points != SPACE) & (code_points != GAP)
        for size, buckets in zip(
            GRAM_SIZES, ngram_hashes(code_points, GRAM_SIZES, BUCKET_BITS)
        ):
            count = min(len(buckets), SLICE_BYTES)
            within_word = np.logical_and.reduce(
                [is_letter[offset : offset + count] for offset in range(1, size - 1)]
            )
            positions = np.flatnonzero(within_word)
            yield text_indices[positions], buckets[positions]


def train(
    texts: Sequence[str],
    labels: Sequence[int],
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on texts labelled 0 or 1. Deterministic for the same texts in the same order."""
    rng = np.random.default_rng(config.seed)
    labels = np.asarray(labels, np.int64)
    bags = _BagOfNgrams(texts, config.min_texts)
    vectors = np.zeros((len(bags.buckets), config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + _PRIOR_COUNTS).astype(np.float32)
    optimizers = (
        _Adam(vectors, _step_scales(bags, labels, config)[:, None]),
        _Adam(weights),
        _Adam(bias),
    )

    for step in range(config.steps if len(texts) else 0):
        batch = rng.choice(
            len(texts), min(len(texts), config.texts_per_step), replace=False
        )
        rows, features, frequencies = bags.entries(batch)
        direction = weights @ _CONTRAST
        log_odds = (
            np.bincount(rows, frequencies * (vectors @ direction)[features], len(batch))
            + bias @ _CONTRAST
        )
        errors = (_positive_class_probability(log_odds) - labels[batch]) / len(batch)
        ngram_grad = np.bincount(
            features, frequencies * errors[rows], len(vectors)
        ).astype(np.float32)
        gradients = (
            np.outer(ngram_grad, direction),
            np.outer(ngram_grad @ vectors, _CONTRAST),
            errors.sum() * _CONTRAST,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, config.learning_rate * (1 - step / config.steps))
    return SubwordModel(bags.buckets, vectors, weights, bias)


class _BagOfNgrams:
    """Sparse ``features`` and ``counts`` for each text. Feature n corresponds to hash bucket ``buckets[n]``."""

    def __init__(self, texts: Sequence[str], min_texts: int):
        self.features = []
        self.counts = []
        doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
        for chunk in chunk_by_size(
            np.array([len(text) for text in texts]), SLICE_BYTES
        ):
            text_indices, buckets = map(
                np.concatenate, zip(*hash_subwords(texts[chunk]))
            )
            pairs, counts = np.unique(
                (text_indices << BUCKET_BITS) + buckets, return_counts=True
            )
            ends = np.searchsorted(
                pairs, np.arange(1, chunk.stop - chunk.start) << BUCKET_BITS
            )
            self.features += np.split(
                (pairs % (1 << BUCKET_BITS)).astype(np.int32), ends
            )
            self.counts += np.split(
                counts.astype(np.min_scalar_type(counts.max(initial=0))), ends
            )
        for buckets in self.features:
            doc_freq[buckets] += 1
        is_common = doc_freq >= min_texts
        self.buckets = np.flatnonzero(is_common)
        feature_ids = np.cumsum(is_common, dtype=np.int32) - 1
        self.totals = np.array([counts.sum() for counts in self.counts])
        for i, (buckets, counts) in enumerate(zip(self.features, self.counts)):
            self.features[i], self.counts[i] = (
                feature_ids[buckets[is_common[buckets]]],
                counts[is_common[buckets]],
            )

    def entries(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected texts in COO format: row within the batch, feature id and relative n-gram frequency."""
        rows = np.repeat(
            np.arange(len(indices)), [len(self.features[i]) for i in indices]
        )
        features, counts = (
            np.concatenate([arrays[i] for i in indices])
            for arrays in (self.features, self.counts)
        )
        return rows, features, counts / self.totals[indices][rows]


def _step_scales(
    bags: _BagOfNgrams, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return each feature's cubed absolute log ratio between classes, damped when its significance is low."""
    observed = np.zeros((2, len(bags.buckets)))
    for label, features, counts in zip(labels, bags.features, bags.counts):
        observed[label, features] += np.minimum(counts, float(config.evidence_per_text))
    class_priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    smoothed = observed + class_priors
    log_ratios = np.log(smoothed / (class_priors * smoothed.sum(axis=0)))
    g_statistic = 2 * (smoothed * log_ratios).sum(axis=0)
    damping = 1 - 1 / (1 + (g_statistic / config.half_evidence) ** 4)
    return (np.abs(log_ratios[1] - log_ratios[0]) ** 3 * damping).astype(np.float32)


def _positive_class_probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax (sigmoid) from the difference between the logits."""
    return np.exp(-np.logaddexp(0, -log_odds))


class _Adam:
    def __init__(self, values: np.ndarray, scales: np.ndarray | float = 1.0):
        self.values = values
        self.scales = scales
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        rms = np.sqrt(self.square / (1 - 0.99**self.steps))
        self.values -= (
            learning_rate
            / (1 - 0.9**self.steps)
            * self.scales
            * self.mean
            / (rms + 1e-12)
        )
