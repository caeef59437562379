"""A weakly supervised quality classifier that needs no manual labels.

Several overlapping labelling functions vote on each document or abstain. Expectation-maximisation uses their
agreement to estimate each one's accuracy on good and bad documents (Dawid and Skene, 1979), which turns the votes
into probabilities. These are the soft labels for a logistic regression over hashed word features, which then scores
the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, xxhash64

from themeloom.llm.arrays import (
    from_lists,
    counts_to_segment_ids,
    run_start_mask,
    mix_hashes,
    to_lists,
)
from themeloom.llm.frames import stored
from themeloom.llm.words import Words
from themeloom.llm.workers import prepare_workers

GOOD, ABSTAIN, BAD = 1, 0, -1
HASH_BITS = 18
# Word categories, counted by the labellers and used by the classifier as word shape features.
_WORD_KINDS = {
    "plain": r"^[\p{Ps}\p{Pi}\"'¿¡]*[\pL\pM\pN]+([-'’.,:/，。、][\pL\pM\pN]+)*[\p{Pe}\p{Pf}\"']*[.,;:!?，。]?[\p{Pf}\"']?$",
    "noisy": r"[^\pL\pM\pN.,\"'()]{2}$|^[^\pL\pN]+$",
    "shouted": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "closing": r"[\pL\pM\pN\p{Pe}\p{Pf}\"'][.!?。][\p{Pf}\"']?$",
    "short": r"^\pL{1,3}$",
}
# Accuracy bounds: a labeller rarely rejects good text, but none detects every kind of low-quality text.
_ACCURACY_ON_GOOD = (0.99, 0.9999)
_ACCURACY_ON_BAD = (0.2, 0.8)
_TOLERANCE = 1e-9
_GRADIENT_TOLERANCE = 1e-4
# The word budget never shrinks the training sample below this. Each text has at most 2 ** HASH_BITS features.
MIN_SAMPLE_TEXTS = 200


class WordFeatures:
    """Per-word features for a batch of texts, shared by the labellers and the classifier."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        self.flags = {
            kind: pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )[words.codes]
            for kind, pattern in _WORD_KINDS.items()
        }
        has_prev = ~run_start_mask(words.owners)
        prev_hashes = np.roll(words.hashes, 1) * has_prev
        self.flags["stuttered"] = words.hashes == prev_hashes
        bigram_hashes = mix_hashes(prev_hashes) + words.hashes
        self.flags["echoed"] = self._seen_before(bigram_hashes)
        self.flags["recited"] = self._seen_before(
            mix_hashes(np.roll(bigram_hashes, 1) * has_prev) + words.hashes
        )

    def share(self, flag: str) -> np.ndarray:
        """Return the fraction of words in each text that have `flag` set."""
        return self.mean(self.flags[flag])

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-word `values` for each text, returning 0 for texts with no words."""
        counts = self.words.counts
        return np.bincount(self.words.owners, values, len(counts)) / np.maximum(
            counts, 1
        )

    def features(self) -> list[np.ndarray]:
        """Return two hashed features per word: the word itself and its shape (the combination of its flags)."""
        shapes = sum(
            flag.astype(np.uint64) << np.uint64(bit)
            for bit, flag in enumerate(self.flags.values())
        )
        return [
            (hashes >> 64 - HASH_BITS).astype(np.int64)
            for hashes in (self.words.hashes, mix_hashes(shapes + 1))
        ]

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that occurred earlier in the same text."""
        # Dictionary codes are assigned in order of first appearance.
        codes = (
            pa.array(hashes + self.words.owners.view(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return ~run_start_mask(np.maximum.accumulate(codes))


@dataclass(frozen=True)
class Labeller:
    """A labelling function that abstains if neither predicate holds or the text has fewer than `least_words` words."""

    name: str
    flag: str
    is_good: Callable[[np.ndarray], np.ndarray]
    is_bad: Callable[[np.ndarray], np.ndarray]
    least_words: int = 1

    def vote(self, word_features: WordFeatures) -> np.ndarray:
        """Label each text based on the fraction of its words that have the flag set."""
        ratio = word_features.share(self.flag)
        conditions = [
            word_features.words.counts < self.least_words,
            self.is_bad(ratio),
            self.is_good(ratio),
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


LABELLERS = (
    Labeller(
        "plain words", "plain", lambda ratio: ratio >= 0.8, lambda ratio: ratio < 0.6
    ),
    Labeller(
        "symbol runs", "noisy", lambda ratio: ratio <= 0.1, lambda ratio: ratio > 0.25
    ),
    Labeller(
        "capitals",
        "shouted",
        lambda ratio: ratio <= 0.15,
        lambda ratio: ratio > 0.4,
        least_words=5,
    ),
    Labeller(
        "stuttering",
        "stuttered",
        lambda ratio: ratio <= 0.1,
        lambda ratio: ratio > 0.25,
        least_words=10,
    ),
    Labeller(
        "repeated pairs",
        "echoed",
        lambda ratio: ratio <= 0.3,
        lambda ratio: ratio > 0.6,
        least_words=20,
    ),
    Labeller(
        "repeated triples",
        "recited",
        lambda ratio: ratio <= 0.2,
        lambda ratio: ratio > 0.5,
        least_words=20,
    ),
    Labeller(
        "sentence ends",
        "closing",
        lambda ratio: (ratio >= 0.025) & (ratio <= 0.2),
        lambda ratio: (ratio < 0.015) | (ratio > 0.24),
        least_words=40,
    ),
    Labeller(
        "function words",
        "short",
        lambda ratio: (ratio >= 0.15) & (ratio <= 0.48),
        lambda ratio: (ratio < 0.1) | (ratio > 0.6),
        least_words=40,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on distinct rows of `votes`, weighted by their document `counts`.

        The accuracy bounds make the two classes identifiable. Without them, the maximum-likelihood solution may
        just separate one kind of low-quality text from the rest of the corpus.
        """
        bounds = _ACCURACY_ON_GOOD, _ACCURACY_ON_BAD
        posteriors = cls(
            0.5, *(np.full(votes.shape[1], np.mean(bound)) for bound in bounds)
        ).posteriors(votes)
        while True:
            good_weights, bad_weights = counts * posteriors, counts * (1 - posteriors)
            accuracies = [
                np.clip(
                    (weights @ (votes == label) + 1)
                    / (weights @ (votes != ABSTAIN) + 2),
                    *bound,
                )
                for weights, label, bound in zip(
                    (good_weights, bad_weights), (GOOD, BAD), bounds
                )
            ]
            model = cls((good_weights.sum() + 1) / (counts.sum() + 2), *accuracies)
            posteriors, prev_posteriors = model.posteriors(votes), posteriors
            if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
                return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of `votes`."""
        good_log_ratios = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratios = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_logit = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_logit
            + (votes == GOOD) @ good_log_ratios
            + (votes == BAD) @ bad_log_ratios
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over a text's averaged hashed word features, with the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_texts: int = 5_000,
        sample_words: int = 2_000_000,
        l2: float = 1e-4,
    ) -> "QualityClassifier":
        """Fit the label model on all distinct texts that contain words, and the classifier on a sample of them.

        Up to `sample_texts` texts are sampled in hash order. Beyond `MIN_SAMPLE_TEXTS` texts, the sample is also
        capped at `sample_words` words. Duplicate texts count once. If the input has no words at all, the resulting
        model gives a score of 0.5 to every text that contains words.
        """
        if sample_texts < 1:
            raise ValueError("the scorer needs at least one text to learn from")
        prepare_workers(docs.sparkSession)

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_features = WordFeatures(batch["text"])
                columns = [
                    batch["digest"],
                    word_features.words.counts,
                    _apply_labellers(word_features, labellers),
                ]
                yield pa.record_batch(columns, ["digest", "n_words", "votes"])

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_features = WordFeatures(batch["text"])
                columns = [
                    batch["digest"],
                    _apply_labellers(word_features, labellers),
                    *_feature_vectors(word_features),
                ]
                yield pa.record_batch(
                    columns, ["digest", "votes", "features", "values"]
                )

        texts = docs.select(xxhash64("text").alias("digest"), "text").filter(
            col("text").rlike(r"\S")
        )
        votes = stored(
            texts.mapInArrow(
                label_batches, "digest BIGINT, n_words BIGINT, votes ARRAY<TINYINT>"
            ).distinct()
        )
        # Safe to collect: there is one row per combination of votes, regardless of corpus size.
        vote_counts = sorted(
            votes.groupBy("votes").agg(count("*").alias("n_texts")).collect()
        )
        counts = np.array([row.n_texts for row in vote_counts])
        label_model = LabelModel.fit(
            np.reshape([row.votes for row in vote_counts], (-1, len(labellers))), counts
        )
        if not vote_counts:
            return cls(label_model, np.zeros(1 << HASH_BITS), 0.0)

        digests, lengths = zip(
            *votes.select("digest", "n_words")
            .orderBy("digest")
            .limit(sample_texts)
            .collect()
        )
        n_texts = max(
            np.searchsorted(np.cumsum(lengths), sample_words, "right"), MIN_SAMPLE_TEXTS
        )
        training_texts = texts.filter(
            col("digest") <= max(digests[:n_texts])
        ).distinct()
        schema = "digest BIGINT, votes ARRAY<TINYINT>, features ARRAY<INT>, values ARRAY<FLOAT>"
        sample = (
            training_texts.mapInArrow(extract_features, schema)
            .orderBy("digest")
            .limit(sample_texts)
            .toArrow()
        )
        targets = label_model.posteriors(
            from_lists(sample["votes"])[0].to_numpy().reshape(-1, len(labellers))
        )
        return cls(
            label_model,
            *_fit_logistic_regression(sample, targets, label_model.good_share, l2),
        )

    def score(self, docs: DataFrame, into: str = "quality") -> DataFrame:
        """Add the probability that each text is good prose, or 0 if the text is null or has no words.

        Identical texts get identical scores. An existing `into` column is overwritten, and empty input produces
        empty output. Texts are never truncated and need about 30 bytes of memory per input byte.
        """
        prepare_workers(docs.sparkSession)
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("DOUBLE")
        def score_texts(texts: pa.Array) -> pa.Array:
            word_features = WordFeatures(texts)
            logits = bias + word_features.mean(
                sum(weights.value[features] for features in word_features.features())
            )
            return pa.array(_sigmoid(logits) * (word_features.words.counts > 0))

        # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
        return docs.withColumn(into, score_texts.asNondeterministic()("text"))


def _apply_labellers(
    word_features: WordFeatures, labellers: Sequence[Labeller]
) -> pa.ListArray:
    votes = np.stack([labeller.vote(word_features) for labeller in labellers], axis=1)
    return to_lists(votes.ravel(), np.full(len(votes), len(labellers)))


def _feature_vectors(word_features: WordFeatures) -> tuple[pa.ListArray, pa.ListArray]:
    """Return a sparse vector per text: its distinct feature indices and their counts divided by its word count."""
    words = word_features.words
    keys = np.concatenate(
        [words.owners << HASH_BITS | features for features in word_features.features()]
    )
    keys, occurrences = np.unique(keys, return_counts=True)
    text_ids, features = np.divmod(keys, 1 << HASH_BITS)
    counts = np.bincount(text_ids, minlength=len(words.counts))
    values = (occurrences / words.counts[text_ids]).astype(np.float32)
    return to_lists(features.astype(np.int32), counts), to_lists(values, counts)


def _fit_logistic_regression(
    sample: pa.Table, targets: np.ndarray, base_rate: float, l2: float
) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against soft targets with Nesterov's method. The bias is fixed at logit(`base_rate`)."""
    features, counts = from_lists(sample["features"])
    features = features.to_numpy().astype(np.intp)
    values = from_lists(sample["values"])[0].to_numpy()
    text_ids = counts_to_segment_ids(counts)
    bias = float(np.log(base_rate / (1 - base_rate)))
    # The curvature of the loss is at most a quarter of the mean squared norm of the feature vectors.
    step_size = 1 / (np.square(values).sum(dtype=float) / max(4 * len(counts), 1) + l2)
    momentum = (1 - np.sqrt(l2 * step_size)) / (1 + np.sqrt(l2 * step_size))
    weights = lookahead = np.zeros(1 << HASH_BITS)
    while True:
        errors = (
            _sigmoid(
                bias + np.bincount(text_ids, lookahead[features] * values, len(counts))
            )
            - targets
        )
        gradient = (
            np.bincount(
                features,
                np.repeat(errors / len(counts), counts) * values,
                len(lookahead),
            )
            + l2 * lookahead
        )
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            return lookahead, bias
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + momentum * (weights - prev_weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
