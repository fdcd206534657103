"""A weakly supervised quality classifier that needs no hand-labelled documents.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from their agreement across the corpus. The resulting soft labels train a linear
classifier on hashed features, which also scores documents on which all labelling functions abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    mix64,
    counts_to_offsets,
    segment_ids,
    value_counts,
    window_hashes,
)
from ridedesk.llm.frames import make_text_udf, sample_texts_by_label, with_struct_fields
from ridedesk.llm.linear import FEATURES_TYPE, Features, fit_logistic, sigmoid
from ridedesk.llm.texts import Texts

ABSTAIN, GOOD, BAD = range(3)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes GOOD at or beyond ``good``, BAD at or beyond ``bad``, and abstains in between."""

    good: float
    bad: float
    min_words: int

    def vote(self, metric: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return a vote for each text based on its metric value and word count."""
        severity = (metric - self.good) / (self.bad - self.good)
        return np.select(
            [word_counts < self.min_words, severity <= 0, severity >= 1],
            [ABSTAIN, GOOD, BAD],
        )


# Labelling functions keyed by metric name. All metrics except word length are fractions.
LABELLING_FUNCTIONS = {
    "letters": LabellingFunction(good=0.90, bad=0.85, min_words=20),
    "symbols": LabellingFunction(good=0.04, bad=0.08, min_words=2),
    "capitals": LabellingFunction(good=0.15, bad=0.40, min_words=5),
    "digits": LabellingFunction(good=0.05, bad=0.20, min_words=20),
    "plain_words": LabellingFunction(good=0.85, bad=0.70, min_words=2),
    "short_words": LabellingFunction(good=0.15, bad=0.05, min_words=30),
    "word_length": LabellingFunction(good=7.5, bad=10.0, min_words=10),
    "finished_lines": LabellingFunction(good=0.80, bad=0.40, min_words=20),
    "repeated_phrases": LabellingFunction(good=0.15, bad=0.30, min_words=20),
    "repeated_pairs": LabellingFunction(good=0.30, bad=0.45, min_words=20),
    "commonest_word": LabellingFunction(good=0.15, bad=0.25, min_words=30),
}

# Each rule detects one defect type. Without this cap, correlated rules for the most common defect
# would appear to catch all bad documents and, by not flagging one, would outvote all other rules.
_MAX_ON_BAD = 0.5

_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))
_EM_STEPS = 200
_SHAPE_BYTES = 4
# Maps a byte to its shape: ``a`` or ``A`` for a letter, ``0`` for a digit, otherwise unchanged.
_CHAR_SHAPE_TABLE = np.array(
    [
        ord(
            "a"
            if c.islower() or c > "\x7f"
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_accuracy_on_bad: float = 1.0
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote patterns and their counts.

        Each labelling function's accuracy on bad documents is capped at ``max_accuracy_on_bad``.
        """
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        voted = voted_good | voted_bad
        posterior = 0.3 ** voted_bad.sum(axis=1)
        for _ in range(_EM_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            # Pseudocounts stabilize the estimates when the corpus provides little evidence.
            model = cls(
                (good_counts.sum() + 2) / (counts.sum() + 3),
                (good_counts @ voted_good + 9.9) / (good_counts @ voted + 10),
                np.minimum(
                    (bad_counts @ voted_bad + 1) / (bad_counts @ voted + 3),
                    max_accuracy_on_bad,
                ),
            )
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + (votes == GOOD) @ good_log_ratio + (votes == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and linear classifier weights."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs_df: DataFrame, max_training_rows: int = 10_000
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``max_training_rows``.

    Only vote pattern counts and the sample's features are collected to the driver.
    """
    pattern_udf = make_text_udf(
        lambda: lambda text: _TextProfile(text).pattern(), "long"
    )
    pattern_counts = (
        docs_df.select(pattern_udf("text").alias("pattern")).groupBy("pattern").count()
    )
    pattern_counts = pattern_counts.toArrow().sort_by("pattern")
    label_model = LabelModel.fit(
        _decode_votes(pattern_counts["pattern"]),
        pattern_counts["count"].to_numpy(),
        _MAX_ON_BAD,
    )

    example_udf = make_text_udf(
        lambda: lambda text: _TextProfile(text).example(),
        f"struct<pattern: long, vector: {FEATURES_TYPE}>",
    )
    texts_df = docs_df.select(F.lit("any").alias("label"), "text")
    sample = (
        sample_texts_by_label(texts_df, max_training_rows, example_udf("text"))
        .toArrow()
        .combine_chunks()
    )
    patterns, vectors = sample["features"].flatten()
    weights = fit_logistic(
        Features.from_arrow(vectors), label_model.posterior(_decode_votes(patterns))
    )
    return QualityModel(label_model, weights)


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``weak_label`` and ``score``, both probabilities of good quality, and a ``kept`` flag.

    The weak label comes from the label model and the score from the classifier; ``kept`` is true
    when ``score >= threshold``. Null texts and texts without words get 0 for both. Rows are scored
    independently on their full text, so duplicate rows and ids have no effect. Empty input gives
    empty output, and existing columns are preserved unless an output column has the same name.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        profile = _TextProfile(column)
        has_words = profile.words.counts > 0
        weak_label = (
            model.labels.posterior(_decode_votes(profile.pattern())) * has_words
        )
        score = sigmoid(profile.features().dot(model.weights)) * has_words
        return pa.StructArray.from_arrays(
            [weak_label, score, score >= threshold], ["weak_label", "score", "kept"]
        )

    return_type = "struct<weak_label: double, score: double, kept: boolean>"
    return with_struct_fields(
        docs_df, make_text_udf(lambda: score_batch, return_type)("text")
    )


def _decode_votes(patterns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return patterns.to_numpy()[:, None] // _VOTE_PLACE_VALUES % 3


class _TextProfile:
    """Metrics and features of a batch of texts, used by the labelling functions and classifier."""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column)
        self.words = self.texts.words()
        self.shapes = _CHAR_SHAPE_TABLE[self.texts.data]
        self.word_hashes = self.words.hashes()
        self.word_owners = segment_ids(self.words.counts)
        self.measures = self._measures()

    def pattern(self) -> pa.Array:
        """Encode each text's votes as a single base-3 integer."""
        votes = [
            rule.vote(self.measures[metric], self.words.counts)
            for metric, rule in LABELLING_FUNCTIONS.items()
        ]
        return pa.array(_VOTE_PLACE_VALUES @ np.array(votes))

    def features(self) -> Features:
        """Build hashed features from words, byte shape n-grams and binned metrics."""
        num_texts = len(self.texts)
        bins = (8 * np.sqrt(np.array(list(self.measures.values())))).astype(np.int64)
        bins = bins * len(bins) + np.arange(len(bins))[:, None]
        return Features.counted(
            num_texts,
            (self.word_owners, self.word_hashes),
            _hash_text_windows(
                self.shapes, segment_ids(self.texts.lengths), _SHAPE_BYTES
            ),
            (np.tile(np.arange(num_texts), len(bins)), mix64(bins.ravel())),
        )

    def example(self) -> pa.Array:
        """Return a training example (vote pattern and feature vector) for each text."""
        arrays = [self.pattern(), self.features().to_arrow()]
        return pa.StructArray.from_arrays(arrays, ["pattern", "vector"])

    def _measures(self) -> Mapping[str, np.ndarray]:
        words = self.words
        lengths = self.words.ends - self.words.starts

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.diff(counts_to_offsets(word_values)[words.offsets])

        def count_per_word(shapes: bytes) -> np.ndarray:
            prefix_sums = counts_to_offsets(_isin_bytes(self.shapes, shapes))
            return prefix_sums[words.ends] - prefix_sums[words.starts]

        def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return sum_per_text(numerator) / np.maximum(sum_per_text(denominator), 1)

        letters = count_per_word(b"aA")
        digits = count_per_word(b"0")
        punctuation = count_per_word(b".,;:?'\"()-")
        symbols = lengths - letters - digits - punctuation
        ones = np.ones(len(lengths), np.int64)
        ends_line = _isin_bytes(
            np.append(self.shapes, np.uint8(0))[words.ends], b"\r\n"
        )
        ends_line[words.offsets[1:][words.counts > 0] - 1] = True
        ends_sentence = _isin_bytes(self.shapes[words.ends - 1], b'.!?"') & (
            symbols < 2
        )
        top_word_count = np.zeros(len(self.texts), np.int64)
        np.maximum.at(top_word_count, *self._phrase_counts(1))
        return {
            "letters": ratio(letters, lengths),
            "symbols": ratio(symbols, lengths),
            "capitals": ratio(count_per_word(b"A"), letters),
            "digits": ratio(digits, lengths),
            "plain_words": ratio((letters > 0) & (symbols == 0), ones),
            "short_words": ratio((letters > 0) & (lengths <= 3), ones),
            "word_length": ratio(lengths, ones),
            "finished_lines": ratio(ends_line & ends_sentence, ends_line),
            "repeated_phrases": self._repeated_share(5),
            "repeated_pairs": self._repeated_share(2),
            "commonest_word": top_word_count / np.maximum(words.counts, 1),
        }

    def _phrase_counts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct word n-gram in each text."""
        text_ids, hashes = _hash_text_windows(
            self.word_hashes, self.word_owners, ngram_size
        )
        keys, counts = value_counts(text_ids << 40 | (hashes >> 24).astype(np.int64))
        return keys >> 40, counts

    def _repeated_share(self, ngram_size: int) -> np.ndarray:
        text_ids, counts = self._phrase_counts(ngram_size)
        return np.bincount(text_ids, counts - 1, len(self.texts)) / np.maximum(
            self.words.counts, 1
        )


def _isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))[data]


def _hash_text_windows(
    symbols: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each sliding window that does not cross a text boundary."""
    hashes = window_hashes(symbols, width)
    same_text = text_ids[: len(hashes)] == text_ids[width - 1 :]
    return text_ids[: len(hashes)][same_text], hashes[same_text]
