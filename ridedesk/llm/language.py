"""Two-stage language identification: predict the family, then vote one-vs-one among its languages.

Related languages share most of their n-grams. A pairwise SVM concentrates its weights on the few
that differ, and each text is evaluated by the pairwise SVMs of only one family. The SVMs can only
rank languages seen in training, so the score also accounts for a text's common trigram coverage.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridedesk.llm.arrays import mix64, segment_ids
from ridedesk.llm.frames import make_text_udf, sample_texts_by_label, with_struct_fields
from ridedesk.llm.linear import FEATURES, FEATURES_TYPE, Features, fit_svm, sigmoid
from ridedesk.llm.texts import Texts

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo_aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

# Gives a confidence of 0.98 on the SVM margin and 0.5 on the decision boundary.
_CONFIDENCE_SLOPE = 4.0
# A language's common trigrams are the most frequent ones that cover this share of its texts.
_COMMON_TRIGRAM_SHARE = 0.8
# Coverage may be lower than expected due to the topic or, in short texts, to sampling noise.
_TOPIC_TOLERANCE = 0.1
_SAMPLING_TOLERANCE = 2.0
_MIN_COMMON_TRIGRAM_SHARE = 0.2
_NOVELTY_SLOPE = 8.0
_PART_BYTES = 2**18
_SPACE = 0x20
_CASE_FOLD_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else _SPACE
        for b in range(256)
    ],
    np.uint8,
)
_MODEL_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "languages": pa.list_(pa.string()),
        "against_others": pa.list_(pa.float32()),
        "duels": pa.list_(pa.list_(pa.float32())),
        "usual": pa.list_(pa.int32()),
        "usual_share": pa.float64(),
    }
)


@dataclass(frozen=True)
class Family:
    """A one-vs-rest SVM for a language family and a one-vs-one SVM for each of its language pairs.

    ``usual`` holds the feature indices of the family's common trigrams, and ``usual_share`` is
    their expected coverage of an unseen text.
    """

    name: str
    languages: list[str]
    against_others: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]
    usual: np.ndarray
    usual_share: float

    @classmethod
    def from_arrow(cls, row: pa.StructScalar) -> "Family":
        """Deserialize a family from an Arrow row of fitted weights."""
        languages = row["languages"].as_py()
        pairs = combinations(range(len(languages)), 2)
        pair_weights = {
            pair: weights.values.to_numpy()
            for pair, weights in zip(pairs, row["duels"])
        }
        weights, common_trigrams = (
            row[name].values.to_numpy() for name in ("against_others", "usual")
        )
        coverage = row["usual_share"].as_py()
        return cls(
            row["name"].as_py(),
            languages,
            weights,
            pair_weights,
            common_trigrams,
            coverage,
        )

    def familiarity(
        self, features: Features, common_trigrams: np.ndarray
    ) -> np.ndarray:
        """Return 1 for texts with sufficient trigram coverage, decaying exponentially below it."""
        tolerance = _TOPIC_TOLERANCE + _SAMPLING_TOLERANCE / np.sqrt(
            np.maximum(np.diff(features.offsets), 1)
        )
        min_coverage = np.maximum(
            self.usual_share - tolerance, _MIN_COMMON_TRIGRAM_SHARE
        )
        shortfall = np.maximum(
            1 - _trigram_coverage(features, common_trigrams) / min_coverage, 0
        )
        return np.exp(-_NOVELTY_SLOPE * shortfall)

    def vote(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with most pairwise votes and its minimum margin, the tiebreaker."""
        votes = np.zeros((len(features), len(self.languages)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, weights in self.duels.items():
            margins = features.dot(weights)
            for language, margin in zip(pair, (margins, -margins)):
                votes[:, language] += margin > 0
                min_margins[:, language] = np.minimum(min_margins[:, language], margin)
        winner = np.argmax(votes + sigmoid(min_margins) / 2, axis=1)
        return (
            np.array(self.languages, object)[winner],
            min_margins[np.arange(len(votes)), winner],
        )


def train_language_model(
    labelled_df: DataFrame,
    max_training_rows: int = 8_000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> list[Family]:
    """Fit all SVMs on at most ``max_training_rows`` distinct texts, with equal quotas per ``lang``.

    Rows with a null language or no letters are dropped. If none remain, the model is empty and
    labels every text as undetermined. Training runs on an executor, which returns only the weights.
    """
    valid_df = labelled_df.where(F.col("lang").isNotNull() & text_has_letter())
    trigram_udf = make_text_udf(
        lambda: lambda text: _extract_trigrams(text).to_arrow(), FEATURES_TYPE
    )
    sample_df = sample_texts_by_label(
        valid_df.select(F.col("lang").alias("label"), "text"),
        max_training_rows,
        trigram_udf("text"),
    )
    model_df = sample_df.groupBy().applyInArrow(
        lambda table: _fit(table, families), from_arrow_schema(_MODEL_SCHEMA)
    )
    rows = (
        row
        for batch in model_df.toArrow().to_batches()
        for row in batch.to_struct_array()
    )
    return sorted(map(Family.from_arrow, rows), key=lambda family: family.languages)


def identify_language(docs_df: DataFrame, model: list[Family]) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and ``score`` columns, based only on the full text.

    The score, from 0 to 1, is the product of the family confidence, language confidence and trigram
    familiarity, so it is low for languages not seen in training. Null texts and texts without
    letters get a null family, ``und`` and 0. Exact ties are broken alphabetically by language. Rows
    are scored independently, so duplicate rows and ids have no effect. Empty input gives empty
    output, and existing columns are preserved unless an output column has the same name.
    """
    predict_udf = make_text_udf(
        lambda: lambda text, has_letter: _predict(model, text, has_letter),
        "struct<lang_family: string, lang_pred: string, score: double>",
    )
    return with_struct_fields(docs_df, predict_udf("text", text_has_letter()))


def text_has_letter() -> Column:
    """Return whether the ``text`` column contains a letter in any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _extract_trigrams(column: pa.Array) -> Features:
    """Hash the trigram centred on each letter byte, ignoring ASCII case, digits and punctuation."""
    texts = Texts.of(column)
    middle = _CASE_FOLD_TABLE[texts.data]
    left = np.roll(middle, 1)
    right = np.roll(middle, -1)
    non_empty = texts.lengths > 0
    left[texts.offsets[:-1][non_empty]] = right[texts.offsets[1:][non_empty] - 1] = (
        _SPACE
    )

    def hash_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        chunk = slice(start, start + _PART_BYTES)
        first, second, third = (
            data[chunk].astype(np.uint32) for data in (left, middle, right)
        )
        text_ids = segment_ids(np.diff(texts.offsets.clip(chunk.start, chunk.stop)))
        is_letter = second != _SPACE
        return text_ids[is_letter], mix64(
            (first << 16 | second << 8 | third)[is_letter]
        )

    starts = range(0, len(middle) + 1, _PART_BYTES)
    return Features.counted_in_parts(len(texts), map(hash_chunk, starts))


def _trigram_coverage(features: Features, columns: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's trigrams that hash to the given feature columns."""
    frequencies = Features(features.offsets, features.columns, features.values**2)
    return frequencies.dot(np.bincount(columns, minlength=FEATURES) > 0)


def _find_common_trigrams(features: Features) -> tuple[np.ndarray, float]:
    """Return a language's common trigram indices and their expected coverage of an unseen text."""
    mass = np.bincount(features.columns, features.values**2, FEATURES)
    sorted_mass = np.sort(mass)[::-1]
    cutoff = sorted_mass[
        np.searchsorted(sorted_mass.cumsum(), _COMMON_TRIGRAM_SHARE * sorted_mass.sum())
    ]
    common = np.flatnonzero(mass >= cutoff)
    # Leave-one-out estimate: a trigram unique to one text would be unseen if that were held out.
    repeated = common[np.bincount(features.columns, minlength=FEATURES)[common] > 1]
    return common, mass[repeated].sum() / len(features)


def _fit(sample: pa.Table, families: Mapping[str, tuple[str, ...]]) -> pa.Table:
    """Fit the SVMs and return one row per family, with one-vs-one weights in pair order."""
    sample = sample.sort_by(
        [("place", "ascending"), ("label", "ascending")]
    ).combine_chunks()
    features = Features.from_arrow(sample["features"])
    labels = np.array(sample["label"].to_pylist(), object)

    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    def fit_pair(first: str, second: str) -> np.ndarray:
        in_pair = (labels == first) | (labels == second)
        return fit_svm(features.take(in_pair), labels[in_pair] == first)

    def build_trigram_profile(languages: list[str]) -> dict:
        common, coverages = zip(
            *(
                _find_common_trigrams(features.take(labels == lang))
                for lang in languages
            )
        )
        return {
            "usual": np.unique(np.concatenate(common)).tolist(),
            "usual_share": min(coverages),
        }

    rows = [
        {
            "name": name,
            "languages": languages,
            "against_others": fit_svm(features, np.isin(labels, languages)),
            "duels": [fit_pair(*pair) for pair in combinations(languages, 2)],
            **build_trigram_profile(languages),
        }
        for name, languages in languages_by_family.items()
    ]
    return pa.Table.from_pylist(rows, _MODEL_SCHEMA)


def _predict(model: list[Family], column: pa.Array, has_letter: pa.Array) -> pa.Array:
    family_names = np.full(len(column), None, object)
    languages = np.full(len(column), UNDETERMINED, object)
    scores = np.zeros(len(column))
    if model:
        features = _extract_trigrams(column)
        margins = np.array([features.dot(family.against_others) for family in model])
        second_best = np.sort(margins, axis=0)[-2] if len(model) > 1 else -np.inf
        family_margin = (margins.max(axis=0) - second_best) / 2
        best_family = np.where(
            has_letter.to_numpy(zero_copy_only=False), margins.argmax(axis=0), -1
        )
        # Use the common trigrams of all families so a mix of known languages is not penalized.
        common_trigrams = np.concatenate([family.usual for family in model])
        for family_idx, family in enumerate(model):
            mask = best_family == family_idx
            family_names[mask] = family.name
            family_features = features.take(mask)
            languages[mask], margin = family.vote(family_features)
            scores[mask] = sigmoid(
                _CONFIDENCE_SLOPE * np.array([family_margin[mask], margin])
            ).prod(axis=0)
            scores[mask] *= family.familiarity(family_features, common_trigrams)
    return pa.StructArray.from_arrays(
        [
            pa.array(family_names, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores),
        ],
        ["lang_family", "lang_pred", "score"],
    )
