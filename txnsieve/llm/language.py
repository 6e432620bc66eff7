"""Nearest-centroid language identification, with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams of its lowercased
letters. Each language's training texts are clustered with spherical k-means to capture its different
styles and registers, and a text is assigned the language of the centroid with the highest cosine
similarity. The prediction is rejected if that similarity is far below the expected value for the
language and text length. The threshold depends on length because even a typical short text has few
n-grams and scores low against every centroid.

Edge cases:
    - A text that is null or has no letters is labelled `und` with score 0 and rejected. The same applies
      to every text if the model had no usable training data.
    - Training rows with a null label or no letters are ignored; duplicate texts count once.
    - Ties between languages are broken alphabetically.
    - Every row, including duplicates, gets a prediction, and empty input gives empty output. Predictions
      depend only on `text`; other columns pass through unchanged.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, xxhash64

from txnsieve.llm.kernels.ragged import RaggedArray
from txnsieve.llm.sampling import sample_per_label
from txnsieve.llm.tables import materialize
from txnsieve.llm.workers import make_text_udf
from txnsieve.workspace import scratch

UNDETERMINED = "und"

TRAINING_TEXTS_PER_LANGUAGE = 2000
CENTROIDS_PER_LANGUAGE = 4
# Reject texts scoring below this fraction of the expected cosine similarity for their language and length.
MIN_SIMILARITY = 0.4

_MAX_NGRAM_ORDER = 3
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_PREDICTION_SCHEMA = "struct<lang: string, score: double, rejected: boolean>"


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
    return table


def _ngram_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their counts. Runs of non-letters collapse to one separator."""
    characters = RaggedArray.of_code_points(texts)
    codes = np.insert(
        _lowercase_letter_table()[characters.values], characters.offsets[1:], 0
    )
    follows_letter = np.append(False, codes[:-1] != 0)[: len(codes)]
    letters = RaggedArray.of_lengths(codes, characters.lengths + 1).keep(
        (codes != 0) | follows_letter
    )

    # Each n-gram is indexed by its last character, and each text is implicitly left-padded with separators.
    starts = letters.offsets[:-1][letters.lengths > 0]
    features = np.empty((len(letters.values), _MAX_NGRAM_ORDER), np.int16)
    hashes = np.zeros_like(letters.values)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = np.roll(hashes, 1)
        hashes[starts] = 0
        hashes = ((hashes ^ hashes >> 15) + letters.values) * _HASH_MULTIPLIER
        features[:, order] = (hashes + order) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
    return RaggedArray(features.reshape(-1), letters.offsets * _MAX_NGRAM_ORDER).tally()


def _normalized_tfidf(
    features: RaggedArray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf[features.values]
    norms = np.sqrt(
        np.bincount(features.row_numbers(), weights * weights, len(features)),
        dtype=np.float32,
    )
    return weights / np.repeat(norms, features.lengths)


def _cosine_similarities(
    features: RaggedArray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a (texts, centroids) similarity matrix, given `centroids` of shape (features, centroids)."""
    products = [
        row @ centroids.take(indices, axis=0)
        for indices, row in zip(features, RaggedArray(weights, features.offsets))
    ]
    return np.array(products, np.float64).reshape(len(features), centroids.shape[1])


def _size_buckets(features: RaggedArray) -> np.ndarray:
    return np.log2(np.maximum(features.lengths, 1))


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per column), each centroid's language, and expected similarities by language and size bucket."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    usual_cosines: np.ndarray

    def identify(
        self, text: Column | str, min_similarity: float = MIN_SIMILARITY
    ) -> Column:
        """Return a struct column with the predicted `lang`, its cosine similarity `score` and a `rejected` flag."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast_model.value.predict(texts, min_similarity),
            _PREDICTION_SCHEMA,
        )(text)

    def predict(
        self, texts: pa.Array, min_similarity: float = MIN_SIMILARITY
    ) -> pa.StructArray:
        features, counts = _ngram_counts(texts)
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if self.languages:
            similarities = _cosine_similarities(
                features, _normalized_tfidf(features, counts, self.idf), self.centroids
            )
            predicted_ids = np.where(
                features.lengths > 0,
                self.owners[similarities.argmax(axis=1)],
                predicted_ids,
            )
            scores = similarities.max(axis=1).clip(0, 1)
        for language_id, expected_by_size in enumerate(self.usual_cosines):
            mask = predicted_ids == language_id
            expected = np.interp(
                _size_buckets(features)[mask],
                np.arange(len(expected_by_size)),
                expected_by_size,
            )
            rejected[mask] = scores[mask] < min_similarity * expected
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["lang", "score", "rejected"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = TRAINING_TEXTS_PER_LANGUAGE,
    num_centroids: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on at most `texts_per_language` full texts per `lang`, training each language in its own task.

    The model uses 128 KB per centroid, regardless of corpus size.
    """
    sample = sample_per_label(
        labelled_df.select(col("lang").cast("string").alias("label"), "text"),
        texts_per_language,
    )
    count_ngrams = make_text_udf(
        _ngram_counts_to_arrow, "struct<features: array<short>, counts: array<long>>"
    )
    with scratch(labelled_df.sparkSession, "language-model") as scratch_dir:
        vectors = materialize(
            sample.select("label", inline(array(count_ngrams("text")))).filter(
                "size(counts) > 0"
            ),
            scratch_dir,
        )
        doc_counts = (
            vectors.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_frequencies = np.zeros(_NUM_FEATURES)
        doc_frequencies[doc_counts["feature"].to_numpy()] = doc_counts[
            "count"
        ].to_numpy()
        idf = (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(
            np.float32
        )

        by_language = vectors.withColumn(
            "draw", xxhash64("features", "counts")
        ).groupBy("label")
        schema = "label string, centroids array<float>, usual_cosines array<double>"
        fitted = by_language.applyInArrow(
            lambda texts: _fit_language_centroids(texts, idf, num_centroids), schema
        ).toArrow()

    fitted = fitted.sort_by("label")
    centroids = RaggedArray.of_lists(fitted["centroids"].combine_chunks())
    return LanguageModel(
        languages=fitted["label"].to_pylist(),
        idf=idf,
        centroids=centroids.values.reshape(-1, _NUM_FEATURES).T.copy(),
        owners=np.repeat(np.arange(len(centroids)), centroids.lengths // _NUM_FEATURES),
        usual_cosines=np.array(fitted["usual_cosines"].to_pylist()),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Filter out documents that the model rejects, preserving all columns."""
    return docs.filter(~model.identify("text", min_similarity)["rejected"])


def _ngram_counts_to_arrow(texts: pa.Array) -> pa.StructArray:
    features, counts = _ngram_counts(texts)
    list_arrays = [
        features.to_lists(),
        RaggedArray(counts, features.offsets).to_lists(),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])


def _fit_language_centroids(
    texts: pa.Table, idf: np.ndarray, num_centroids: int
) -> pa.Table:
    """Run spherical k-means for one language, initializing clusters by hash so that row order does not matter."""
    texts = texts.sort_by("draw")
    features = RaggedArray.of_lists(texts["features"].combine_chunks())
    weights = _normalized_tfidf(
        features, RaggedArray.of_lists(texts["counts"].combine_chunks()).values, idf
    )
    assignments = np.arange(len(features)) % num_centroids
    for _ in range(_KMEANS_ITERATIONS):
        assignments = cluster_ids = np.unique(assignments, return_inverse=True)[1]
        flat_indices = (
            np.repeat(cluster_ids, features.lengths) * _NUM_FEATURES + features.values
        )
        sums = np.bincount(
            flat_indices, weights, (cluster_ids.max() + 1) * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums / norms[:, None]).astype(np.float32)
        similarities = _cosine_similarities(features, weights, centroids.T.copy())
        if np.array_equal(assignments := similarities.argmax(axis=1), cluster_ids):
            break

    # Leave-one-out correction: exclude each text from its own centroid so that it scores like unseen data.
    assigned_indices = np.arange(len(cluster_ids)), cluster_ids
    dot_products = similarities[assigned_indices] * norms[cluster_ids]
    similarities[assigned_indices] = (dot_products - 1) / np.sqrt(
        np.maximum(norms[cluster_ids] ** 2 - 2 * dot_products + 1, 1)
    )
    expected_by_size = _median_cosines_by_size(
        _size_buckets(features), similarities.max(axis=1)
    )
    return pa.table(
        {
            "label": texts["label"][:1],
            "centroids": [centroids.reshape(-1)],
            "usual_cosines": [expected_by_size],
        }
    )


def _median_cosines_by_size(
    log_sizes: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return the median similarity per size bucket. Below the smallest observed bucket, it scales as sqrt(feature count)."""
    buckets = log_sizes.round()
    all_buckets = np.arange(_FEATURE_BITS + 1)
    observed = np.unique(buckets)
    medians = [np.median(similarities[buckets == bucket]) for bucket in observed]
    monotonic_medians = np.minimum.accumulate(medians[::-1])[::-1]
    return np.interp(all_buckets, observed, monotonic_medians) * np.sqrt(
        2.0 ** np.minimum(all_buckets - observed[0], 0)
    )
