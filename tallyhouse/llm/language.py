"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. The labelled
texts of each language are clustered so that different registers and spellings get their own
centroids. A text is assigned the language of the centroid with the highest cosine similarity, and
is rejected if it scores well below that language's training texts of similar size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    xxhash64,
)

from tallyhouse.llm.hashing import SPACE, UnicodeCharClass
from tallyhouse.llm.tasks import WorkerModelCache, make_text_udf, iter_text_slices

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Long texts are processed in chunks of this many characters.
_CHUNK_CHARS = 1 << 18

# Caps the centroid matrix at 128 MiB.
_MAX_CENTROIDS = 1024

# Clustering stops when an iteration improves the mean cosine similarity by less than this.
_CONVERGENCE_TOLERANCE = 1e-5

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "size_class": pa.int32(),
    }
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by `fit_language_model`. Its size is independent of the number of texts.

    ``centroids`` has one column per entry of ``languages``, which may contain duplicates.
    ``lowest_scores`` maps each language to its minimum accepted cosine similarity per size class.
    A text's size class is the bit length of its distinct n-gram count.
    """

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    lowest_scores: dict[str, np.ndarray]

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Predict a struct of ``lang``, cosine ``score``, ``rejected`` and ``size_class``.

        Text is never truncated. Text that is null or has no letters is `UNDETERMINED`, scores 0
        and is rejected. Ties are broken alphabetically by language. A model with no languages
        labels every text as undetermined and rejects only those without letters.
        """
        model_cache = WorkerModelCache(spark, lambda: (self, NgramCounter()))

        def predict(text: str) -> tuple:
            model, counter = model_cache.get()
            return model.judge(counter.count(text))

        return make_text_udf(predict, _PREDICTION_TYPE)(text)

    def judge(self, counts: SparseVector) -> tuple[str, float, bool, int]:
        """Return the `identify` prediction for a single text, given its n-gram counts."""
        size_class = len(counts[0]).bit_length()
        if not size_class or not self.languages:
            return UNDETERMINED, 0.0, not size_class, size_class
        features, weights = _to_tfidf_vector(counts, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        threshold = (
            self.lowest_scores[language][size_class]
            if language in self.lowest_scores
            else 0
        )
        return language, score, bool(score < threshold), size_class


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model using only the ``text`` and ``lang`` columns of ``docs``.

    Document frequencies and rejection thresholds are computed from all documents. Centroids are
    fitted on a hash-based sample of at most ``examples_per_language`` distinct texts per language.
    A text is rejected if its cosine similarity is below ``1 - tolerance`` times the mean for its
    language and size class.

    Rows with no label or no letters are ignored. Empty input yields a model with no languages.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counter = WorkerModelCache(docs.sparkSession, NgramCounter)
    idf = _compute_idf(labelled, counter)
    examples = _sample_examples(
        labelled, examples_per_language, _MAX_CENTROIDS // centroids_per_language
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        sorted_texts = group.sort_by("draw")["text"]
        vectors = [
            _to_tfidf_vector(counter.get().count(text.as_py()), idf)
            for text in sorted_texts
        ]
        centroids = _spherical_k_means(vectors, centroids_per_language)
        return pa.table({"lang": group["lang"][:1], "centroids": [centroids.tobytes()]})

    centroids_df = examples.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids binary"
    )
    languages, centroids = [], []
    for language, centroid_bytes in sorted(centroids_df.collect()):
        for centroid in np.frombuffer(centroid_bytes, np.float32).reshape(
            -1, _NUM_FEATURES
        ):
            languages.append(language)
            centroids.append(centroid)
    model = LanguageModel(
        idf, languages, np.array(centroids).T.copy(), lowest_scores={}
    )
    return replace(
        model, lowest_scores=_compute_rejection_thresholds(labelled, model, tolerance)
    )


class NgramCounter:
    """Counts hashed character n-grams over a text's lowercased words, padded with single spaces."""

    def __init__(self) -> None:
        self._letters_and_marks = UnicodeCharClass("LM")

    def count(self, text: str) -> SparseVector:
        """Return feature indices and their counts. Both are empty if the text has no letters."""
        if not any(map(str.isalpha, text)):
            return np.empty(0, np.intp), np.empty(0, np.intp)
        folded = self._letters_and_marks.fold(f"  {text} ")
        in_word = folded != SPACE
        characters = folded[1:][in_word[1:] | in_word[:-1]]
        counts = _count_ngrams(characters)
        for start in range(_CHUNK_CHARS, len(characters), _CHUNK_CHARS):
            counts += _count_ngrams(characters[start:])
        features = np.flatnonzero(counts > 0)
        return features, counts[features]


def _count_ngrams(characters: np.ndarray) -> np.ndarray:
    """Count the hashed n-grams that start within the first `_CHUNK_CHARS` characters."""
    characters = characters[: _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1]
    ngrams = [characters * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] + characters[offset:]) * _HASH_MULTIPLIER)
    hashes = np.concatenate([ngram_hashes[:_CHUNK_CHARS] for ngram_hashes in ngrams])
    return np.bincount(hashes >> np.uint32(32 - _FEATURE_BITS), minlength=_NUM_FEATURES)


def _to_tfidf_vector(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, term_freqs = counts
    weights = (1 + np.log(term_freqs, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _compute_idf(
    labelled: DataFrame, counter: WorkerModelCache[NgramCounter]
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                for text in texts.to_pylist():
                    doc_freqs[counter.get().count(text)[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    # Every text contains the space unigram, so the maximum frequency is the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, max_per_language: int, max_languages: int
) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language.

    Rows are filtered by hash first, so few texts outside the sample are shuffled.
    """
    hashed = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer centroids for each"
        )
    fractions = map_from_arrays(
        lit([language for language, _ in counts]),
        lit([max_per_language / n_texts for _, n_texts in counts]),
    ).cast("map<string, double>")
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = hashed.filter(col("draw") <= fractions[col("lang")]).distinct()
    return sampled.withColumn("place", row_number).filter(
        col("place") <= max_per_language
    )


def _spherical_k_means(vectors: Sequence[SparseVector], k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as rows, starting from a round-robin assignment."""
    labels, score = np.arange(len(vectors)) % k, -1.0
    while True:
        sums = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(labels, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids_t = centroids.T.copy()
        similarities = np.array(
            [weights @ centroids_t.take(rows, axis=0) for rows, weights in vectors]
        )
        labels = similarities.argmax(axis=1)
        prev_score = score
        score = similarities.max(axis=1).mean()
        if score - prev_score < _CONVERGENCE_TOLERANCE:
            return centroids


def _compute_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, tolerance: float
) -> dict[str, np.ndarray]:
    """Compute the minimum accepted cosine similarity per language and size class.

    Below the observed sizes, thresholds are interpolated toward 0, as shorter texts score lower.
    """
    predictions = labelled.select(
        model.identify(labelled.sparkSession, "text").alias("verdict")
    )
    mean_scores = (
        predictions.select("verdict.*").groupBy("lang", "size_class").avg("score")
    )
    curves = {language: {0: 0.0} for language in model.languages}
    for language, size_class, mean in sorted(mean_scores.collect()):
        curves.setdefault(language, {})[size_class] = mean * (1 - tolerance)
    size_classes = np.arange(_NUM_FEATURES.bit_length() + 1)
    return {
        language: np.interp(size_classes, list(curve), list(curve.values()))
        for language, curve in curves.items()
    }
