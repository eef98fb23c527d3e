"""Nearest-centroid language identification.

Each text is encoded as a normalised TF-IDF vector of hashed letter n-grams. Each language has
several spherical k-means centroids to cover its different scripts and styles. A text is assigned
the language of the centroid with the highest cosine similarity. It is rejected if that similarity
is much lower than is typical for training texts of the same language and similar length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    floor,
    greatest,
    lit,
    log2,
    row_number,
    xxhash64,
)

from tillwatch.llm.expressions import hash_fraction
from tillwatch.llm.workers import Batches, map_batches, prepare_executors
from tillwatch.runtime.frames import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 14
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_SYMBOLS_AT_ONCE = 1 << 20
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Divided evenly among a language's texts. Integer weights make the sums order-independent.
_LANGUAGE_WEIGHT = 1 << 50
_TEXTS_PER_CENTROID = 10
_KMEANS_ITERATIONS = 20
_SCORE_BINS = 100
_TEXTS_PER_CUTOFF = 20
_FENCE_WIDTH = 3
# Cap the cutoff at this fraction of the median score, however similar a language's texts are.
_MAX_CUTOFF = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size depends on the number of languages, not on the corpus size.

    Attributes:
        centroids: one unit-norm column per centroid; ``owners`` holds their ``languages`` indices.
        cutoffs: per language, text lengths in letters and the rejection threshold at each length.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    cutoffs: dict[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_centroids: int = 4, sample_texts: int = 1000
    ) -> LanguageModel:
        """Fit on ``text`` and ``lang``. Rows with no label or no letters are not clustered.

        Document frequencies and rejection thresholds are computed over all rows.

        Args:
            max_centroids: centroids per language; languages with very few texts get fewer.
            sample_texts: the maximum number of distinct texts to cluster per language.

        Raises:
            ValueError: there are more than ``MAX_LANGUAGES`` languages.
        """
        labelled_docs = docs.select("doc_id", "text", "lang").dropna(
            subset=["text", "lang"]
        )
        sizes = labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        idf = _compute_idf(labelled_docs, dict(sizes))
        centroids = _fit_centroids(
            _sample_per_language(labelled_docs, sizes, sample_texts), idf, max_centroids
        )
        languages, language_idx = np.unique(
            [language for language, _ in centroids], return_inverse=True
        )
        matrix = np.array([centroid for _, centroid in centroids], np.float32).reshape(
            -1, _BUCKETS
        )
        model = cls(
            languages.tolist(), idf, np.ascontiguousarray(matrix.T), language_idx, {}
        )
        return replace(model, cutoffs=_fit_cutoffs(model.identify(labelled_docs)))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language using only its full ``text``.

        A text that is null or has no letters is labelled ``und``, scored 0 and rejected. Any other
        text gets a fitted language, even if rejected; if the model has no languages, it is labelled
        ``und`` but accepted. Ties go to the first language in code point order. Duplicate rows and
        null ids are preserved, empty input returns no rows, and other columns are ignored.

        Returns:
            ``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1), ``letters`` and ``rejected``.
        """
        predictions = docs.select(
            "doc_id", self._verdict(docs.sparkSession).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``identify`` does not reject, with all columns unchanged."""
        return docs.filter(~self._verdict(docs.sparkSession)["rejected"])

    def judge(self, text: str | None) -> dict[str, object]:
        """Classify a single text, returning the same prediction fields as ``identify``."""
        buckets, counts, num_letters = count_ngrams(text)
        if not num_letters or not self.languages:
            return dict(
                lang_pred=UNDETERMINED,
                score=0.0,
                letters=num_letters,
                rejected=not num_letters,
            )
        similarities = _tf_idf(buckets, counts, self.idf) @ self.centroids.take(
            buckets, axis=0
        )
        language = self.languages[self.owners[similarities.argmax()]]
        score = min(float(similarities.max()), 1.0)
        lengths, thresholds = self.cutoffs.get(language, ([0], [0.0]))
        # For short texts, cosine similarity grows roughly with the square root of the length.
        rejected = bool(
            score <= np.interp(np.sqrt(num_letters), np.sqrt(lengths), thresholds)
        )
        return dict(
            lang_pred=language, score=score, letters=num_letters, rejected=rejected
        )

    def _verdict(self, spark: SparkSession) -> Column:
        prepare_executors(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double, letters long, rejected boolean")
        def predict_languages(texts: pa.Array) -> pa.Array:
            predictions = [broadcast_model.value.judge(text.as_py()) for text in texts]
            return pa.RecordBatch.from_pylist(predictions).to_struct_array()

        return predict_languages(col("text").cast("string"))


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the hash buckets of a text's n-grams, their counts, and its number of letters.

    Case is ignored, and each run of non-letter characters is collapsed to a single space.
    """
    code_points = _case_folding_table().take(
        np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != _SPACE
    keep_mask = is_letter.copy()
    keep_mask[0], keep_mask[1:] = True, is_letter[1:] | is_letter[:-1]
    code_points = code_points[keep_mask]
    counts = 0
    for start in range(0, len(code_points), _SYMBOLS_AT_ONCE):
        window = code_points[start : start + _SYMBOLS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        hashes = [window * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ window[offset:]) * _HASH_MULTIPLIER)
        ngram_hashes = np.concatenate(
            [order_hashes[:_SYMBOLS_AT_ONCE] for order_hashes in hashes]
        )
        counts += np.bincount(ngram_hashes >> 32 - _BUCKET_BITS, minlength=_BUCKETS)
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets], np.count_nonzero(is_letter)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lower case and all else to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    table = np.full(len(characters), _SPACE, "<u4")
    table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return table


def _tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return unit-norm TF-IDF weights. Square-root TF keeps the direction independent of length."""
    weights = np.sqrt(counts, dtype=np.float32) * idf[buckets]
    return weights / np.linalg.norm(weights)


def _compute_idf(labelled_docs: DataFrame, sizes: dict[str, int]) -> np.ndarray:
    """Compute IDF, weighting languages equally so the largest one's n-grams are not penalised."""
    weights = {language: _LANGUAGE_WEIGHT // size for language, size in sizes.items()}

    def sum_bucket_weights(batches: Batches) -> Batches:
        totals = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"].to_pylist()):
                totals[count_ngrams(text.as_py())[0]] += weights[language]
        seen_buckets = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": seen_buckets, "weight": totals[seen_buckets]})

    partial_sums = map_batches(
        labelled_docs.select("text", "lang"),
        sum_bucket_weights,
        "bucket long, weight long",
    )
    bucket_totals = (
        partial_sums.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()
    )
    doc_fractions = np.zeros(_BUCKETS)
    doc_fractions[bucket_totals["bucket"].to_numpy()] = (
        bucket_totals["weight"].to_numpy() / _LANGUAGE_WEIGHT
    )
    num_docs = sum(sizes.values())
    doc_frequencies = num_docs * doc_fractions / max(len(sizes), 1)
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    labelled_docs: DataFrame, sizes: list[tuple[str, int]], limit: int
) -> DataFrame:
    """Downsample before the shuffle, then take up to ``limit`` distinct texts per language by hash."""
    rates = [(language, 2 * limit / size) for language, size in sizes]
    rates = create_local_dataframe(
        labelled_docs.sparkSession, rates, "lang string, rate double"
    )
    language_window = Window.partitionBy("lang").orderBy("text_hash")
    return (
        labelled_docs.join(broadcast(rates), "lang")
        .filter(hash_fraction("doc_id", "text") < col("rate"))
        .select("lang", "text", xxhash64("text").alias("text_hash"))
        .distinct()
        .withColumn("place", row_number().over(language_window))
        .filter(col("place") <= limit)
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, max_centroids: int
) -> list[tuple[str, np.ndarray]]:
    def cluster_language(table: pa.Table) -> pa.Table:
        ngram_counts = (
            count_ngrams(text.as_py()) for text in table.sort_by("text_hash")["text"]
        )
        vectors = np.zeros((len(table), _BUCKETS), np.float32)
        num_vectors = 0
        for buckets, counts, num_letters in ngram_counts:
            if num_letters:
                vectors[num_vectors, buckets] = _tf_idf(buckets, counts, idf)
                num_vectors += 1
        centroids = (
            _spherical_k_means(vectors[:num_vectors], max_centroids)
            if num_vectors
            else np.zeros(0)
        )
        return pa.table({"lang": table["lang"][:1], "centres": [centroids.tobytes()]})

    centroids_df = sample.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centres binary"
    )
    return [
        (language, centroid)
        for language, centroid_bytes in sorted(centroids_df.collect())
        for centroid in np.frombuffer(centroid_bytes, np.float32).reshape(-1, _BUCKETS)
    ]


def _spherical_k_means(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit unit centroids. Round-robin initialisation is random as the vectors are in hash order."""
    num_clusters = int(np.clip(len(vectors) // _TEXTS_PER_CENTROID, 1, max_centroids))
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        centroids = (np.unique(labels)[:, None] == labels).astype(np.float32) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        previous_labels = labels
        labels = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    return centroids


def _fit_cutoffs(predictions: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Fit rejection thresholds from score histograms by language and power-of-two length bucket."""
    length_bucket = F.pow(2.0, ceil(log2(greatest("letters", lit(1)))))
    bin_counts = predictions.groupBy(
        "lang_pred", length_bucket, floor(col("score") * _SCORE_BINS)
    ).count()
    histograms: dict[str, dict[float, np.ndarray]] = {}
    for language, length_bucket, score_bin, num_docs in bin_counts.collect():
        histograms_by_length = histograms.setdefault(language, {})
        histograms_by_length.setdefault(length_bucket, np.zeros(_SCORE_BINS + 1))[
            score_bin
        ] = num_docs
    return {
        language: tuple(
            np.array([(0, 0.0), *_cutoffs_by_length(histograms_by_length)]).T
        )
        for language, histograms_by_length in histograms.items()
    }


def _cutoffs_by_length(
    histograms: dict[float, np.ndarray],
) -> Iterator[tuple[float, float]]:
    """Yield cutoffs from Tukey's lower outer fence, pooling adjacent lengths with too few texts."""
    min_samples = min(_TEXTS_PER_CUTOFF, sum(map(np.sum, histograms.values())))
    pooled_counts = np.zeros(_SCORE_BINS + 1)
    for length_bucket, histogram in sorted(histograms.items()):
        pooled_counts += histogram
        if pooled_counts.sum() >= min_samples:
            quartiles = np.searchsorted(
                pooled_counts.cumsum() / pooled_counts.sum(), [0.25, 0.5, 0.75]
            )
            q1, median, q3 = quartiles / _SCORE_BINS
            lower_fence = q1 - _FENCE_WIDTH * (q3 - q1)
            yield length_bucket, max(0.0, min(lower_fence, _MAX_CUTOFF * median))
            pooled_counts[:] = 0
