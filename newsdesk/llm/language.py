"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams shared by two texts, for every
length up to a maximum, normalized so that self-similarity is 1. The Nyström method
restricts the regression to kernel values against a few landmark texts; each language has one
column of coefficients, fitted one-vs-rest. A text's distinct n-grams are matched against those of
the landmarks as 64-bit hashes, so length alone does not make a text resemble a language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from newsdesk.cluster import collect_bounded, create_local_df, staged
from newsdesk.llm.columns import (
    add_columns,
    vectorize_row_function,
    slices,
    sanitize_utf8,
)
from newsdesk.operators.summation import choose_task_count, sum_over_tasks

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Even a single word in a known language scores above this; text in another script scores below it.
MIN_SCORE = 0.2

BATCH_NGRAMS = 2**15
PIECE_CHARS = 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Spectrum:
    """Feature extractor for lowercase character n-grams of length 1 to ``max_length``."""

    max_length: int = 4

    def ngrams(self, text: str) -> np.ndarray:
        """Return the sorted hashes of all distinct n-grams in ``text``."""
        padded = f" {text.lower()} "
        unique_hashes = np.zeros(0, np.uint64)
        for start in range(0, len(padded), PIECE_CHARS):
            chunk = padded[start : start + PIECE_CHARS + self.max_length - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            hashes = np.ones(len(code_points) + 1, np.uint64)
            hash_arrays = [unique_hashes]
            for length in range(self.max_length):
                hashes = (hashes[:-1] + code_points[length:]) * HASH_MULTIPLIER
                hash_arrays.append(hashes)
            unique_hashes = _unique_hashes(hash_arrays)
        return unique_hashes


class Landmarks(NamedTuple):
    """Inverted index of the n-grams in the landmark texts.

    ``ngrams`` holds the sorted hashes, ``holders`` a bitmap of the landmarks containing each
    n-gram, and ``sizes`` the n-gram count per landmark.
    """

    ngrams: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: Sequence[np.ndarray]) -> "Landmarks":
        ngrams = _unique_hashes([np.zeros(0, np.uint64), *spectra])
        bitmaps = np.zeros((len(ngrams), (len(spectra) + 7) // 8), np.uint8)
        for index, hashes in enumerate(spectra):
            bitmaps[ngrams.searchsorted(hashes), index // 8] |= 128 >> index % 8
        return cls(ngrams, bitmaps, np.array([len(hashes) for hashes in spectra]))

    def spectra(self) -> Iterator[np.ndarray]:
        for index in range(len(self.sizes)):
            yield self.ngrams[(self.holders[:, index // 8] & (128 >> index % 8)) > 0]

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel value between each landmark and a text's distinct ``ngrams``."""
        indices = self.ngrams.searchsorted(ngrams)
        matched = indices[self.ngrams.take(indices, mode="clip") == ngrams]
        n_shared = np.zeros(len(self.sizes))
        for start in range(0, len(matched), BATCH_NGRAMS):
            bits = np.unpackbits(
                self.holders.take(matched[start : start + BATCH_NGRAMS], 0), axis=1
            )
            n_shared += bits.sum(axis=0, dtype=np.uint16)[: len(self.sizes)]
        return n_shared / np.sqrt(len(ngrams) * self.sizes)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the landmark n-grams and one coefficient per landmark and language."""

    spectrum: Spectrum
    languages: tuple[str, ...]
    landmarks: Landmarks
    coefficients: np.ndarray


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 2000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: Spectrum = Spectrum(),
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from the full ``text``.

    Trains on a stratified sample of about ``rows_per_language`` rows per language. The sample and
    landmarks are selected by a hash of ``doc_id``, with landmarks split evenly across languages.
    The normal equations are aggregated on the executors, so no text is collected to the driver.

    Rows with a null language or no letters in their text are ignored. Duplicate rows are each
    counted. If there are no training rows, the returned model has no languages.
    """
    with staged(_sample_training_docs(docs, rows_per_language)) as sample:
        languages = tuple(
            sorted(sample.select("lang").distinct().toArrow()["lang"].to_pylist())
        )
        if not languages:
            return LanguageModel(spectrum, (), Landmarks.of([]), np.zeros((0, 0)))
        landmarks = _select_landmarks(
            sample, max(n_landmarks // len(languages), 1), spectrum
        )
        n_features = len(landmarks.sizes)
        compute_partial_sums = partial(_normal_equations, spectrum, languages)
        result_bytes = 8 * n_features * (n_features + len(languages))
        n_tasks = choose_task_count(sample)
        sums = sum_over_tasks(
            sample, n_tasks, tuple(landmarks), compute_partial_sums, result_bytes
        )
    landmark_kernel = np.array(
        [landmarks.kernel(hashes) for hashes in landmarks.spectra()]
    )
    regularized_gram = (
        sums["gram"].reshape(n_features, n_features) + ridge * landmark_kernel
    )
    coefficients = np.linalg.lstsq(
        regularized_gram, sums["targets"].reshape(n_features, -1), rcond=1e-12
    )[0]
    return LanguageModel(spectrum, languages, landmarks, coefficients)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and its ``score`` in [0, 1].

    The score is the regression output for that language: near 1 for text similar to its training
    data and near 0 for text unlike any. Null texts and texts without letters get ``und`` and 0, as
    do all texts if the model has no languages. Ties are broken alphabetically. Duplicate rows each
    get a result. No shuffle is required.
    """
    # Broadcast plain arrays so executors without this package can deserialize them.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.landmarks), model.coefficients)
    )
    predict = partial(_predict, model.spectrum, model.languages)
    schema = "lang_pred string, score double"
    return add_columns(
        docs,
        [sanitize_utf8("text")],
        schema,
        lambda: partial(predict, *model_broadcast.value),
    )


def _predict(
    spectrum: Spectrum,
    languages: Sequence[str],
    landmark_arrays: Sequence[np.ndarray],
    coefficients: np.ndarray,
    column: pa.Array,
) -> tuple:
    texts = column.to_pylist()
    landmarks = Landmarks(*landmark_arrays)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    for row, text in enumerate(texts):
        if languages and text and any(map(str.isalpha, text)):
            kernel = landmarks.kernel(spectrum.ngrams(text))
            # Round away machine-dependent floating-point differences in the matrix product.
            lang_scores = (kernel @ coefficients).round(9)
            predictions[row], scores[row] = (
                languages[lang_scores.argmax()],
                lang_scores.max(),
            )
    return predictions, scores.clip(0, 1)


def _sample_training_docs(docs: DataFrame, rows_per_language: int) -> DataFrame:
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    labelled = docs.select(
        col("lang").cast("string"),
        sanitize_utf8("text").alias("text"),
        uniform_hash.alias("draw"),
    ).filter("lang IS NOT NULL")
    counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    fractions = create_local_df(
        docs.sparkSession,
        ((row["lang"], rows_per_language / row["count"]) for row in counts.to_pylist()),
        "lang string, share double",
    )
    sample = (
        labelled.join(broadcast(fractions), "lang").filter("draw < share").drop("share")
    )
    return sample.filter(col("text").rlike(r"\p{L}"))


def _select_landmarks(
    sample: DataFrame, n_per_language: int, spectrum: Spectrum
) -> Landmarks:
    def serialize_ngrams(text: str) -> tuple:
        return (spectrum.ngrams(text).tobytes(),)

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    landmark_docs = sample.withColumn("place", row_number).filter(
        col("place") <= n_per_language
    )
    hashed = add_columns(
        landmark_docs,
        [col("text")],
        "ngrams binary",
        lambda: vectorize_row_function(serialize_ngrams),
    )
    unique_spectra = sorted(
        set(hashed.select("ngrams").toArrow()["ngrams"].to_pylist())
    )
    return Landmarks.of([np.frombuffer(ngrams, np.uint64) for ngrams in unique_spectra])


def _unique_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.concatenate(hash_arrays)
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _normal_equations(
    spectrum: Spectrum,
    languages: Sequence[str],
    landmark_arrays: Sequence[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> dict[str, np.ndarray]:
    landmarks = Landmarks(*landmark_arrays)
    n_features = len(landmarks.sizes)
    gram = np.zeros((n_features, n_features))
    targets = np.zeros((n_features, len(languages)))
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        spectra = map(spectrum.ngrams, chunk["text"].to_pylist())
        kernel = np.array([landmarks.kernel(hashes) for hashes in spectra])
        gram += kernel.T @ kernel
        targets += kernel.T @ np.equal.outer(chunk["lang"].to_pylist(), languages)
    return {"gram": gram, "targets": targets}
