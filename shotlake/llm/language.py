"""Language identification by kernel ridge regression over a string kernel.

The kernel is the blended spectrum presence kernel: the number of distinct character n-grams, of all lengths
up to four, that two texts share, normalised so that self-similarity is 1. A few hundred landmark texts
approximate the training set (the Nystroem method), and each language is fitted one-vs-rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shotlake.llm.arrays import (
    GOLDEN_GAMMA,
    map_slices,
    take_values,
    slice_batches,
    text_bytes,
)
from shotlake.llm.sampling import sample_by_label
from shotlake.llm.staging import Scratch
from shotlake.llm.text import hash_characters, letters

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 4
_SPECTRUM_BITS = 16
_SPECTRUM = 1 << _SPECTRUM_BITS
_FIT_TASKS = 8

# Each text needs a full row of the presence matrix, so limit slices to 128 texts.
_ROW_BYTES = 2048


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier whose ``weights`` (256 KB per language) are the landmark spectra times their coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's language ``lang`` and its regression ``score``, clipped to [0, 1].

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first.
        """
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        labels = [UNDETERMINED, *self.languages]

        def predict_batch(texts: pa.Array) -> pa.Array:
            spectra = compute_spectra(texts)
            ngram_counts = np.bitwise_count(spectra.view(np.uint64)).sum(axis=1)
            outputs = (
                spectra.astype(np.float32)
                @ broadcast_weights.value
                / np.sqrt(np.maximum(ngram_counts, 1))[:, None]
            )
            label_idx = np.column_stack(
                [np.where(ngram_counts > 0, -np.inf, np.inf), outputs]
            ).argmax(axis=1)
            scores = np.minimum(outputs.max(axis=1, initial=0), 1)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_idx), pa.array(scores)], ["lang", "score"]
            )

        @arrow_udf("struct<lang: string, score: double>")
        def language(texts: pa.Array) -> pa.Array:
            return map_slices(predict_batch, texts, row_bytes=_ROW_BYTES)

        return language(text)


def fit_languages(
    docs: DataFrame,
    *,
    rows_per_language: int = 2000,
    landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` of at most ``rows_per_language`` documents per language.

    The ``landmarks`` are split evenly across languages. Rows with a null id, a null language or no letters are
    skipped, and duplicate ids count once. Raises ``ValueError`` for more than 256 languages. Texts are never
    truncated, other columns are ignored, and empty input returns a model with no languages.
    """

    @arrow_udf("binary")
    def packed_spectrum(texts: pa.Array) -> pa.Array:
        return map_slices(_compute_packed_spectra, texts, row_bytes=_ROW_BYTES)

    with Scratch(docs.sparkSession) as scratch:
        sampled_docs = sample_by_label(
            docs, docs.select("doc_id", col("lang").alias("label")), rows_per_language
        )
        sampled_docs = sampled_docs.filter(col("text").rlike(r"\p{L}")).repartition(
            _FIT_TASKS
        )
        training_set = scratch.stage(
            sampled_docs.select(
                "doc_id", "label", "place", packed_spectrum("text").alias("spectrum")
            )
        )
        languages = sorted(
            row.label
            for row in training_set.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages.")
        if not languages:
            return LanguageClassifier((), np.zeros((_SPECTRUM, 0), np.float32))
        landmark_rows = (
            training_set.orderBy("place", "label", "doc_id")
            .limit(max(landmarks, len(languages)))
            .toArrow()
        )
        basis = _to_bitset_rows(landmark_rows["spectrum"].combine_chunks())
        partial_sums = training_set.coalesce(_FIT_TASKS).mapInArrow(
            partial(_normal_equations, basis, languages), "products binary"
        )
        products = sum(
            np.frombuffer(row.products) for row in partial_sums.collect()
        ).reshape(len(basis), -1)

    # Use least squares because duplicate landmarks make the system singular.
    gram, moments = np.hsplit(products, [len(basis)])
    coefficients = np.linalg.lstsq(
        gram + ridge * presence_kernel(basis, basis), moments, rcond=1e-12
    )[0]
    weights = np.zeros((_SPECTRUM, len(languages)), np.float32)
    for landmark, coefficient in zip(basis, coefficients):
        feature_idx = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
        weights[feature_idx] += coefficient / np.sqrt(max(len(feature_idx), 1))
    return LanguageClassifier(tuple(languages), weights)


def compute_spectra(texts: pa.Array) -> np.ndarray:
    """Return a presence matrix of hashed n-grams, one row per text. Runs of non-letters collapse to one space."""
    char_hashes = hash_characters(texts, letters)
    is_letter = char_hashes.values != 0
    char_hashes = take_values(
        char_hashes, np.flatnonzero(is_letter | np.roll(is_letter, 1))
    )
    row_offsets = char_hashes.owners() << _SPECTRUM_BITS
    spectra = np.zeros(len(texts) * _SPECTRUM, bool)
    hashes = char_hashes.values
    for n in range(1, _LONGEST_NGRAM + 1):
        start_rows = row_offsets[: len(hashes)]
        end_rows = row_offsets[n - 1 :]
        spectra[
            (start_rows | (hashes >> np.uint64(64 - _SPECTRUM_BITS)).view(np.int64))[
                start_rows == end_rows
            ]
        ] = True
        hashes = hashes[:-1] * GOLDEN_GAMMA + char_hashes.values[n:] + GOLDEN_GAMMA
    return spectra.reshape(len(texts), _SPECTRUM)


def presence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between two sets of bit-packed spectra."""
    overlap = np.array([np.bitwise_count(right & row).sum(axis=1) for row in left])
    ngram_counts = (
        np.maximum(np.bitwise_count(bits).sum(axis=1), 1) for bits in (left, right)
    )
    return overlap / np.sqrt(np.outer(*ngram_counts))


def _compute_packed_spectra(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in np.packbits(compute_spectra(texts), axis=1)],
        pa.binary(),
    )


def _to_bitset_rows(packed: pa.Array) -> np.ndarray:
    return text_bytes(packed).values.copy().view(np.uint64).reshape(len(packed), -1)


def _normal_equations(
    basis: np.ndarray, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of ``K'K`` and ``K'Y``, stacked horizontally."""
    products = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in slice_batches(batches, "spectrum", limit=4 << 20):
        kernel = presence_kernel(_to_bitset_rows(batch["spectrum"]), basis)
        targets = np.eye(len(languages))[
            [languages.index(label) for label in batch["label"].to_pylist()]
        ]
        products += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"products": [products.tobytes()]})
