"""Toxicity scoring with a logistic regression trained by FTRL-proximal.

Features are binary indicators for words, word bigrams and skip-bigrams, hashed into a fixed-size space.
Training follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013): every feature has
its own learning rate, and L1 regularization keeps most weights at exactly zero. Only the nonzero weights are
stored and broadcast, so scoring is a single scan without a shuffle.

A text's score is the maximum over its overlapping windows. Each window is scored independently, so a toxic
passage is not diluted by the non-toxic text around it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence, xxhash64

from shotlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    map_slices,
    from_lists,
    index_ranges,
    mix,
    lengths_to_offsets,
    slice_batches,
)
from shotlake.llm.packing import pack, unpack
from shotlake.llm.sampling import sample_by_label
from shotlake.llm.staging import Scratch
from shotlake.llm.text import window_starts, words

TOXICITY_THRESHOLD = 0.3
WINDOW_WORDS = 400

# Unigrams use the lower half of the feature space to avoid hash collisions with the far more numerous bigrams.
_FEATURE_BITS = 22
_NUM_FEATURES = 1 << _FEATURE_BITS
_FEATURE_RANGES = 64
_MAX_SKIPPED_WORDS = 2

# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 3.84


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    epochs: int = 4

    def fit(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray, int]], num_features: int
    ) -> np.ndarray:
        """Fit weights to a stream of sparse examples, each a tuple of (distinct feature indices, values, label)."""
        z_sums = np.zeros(num_features)
        grad_norms = np.zeros(num_features)
        for indices, values, label in examples:
            z_sum, norm = z_sums[indices], grad_norms[indices]
            weights = self._weights(z_sum, norm)
            gradient = (_sigmoid(weights @ values) - label) * values
            grad_norms[indices] = new_norm = np.hypot(norm, gradient)
            z_sums[indices] = (
                z_sum + gradient - (new_norm - norm) / self.alpha * weights
            )
        return self._weights(z_sums, grad_norms)

    def _weights(self, z_sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z_sums)
            * np.maximum(np.abs(z_sums) - self.l1, 0)
            / ((self.beta + norms) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of the features with nonzero weights. Hashing caps them at 2**22, regardless of corpus size."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity probability over a text's windows. Null or wordless texts use the intercept."""
        model_broadcast = SparkSession.active().sparkContext.broadcast(
            (self.features, self.weights)
        )
        intercept = self.intercept

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features, weights = model_broadcast.value
            feature_mask = np.zeros(_NUM_FEATURES, bool)
            feature_mask[features] = True

            def score_chunk(chunk: pa.Array) -> pa.Array:
                windows, window_offsets = _split_windows(words(chunk))
                feature_ids, values = _extract_features(windows, feature_mask)
                margins = Ragged(
                    weights[np.searchsorted(features, feature_ids.values)],
                    feature_ids.offsets,
                ).sums()
                return pa.array(
                    _sigmoid(
                        np.maximum.reduceat(margins * values, window_offsets)
                        + intercept
                    )
                )

            return map_slices(score_chunk, texts)

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 8000,
    optimizer: Ftrl = Ftrl()
) -> ToxicityModel:
    """Train on the full texts of the ``docs`` labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``rows_per_label`` documents are sampled per label, and the intercept is corrected for the sampling
    rates. Feature counting and selection are distributed and cover the whole sample. Only each text's selected
    features are then streamed through the optimizer, in a deterministic order. The model is therefore independent
    of the number of tasks, and no task holds the full sample in memory.

    Null ids, other labels, other columns and labels without a document are ignored; duplicate labels count once.
    If either class is missing, as in an empty table, no classifier can be trained and every text scores 0.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = scratch.stage(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
        )
        label_counts = dict(valid_labels.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
        sample = scratch.stage(sample_by_label(docs, valid_labels, rows_per_label))
        counts = sample.select("label", "text").mapInArrow(
            _count_features, "first long, counts binary, totals binary"
        )
        selected = (
            counts.groupBy("first")
            .applyInArrow(_select_features, "feature long, scale float")
            .toArrow()
        )
        features, scales = (
            column.to_numpy() for column in selected.sort_by("feature").columns
        )
        *weights, intercept = _fit_weights(sample, features, scales, optimizer)
    weights = weights * scales
    clean_rate, toxic_rate = (
        min(1, rows_per_label / label_counts[label]) for label in (0, 1)
    )
    return ToxicityModel(
        features[weights != 0],
        weights[weights != 0],
        intercept + math.log(clean_rate / toxic_rate),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Only ``text`` is scored."""
    return docs.filter(model.score("text") < threshold)


def _split_windows(tokens: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the tokens of all sliding windows and the index of each text's first window.

    Windows overlap by half, and the last one ends with the text. A shorter text, even an empty one, is one window.
    """
    stride = WINDOW_WORDS // 2
    lengths = np.minimum(tokens.lengths(), WINDOW_WORDS)
    last_starts = tokens.lengths() - lengths
    counts = 1 + (last_starts + stride - 1) // stride
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = tokens.offsets[rows] + np.minimum(
        index_ranges(np.zeros_like(counts), counts) * stride, last_starts[rows]
    )
    windows = Ragged(
        tokens.values[index_ranges(starts, lengths[rows])],
        lengths_to_offsets(lengths[rows]),
    )
    return windows, lengths_to_offsets(counts)[:-1]


def _extract_features(
    tokens: Ragged, feature_mask: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct hashed features and their shared value, which decreases with row length."""
    row_prefixes = tokens.owners() << _FEATURE_BITS
    keys = []
    for distance in range(_MAX_SKIPPED_WORDS + 2):
        starts = window_starts(tokens, distance + 1)
        hashes = mix(
            tokens.values[starts] * GOLDEN_GAMMA
            + tokens.values[starts + distance]
            + np.uint64(distance)
        )
        features = (hashes >> np.uint64(65 - _FEATURE_BITS)).view(np.int64) + bool(
            distance
        ) * _NUM_FEATURES // 2
        selected = slice(None) if feature_mask is None else feature_mask[features]
        keys.append(row_prefixes[starts[selected]] | features[selected])
    keys = np.unique_counts(np.concatenate(keys)).values
    offsets = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(tokens.offsets)))
    return Ragged((keys % _NUM_FEATURES).astype(np.int32), offsets), np.sqrt(
        300 / (tokens.lengths() + 30)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies by label: one row per feature range, each with the label totals."""
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for chunk in slice_batches(batches, "text"):
        for feature_ids, label in zip(
            _extract_features(words(chunk["text"]))[0].rows(),
            chunk["label"].to_pylist(),
        ):
            counts[label, feature_ids] += 1
    if counts.any():
        totals = pack(counts.sum(axis=1, keepdims=True))
        ranges = np.split(counts, _FEATURE_RANGES, axis=1)
        starts = np.arange(0, _NUM_FEATURES, _NUM_FEATURES // _FEATURE_RANGES)
        yield pa.record_batch(
            {
                "first": starts,
                "counts": list(map(pack, ranges)),
                "totals": [totals] * len(ranges),
            }
        )


def _select_features(shares: pa.Table) -> pa.Table:
    counts, totals = (
        sum(map(unpack, shares[name].to_pylist())) for name in ("counts", "totals")
    )
    scales = _log_count_ratio_scales(counts, (totals + 1) / (totals + 1).sum())
    return pa.table(
        {
            "feature": shares["first"][0].as_py() + np.flatnonzero(scales),
            "scale": scales[scales != 0],
        }
    )


def _fit_weights(
    sample: DataFrame, features: np.ndarray, scales: np.ndarray, optimizer: Ftrl
) -> list[float]:
    """Return the fitted weights of the scaled features, then the intercept. Examples are reordered each epoch."""
    features_broadcast = sample.sparkSession.sparkContext.broadcast((features, scales))
    texts = sample.select(xxhash64("doc_id", "label").alias("key"), "label", "text")
    examples = texts.mapInArrow(
        partial(_build_training_examples, features_broadcast),
        "key long, label int, present array<int>, value double",
    )
    epochs = examples.withColumn(
        "epoch", explode(sequence(lit(1), lit(optimizer.epochs)))
    )
    ordered = epochs.repartition(1).sortWithinPartitions(
        "epoch", xxhash64("key", "epoch")
    )
    return (
        ordered.mapInArrow(
            partial(_train_partition, features_broadcast, optimizer),
            "weights array<double>",
        )
        .collect()[0]
        .weights
    )


def _build_training_examples(
    chosen: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its indices into the selected features and their shared value."""
    features = chosen.value[0]
    feature_mask = np.zeros(_NUM_FEATURES, bool)
    feature_mask[features] = True
    for chunk in slice_batches(batches, "text"):
        feature_ids, values = _extract_features(words(chunk["text"]), feature_mask)
        indices = Ragged(
            np.searchsorted(features, feature_ids.values).astype(np.int32),
            feature_ids.offsets,
        )
        yield chunk.drop_columns("text").append_column(
            "present", indices.to_arrow()
        ).append_column("value", values)


def _train_partition(
    chosen: Broadcast, optimizer: Ftrl, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scales = chosen.value[1]
    examples = (
        (
            np.append(indices, len(scales)),
            np.append(scales[indices] * value.as_py(), 1),
            label.as_py(),
        )
        for batch in batches
        for indices, value, label in zip(
            from_lists(batch["present"]).rows(), batch["value"], batch["label"]
        )
    )
    yield pa.record_batch({"weights": [optimizer.fit(examples, len(scales) + 1)]})


def _log_count_ratio_scales(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the labels, shrunk to 0 unless it is significant.

    Scaling features by this ratio (Wang and Manning, 2012) keeps the model from attributing toxicity to the
    many incidental words in a toxic text instead of the few toxic ones.
    """
    doc_freq = counts.sum(axis=0)
    ratio = np.diff(np.log(counts / shares + 2), axis=0)[0]
    deviance = 2 * (
        counts * np.log(np.maximum(counts, 1) / (np.maximum(doc_freq, 1) * shares))
    ).sum(axis=0)
    return (
        (doc_freq >= 2)
        * np.abs(ratio)
        * (1 - _CHI_SQUARED_THRESHOLD / np.maximum(deviance, _CHI_SQUARED_THRESHOLD))
    ).astype(np.float32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
