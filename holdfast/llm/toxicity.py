"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on windows that are characteristic of toxic texts and another on non-toxic texts.
Each window of a text is compressed with both, and its *affinity* is the relative size reduction from using the toxic
dictionary instead of the non-toxic one. A text's features are the counts of distinct windows that reach each of
several affinity thresholds. A logistic regression, fitted on out-of-fold features, maps them to a calibrated
probability.

Windows start at word boundaries and never span words: over several words, the byte or two of noise in each word's
compressed size would outweigh the bytes saved on a single toxic word.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from holdfast.functions.newton import minimize
from holdfast.llm.arrays import (
    matrix_to_list_array,
    mixed,
    concat_ranges,
    find_group_offsets,
    to_string_array,
    split_text_batches,
    to_utf8_buffer,
)
from holdfast.llm.frames import prepare_join_side, make_text_udf
from holdfast.llm.words import split_alphanumeric_words
from holdfast.runtime import materialize

REJECT_THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
WINDOW_BYTES = 24
THRESHOLDS = (0.4, 0.5, 0.6, 0.7, 0.8)
_NUM_FOLDS = 4
_DICTIONARY_WINDOWS = 3_000
_DICTIONARY_BYTES = 1 << 17
# Minimum toxic to non-toxic frequency ratio and log-likelihood ratio for a window to count as toxic.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 25, 7.5
# At this level and above, zstandard uses optimal parsing for small inputs, which makes compressed sizes less noisy.
_COMPRESSION_LEVEL = 13
# The padding delimits a window and makes it long enough to be compressed rather than stored raw.
_WINDOW_PADDING = (b"<" * 4, b">" * 12)
_BATCH_BYTES = 4_500_000


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows and deduplicated (text, window) index pairs. Long words yield several windows."""
    words = split_alphanumeric_words(texts)
    data, word_offsets = to_utf8_buffer(words.spellings())
    windows_per_word = -(-words.lengths // WINDOW_BYTES)
    window_offsets = np.append(
        concat_ranges(word_offsets[:-1], windows_per_word, WINDOW_BYTES), len(data)
    )
    encoded = to_string_array(data, window_offsets, pa.binary()).dictionary_encode()
    pairs = np.sort(
        np.repeat(words.owners(), windows_per_word) << 32 | encoded.indices.to_numpy()
    )
    pairs = pairs[find_group_offsets(pairs)[:-1]]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _pad_windows(windows: pa.Array) -> list[bytes]:
    return (
        pc.binary_join_element_wise(
            _WINDOW_PADDING[0], windows, _WINDOW_PADDING[1], b""
        )
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    # The trainer only retains recurring content, so repeat each sample several times.
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        samples * 8,
        k=1024,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    )
    return dictionary.as_bytes()


def _compressed_lengths(dictionary: bytes, samples: list[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.fromiter(
        map(len, map(compressor.compress, samples)), np.int64, len(samples)
    )


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and non-toxic dictionaries. ``floor`` is the median compressed size of an in-dictionary window."""

    toxic: bytes
    ordinary: bytes
    floor: int

    @classmethod
    def train(
        cls, windows: pa.Array, counts: np.ndarray, toxic_share: float
    ) -> "Dictionaries":
        """Train both dictionaries from ``counts``, each window's non-toxic and toxic document frequencies as columns."""
        expected = counts.sum(axis=1, keepdims=True) * [1 - toxic_share, toxic_share]
        rates = (counts + 1e-9) / (expected + 1e-9)
        log_likelihood_ratio = (counts * np.log(rates)).sum(axis=1) * (
            rates[:, 1] >= _MIN_RATE_RATIO * rates[:, 0]
        )
        is_toxic = log_likelihood_ratio >= _MIN_EVIDENCE

        def select_samples(weights: np.ndarray) -> list[bytes]:
            top_indices = np.argsort(weights, kind="stable")[-_DICTIONARY_WINDOWS:]
            return _pad_windows(
                windows.take(top_indices[weights[top_indices] > 0])
            ) or [b"".join(_WINDOW_PADDING)]

        toxic_samples = select_samples(log_likelihood_ratio * is_toxic)
        toxic_dict = _train_dictionary(toxic_samples)
        non_toxic_dict = _train_dictionary(select_samples(counts[:, 0] * ~is_toxic))
        return cls(
            toxic_dict,
            non_toxic_dict,
            int(np.median(_compressed_lengths(toxic_dict, toxic_samples))),
        )

    def describe(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: an intercept and log counts of distinct windows, overall and reaching each threshold."""
        windows, text_indices, window_indices = _extract_windows(texts)
        samples = _pad_windows(windows)
        toxic_sizes = _compressed_lengths(self.toxic, samples)
        non_toxic_sizes = _compressed_lengths(self.ordinary, samples)
        affinity = (
            (non_toxic_sizes - toxic_sizes)
            / (np.maximum(non_toxic_sizes - self.floor, 3) + 1)
        )[window_indices]
        counts = [
            np.bincount(text_indices[affinity >= threshold], minlength=len(texts))
            for threshold in (-np.inf, *THRESHOLDS)
        ]
        return np.column_stack([np.ones(len(texts)), *np.log1p(counts)])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries of at most 128 KiB each, and the logistic regression ``weights`` for their features."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. Texts without words score 0."""
        features = self.dictionaries.describe(texts)
        return pa.array(_sigmoid(features @ self.weights) * (features[:, 1] > 0))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _near_duplicate_key(texts: pa.Array) -> pa.Array:
    """Return a single MinHash over four-word shingles, shared by exact duplicates and most near-duplicates."""
    words = split_alphanumeric_words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    for shift in (1, 2):
        hashes[:-shift] += mixed(hashes[shift:]) * (
            text_indices[shift:] == text_indices[:-shift]
        )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64))
    return pa.array(min_hashes)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text``, ``toxic`` and ``fold`` rows, collapsing near-duplicates so that they are not overweighted."""
    labels = labels.selectExpr("doc_id", "int(toxic) as toxic").filter(
        "toxic in (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(labels.join(documents, "doc_id", "left_semi"))
    class_counts = broadcast(labels.groupBy("toxic").count())
    sampled_labels = labels.join(class_counts, "toxic").filter(
        f"pmod(xxhash64(doc_id), count) < {max_examples}"
    )
    texts = documents.select("doc_id", "text").join(
        prepare_join_side(sampled_labels), "doc_id"
    )
    dedup_key = make_text_udf(
        documents.sparkSession, _near_duplicate_key, "long", _BATCH_BYTES
    )("text")
    examples = (
        texts.withColumn("family", dedup_key)
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return materialize(
        examples.selectExpr("text", "toxic", f"pmod(family, {_NUM_FOLDS}) as fold")
    )


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        windows, text_indices, window_indices = _extract_windows(batch["text"])
        fold_label_ids = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
            text_indices
        ]
        counts = {
            f"n{i}": np.bincount(
                window_indices[fold_label_ids == i], minlength=len(windows)
            )
            for i in range(2 * _NUM_FOLDS)
        }
        yield pa.record_batch({"window": windows, **counts})


def _fit_dictionaries(examples: DataFrame) -> tuple[Dictionaries, list[Dictionaries]]:
    """Return dictionaries trained on all examples and, for each fold, dictionaries trained with that fold held out."""
    count_cols = [f"n{i}" for i in range(2 * _NUM_FOLDS)]
    counts = examples.mapInArrow(
        _count_windows,
        ", ".join(["window binary", *(f"{name} long" for name in count_cols)]),
    )
    counts = materialize(
        counts.groupBy("window").agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    non_toxic_count, toxic_count = (
        sum(map(col, count_cols[label::2])) for label in (0, 1)
    )
    toxic_share = (
        counts.agg(
            (F.sum(toxic_count) + 1) / (F.sum(toxic_count + non_toxic_count) + 2)
        ).first()[0]
        or 0.5
    )
    toxic_candidates = counts.filter(
        toxic_count * (1 - toxic_share)
        > non_toxic_count * toxic_share * _MIN_RATE_RATIO / _NUM_FOLDS
    )
    candidates = (
        toxic_candidates.orderBy(toxic_count.desc(), "window")
        .limit(_NUM_FOLDS * _DICTIONARY_WINDOWS)
        .union(
            counts.orderBy(non_toxic_count.desc(), "window").limit(
                _NUM_FOLDS * _DICTIONARY_WINDOWS
            )
        )
    )
    table = candidates.distinct().toArrow().sort_by("window")
    fold_counts = np.column_stack([table[name] for name in count_cols]).reshape(
        -1, _NUM_FOLDS, 2
    )
    train = functools.partial(
        Dictionaries.train, table["window"].combine_chunks(), toxic_share=toxic_share
    )
    return train(fold_counts.sum(axis=1)), [
        train(fold_counts.sum(axis=1) - fold_counts[:, fold])
        for fold in range(_NUM_FOLDS)
    ]


def _compute_out_of_fold_features(
    by_fold: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _NUM_FOLDS * _BATCH_BYTES):
        for fold, dictionaries in enumerate(by_fold.value):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            yield pa.record_batch(
                {
                    "toxic": held_out["toxic"],
                    "features": matrix_to_list_array(
                        dictionaries.describe(held_out["text"])
                    ),
                }
            )


def _fit_calibration_weights(
    examples: DataFrame, by_fold: Sequence[Dictionaries]
) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty, collecting only a few features per example to the driver."""
    compute_features = functools.partial(
        _compute_out_of_fold_features,
        examples.sparkSession.sparkContext.broadcast(by_fold),
    )
    table = examples.mapInArrow(
        compute_features, "toxic int, features array<double>"
    ).toArrow()
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(THRESHOLDS) + 2)
    )
    labels = table["toxic"].to_numpy()
    ridge = 0.1 * np.eye(features.shape[1])

    def compute_loss_and_derivatives(params: dict) -> dict:
        weights = params["calibration"]
        logits = features @ weights
        probabilities = _sigmoid(logits)
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + weights @ ridge @ weights / 2
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        return {
            "calibration": (
                loss,
                features.T @ (probabilities - labels) + ridge @ weights,
                hessian,
            )
        }

    return minimize(
        compute_loss_and_derivatives, {"calibration": np.zeros(features.shape[1])}, 100
    )["calibration"]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on document-level labels. Classes larger than ``max_examples`` are hash-sampled to about that size.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null ids and labels other than 0 and 1 are ignored, and a document
    with conflicting labels is treated as toxic. With no training examples, every text that has words scores 0.5.
    """
    examples = _sample_examples(documents, labels, max_examples)
    dictionaries, by_fold = _fit_dictionaries(examples)
    return ToxicityModel(dictionaries, _fit_calibration_weights(examples, by_fold))


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: str | Column = "text"
) -> Column:
    """Score each row independently, using all windows of its text. Null texts and texts without words score 0."""
    return make_text_udf(spark, model.score, "double", _BATCH_BYTES)(text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns. Duplicate rows are kept or dropped together."""
    return documents.filter(toxicity_score(documents.sparkSession, model) < threshold)
