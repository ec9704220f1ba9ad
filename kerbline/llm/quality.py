"""Text quality scoring from byte and word statistics, using an interpretable additive model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.additive import AdditiveModel, BoostingParams, fit_additive_model
from kerbline.llm.batches import (
    TokenizedTexts,
    run_start_mask,
    to_list_array,
    map_text_batches,
    bounds_to_group_ids,
)
from kerbline.llm.frames import sample_labelled_docs
from kerbline.runtime import materialize_as_parquet

# Byte classes whose fraction of a text is used as a feature. All other bytes are ASCII symbols or control characters.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_feeds": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *BYTE_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "stuttered_words",
    "distinct_words",
    "commonest_word",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``; 1 is good) using the full text of sampled documents.

    Features are extracted on the executors. At most ``max_rows`` rows of ``FEATURES`` are collected, sampled by id
    hash. Null labels and labels without a document are ignored; if none remain, every text scores 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    sample = sample_labelled_docs(docs, labels, max_rows).select(
        map_text_batches(featurize, "array<double>").alias("x"), "label"
    )
    sample = (
        materialize_as_parquet(sample)
        .orderBy(F.xxhash64("x"), "label")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, sample["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality``, the probability (0 to 1) that the full ``text`` is good. No other column affects the score.

    Null text is scored as empty text, whose features are all 0, and there is no length limit. Rows are scored
    independently, so identical texts get the same score, and duplicate rows and null ids are preserved. An existing
    ``quality`` column is overwritten. Empty input produces empty output.
    """
    quality = map_text_batches(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
    return docs.withColumn("quality", quality)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one ``FEATURES`` row per text: byte class ratios, log word count, log mean word length and word ratios."""
    words = TokenizedTexts.between_spaces(texts)
    n_texts = len(texts)
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    class_counts = np.bincount(
        bounds_to_group_ids(words.text_bounds) * n_classes + byte_to_class[words.data],
        minlength=n_texts * n_classes,
    )
    class_counts = class_counts.reshape(n_texts, n_classes)
    class_counts[:, byte_to_class[ord("\n")]] -= 1

    text_ids = bounds_to_group_ids(words.bounds)
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    keys = (text_ids << 44) | (words.hashes() >> np.uint64(20)).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(np.sort(keys)))
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        top_word_counts, text_ids[run_starts], np.diff(run_starts, append=len(keys))
    )
    ids_by_feature = [
        text_ids[lengths <= 3],
        text_ids[lengths >= 12],
        text_ids[~run_start_mask(keys)],
        text_ids[run_starts],
    ]
    word_counts = np.column_stack(
        [
            *(np.bincount(ids, minlength=n_texts) for ids in ids_by_feature),
            top_word_counts,
        ]
    )
    return np.column_stack(
        [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            np.log1p(n_words),
            np.log1p(np.bincount(text_ids, lengths, n_texts) / np.maximum(n_words, 1)),
            word_counts / np.maximum(n_words, 1)[:, None],
        ]
    )
