"""Find documents that share a passage, by word count. Fifty words often fall below the byte threshold for deduplication.

Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): the fingerprint of each window of ``sure_words`` is the minimum
hash of its n-grams of ``min_words``. Identical passages have identical fingerprints, so only fingerprints are shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.llm.batches import (
    TokenizedTexts,
    run_start_mask,
    to_list_array,
    ngram_hashes,
    map_text_batches,
    bounds_to_group_ids,
)
from kerbline.llm.frames import text_digest
from kerbline.runtime import materialize_as_parquet


def find_texts_sharing_passages(
    docs: DataFrame, sure_words: int = 51, min_words: int = 42
) -> DataFrame:
    """Materialize the ``digest`` of every text that shares at least ``sure_words`` consecutive words with another row.

    Overlaps shorter than ``min_words`` are never reported; those between the two lengths may be. Words are split on
    ASCII whitespace. Null and empty texts match nothing, and text length is not limited. Duplicate rows share all
    their passages. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_words <= sure_words:
        raise ValueError("min_words must be from 1 to sure_words")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.between_spaces(texts)
        hashes = ngram_hashes(words.hashes(), min_words).view(np.int64)
        text_ids = bounds_to_group_ids(words.bounds)
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + sure_words <= words.bounds[text_ids + 1]
        )
        min_hashes = reduce(
            np.minimum,
            (hashes[starts + offset] for offset in range(sure_words - min_words + 1)),
        )
        is_new = run_start_mask(min_hashes) | run_start_mask(text_ids[starts])
        return to_list_array(
            min_hashes[is_new], np.searchsorted(starts[is_new], words.bounds)
        )

    rows = docs.select(
        text_digest().alias("digest"),
        map_text_batches(compute_fingerprints, "array<bigint>").alias("marks"),
    )
    rows = materialize_as_parquet(
        with_columns(
            rows, marks="array_distinct(marks)", row=F.monotonically_increasing_id()
        )
    )
    # Join back only fingerprints unique to one row, so a passage shared by a million texts adds no join cost.
    doc_frequencies = summarize(
        rows.selectExpr("row", "explode(marks) AS mark"),
        ["mark"],
        row="min(row)",
        holders="count(*)",
    )
    unique_counts = summarize(
        doc_frequencies.where("holders = 1"), ["row"], lone="count(*)"
    )
    rows = rows.selectExpr("row", "digest", "size(marks) AS n_marks").join(
        unique_counts, "row", "left"
    )
    return materialize_as_parquet(
        rows.where("n_marks > coalesce(lone, 0)").select("digest").distinct()
    )
