"""Detect benchmark items in training text: run each passage as a BM25 query, then verify candidates by word overlap.

The item index is shipped to the executors, so the corpus is only scanned. Matching ignores case and punctuation.
Items are indexed in fixed-length chunks and texts are searched in fixed-length passages, so a long item can be found
from any excerpt and does not skew the scores of other items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns
from kerbline.llm.batches import (
    TokenizedTexts,
    to_list_array,
    ngram_hashes,
    map_text_batches,
)
from kerbline.llm.bm25 import InvertedIndex, build_bm25_postings
from kerbline.runtime import materialize_as_parquet

# Terms are word bigrams. Unigrams are not selective enough: any passage contains many of a short item's words.
TERM_WORDS = 2
# A word only counts as matched inside an n-gram of this length shared by the item and the passage.
NGRAM_WORDS = 4
# Consecutive chunks overlap by half, as do consecutive passages.
CHUNK_WORDS = 32
PASSAGE_WORDS = 2 * CHUNK_WORDS

_LEAK_FIELDS = ("score", "overlap", "question_overlap", "answer_overlap")
_LEAKS_TYPE = f"array<struct<item: bigint, {', '.join(f'{name}: double' for name in _LEAK_FIELDS)}>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item", pa.int64()), *((name, pa.float64()) for name in _LEAK_FIELDS)])
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    An item is a candidate if a passage reaches ``min_score`` against one of its chunks, relative to that chunk's BM25
    self-score. It is a leak if a text window of twice the item's length contains ``min_overlap`` of the question's
    words or of all the item's words, and at least ``min_words`` of them (all, for a shorter item). ``sure_words``
    matches within a window of twice that many words are a leak regardless of the overlap ratio. A benchmark larger
    than ``index_words`` is searched in shards, one scan per shard; this does not affect the result.
    """

    min_score: float = 0.25
    min_overlap: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    index_words: int = 1_000_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. If there are multiple sentences, the last is the answer."""
    question = r"regexp_extract(text, r'(?s)^(.*[.?!:\n])\s*+(?<=\s)\S', 1)"
    items = with_columns(
        benchmark.select("item_id", "text"),
        question=f"coalesce(nullif({question}, ''), text)",
    )
    return items.selectExpr(
        "item_id",
        "question",
        "nullif(substr(text, length(question) + 1), '') AS answer",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per document and leaked item. ``items`` has ``item_id``, ``question`` and ``answer``.

    Each row has ``doc_id``, ``item_id``, the highest relative BM25 ``score`` of any passage, and the fractions of words
    matched in the best window: ``overlap``, ``question_overlap`` and ``answer_overlap`` (null if that part is empty).
    Passages cover the whole text.

    Null and empty texts have no leaks. A null question or answer is treated as empty, and items shorter than
    ``NGRAM_WORDS`` words never match. Ties go to the earliest window. Duplicate rows in either input produce duplicate
    results, null ids are preserved, and other columns are ignored. If either input is empty, so is the result.
    """
    items = materialize_as_parquet(_tokenize_items(items))

    def search_shard(leaks: Column) -> DataFrame:
        matches = docs.select("doc_id", leaks.alias("leaks")).selectExpr(
            "doc_id", "inline_outer(leaks)"
        )
        return materialize_as_parquet(matches.where("item IS NOT NULL"))

    matches = reduce(
        DataFrame.union, map(search_shard, _iter_leak_columns(items, thresholds))
    )
    return matches.join(items.select("item", "item_id"), "item").select(
        "doc_id", "item_id", *_LEAK_FIELDS
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving the rest unchanged.

    Each row is filtered in the task that reads it, so no text is shuffled regardless of how many rows are contaminated.
    For a large benchmark, each shard searches only the rows that passed the previous shards.
    """
    for shard, leaks in enumerate(
        _iter_leak_columns(materialize_as_parquet(_tokenize_items(items)), thresholds)
    ):
        docs = (materialize_as_parquet(docs) if shard else docs).where(
            F.size(leaks) == 0
        )
    return docs


def _iter_leak_columns(
    items: DataFrame, thresholds: LeakThresholds
) -> Iterator[Column]:
    """Index the materialized, tokenized items one shard at a time, yielding a column of its leaks in ``text``."""
    chunks = materialize_as_parquet(_chunk_items(items, thresholds))
    postings = build_bm25_postings(
        chunks.selectExpr("piece AS item", "terms")
    ).withColumnRenamed("item", "piece")
    postings = with_columns(
        postings, weight="weight / sum(weight) OVER (PARTITION BY piece)"
    )
    postings = postings.join(chunks.select("piece", "item"), "piece")
    n_shards = (
        items.selectExpr("coalesce(sum(size(words)), 0)").first()[0]
        // thresholds.index_words
        + 1
    )
    for shard in range(n_shards):
        shard_filter = f"pmod(xxhash64(item), {n_shards}) = {shard}"
        columns = (
            postings.where(shard_filter)
            .select("term", "piece", "weight", "item")
            .toArrow()
            .columns
        )
        terms, chunk_ids, weights, item_keys = (column.to_numpy() for column in columns)
        shard_items = (
            items.where(shard_filter)
            .select("item", "words", "question_words")
            .toArrow()
            .sort_by("item")
        )
        _, first_indices, chunk_ids = np.unique(
            chunk_ids, return_index=True, return_inverse=True
        )
        item_rows = np.searchsorted(
            shard_items["item"].to_numpy(), item_keys[first_indices]
        )
        searcher = _LeakSearcher(
            InvertedIndex.of(terms, chunk_ids, weights),
            item_rows,
            shard_items.combine_chunks(),
            thresholds,
        )
        yield map_text_batches(searcher.leaks, _LEAKS_TYPE)


def _chunk_items(items: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Split each item's ``terms`` into overlapping chunks, identified by ``piece``.

    A question long enough to count as a leak on its own is chunked separately.
    """
    stride = CHUNK_WORDS // 2
    full_range = "(0 AS low, size(words) AS high)"
    split_ranges = f"(0 AS low, question_words AS high), (greatest(question_words - {stride}, 0) AS low, size(words) AS high)"
    should_split = f"question_words >= {max(thresholds.min_words, TERM_WORDS)} AND question_words < size(words)"
    sections = items.selectExpr(
        "item",
        "terms",
        f"inline(if({should_split}, array({split_ranges}), array({full_range})))",
    )
    last_start = f"greatest(high - {CHUNK_WORDS}, low)"
    slice_expr = f"start -> slice(terms, least(start, {last_start}) + 1, least(high - low, {CHUNK_WORDS}) - {TERM_WORDS - 1})"
    terms_expr = f"explode(transform(sequence(low, {last_start} + {stride - 1}, {stride}), {slice_expr})) AS terms"
    return sections.selectExpr("item", terms_expr).withColumn(
        "piece", F.monotonically_increasing_id()
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return each item with a surrogate key, its hashed ``words`` and ``terms``, and its question's word count."""

    def hash_ngrams(n: int) -> Column:
        def hash_batch(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts.normalized(texts)
            padded = np.concatenate([words.hashes(), np.zeros(n - 1, np.uint64)])
            return to_list_array(ngram_hashes(padded, n).view(np.int64), words.bounds)

        return map_text_batches(hash_batch, "array<bigint>")

    items = with_columns(items.select("item_id", "question", "answer"), text="question")
    items = with_columns(
        items,
        question_words=F.size(hash_ngrams(1)),
        text="concat_ws(' ', question, answer)",
    )
    items = with_columns(
        items,
        words=hash_ngrams(1),
        terms=hash_ngrams(TERM_WORDS),
        item=F.monotonically_increasing_id(),
    )
    terms_expr = f"slice(terms, 1, size(words) - {TERM_WORDS - 1}) AS terms"
    return items.where(f"size(words) >= {NGRAM_WORDS}").selectExpr(
        "item", "item_id", "words", "question_words", terms_expr
    )


@dataclass(frozen=True)
class _LeakSearcher:
    """Searches one benchmark shard. ``index`` covers its chunks; ``rows`` maps each chunk to its row in ``items``."""

    index: InvertedIndex
    rows: np.ndarray
    items: pa.Table
    rules: LeakThresholds

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.normalized(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for text_idx, scores in self._retrieved(hashes, words.bounds).items():
            ngram_index = _NgramIndex(
                hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            )
            for row, score in scores.items():
                if overlaps := self._verified(row, ngram_index):
                    leaks[text_idx].append(
                        (self.items["item"][row].as_py(), score, *overlaps)
                    )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _retrieved(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return the best passage-to-chunk score by text and item row, keeping scores of at least ``min_score``."""
        positions, term_ids = self.index.look_up(
            ngram_hashes(hashes, TERM_WORDS).view(np.int64)
        )
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + TERM_WORDS <= bounds[text_idx + 1]
        stride = PASSAGE_WORDS // 2
        positions = positions[in_bounds]
        term_ids = term_ids[in_bounds]
        text_start = bounds[text_idx[in_bounds]]
        # Passages are keyed by start offset and span two strides, so each term falls in up to two of them.
        starts = positions - (positions - text_start) % stride
        passages = np.concatenate([starts, np.maximum(starts - stride, text_start)])
        best_scores = {}
        for start, chunk_id, score in self.index.search_all(
            passages, np.tile(term_ids, 2), self.rules.min_score
        ):
            scores = best_scores.setdefault(
                np.searchsorted(bounds, start, "right") - 1, {}
            )
            row = int(self.rows[chunk_id])
            scores[row] = max(score, scores.get(row, 0))
        return best_scores

    def _verified(
        self, row: int, ngram_index: _NgramIndex
    ) -> list[float | None] | None:
        """Return the item, question and answer overlap ratios, or ``None`` if the candidate is not a leak."""
        words = self.items["words"][row].values.to_numpy().view(np.uint64)
        thresholds = self.rules
        item_len = len(words)
        question_len = self.items["question_words"][row].as_py()
        matches = sorted(
            [
                *ngram_index.shared_with(words, 0, question_len),
                *ngram_index.shared_with(words, question_len, item_len),
            ],
            key=itemgetter(0),
        )

        def score_window(counts: list[int]) -> tuple[bool, int]:
            meets_overlap = (
                max(sum(counts) / item_len, counts[0] / max(question_len, 1))
                >= thresholds.min_overlap
            )
            return meets_overlap and sum(counts) >= min(
                thresholds.min_words, item_len
            ), sum(counts)

        best_counts = max(
            _iter_window_overlaps(matches, 2 * item_len, question_len),
            key=score_window,
            default=[0, 0],
        )
        fixed_window_counts = _iter_window_overlaps(
            matches, 2 * thresholds.sure_words, question_len
        )
        if not score_window(best_counts)[0] and all(
            sum(counts) < thresholds.sure_words for counts in fixed_window_counts
        ):
            return None
        return [
            n / total if total else None
            for n, total in zip(
                (sum(best_counts), *best_counts),
                (item_len, question_len, item_len - question_len),
            )
        ]


class _NgramIndex:
    """The n-gram hashes of one text, sorted for fast lookup of any item's n-grams."""

    def __init__(self, words: np.ndarray):
        self._words, self._sorted = words, {}

    def shared_with(
        self, item_words: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[int, frozenset[int]]]:
        """Yield each text position matching an n-gram of ``item_words[start:stop]``, with the item word indices covered.

        A range shorter than ``NGRAM_WORDS`` is treated as a single n-gram.
        """
        n = min(NGRAM_WORDS, stop - start)
        if not n:
            return
        if n not in self._sorted:
            hashes = ngram_hashes(self._words, n)
            order = np.argsort(hashes)
            self._sorted[n] = order, hashes[order]
        (positions, hashes), item_ngrams = self._sorted[n], ngram_hashes(
            item_words[start:stop], n
        )
        lows = np.searchsorted(hashes, item_ngrams)
        highs = np.searchsorted(hashes, item_ngrams, "right")
        covered = {}
        for i in np.flatnonzero(lows < highs).tolist():
            covered.setdefault((lows[i], highs[i]), set()).update(
                range(start + i, start + i + n)
            )
        for (low, high), word_indices in covered.items():
            yield from zip(
                positions[low:high].tolist(), repeat(frozenset(word_indices))
            )


def _iter_window_overlaps(
    matches: list[tuple[int, frozenset[int]]], window_size: int, question_len: int
) -> Iterator[list[int]]:
    """Yield the matched question and answer word counts for a sliding window ending at each match.

    A window includes the n-gram matches that start within its ``window_size`` words.
    """
    ngram_counts = Counter()
    word_counts = Counter()
    overlap_counts = [0, 0]
    left = 0

    def update_counts(word_indices: frozenset[int], delta: int) -> None:
        ngram_counts[word_indices] += delta
        if ngram_counts[word_indices] == max(delta, 0):
            for word_idx in word_indices:
                word_counts[word_idx] += delta
                overlap_counts[word_idx >= question_len] += delta * (
                    word_counts[word_idx] == max(delta, 0)
                )

    for position, word_indices in matches:
        update_counts(word_indices, 1)
        while matches[left][0] <= position - window_size:
            update_counts(matches[left][1], -1)
            left += 1
        yield list(overlap_counts)
