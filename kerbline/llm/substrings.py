"""Exact substring deduplication (Lee et al., 2022) using a distributed suffix array.

Suffixes are sorted over phrases of about 60 bytes (:mod:`kerbline.llm.phrases`) instead of single bytes. A phrase
that occurs only once cannot be part of a repeat, so only the runs between unique phrases are sorted. Adjacent entries
in the suffix array are then compared, along with the suffixes that start between two phrases. Complete shared phrases
are compared by a 64-bit hash, and the bytes before and after them are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, allow_skew_join, summarize
from kerbline.llm.batches import (
    run_start_mask,
    to_list_array,
    map_text_batches,
    iter_slices,
)
from kerbline.llm.frames import let, text_digest, with_texts, with_sparse_lookup
from kerbline.llm.phrases import (
    FINDINGS_SCHEMA,
    SPANS_SCHEMA,
    SUFFIX_CONTEXT_SCHEMA,
    PhraseParser,
    resolve_repeated_spans,
)
from kerbline.llm.suffix_array import rank_suffixes
from kerbline.runtime import materialize_as_parquet, get_shuffle_partitions

# Each input byte produces at most one finding, and most produce none.
BYTES_PER_BUCKET = 4_000_000
# The suffix array is partitioned across tasks in sections of this many ranks.
SECTION_RANKS = 16_384


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, depth: int = 9
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Adds ``removed``, the maximal removed spans as structs of start and end (UTF-8 byte offsets, end exclusive), and
    ``kept``, the remaining bytes. ``kept`` is binary because a span boundary may split a character. All occurrences
    are removed, including the first. They may overlap or be in the same document, never cross documents, and are
    detected on the original input. Suffixes are sorted by their first ``depth`` phrases; ``depth`` does not affect
    the result.

    Null text is treated as empty, and there is no length limit. All rows are preserved and ``doc_id`` is ignored, so a
    duplicate row counts as a second occurrence of its text. Existing ``removed`` and ``kept`` columns are overwritten.
    Empty input produces empty output.
    """
    parser = PhraseParser(min_bytes)
    symbols = map_text_batches(parser.symbols, "array<bigint>", as_bytes=True)
    parsed = docs.select(
        text_digest().alias("digest"),
        F.octet_length("text").alias("size"),
        symbols.alias("symbols"),
    )
    parsed = parsed.where(f"size >= {min_bytes}")
    texts = summarize(
        parsed, ["digest", "size"], copies="count(*)", symbols="first(symbols)"
    )
    texts = materialize_as_parquet(
        texts.withColumn("text_no", F.monotonically_increasing_id())
    )

    suffixes = _build_suffix_array(
        _find_repeated_phrase_runs(texts), texts, docs, parser, depth
    )
    duplicate_text_spans = texts.where("copies > 1").selectExpr(
        "text_no", "0L AS start", "bigint(size) AS end"
    )
    total_bytes = texts.selectExpr("coalesce(sum(size), 0)").first()[0]
    n_buckets = max(
        total_bytes // BYTES_PER_BUCKET, get_shuffle_partitions(docs.sparkSession)
    )
    removal_spans = _merge_overlapping_spans(
        _find_repeated_spans(suffixes, parser, n_buckets).union(duplicate_text_spans)
    )
    removal_spans = materialize_as_parquet(
        removal_spans.join(texts.select("text_no", "digest"), "text_no").drop("text_no")
    )

    def build_removal_expr(spans_row: str) -> str:
        starts, ends = (
            f"coalesce({spans_row}.{name}, array())" for name in ("starts", "ends")
        )
        kept_segments = f"""zip_with(array_prepend({ends}, 0L), array_append({starts}, bigint(length(bytes))),
            (start, end) -> string(substr(bytes, int(start) + 1, int(end - start))))"""
        kept_expr = let(
            "bytes",
            "binary(coalesce(text, ''))",
            f"binary(array_join({kept_segments}, ''))",
        )
        removed_expr = (
            f"zip_with({starts}, {ends}, (start, end) -> (start AS start, end AS end))"
        )
        return f"struct({removed_expr} AS removed, {kept_expr} AS kept)"

    return with_sparse_lookup(docs, removal_spans, build_removal_expr)


def _find_repeated_phrase_runs(texts: DataFrame) -> DataFrame:
    """Materialize one row per maximal run of repeated phrases, with its start index in ``first_phrase``."""
    phrases = texts.selectExpr("text_no", "posexplode(symbols) AS (phrase, symbol)")
    repeated_symbols = summarize(phrases, ["symbol"], times="count(*)").where(
        "times > 1"
    )
    phrases = phrases.join(
        allow_skew_join(repeated_symbols).hint("shuffle_hash"), "symbol", "left_semi"
    )
    phrases = with_columns(
        phrases,
        skipped="phrase - row_number() OVER (PARTITION BY text_no ORDER BY phrase)",
    )
    ordered_symbols = "sort_array(collect_list(struct(phrase, symbol))).symbol"
    phrase_runs = summarize(
        phrases,
        ["text_no", "skipped"],
        first_phrase="min(phrase)",
        symbols=ordered_symbols,
    )
    return materialize_as_parquet(
        phrase_runs.withColumn("seq", F.monotonically_increasing_id())
    )


def _build_suffix_array(
    phrase_runs: DataFrame,
    texts: DataFrame,
    docs: DataFrame,
    parser: PhraseParser,
    depth: int,
) -> DataFrame:
    """Return suffixes with their surrounding bytes, in sorted sections. Equal suffixes may span several sections.

    Section bounds are derived from the ranks, so Spark does not have to recompute the suffixes to sample them.
    """
    ranks = rank_suffixes(phrase_runs.select("seq", "symbols"), depth).join(
        phrase_runs.drop("symbols"), "seq"
    )
    ordered_ranks = (
        "sort_array(collect_list(struct(first_phrase + start AS phrase, rank)))"
    )
    ranks = summarize(ranks, ["text_no"], ranked=ordered_ranks).join(
        texts.select("text_no", "digest"), "text_no"
    )
    ranks = materialize_as_parquet(
        ranks.selectExpr(
            "text_no", "digest", "ranked.phrase AS phrases", "ranked.rank AS ranks"
        )
    )

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slices(batch["text"]):
                tables = [
                    parser.surroundings(**row, depth=depth)
                    for row in batch[start:stop].to_pylist()
                ]
                yield from pa.concat_tables(tables).combine_chunks().to_batches()

    ranked_texts = with_texts(ranks, docs).selectExpr(
        "text_no", "binary(text) AS text", "phrases", "ranks"
    )
    suffixes = ranked_texts.mapInArrow(extract_contexts, SUFFIX_CONTEXT_SCHEMA)
    return suffixes.repartition(
        F.expr(f"rank DIV {SECTION_RANKS}")
    ).sortWithinPartitions("rank")


def _split_by_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's suffix batches at section boundaries."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(batch["rank"].to_numpy() // SECTION_RANKS)
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )


def _find_repeated_spans(
    suffixes: DataFrame, parser: PhraseParser, n_buckets: int
) -> DataFrame:
    """Return possibly overlapping spans of repeated bytes as ``SPANS_SCHEMA`` rows.

    Findings are bucketed by digest so that matches from different batches are resolved together.
    """

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_section(batches):
            findings = pa.concat_batches(parser.repeats(batch))
            buckets = findings["high"].to_numpy() % n_buckets
            order = np.argsort(buckets)
            bounds = np.append(
                np.flatnonzero(run_start_mask(buckets[order])), len(order)
            )
            bucketed_findings = to_list_array(
                findings.take(order).to_struct_array(), bounds
            )
            yield pa.record_batch(
                {"bucket": buckets[order[bounds[:-1]]], "findings": bucketed_findings}
            )

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        return resolve_repeated_spans(bucket["findings"].combine_chunks().flatten())

    findings = suffixes.mapInArrow(
        compare_suffixes, f"bucket bigint, findings array<struct<{FINDINGS_SCHEMA}>>"
    )
    return findings.groupBy("bucket").applyInArrow(resolve_bucket, SPANS_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return their ``starts`` and ``ends`` for each text."""
    window_prefix = (
        "PARTITION BY text_no ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    spans = with_columns(
        spans,
        opens=f"int(coalesce(start > max(end) OVER ({window_prefix} 1 PRECEDING), true))",
    )
    spans = with_columns(spans, run=f"sum(opens) OVER ({window_prefix} CURRENT ROW)")
    merged_spans = summarize(
        spans, ["text_no", "run"], start="min(start)", end="max(end)"
    )
    return summarize(
        merged_spans,
        ["text_no"],
        starts="sort_array(collect_list(start))",
        ends="sort_array(collect_list(end))",
    )
