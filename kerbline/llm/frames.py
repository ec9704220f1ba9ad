"""DataFrame helpers that add columns to documents, preserving other columns and avoiding needless text shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bloom import split_by_bloom_filter
from kerbline.runtime import broadcast_if_small, is_broadcastable


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def text_digest() -> Column:
    """Return a 128-bit digest of the ``text`` column. Null text is treated as empty."""
    return F.expr("unhex(left(sha2(coalesce(text, ''), 256), 32))")


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting existing columns of the same name."""
    temp_col = temp_column_name()
    docs = docs.withColumn(temp_col, struct)
    return docs.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in docs.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    build_result_sql: Callable[[str], str],
    **join_keys: Column,
) -> DataFrame:
    """Add columns derived from a null-safe left join to the materialized ``lookup_df`` on ``join_keys``.

    ``build_result_sql`` takes the name of the struct column holding the lookup row (null if unmatched) and returns SQL
    for a struct of the new columns. A small lookup table is broadcast. Otherwise the join shuffles, and Spark splits
    skewed partitions.
    """
    return _join_lookup(
        docs, broadcast_if_small(lookup_df), build_result_sql, join_keys
    )


def with_sparse_lookup(
    docs: DataFrame, lookup_df: DataFrame, build_result_sql: Callable[[str], str]
) -> DataFrame:
    """Like :func:`with_lookup`, for a lookup table keyed by text ``digest`` that matches only some documents.

    If the table is too large to broadcast, documents ruled out by a Bloom filter bypass the shuffle.
    """
    join_keys = {"digest": text_digest()}
    if is_broadcastable(lookup_df):
        return _join_lookup(docs, F.broadcast(lookup_df), build_result_sql, join_keys)
    candidates, unmatched = split_by_bloom_filter(
        docs, text_digest(), lookup_df.select("digest")
    )
    return _join_lookup(candidates, lookup_df, build_result_sql, join_keys).union(
        _join_lookup(unmatched, lookup_df.limit(0), build_result_sql, join_keys)
    )


def _join_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    build_result_sql: Callable[[str], str],
    join_keys: dict[str, Column],
) -> DataFrame:
    lookup_col = temp_column_name()
    key_cols = {key: temp_column_name() for key in join_keys}
    lookup_df = lookup_df.select(F.struct("*").alias(lookup_col))
    # Precompute the join keys as columns so they are not re-evaluated for every comparison in the join's sort.
    keyed_docs = docs.withColumns(
        {key_cols[key]: value for key, value in join_keys.items()}
    )
    joined = keyed_docs.join(
        lookup_df,
        [
            F.col(name).eqNullSafe(F.col(lookup_col)[key])
            for key, name in key_cols.items()
        ],
        "left",
    )
    return with_struct_fields(joined, F.expr(build_result_sql(lookup_col))).drop(
        lookup_col, *key_cols.values()
    )


def select_candidate_texts(digests_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select ``digest`` and ``text`` for documents whose digest is in the materialized ``digests_df``.

    Documents are filtered during the scan: by a broadcast semi join if the digests are small enough, and otherwise by
    a Bloom filter, which may return a few false positives.
    """
    texts = docs.select(text_digest().alias("digest"), "text")
    digests = digests_df.select("digest")
    if is_broadcastable(digests):
        return texts.join(F.broadcast(digests), "digest", "left_semi")
    return split_by_bloom_filter(texts, F.col("digest"), digests)[0]


def with_texts(digests_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto the materialized ``digests_df`` by ``digest``. Each task shuffles a text at most once."""
    return digests_df.join(
        select_candidate_texts(digests_df, docs)
        .dropDuplicates(["digest"])
        .hint("merge"),
        "digest",
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for a deterministic sample of at most ``max_rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are ignored. Conflicting labels resolve to 1.
    """
    doc_labels = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("int(max(int(label)) > 0)").alias("label"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
