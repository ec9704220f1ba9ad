"""Queries that run each operator with default settings on a data directory: ``query(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, source and any other columns), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.alignment import build_link_index
from kerbline.llm.decontamination import find_leaks, split_items
from kerbline.llm.frames import with_sparse_lookup
from kerbline.llm.lines import remove_repeated_lines
from kerbline.llm.minhash import MinHash
from kerbline.llm.mixing import assign_cyclic_weights, plan_mix
from kerbline.llm.near_duplicates import group_near_duplicates
from kerbline.llm.passages import find_texts_sharing_passages
from kerbline.llm.personal_data import RECOGNIZERS, find_personal_data
from kerbline.llm.quality import score_quality, train_quality_model
from kerbline.llm.secret_scan import PATTERNS, find_secrets
from kerbline.llm.substrings import remove_repeated_substrings
from kerbline.llm.token_links import TokenizerPair
from kerbline.llm.tokens import count_tokens
from kerbline.llm.toxicity import score_toxicity, train_toxicity_model
from kerbline.runtime import run_concurrently
from kerbline.session import limit_arrow_batches
from kerbline.sources.tables import repartition_small_scan

TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
# Hold out 20% of the documents from training so that the scores can be evaluated on them.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``.

    Also limits Arrow batch sizes so that sessions not created by ``build_session`` can handle long texts.
    """
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(f"NOT {HELD_OUT}").selectExpr(
        "doc_id", f"{label_column} AS label"
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_items(read_corpus_table(spark, data_dir, "benchmark"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )


def _select_predictions(
    scored_df: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    prediction_expr = f"int({score_column} >= {threshold}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", f"{score_column} AS score", prediction_expr
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _span_report_exprs(spans_column: str, kinds: list[str]) -> list[str]:
    """Build SQL expressions for a span count for each of ``kinds``, a digest of those spans, and all spans."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = [
        f"bigint(size(filter({spans_column}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    ]
    base_spans = serialize_spans(
        f"filter({spans_column}, span -> span.kind IN {tuple(kinds)})"
    )
    return [
        *count_exprs,
        f"sha2({base_spans}, 256) AS base_sha256",
        f"{serialize_spans(spans_column)} AS spans",
    ]


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``n_tokens`` per document using ``TOKENIZER_FILE`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model_path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    return count_tokens(_read_texts(spark, data_dir), model_path).select(
        "doc_id", "n_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``.

    Scores of 0.3 or more are ``predicted`` good, because dropping good text costs more than keeping bad text.
    """
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), "quality", 0.3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a corpus-sized mix, capped at 3 epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``. Scores of 0.5 or more are ``predicted`` toxic."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), "toxicity", 0.5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the pattern spans, and all ``spans``.

    Secret values are never included in the output.
    """
    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return findings.selectExpr(
        "doc_id", *_span_report_exprs("secrets", [pattern.kind for pattern in PATTERNS])
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with how much of the item matched."""
    return find_leaks(
        _read_texts(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold, and whether it is ``kept``."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), MinHash(percent=85)
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``text`` without previously seen three-line windows, and the removed line count."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more, returning each document's removal counts, remaining ``text`` and digest.

    The digest is computed on the raw remaining bytes. In ``text``, partially removed characters become U+FFFD. A
    passage of over 50 words may be too short to be removed, so ``shares_passage`` is 1 for every document that shares
    one with another document.
    """
    docs = _read_texts(spark, data_dir)
    deduplicated_df, shared_passages_df = run_concurrently(
        spark,
        lambda: remove_repeated_substrings(docs),
        lambda: find_texts_sharing_passages(docs),
    )
    return with_sparse_lookup(
        deduplicated_df,
        shared_passages_df,
        lambda row: f"struct({row} IS NOT NULL AS shares)",
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "int(shares) AS shares_passage",
        "make_valid_utf8(string(kept)) AS text",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers: token groups, links and link frequencies."""
    paths = (
        _tokenizer_path(tokenizer_dir, name)
        for name in (BYTE_LEVEL_TOKENIZER_FILE, TOKENIZER_FILE)
    )
    digest = F.expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    scored_df = build_link_index(
        _read_texts(spark, data_dir), TokenizerPair(*paths), digest
    ).scored_documents()
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a span digest for high-confidence PII kinds, plus all ``spans`` and ``scores``."""
    findings = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    report_exprs = _span_report_exprs(
        "personal_data",
        [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain],
    )
    scores_expr = "array_join(personal_data.score, ',') AS scores"
    return findings.selectExpr(
        "doc_id", *report_exprs, "bigint(size(personal_data)) AS n_spans", scores_expr
    )
