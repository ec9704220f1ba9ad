"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source weighting.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages process texts of any
length without truncation, accept nulls in any column, pass extra columns through regardless of name, and return an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.lines import drop_repeated_lines
from kerbline.llm.mixing import assign_cyclic_weights, mix_documents
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.queries import (
    SOURCE_WEIGHTS,
    read_benchmark_items,
    read_corpus_table,
    read_training_labels,
)
from kerbline.llm.toxicity import drop_toxic, train_toxicity_model
from kerbline.runtime import materialize_as_parquet


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that become empty as a result.

    Null and empty input texts are kept. Null ids sort last. Duplicate rows count as one document and keep the same lines.
    """
    return _refresh_char_count(drop_repeated_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles.

    The row with the lowest id is kept (nulls last, one row on ties). Texts that are null or have no words are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, using the input's total word count as the budget.

    Returns one row per document and ``epoch``, with its ``size``, overwriting any existing columns with those names.
    Texts that are null or have no words are excluded. Null is treated as its own source, and duplicate rows each count.
    """
    return _refresh_char_count(
        mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists. Rows with null text keep their current value."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
