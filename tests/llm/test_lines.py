import random

import pytest

from kerbline.llm.lines import drop_repeated_lines, remove_repeated_lines
from kerbline.llm.queries import deduplicated_lines
from tests.llm.brute import without_repeated_lines
from tests.llm.corpus import (
    make_docs_df,
    documents,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def test_line_deduplication_matches_sequential_scan(spark, medium):
    docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_table_rows(medium, "documents")
    ]
    assert_same_rows(deduplicated_lines(spark, medium), without_repeated_lines(docs))


def test_keeps_first_occurrence_and_merges_overlapping_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n\nb\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\np\nq\nr\ns",
        "b\nc\nd\n\n",
    ]
    deduplicated = collect_rows(
        drop_repeated_lines(make_docs_df(spark, documents(texts))).orderBy("doc_id")
    )
    assert [row["text"] for row in deduplicated] == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\ns",
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_deduplicates_low_cardinality_lines(spark, window, no_broadcasts):
    rng = random.Random(window)
    docs = documents(
        "\n".join(rng.choices([*"abcde", "ab", "", " "], k=rng.randint(1, 12)))
        for _ in range(150)
    )
    assert_same_rows(
        remove_repeated_lines(make_docs_df(spark, docs), window),
        without_repeated_lines(docs, window),
    )


def test_handles_edge_cases(spark, edge_rows):
    deduplicated = collect_rows(
        remove_repeated_lines(make_docs_df(spark, edge_rows, clashing=True))
    )
    assert_same_rows(
        drop_clashing_columns(deduplicated, "n_lines"),
        without_repeated_lines(edge_rows),
    )
