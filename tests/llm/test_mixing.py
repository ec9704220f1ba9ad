from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from kerbline.llm.prefix_sums import with_exclusive_prefix_sums
from kerbline.llm.queries import source_mix
from tests.llm.brute import mix_shares, mix_targets, split_words
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def taken_by_source(rows, column="taken"):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def assert_matches_weights(plan_rows, docs, shortfall=0):
    sizes, targets = mix_targets(docs, (5, 2, 1))
    assert len(plan_rows) == len(docs)
    for row in plan_rows:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
    for source, allocated in taken_by_source(plan_rows).items():
        assert -0.5 <= targets[source] - allocated <= 0.5 + shortfall


def make_skewed_sources():
    counts = {"a": 4, "b": 150, "c": 12, "d": 20, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        {"doc_id": n, "text": generate_text(n, 5 + n % 17, 4), "source": source}
        for n, source in enumerate(sources)
    ]


def test_allocates_exact_budget_per_source(spark, small):
    docs = read_table_rows(small, "documents")
    plan_rows = collect_rows(source_mix(spark, small))
    assert_matches_weights(plan_rows, docs)
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in docs}
    assert {row["doc_id"]: row["size"] for row in plan_rows} == sizes
    assert (
        max(
            Counter(
                row["source"]
                for row in plan_rows
                if row["size"] and row["taken"] % row["size"]
            ).values()
        )
        == 1
    )
    assert {row["doc_id"]: row["taken"] for row in plan_rows} == dict(
        mix_shares(docs, (5, 2, 1))
    )


def test_redistributes_excess_budget_regardless_of_partitioning(spark, no_broadcasts):
    docs_df = make_docs_df(spark, make_skewed_sources())
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_rows = collect_rows(plan_mix(docs_df, weights_df))
    assert_matches_weights(plan_rows, make_skewed_sources())
    assert {
        row["source"] for row in plan_rows if row["target"] == 3 * row["source_size"]
    } == {"a", "d"}
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(plan_mix(docs_df.repartition(7), weights_df), plan_rows)


def test_mixed_documents_match_target_word_counts(spark):
    docs_df = make_docs_df(spark, make_skewed_sources())
    mixed_rows = collect_rows(
        mix_documents(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    )
    texts = [row["text"] for row in make_skewed_sources()]
    targets = mix_targets(make_skewed_sources(), (5, 2, 1))[1]
    assert taken_by_source(mixed_rows, "size") == pytest.approx(targets, abs=0.5)
    assert all(texts[row["doc_id"]].startswith(row["text"]) for row in mixed_rows)
    assert all(len(split_words(row["text"])) == row["size"] for row in mixed_rows)
    assert len({(row["doc_id"], row["epoch"]) for row in mixed_rows}) == len(mixed_rows)


def test_supports_custom_size_weights_and_total(spark):
    weights = [
        {"source": "b", "weight": 3},
        {"source": None, "weight": 1},
        {"source": "a", "weight": None},
    ]
    weights = make_df(spark, weights, "source string, weight int")
    plan_df = plan_mix(
        make_docs_df(spark, make_skewed_sources()),
        weights,
        size=F.length("text"),
        total=4000,
    )
    assert +taken_by_source(collect_rows(plan_df)) == {"b": 3000, None: 1000}


def test_handles_edge_cases(spark, edge_rows):
    docs_df = make_docs_df(spark, edge_rows, clashing=True)
    plan_rows = drop_clashing_columns(
        collect_rows(plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))),
        "size",
        "taken",
    )
    assert_matches_weights(plan_rows, edge_rows, shortfall=1)


def test_prefix_sums_accumulate_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbers_df = spark.range(500).selectExpr("id", "nullif(id % 2, 0) AS odd")
        actual = collect_rows(
            with_exclusive_prefix_sums(
                numbers_df, ["id"], ["odd"], place="1", before="id"
            ).drop("odd")
        )
    assert_same_rows(
        actual,
        [
            {"id": n, "place": n // 2, "before": sum(range(n % 2, n, 2))}
            for n in range(500)
        ],
    )
