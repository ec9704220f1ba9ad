import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from kerbline.llm import near_duplicates
from kerbline.llm.minhash import MinHash
from kerbline.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    group_near_duplicates,
)
from kerbline.llm.queries import near_duplicate_groups
from kerbline.runtime import materialize_as_parquet
from tests.llm import brute
from tests.llm.corpus import (
    make_docs_df,
    documents,
    apply_word_edits,
    generate_text,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, settings


def test_groups_match_brute_force(spark, small):
    expected = list(
        brute.near_duplicate_labels(read_table_rows(small, "documents"), 85)
    )
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    assert_same_rows(
        near_duplicate_groups(spark, small),
        [{name: row[name] for name in columns} for row in expected],
    )


@pytest.mark.parametrize("block", [BlockSize(texts=500), BlockSize(texts=6)])
def test_finds_all_duplicates_in_large_cluster_near_threshold(
    spark, block, no_broadcasts
):
    # Most variants fall below the similarity threshold against the original, but have one near-duplicate of their own.
    variants = [
        apply_word_edits(generate_text("crowd", 200), 2 + n % 5, n) for n in range(80)
    ]
    texts = [
        *variants,
        *(apply_word_edits(text, 3, -n) for n, text in enumerate(variants, 1)),
        *[generate_text("crowd", 200)] * 40,
    ]
    expected = list(brute.near_duplicate_labels(documents(texts), 85))
    assert 20 < sum(row["kept"] for row in expected) < 80
    assert_same_rows(
        group_near_duplicates(
            make_docs_df(spark, documents(texts)), MinHash(85), block
        ),
        expected,
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [
        f"{generate_text('boilerplate', 200)} page{n} {generate_text(n, 24)}"
        for n in range(300)
    ]
    texts += [f"{text} more" for text in texts[:3]]
    node_counts = []
    original = near_duplicates._stray_tiles

    def spy_stray_tiles(members_df, block):
        node_counts.append(members_df.select("node").distinct().count())
        return original(members_df, block)

    monkeypatch.setattr(near_duplicates, "_stray_tiles", spy_stray_tiles)
    grouped_df = group_near_duplicates(
        make_docs_df(spark, documents(texts)), MinHash(92), BlockSize(texts=20)
    )
    assert_same_rows(grouped_df, brute.near_duplicate_labels(documents(texts), 92))
    assert len(node_counts) == 1 and node_counts[0] <= 6


def test_large_bucket_screening_is_distributed_across_tasks(
    spark, tmp_path, no_broadcasts
):
    class PartitionRecorder:
        def screen(self, signatures, sizes):
            (tmp_path / str(TaskContext.get().partitionId())).touch()
            return lambda text_idx, candidates: candidates[:0]

    node_exprs = (
        "id AS node",
        "id AS component",
        "X'' AS digest",
        "10L AS n_shingles",
        "X'' AS signature",
    )
    bucket_df = materialize_as_parquet(
        spark.range(120).selectExpr("0L AS leader", "true AS stray", *node_exprs)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        near_duplicates._suspects(
            near_duplicates._stray_tiles(bucket_df, BlockSize(texts=2)),
            PartitionRecorder(),
        )
    assert len(list(tmp_path.iterdir())) > 2


def make_templated_pages(n_pages, n_sentences):
    """Generate pages from a shared 200-word template plus four 10-word sentences sampled from a small pool."""
    rng = random.Random(n_pages)
    sentences = [generate_text(f"sentence{n}", 10) for n in range(n_sentences)]
    return documents(
        " ".join([generate_text("template", 200), *rng.sample(sentences, 4)])
        for _ in range(n_pages)
    )


@pytest.mark.parametrize("percent, n_sentences", [(85, 25), (80, 120)])
def test_finds_all_duplicates_among_templated_pages(spark, percent, n_sentences):
    pages = make_templated_pages(400, n_sentences)
    expected = list(brute.near_duplicate_labels(pages, percent))
    assert 20 < sum(row["kept"] for row in expected) < 380
    assert_same_rows(
        group_near_duplicates(
            make_docs_df(spark, pages), MinHash(percent), BlockSize(texts=2)
        ),
        expected,
    )


def test_screened_rows_and_text_fetches_per_templated_page_stay_bounded(
    spark, monkeypatch
):
    screened_per_page = Counter()
    fetched_per_page = Counter()
    original = near_duplicates._suspects

    def spy_suspects(tiles_df, minhash):
        candidates_df = original(tiles_df, minhash)
        screened_per_page[n_pages] += tiles_df.count() / n_pages
        fetched_per_page[n_pages] += candidates_df.count() / n_pages
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_suspects", spy_suspects)
    for n_pages in (2000, 8000):
        group_near_duplicates(
            make_docs_df(spark, make_templated_pages(n_pages, 200)), MinHash(85)
        )
    # Collisions on LSH bands and rare shingles grow with corpus size, but each page has a bounded number of both.
    assert (
        screened_per_page[8000] < 1.5 * screened_per_page[2000] < 30
        and fetched_per_page[8000] < 0.5
    )


def test_parity_filter_prunes_templated_pages_without_false_negatives():
    texts = [page["text"] for page in make_templated_pages(150, 12)]
    minhash = MinHash(85)
    sketches = minhash.sketches(pa.array(texts))
    shingle_sets = [brute.shingles_of(text) for text in texts]
    filter_candidates = minhash.screen(
        sketches.field("signature"), sketches.field("n_shingles").to_numpy()
    )
    for text_idx, shingles in enumerate(shingle_sets):
        similarities = np.array(
            [len(shingles & other) / len(shingles | other) for other in shingle_sets]
        )
        candidates = filter_candidates(text_idx, np.arange(len(shingle_sets)))
        assert (
            set(np.flatnonzero(similarities >= 0.85)) <= set(candidates)
            and similarities[candidates].min() > 0.8
        )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(300)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 7)]
    borderline = [
        " ".join(f"{letter}{n}" for n in range(size + 4))
        for letter, size in zip("aabb", (100, 85, 100, 84))
    ]
    grouped_rows = collect_rows(
        group_near_duplicates(
            make_docs_df(spark, documents(borderline + chain)), MinHash(85)
        )
    )
    assert sorted(row["doc_id"] for row in grouped_rows if row["kept"]) == [0, 2, 3, 4]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("n_edits", [5, 25, 200])
def test_jaccard_estimates_correct_for_random_collisions(bits, n_edits):
    minhash, errors = MinHash(bits=bits), []
    for seed in range(40):
        texts = [
            generate_text(seed, 200),
            apply_word_edits(generate_text(seed, 200), n_edits, seed),
        ]
        signatures, _ = minhash.unpacked(
            minhash.sketches(pa.array(texts)).field("signature")
        )
        first, second = map(brute.shingles_of, texts)
        errors.append(
            minhash.estimates(signatures[0], signatures[1:])[0]
            - len(first & second) / len(first | second)
        )
    assert signatures[0].nbytes == 32 * bits
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_group_near_duplicates_handles_edge_cases(spark, edge_rows):
    grouped_rows = collect_rows(
        group_near_duplicates(make_docs_df(spark, edge_rows, clashing=True))
    )
    assert_same_rows(
        drop_clashing_columns(grouped_rows, "component_id", "kept"),
        brute.near_duplicate_labels(edge_rows, 80),
    )


def test_drop_near_duplicates_keeps_one_edge_case_row_per_group(spark, edge_rows):
    groups = [
        [edge_rows[i] for i in group]
        for group in brute.near_duplicate_groups(edge_rows, 80)
    ]
    expected = [
        min(group, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
        for group in groups
    ]
    duplicate_rows = documents([generate_text("twice", 30)], 50)[: len(edge_rows)]
    deduplicated = collect_rows(
        drop_near_duplicates(
            make_docs_df(spark, edge_rows + duplicate_rows * 2, clashing=True)
        )
    )
    assert_same_rows(drop_clashing_columns(deduplicated), expected + duplicate_rows)
