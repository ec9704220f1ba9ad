import math
import random
import re

import numpy as np
import pytest

from kerbline.llm.bm25 import InvertedIndex, build_bm25_postings
from kerbline.llm.decontamination import (
    LeakThresholds,
    drop_contaminated,
    find_leaks,
    split_items,
)
from kerbline.llm.queries import benchmark_leaks
from tests.llm.brute import leak_overlap
from tests.llm.corpus import (
    make_docs_df,
    documents,
    apply_word_edits,
    generate_text,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

QUESTION = generate_text("question", 30)
ANSWER = generate_text("answer", 50)


def make_items_df(spark, items):
    rows = [dict(zip(("item_id", "question", "answer"), item)) for item in items]
    return make_df(spark, rows, "item_id bigint, question string, answer string")


def read_normalized_texts(data_dir, table, key):
    return {
        row[key]: " ".join(re.findall(r"\w+", row["text"].lower()))
        for row in read_table_rows(data_dir, table)
    }


def test_finds_all_copied_items_without_false_positives(spark, medium):
    texts = read_normalized_texts(medium, "documents", "doc_id")
    items = read_normalized_texts(medium, "benchmark", "item_id")
    actual = {
        (row["doc_id"], row["item_id"])
        for row in collect_rows(benchmark_leaks(spark, medium))
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert expected and actual == expected


@pytest.mark.parametrize("rules", [LeakThresholds(), LeakThresholds(index_words=150)])
def test_detects_question_and_answer_overlap_at_any_offset(spark, rules):
    items = [
        (1, QUESTION, ANSWER),
        *((n, generate_text(n, 25), None) for n in range(2, 12)),
    ]
    shifted = [
        f"{generate_text('before', n)} {QUESTION}? {ANSWER} {generate_text('after', 200)}"
        for n in range(0, 170, 13)
    ]
    variants = [
        QUESTION.upper().replace(" ", ",\n"),
        apply_word_edits(f"{QUESTION} {ANSWER}", 4, seed=0),
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
        " ".join(QUESTION.split()[:7]),
        " ".join(QUESTION.split()[7:19]),
        " ".join(ANSWER.split()[5:18]),
    ]
    leaks = collect_rows(
        find_leaks(
            make_docs_df(spark, documents(variants + shifted)),
            make_items_df(spark, items),
            rules,
        )
    )
    overlaps = {
        row["doc_id"]: (row["question_overlap"], row["answer_overlap"]) for row in leaks
    }
    assert len(leaks) == len(overlaps) and {row["item_id"] for row in leaks} == {1}
    assert 0.6 < min(overlaps.pop(1)) < 1
    assert overlaps == {0: (1, 0), 5: (0, 0.26)} | {
        len(variants) + i: (1, 1) for i in range(len(shifted))
    }


@pytest.mark.parametrize(("index_words", "n_items"), [(10**6, 6), (300, 6), (10**6, 5)])
def test_partial_leaks_match_brute_force_regardless_of_other_indexed_items(
    spark, index_words, n_items
):
    sizes = [(20, 0), (9, 2), (30, 50), (5, 40), (70, 3), (600, 0)]
    items = [
        (n, generate_text(f"q{n}", question_len), generate_text(f"a{n}", answer_len))
        for n, (question_len, answer_len) in enumerate(sizes)
    ]
    words = [f"{question} {answer}".split() for _, question, answer in items]
    rng = random.Random(0)
    scattered = " ".join(
        f"{' '.join(words[0][start : start + 4])} {generate_text(start, 100)}"
        for start in range(0, 20, 4)
    )
    texts = [scattered, " ".join(words[-1][200:340])]
    for n in range(90):
        source = words[n % len(words)]
        length = rng.choice([6, 10, 12, 13, 14, 25, 60])
        start = rng.randrange(max(len(source) - length, 0) + 1)
        excerpt = apply_word_edits(
            " ".join(source[start : start + length]), length // 25, n
        )
        texts.append(
            f"{generate_text(f'before{n}', rng.randrange(80))} {excerpt} {generate_text(f'after{n}', 40)}"
        )

    thresholds, items = LeakThresholds(index_words=index_words), items[:n_items]
    overlaps = {
        (n, item[0]): leak_overlap(text, *item[1:], thresholds)
        for n, text in enumerate(texts)
        for item in items
    }
    expected = [
        {"doc_id": n, "item_id": item_id, "overlap": overlap}
        for (n, item_id), overlap in overlaps.items()
        if overlap
    ]
    assert (
        30 < len(expected) < 80
        and overlaps[0, 0] is None
        and overlaps.get((1, 5), 140 / 600) == 140 / 600
    )
    leaks_df = find_leaks(
        make_docs_df(spark, documents(texts)), make_items_df(spark, items), thresholds
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id", "overlap"), expected)


@pytest.mark.parametrize("rules", [LeakThresholds(), LeakThresholds(index_words=100)])
def test_drop_contaminated_avoids_joins_and_shuffles(
    spark, rules, no_broadcasts, capsys
):
    items = [(n, generate_text(n, 25), None) for n in range(10)]
    docs = documents(
        f"{generate_text(-n - 100, 40)} {generate_text(n, 25)}" for n in range(15)
    )
    clean_df = drop_contaminated(
        make_docs_df(spark, docs).checkpoint(), make_items_df(spark, items), rules
    )
    clean_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Exchange|Join", plan)
    assert_same_rows(clean_df, docs[10:])


@pytest.mark.parametrize("block", [1, 4, 32])
def test_block_max_wand_matches_exhaustive_scoring(block):
    rng = np.random.default_rng(block)
    weights = rng.exponential(size=(40, 300)) * (
        rng.random((40, 300)) < rng.random((40, 1)) ** 3 + 0.02
    )
    terms, items = np.nonzero(weights)
    index = InvertedIndex.of(terms, items, weights[terms, items], block)
    query_term_mask = rng.random((60, 40)) < rng.random((60, 1))
    queries, hashes = np.nonzero(query_term_mask)
    positions, matched_terms = index.look_up(hashes)
    for threshold in (0.5, 6, 15):
        actual = {
            (query, item): score
            for query, item, score in index.search_all(
                queries[positions], matched_terms, threshold
            )
        }
        scores = query_term_mask @ weights
        assert actual and actual == pytest.approx(
            {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold))}
        )


def test_posting_weights_match_bm25_formula(spark):
    rows = [{"item": 1, "terms": [7, 7, 8]}, {"item": 2, "terms": [8]}]
    items_df = make_df(spark, rows, "item long, terms array<long>")
    rare_idf = math.log(2)
    common_idf = math.log(1.2)
    weights = {
        (row["term"], row["item"]): row["weight"]
        for row in collect_rows(build_bm25_postings(items_df))
    }
    expected = {
        (7, 1): rare_idf * 4.4 / 3.65,
        (8, 1): common_idf * 2.2 / 2.65,
        (8, 2): common_idf * 2.2 / 1.75,
    }
    assert weights == pytest.approx(expected)


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["It is 3.5 m. How long? Quite long.", "Just one.", None]
    benchmark_df = make_docs_df(spark, documents(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )
    actual = [
        (row["question"], row["answer"])
        for row in collect_rows(split_items(benchmark_df).orderBy("item_id"))
    ]
    assert actual == [
        ("It is 3.5 m. How long?", " Quite long."),
        ("Just one.", None),
        (None, None),
    ]


def test_handles_edge_cases(spark, edge_rows, no_broadcasts):
    prefix = generate_text("page", 120)[:200]
    suffix = generate_text("long", 30_000)[-200:]
    items_df = make_items_df(
        spark,
        [(None, prefix, None), (2, None, suffix), (3, None, None), (4, "one", "")],
    )
    docs_df = make_docs_df(spark, edge_rows, clashing=True)
    contaminated_by_item = {
        item_id: [
            row for row in edge_rows if text in " ".join((row["text"] or "").split())
        ]
        for item_id, text in [(None, prefix), (2, suffix)]
    }
    expected = [
        {"doc_id": row["doc_id"], "item_id": item_id}
        for item_id, rows in contaminated_by_item.items()
        for row in rows
    ]
    assert_same_rows(
        find_leaks(docs_df, items_df).select("doc_id", "item_id"), expected
    )
    clean_rows = [
        row
        for row in edge_rows
        if row not in contaminated_by_item[None] + contaminated_by_item[2]
    ]
    assert_same_rows(
        drop_clashing_columns(collect_rows(drop_contaminated(docs_df, items_df))),
        clean_rows,
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents([QUESTION, None])
    assert_same_rows(
        drop_contaminated(make_docs_df(spark, docs), make_items_df(spark, [])), docs
    )
