import hashlib
import random

import pytest

from kerbline.llm import substrings
from kerbline.llm.frames import text_digest
from kerbline.llm.passages import find_texts_sharing_passages
from kerbline.llm.queries import deduplicated_substrings
from kerbline.llm.substrings import remove_repeated_substrings
from kerbline.llm.suffix_array import rank_suffixes
from tests.llm.brute import flag_shared_ngrams, without_repeated_substrings
from tests.llm.corpus import (
    make_docs_df,
    documents,
    apply_word_edits,
    generate_text,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, settings


@pytest.fixture
def cut_everywhere(spark, monkeypatch):
    """Use small sections and Arrow batches so that runs of equal suffixes cross many boundaries."""
    monkeypatch.setattr(substrings, "SECTION_RANKS", 16)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with settings(spark, small_batch_conf):
        yield


def test_substring_deduplication_matches_brute_force(spark, small):
    docs = read_table_rows(small, "documents")
    result_df = deduplicated_substrings(spark, small)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_removed": len(row["text"].encode()) - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
            "text": row["kept"].decode(errors="replace"),
        }
        for row in without_repeated_substrings(docs, 400)
    ]
    assert_same_rows(result_df.drop("shares_passage"), expected)
    flags = dict(result_df.select("doc_id", "shares_passage").collect())
    for doc, must_flag, may_flag in zip(
        docs, flag_shared_ngrams(docs, 51), flag_shared_ngrams(docs, 42)
    ):
        assert must_flag <= flags[doc["doc_id"]] <= may_flag


def get_docs_sharing_passages(docs_df, **length_thresholds):
    return docs_df.withColumn("digest", text_digest()).join(
        find_texts_sharing_passages(docs_df, **length_thresholds), "digest"
    )


def test_detects_shared_passages_over_fifty_words_regardless_of_byte_length(spark):
    def make_text_pair(n, n_words):
        passage = [f"{n}.{word}" for word in range(n_words)]
        return [
            " ".join([f"before{n}"] * n + passage),
            "\n".join(passage + [f"after{n}"] * n),
        ]

    positive_texts = [text for n in range(30) for text in make_text_pair(n, 51)]
    negative_texts = [text for n in range(30, 60) for text in make_text_pair(n, 41)] + [
        f"{generate_text('itself', 60)} " * 2
    ]
    matched_df = get_docs_sharing_passages(
        make_docs_df(spark, documents(positive_texts + negative_texts))
    )
    assert sorted(row.doc_id for row in matched_df.collect()) == list(range(60))


def test_shared_passage_detection_handles_edge_cases(spark, edge_rows):
    matched_df = get_docs_sharing_passages(
        make_docs_df(spark, edge_rows, clashing=True), sure_words=9, min_words=9
    )
    expected = [
        row
        for row, shares_passage in zip(edge_rows, flag_shared_ngrams(edge_rows, 9))
        if shares_passage
    ]
    assert_same_rows(matched_df.select("doc_id", "text", "source"), expected)


@pytest.mark.parametrize("depth", [3, 27])
def test_suffix_ranks_follow_lexicographic_order(spark, depth):
    rng = random.Random(depth)
    sequences = [
        rng.choices([-5, 0, 7], [1, 12, 1], k=length) for length in range(60)
    ] + [[1, 2] * 20] * 2
    rows = [{"seq": seq, "symbols": symbols} for seq, symbols in enumerate(sequences)]
    ranked = collect_rows(
        rank_suffixes(
            make_df(spark, rows, "seq bigint, symbols array<bigint>"), depth
        ).orderBy("rank")
    )
    prefixes = [
        symbols[start : start + depth]
        for symbols in sequences
        for start in range(len(symbols))
    ]
    assert [
        sequences[row["seq"]][row["start"] : row["start"] + depth] for row in ranked
    ] == sorted(prefixes)


def test_removes_minimum_length_repeats_but_not_near_misses(spark, cut_everywhere):
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    excerpts = [
        passage[start : start + 400 + start % 7 - 3] for start in range(0, 500, 9)
    ]
    texts = [
        f"{generate_text(n, 20)}{sep}{excerpt}{sep}"
        for sep in "<>"
        for n, excerpt in enumerate(excerpts, ord(sep) * 100)
    ]
    texts += [apply_word_edits(generate_text("crowd", 200), 3, n) for n in range(30)]
    texts += [
        "ab" * 200,
        "cd" * 201,
        "é" + "word " * 90 + "ö",
        "©" + "word " * 80 + "ü",
    ]
    texts += [passage[:250], passage[250:500], f"start {'z' * 1_000_000} end"]
    actual = collect_rows(
        remove_repeated_substrings(make_docs_df(spark, documents(texts)))
    )
    assert_same_rows(actual, without_repeated_substrings(documents(texts), 400))


def test_removes_short_repeats_with_binary_alphabet(
    spark, no_broadcasts, cut_everywhere
):
    rng = random.Random(0)
    docs = documents(
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 150))) for _ in range(60)
    )
    actual = collect_rows(
        remove_repeated_substrings(make_docs_df(spark, docs), min_bytes=22, depth=2)
    )
    assert_same_rows(actual, without_repeated_substrings(docs, 22))


def test_substring_deduplication_handles_edge_cases(spark, edge_rows):
    actual = collect_rows(
        remove_repeated_substrings(make_docs_df(spark, edge_rows, clashing=True))
    )
    assert_same_rows(
        drop_clashing_columns(actual, "removed", "kept"),
        without_repeated_substrings(edge_rows, 400),
    )
