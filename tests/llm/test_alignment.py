"""Compare token alignment with a reference that runs both tokenizers on full texts and enumerates every link."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from kerbline.llm import alignment
from kerbline.llm.bitmaps import SEGMENT_DOCS, BitPlanes, sum_weighted_counts
from kerbline.llm.queries import (
    BYTE_LEVEL_TOKENIZER_FILE,
    TOKENIZER_FILE,
    token_alignment,
)
from kerbline.llm.token_links import ID_BITS, TokenizerPair
from tests.llm.corpus import make_docs_df, documents, read_table_rows
from tests.support import assert_same_rows, make_df, collect_rows

# Synthetic fragments that exercise both sides of every kind of split boundary.
FRAGMENTS = [
    *"a the Zebra é ß 日本 😀 ﬁ 7 123 . , ); ' 's 'll - _ <s> </s> <unk> <0x41> <|endoftext|>".split(),
    *" \n\r\t\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\ufeff",
    *[" ", " ", "  ", "\n", "\r\n", "x", "Word"],
]


def paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (BYTE_LEVEL_TOKENIZER_FILE, TOKENIZER_FILE)
    ]


@cache
def models():
    a = tokenizers.Tokenizer.from_file(paths()[0])
    b = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    printable_bytes = [ord(symbol) for symbol in alphabet if ord(symbol) < 256]
    return (
        a,
        b,
        dict(
            zip(
                alphabet,
                printable_bytes + sorted(set(range(256)) - set(printable_bytes)),
            )
        ),
    )


def get_alignment_groups(text):
    a, b, symbol_to_byte = models()
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    pieces = zip(ids[1], b.id_to_piece(ids[1]))
    token_bytes = (
        [
            bytes(symbol_to_byte[symbol] for symbol in a.id_to_token(token))
            for token in ids[0]
        ],
        [
            (
                bytes([int(piece[1:-1], 16)])
                if b.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in pieces
        ],
    )
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        group_idx = 0
        for token, end in zip(ids[side], end_offsets[side]):
            groups[group_idx][side].append(token)
            group_idx += end in shared_boundaries
    return groups


def compute_expected_alignment(rows):
    """Return the expected document scores and token pair statistics."""
    groups = [get_alignment_groups(row["text"]) for row in rows]
    links = [
        [link for group in doc_groups for link in product(*group)]
        for doc_groups in groups
    ]
    doc_counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    scored_docs = [
        {
            "doc_id": row["doc_id"],
            "n_a": sum(len(a) for a, _ in doc_groups),
            "n_b": sum(len(b) for _, b in doc_groups),
            "n_groups": len(doc_groups),
            "n_links": len(doc_links),
            "n_best": sum(
                doc_counts[pair] == max_counts[pair[0]] for pair in doc_links
            ),
            "count_sum": sum(doc_counts[pair] for pair in doc_links),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            ),
        }
        for row, doc_groups, doc_links in zip(rows, groups, links)
    ]
    link_counts = Counter(pair for doc_links in links for pair in doc_links)
    return scored_docs, [
        {
            "a": a,
            "b": b,
            "n_docs": count,
            "n_links": link_counts[a, b],
            "is_best": count == max_counts[a],
        }
        for (a, b), count in doc_counts.items()
    ]


def assert_equals_brute_force(spark, rows, clashing=False):
    index = alignment.build_link_index(
        make_docs_df(spark, rows, clashing), TokenizerPair(*paths())
    )
    expected_docs, expected_pairs = compute_expected_alignment(rows)
    assert_same_rows(index.scored_documents(), expected_docs)
    assert_same_rows(index.pairs.drop("pair"), expected_pairs)
    return index


def test_token_alignment_matches_brute_force(spark, small):
    expected, _ = compute_expected_alignment(read_table_rows(small, "documents"))
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(token_alignment(spark, small), expected)


def test_word_splitting_preserves_tokenization_of_edge_case_texts(spark, no_broadcasts):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(5 * SEGMENT_DOCS)
    ]
    lossy_texts = ["a ▁ stands for a space", "▁"]
    index = assert_equals_brute_force(
        spark, documents([*texts, *lossy_texts, " ", "end ", "=" * 333, "ab" * 200])
    )
    assert index.postings.select("segment").distinct().count() > 5
    assert all(get_alignment_groups(text) == [] for text in lossy_texts)


def test_counts_large_group_without_materializing_links(spark):
    text = "s" + "er" * 50_000
    groups = get_alignment_groups(text)
    index = alignment.build_link_index(
        make_docs_df(spark, documents([text])), TokenizerPair(*paths())
    )
    (row,) = collect_rows(index.scored_documents())
    assert (
        row["n_links"]
        == row["n_best"]
        == row["count_sum"]
        == sum(len(a) * len(b) for a, b in groups)
        > 10**8
    )


def test_segments_respect_size_limits_and_preserve_rows(monkeypatch):
    monkeypatch.setattr(alignment, "SEGMENT_BYTES", 5000)
    texts = ["x" * 9000, *["abc"] * 2000, *[""] * 9000, "last"]
    batches = (
        pa.record_batch({"text": texts[start : start + 700]})
        for start in range(0, len(texts), 700)
    )
    segments = [
        segment["text"].to_pylist() for segment in alignment._iter_segments(batches)
    ]
    assert [text for segment in segments for text in segment] == texts
    assert [len(segment) for segment in segments] == [
        1,
        1667,
        SEGMENT_DOCS,
        SEGMENT_DOCS,
        1142,
    ]


@pytest.mark.parametrize("n_postings", [0, 1, 20_000])
def test_bit_plane_union_preserves_counts(n_postings):
    rng = np.random.default_rng(0)
    keys = rng.integers(50, size=n_postings) << 40
    docs = rng.integers(SEGMENT_DOCS, size=n_postings)
    frequencies = rng.integers(1, 4, size=n_postings) ** rng.integers(
        20, size=n_postings
    )
    counts = np.zeros((50, SEGMENT_DOCS), np.int64)
    np.add.at(counts, (keys >> 40, docs), frequencies)
    counts = counts[counts.any(axis=1)]

    parts = (
        BitPlanes.of(keys[mask], docs[mask], frequencies[mask])
        for mask in (docs % 3 == part for part in range(3))
    )
    stored = BitPlanes.union(parts).stored()
    weights = rng.integers(1000, size=len(counts))
    assert stored["n_docs"].tolist() == (counts > 0).sum(axis=1).tolist()
    assert stored["total"].tolist() == counts.sum(axis=1).tolist()
    assert (
        sum_weighted_counts(pa.table(stored), weights)[0].tolist()
        == (weights @ counts).tolist()
    )


def test_search_scores_all_documents_matching_a_query_pair(spark, edge_rows):
    links = [
        [
            link
            for group in get_alignment_groups(row["text"])
            for link in product(*group)
        ]
        for row in edge_rows
    ]
    weights = {
        pair: n % 7 - 3
        for n, pair in enumerate(
            sorted({pair for pairs in links for pair in pairs})[::5]
        )
    }
    query_rows = [
        {"a": a, "b": b, "weight": part}
        for (a, b), weight in weights.items()
        for part in (weight - 1, 1, None)
    ]
    query_rows += [
        {"a": a - 1, "b": b + (1 << ID_BITS), "weight": 100} for a, b in weights
    ] + [{"b": 1, "weight": 1}]
    matches = (
        (row, [weights[pair] for pair in pairs if pair in weights])
        for row, pairs in zip(edge_rows, links)
    )
    expected = [
        {"doc_id": row["doc_id"], "n_matches": len(hits), "score": sum(hits)}
        for row, hits in matches
        if hits
    ]

    index = alignment.build_link_index(
        make_docs_df(spark, edge_rows), TokenizerPair(*paths())
    )
    assert_same_rows(
        index.search(
            make_df(spark, query_rows, "a int, b int, weight int, pair string")
        ),
        expected,
    )


def test_merged_indexes_match_full_rebuild(spark, edge_rows):
    shards = edge_rows[::2], edge_rows[1::2]
    first, second = (
        alignment.build_link_index(make_docs_df(spark, rows), TokenizerPair(*paths()))
        for rows in shards
    )
    index = first.merged(second).merged(first)
    expected_docs, expected_pairs = compute_expected_alignment(edge_rows + shards[0])
    assert_same_rows(index.scored_documents(), expected_docs)
    assert_same_rows(index.pairs.drop("pair"), expected_pairs)


def test_handles_edge_cases(spark, edge_rows):
    assert_equals_brute_force(spark, edge_rows, clashing=True)
