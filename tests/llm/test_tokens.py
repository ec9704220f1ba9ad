import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from kerbline.llm.queries import TOKENIZER_FILE, token_counts
from kerbline.llm.tokens import build_viterbi_counter, count_tokens
from tests.llm.corpus import (
    make_docs_df,
    documents,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(model_path):
    """Return a reference token counter: a Hugging Face unigram model with the same vocabulary, run on unsplit text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")).ids)


def test_token_counts_match_unigram_tokenizer(spark, small, library_count):
    docs = read_table_rows(small, "documents")
    expected = [
        {"doc_id": row["doc_id"], "n_tokens": library_count(row["text"])}
        for row in docs
    ]
    assert_same_rows(token_counts(spark, small), expected)


def test_count_tokens_handles_edge_cases(spark, edge_rows, model_path, library_count):
    actual = collect_rows(
        count_tokens(make_docs_df(spark, edge_rows, clashing=True), model_path)
    )
    expected = [row | {"n_tokens": library_count(row["text"])} for row in edge_rows]
    assert_same_rows(drop_clashing_columns(actual, "n_tokens"), expected)


def test_token_counts_match_sentencepiece(spark, small, model_path, tmp_path):
    # SentencePiece sums in float32, where the model's -1e9 score for spaces would round away all other scores.
    patched_model_bytes = (
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
    )
    # An appended protobuf field overrides the earlier value. This one sets the model type to unigram.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(patched_model_bytes + b"\x12\x02\x18\x01")
    model = sentencepiece.SentencePieceProcessor(model_file=str(unigram_path))
    texts = [row["text"] for row in read_table_rows(small, "documents")] + [
        "tabs\tand   😀𐍈 ",
        "a▁b",
    ]
    actual = collect_rows(
        count_tokens(make_docs_df(spark, documents(texts)), str(unigram_path)).orderBy(
            "doc_id"
        )
    )
    assert [row["n_tokens"] for row in actual] == [
        len(model.encode(text)) for text in texts
    ]


def test_viterbi_counter_matches_tokenizer_on_ties_and_unknown_characters():
    rng = random.Random(1)
    for _ in range(200):
        # Length-based scores make nearly all Viterbi paths tie.
        pieces = sorted(
            {"".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(25)}
        )
        scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
        tokenizer = Tokenizer(
            models.Unigram([("<unk>", 0.0), *scores.items()], 0, byte_fallback=False)
        )
        count = build_viterbi_counter(scores, byte_fallback=False)
        for text in (
            "".join(rng.choices("aabbcéz", k=rng.randint(0, 30))) for _ in range(20)
        ):
            assert count(text) == len(tokenizer.encode(text).ids)
