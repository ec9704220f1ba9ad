"""Count tokens under a unigram vocabulary (Kudo, 2018) without materializing them."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import merge
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from kerbline.llm.batches import map_text_batches

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

WORD_CACHE_SIZE = 400_000
MAX_CACHED_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the best-scoring segmentation of the full ``text``.

    ``model_path`` is a SentencePiece model file, read once on the driver. Its pieces and scores are treated as a
    unigram vocabulary, using the model's normalisation. An out-of-vocabulary character counts as its UTF-8 bytes if
    the model has byte pieces; otherwise a run of such characters is one token. BOS and EOS tokens are not counted.
    Scores are summed in double precision, and ties go to the path with the longest last piece.

    Null and empty texts have 0 tokens, and there is no length limit. Rows are counted independently, so duplicates and
    null ids are preserved. An existing ``n_tokens`` column is overwritten, and empty input gives empty output.
    """
    counter = PieceCounter(Path(model_path).read_bytes())
    return docs.withColumn("n_tokens", map_text_batches(counter.count_all, "bigint"))


class PieceCounter:
    """Viterbi search that tracks only a score and a count per position. Each task builds its own automaton."""

    def __init__(self, model: bytes):
        self.model = model

    def count_all(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._count(text) for text in texts.to_pylist()], pa.int64())

    @cached_property
    def _count(self) -> Callable[[str], int]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        search = build_viterbi_counter(
            scores, byte_fallback=any(map(model.is_byte, piece_ids))
        )
        cached_search = lru_cache(WORD_CACHE_SIZE)(search)
        # If no piece spans a word boundary, every path splits there, so counts can be cached per word.
        spans_words = (
            any(" " in piece.lstrip(" ") for piece in scores) or " " not in scores
        )
        split_words = re.compile("(?s).+" if spans_words else " *[^ ]+| +").findall

        def count(text: str) -> int:
            words = split_words(model.normalize(text).replace(SPACE_MARK, " "))
            if max(map(len, words), default=0) <= MAX_CACHED_WORD_LENGTH:
                return sum(map(cached_search, words))
            return sum(
                (
                    cached_search(word)
                    if len(word) <= MAX_CACHED_WORD_LENGTH
                    else search(word)
                )
                for word in words
            )

        return count


def build_viterbi_counter(
    scores: dict[str, float], byte_fallback: bool
) -> Callable[[str], int]:
    """Return a function that counts the pieces in a string's best-scoring segmentation.

    The tokenizer breaks ties in favour of the path whose last piece starts earliest. The automaton yields the
    pieces ending at each position longest first, so keeping the first best match gives the same result.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    known_chars = frozenset(piece for piece in scores if len(piece) == 1)
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def count(text: str) -> int:
        matches = automaton.iter(text)
        if not known_chars.issuperset(text):
            unknown_matches = (
                (pos, (1, None))
                for pos, char in enumerate(text)
                if char not in known_chars
            )
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_end = -1
        for pos, (length, score) in matches:
            end = pos + 1
            if score is not None:
                score += best_scores[end - length]
                if score > best_scores[end]:
                    best_scores[end], counts[end] = score, counts[end - length] + 1
            elif best_scores[pos] + unknown_score > best_scores[end]:
                n_added = (
                    len(text[pos].encode())
                    if byte_fallback
                    else int(unknown_end != pos)
                )
                best_scores[end], counts[end], unknown_end = (
                    best_scores[pos] + unknown_score,
                    counts[pos] + n_added,
                    end,
                )
        return counts[-1]

    return count
