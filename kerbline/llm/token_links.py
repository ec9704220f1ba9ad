"""Two tokenizers side by side: where both end a token, and which of their tokens cover the same bytes.

At some places both always end a token, such as before a space or a comma that follows a letter. So a text is cut there
into *words*, and each distinct word is tokenized once.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from kerbline.llm.batches import (
    sizes_to_bounds,
    flatten_text_bytes,
    run_start_mask,
    to_list_array,
    bounds_to_group_ids,
    expand_groups,
    iter_slices,
)
from kerbline.llm.tokens import SPACE_MARK

# A pair of token ids is one number, with the first id above this many bits.
ID_BITS = 24
# A call of a tokenizer costs more than a word does, so words are joined up again for it.
WORD_BATCH_SIZE = 32

# In a byte-level vocabulary these bytes stand for themselves, and the others, in order, for U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Appended to a SentencePiece model, this protobuf field turns off its add_dummy_prefix and remove_extra_whitespaces.
# The space that the model would put before a text is there already.
_KEEP_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_SEPARATOR = np.isin(np.arange(256), list(f"{string.punctuation} \r\n".encode()))


@dataclass(frozen=True)
class WordLinks:
    """What is known of some words. Word ``w`` links ``pairs[i]`` ``times[i]`` times, for ``i`` from ``bounds[w]`` on.

    ``facts`` has a row per word: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``. A word that a tokenizer
    does not give back byte for byte has no tokens.
    """

    facts: pa.RecordBatch
    bounds: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class TokenizerPair:
    """A byte-level ``tokenizers`` file (A) and a SentencePiece model (B). Their bytes travel with the tasks."""

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self._files = (
            Path(byte_level_path).read_bytes(),
            Path(sentencepiece_path).read_bytes(),
        )

    def words(self, texts: pa.Array) -> pa.Array:
        """Each text, after an added space, as a list of words that join up to it. An empty text has none."""
        spaced = pc.binary_join_element_wise(
            pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
        )
        data, text_bounds = flatten_text_bytes(
            pc.if_else(pc.equal(texts, ""), texts, spaced)
        )
        places = np.concatenate(
            [np.flatnonzero(_IS_SEPARATOR[data]), np.flatnonzero(data[:-1] == 0x0A) + 1]
        )
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[places] = self._ends_token(data, places)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        return to_list_array(
            _to_string_array(data, cuts), np.searchsorted(cuts, text_bounds)
        )

    def link(self, words: pa.Array) -> WordLinks:
        parts = [words[start:stop] for start, stop in iter_slices(words)] or [words]
        facts, counts, pairs, times = zip(*map(self._link, parts))
        bounds = sizes_to_bounds(np.concatenate(counts))
        return WordLinks(
            pa.concat_batches(facts),
            bounds,
            np.concatenate(pairs),
            np.concatenate(times),
        )

    def _ends_token(self, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether both tokenizers end a token at each place, and treat what lies on either side of it by itself."""
        a, b = self._sides
        following, first, second, third = (
            data.take(places - back, mode="clip") for back in range(4)
        )
        # White space beyond ASCII is two bytes that begin with 0xC2, or three that begin with 0xE1 to 0xE3.
        is_visible = (
            (first > 0x20) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
        )
        # The places at which the split pattern of a byte-level tokenizer always cuts.
        is_split = is_visible & (following == 0x20)
        is_split |= _IS_LETTER[first] & _IS_SEPARATOR[following]
        is_split |= (
            (second > 0x20) & (second < 0x80) & (first == 0x0A) & _IS_LETTER[following]
        )
        return is_split & a.is_local & b.is_local & ~b.joins[first, following]

    def _link(
        self, words: pa.Array
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
        ids, word_ends = self._encode(words)
        ends = [
            np.cumsum(side.lengths[tokens]) for side, tokens in zip(self._sides, ids)
        ]
        a_bounds, b_bounds = (
            np.searchsorted(token_ends, word_ends, "right") for token_ends in ends
        )
        group_bounds = [
            np.append(0, np.flatnonzero(np.isin(own, other)) + 1)
            for own, other in (ends, ends[::-1])
        ]
        word_bounds = np.searchsorted(group_bounds[0], a_bounds)
        link_bounds, pairs, times = _count_links_by_group(ids, group_bounds)

        numerals = (
            side.numerals.take(tokens) for side, tokens in zip(self._sides, ids)
        )
        halves = (
            pc.binary_join(to_list_array(*half), ",")
            for half in zip(numerals, group_bounds)
        )
        facts = {
            "n_a": np.diff(a_bounds),
            "n_b": np.diff(b_bounds),
            "n_groups": np.diff(word_bounds),
            "n_links": np.diff(sizes_to_bounds(times)[link_bounds[word_bounds]]),
            "groups": pc.binary_join(
                to_list_array(pc.binary_join_element_wise(*halves, "|"), word_bounds),
                ";",
            ),
        }
        return pa.record_batch(facts), np.diff(link_bounds[word_bounds]), pairs, times

    def _encode(
        self, words: pa.Array, at_once: int = WORD_BATCH_SIZE
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Each tokenizer's ids of the words that both give back unchanged, and all words' bounds in their bytes."""
        data, bounds = flatten_text_bytes(words)
        is_cut = (np.arange(len(words)) % at_once == 0) | ~self._ends_token(
            data, bounds[:-1]
        )
        cuts = np.append(np.flatnonzero(is_cut), len(words))
        runs = _to_string_array(data, bounds[cuts])
        encoded = [
            pa.array(side.encode(runs.to_pylist()), pa.list_(pa.int64()))
            for side in self._sides
        ]
        spelled = (side.spelled(ids) for side, ids in zip(self._sides, encoded))
        is_faithful = pc.and_(
            *(pc.equal(spelling, runs.cast(pa.binary())) for spelling in spelled)
        )
        if at_once > 1 and is_faithful.false_count:
            return self._encode(words, 1)
        sizes = (
            np.diff(bounds)
            * is_faithful.to_numpy(zero_copy_only=False)[bounds_to_group_ids(cuts)]
        )
        return [
            ids.filter(is_faithful).flatten().to_numpy() for ids in encoded
        ], sizes_to_bounds(sizes)

    def __getstate__(self) -> dict:
        """Each task loads the tokenizers for itself."""
        return {"_files": self._files}

    @cached_property
    def _sides(self) -> tuple[_TokenizerAdapter, _TokenizerAdapter]:
        return _load_byte_level_tokenizer(
            self._files[0]
        ), _load_sentencepiece_tokenizer(self._files[1])


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def _count_links_by_group(
    ids: list[np.ndarray], group_bounds: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct id pairs of each group with their number of links, and the bounds between the groups in these.

    Equal ids are counted first and the counts multiplied, so a long run in which the two never agree stays cheap.
    """
    (a, a_times), (b, b_times) = (
        np.unique(bounds_to_group_ids(bounds) << ID_BITS | tokens, return_counts=True)
        for tokens, bounds in zip(ids, group_bounds)
    )
    n_groups = len(group_bounds[0]) - 1
    a_sizes, b_sizes = (
        np.bincount(entries >> ID_BITS, minlength=n_groups) for entries in (a, b)
    )
    left, right = expand_groups(sizes_to_bounds(b_sizes), a >> ID_BITS)
    low_bits = (1 << ID_BITS) - 1
    pairs = (a[left] & low_bits) << ID_BITS | (b[right] & low_bits)
    return sizes_to_bounds(a_sizes * b_sizes), pairs, a_times[left] * b_times[right]


@dataclass(frozen=True)
class _TokenizerAdapter:
    """One tokenizer: the ids of words, the bytes of each id, and whether it may be given a text in parts."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array
    is_local: bool

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    @cached_property
    def numerals(self) -> pa.Array:
        return pa.array(map(str, range(len(self.spellings))))

    @cached_property
    def joins(self) -> np.ndarray:
        """For any two bytes, whether some token has the one right after the other."""
        data, bounds = flatten_text_bytes(self.spellings)
        inner = np.flatnonzero(~run_start_mask(bounds_to_group_ids(bounds)))
        joins = np.zeros((256, 256), bool)
        joins[data[inner - 1], data[inner]] = True
        return joins

    def spelled(self, ids: pa.Array) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values)), b""
        )


def _load_byte_level_tokenizer(file: bytes) -> _TokenizerAdapter:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(file)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    stand_ins = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100))
    entries = (
        model.id_to_token(token) or "" for token in range(model.get_vocab_size())
    )
    splitter = json.loads(model.pre_tokenizer.__getstate__())
    is_plain = model.normalizer is None and all(
        token.special for token in model.get_added_tokens_decoder().values()
    )
    return _TokenizerAdapter(
        lambda words: [
            encoding.ids
            for encoding in model.encode_batch_fast(words, add_special_tokens=False)
        ],
        pa.array(
            [
                entry.translate(stand_ins).encode("latin-1", "replace")
                for entry in entries
            ],
            pa.binary(),
        ),
        is_plain and splitter["type"] == "ByteLevel" and splitter["use_regex"],
    )


def _load_sentencepiece_tokenizer(file: bytes) -> _TokenizerAdapter:
    model = sentencepiece.SentencePieceProcessor(
        model_proto=file + _KEEP_WHITESPACE_SPEC
    )

    def spelling(token: int) -> bytes:
        piece = model.id_to_piece(token)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    spellings = pa.array(map(spelling, range(model.get_piece_size())), pa.binary())
    return _TokenizerAdapter(
        lambda words: model.encode(words, num_threads=1), spellings, is_local=True
    )
