"""Finding credentials by their known forms and by their randomness. One scan, in built-in functions alone."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import sql_string
from kerbline.llm.frames import let
from kerbline.llm.matches import find_matches


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class Alphabet:
    """A class of characters, and the bits per character from which a window of them looks random."""

    name: str
    characters: str
    min_entropy: float


# Assignments to a password-like name, cloud access key ids, and long hexadecimal keys.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# From the narrowest to the widest. The limits suit windows of 20, of which about 19 in 20 random ones reach them.
ALPHABETS = (
    Alphabet("hex", string.hexdigits, 3.0),
    Alphabet("base36", string.ascii_uppercase + string.digits, 3.5),
    Alphabet("base64", string.ascii_letters + string.digits + "+/_-", 3.75),
)

# What looks random and is harmless: UUIDs, placeholders, counting sequences, and names or paths made of words.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i)example|placeholder|changeme|redacted",
    "(?i)abcdefgh|01234567|12345678",
    "^(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]{0,4}+)++$",
    "^[A-Z/_-]+$",
)

# A long run, such as an embedded image, is read this many windows at a time, and only until it has proved random.
WINDOWS_PER_CHUNK = 128


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    window: int = 20,
) -> DataFrame:
    """Add ``secrets``: the spans of the whole ``text`` as structs of kind, start, end, alphabet and entropy.

    Positions count code points from 0, and the end is exclusive. Each pattern gives its leftmost matches that do not
    overlap. Spans of kind ``entropy`` are added: runs of the alphabets' characters in which some ``window`` reaches
    the Shannon entropy asked of the first alphabet that holds the run. Runs in which a regex of ``allowed`` is found
    are not added; the patterns' spans always stay. Spans are ordered by start, then by kind as listed, and may overlap.
    A span's ``entropy`` is the highest among the windows that were read.

    Null and empty texts have no spans, and no text is too long. Each row is scanned by itself, so repeated rows and
    null ids stay as they are. An input column ``secrets`` is replaced, and an empty table gives an empty one.
    """
    found = [_pattern_spans(pattern, rank) for rank, pattern in enumerate(patterns)]
    found.append(_entropy_spans(alphabets, allowed, window, len(patterns)))
    fields = ", ".join(
        f"span.{name} AS {name}"
        for name in ("kind", "start", "end", "alphabet", "entropy")
    )
    return docs.withColumn(
        "secrets",
        F.expr(
            f"transform(sort_array(concat({', '.join(found)})), span -> ({fields}))"
        ),
    )


def _span_struct(
    kind: str, rank: int, alphabet: str = "string(NULL)", entropy: str = "double(NULL)"
) -> str:
    """A sortable span for the match named ``hit``."""
    return f"""struct(hit.end - length(hit.value) AS start, {rank} AS rank, hit.end AS end,
        {sql_string(kind)} AS kind, {alphabet} AS alphabet, {entropy} AS entropy)"""


def _pattern_spans(pattern: SecretPattern, rank: int) -> str:
    hits = find_matches(pattern.regex, end="length")
    if pattern.min_length:
        group = (
            f"regexp_extract(hit.value, {sql_string(pattern.regex)}, {pattern.group})"
        )
        hits = f"filter({hits}, hit -> length({group}) >= {pattern.min_length})"
    return f"transform({hits}, hit -> {_span_struct(pattern.kind, rank)})"


def _entropy_spans(
    alphabets: Sequence[Alphabet], allowed: Sequence[str], window: int, rank: int
) -> str:
    characters = "".join(
        sorted(
            {character for alphabet in alphabets for character in alphabet.characters}
        )
    )
    harmless = " OR ".join(
        [f"hit.value RLIKE {sql_string(regex)}" for regex in allowed] or ["false"]
    )
    runs = find_matches(f"[{re.escape(characters)}]{{{window},}}", end="length")
    candidates = f"filter({runs}, hit -> NOT ({harmless}))"
    choices = " ".join(
        f"WHEN translate(hit.value, {sql_string(alphabet.characters)}, '') = ''"
        f" THEN ({sql_string(alphabet.name)} AS name, {sql_string(alphabet.characters)} AS characters,"
        f" {alphabet.min_entropy}D AS min_entropy)"
        for alphabet in alphabets
    )
    span = f"if(entropy >= alphabet.min_entropy, {_span_struct('entropy', rank, 'alphabet.name', 'entropy')}, NULL)"
    rated = let(
        "alphabet", f"CASE {choices} END", let("entropy", _peak_entropy(window), span)
    )
    return f"filter(transform({candidates}, hit -> {rated}), span -> span IS NOT NULL)"


def _peak_entropy(window: int) -> str:
    """The highest entropy of the windows of ``hit.value``, up to the piece that reaches the limit of ``alphabet``.

    A piece with too few distinct characters to reach it, such as padding, is passed over.
    """
    is_dull = (
        "round(log2(size(array_distinct(split(piece, '')))), 6) < alphabet.min_entropy"
    )
    overlapping = f"(?s)(?=(.{{{window},{WINDOWS_PER_CHUNK + window - 1}}})).{{1,{WINDOWS_PER_CHUNK}}}"
    return f"""aggregate(
        regexp_extract_all(hit.value, {sql_string(overlapping)}, 1),
        0D,
        (peak, piece) -> if(peak >= alphabet.min_entropy OR {is_dull}, peak, greatest(peak, {_max_sliding_window_entropy(window)})))"""


def _max_sliding_window_entropy(window: int) -> str:
    """The highest entropy of any window of ``piece``.

    A window's entropy is log2(window) - mass / window, where mass sums n * log2(n) over its character counts. Each
    step changes two counts, and the mass by their terms alone. Both are read off the characters that stay.
    """
    masses = [n * math.log2(max(n, 1)) for n in range(window + 1)]
    growths = f"array({', '.join(f'{after - before!r}D' for before, after in pairwise(masses))})"

    def growth(place: str) -> str:
        return f"{growths}[length(staying) - length(replace(staying, substr(piece, {place}, 1)))]"

    staying = f"substr(piece, greatest(i - {window}, 0) + 1, least(i, {window}) - 1)"
    mass = let(
        "staying",
        staying,
        f"state.mass + {growth('i')} - if(i <= {window}, 0, {growth(f'i - {window}')})",
    )
    moved = f"struct(mass AS mass, if(i <= {window}, mass, least(mass, state.lowest)) AS lowest)"
    return f"""aggregate(
        sequence(1, length(piece)),
        struct(0D AS mass, 0D AS lowest),
        (state, i) -> {let("mass", mass, moved)},
        state -> round(log2({window}) - state.lowest / {window}, 6))"""
